import random
from collections import Counter
from datetime import timedelta

import pytest

from arcmatch.operators import neighborhood as hood
from arcmatch.operators.measures import (
    at_smallest,
    count,
    largest,
    smallest,
    total,
    weighted_total,
)
from arcmatch.operators.temporal import aggregate_as_of, with_validity
from tests.support import (
    BROADCAST_LIMIT,
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
    km,
    physical_plan,
)
from tests.world import START

pytestmark = pytest.mark.concurrent

POINTS = generate_edge_case_points(5)
TARGETS = generate_edge_case_points(6)
VALID_POINTS = list(filter(is_valid, POINTS))


def test_measures_match_brute_force(any_strategy):
    measures = {
        "all": count(),
        "close": count(within_km=0.005),
        "sum": total("id"),
        "first": smallest("id"),
        "last": largest("id", within_km=0.3),
        "first_lat": at_smallest("lat", "first"),
    }
    inputs = create_df(any_strategy, POINTS), create_df(any_strategy, TARGETS)

    def expected_row(point):
        neighbors = around(point, TARGETS, 1)
        first_id, first_lat, _ = min(neighbors, default=(None, None, None))
        last_id = max(
            (target.id for target in around(point, neighbors, 0.3)), default=None
        )
        counts = len(neighbors), len(around(point, neighbors, 0.005))
        return (
            *point,
            *counts,
            sum(target.id for target in neighbors),
            first_id,
            last_id,
            first_lat,
        )

    actual = hood.aggregate_within(*inputs, 1, measures, key=["id"])
    assert_same_rows(actual, list(map(expected_row, VALID_POINTS)))


def test_distance_weighted_sum(any_strategy):
    measures = {"pull": weighted_total("id", lambda distance: 1 / (distance + 1))}
    inputs = create_df(any_strategy, POINTS), create_df(any_strategy, TARGETS)
    expected = [
        (p.id, float(sum(t.id / (km(p, t) + 1) for t in around(p, TARGETS, 2))))
        for p in VALID_POINTS
    ]
    actual = hood.aggregate_within(*inputs, 2, measures, key=["id"])
    assert_same_rows(actual.select("id", "pull"), expected)


def test_grouped_counts_with_per_point_radius(any_strategy):
    points = create_df(any_strategy, POINTS).selectExpr(
        "*", "pow(9, pmod(id, 4) - 2) AS reach"
    )
    targets = create_df(any_strategy, TARGETS).selectExpr(
        "*", "nullif(pmod(id, 3), 0) AS kind"
    )
    measures = {"n": count()}
    actual = hood.aggregate_within(
        points, targets, "reach", measures, key=["id"], by=["kind"]
    )
    expected = Counter(
        (p.id, t.id % 3 or None)
        for p in VALID_POINTS
        for t in around(p, TARGETS, 9 ** (p.id % 4 - 2))
    )
    assert_same_rows(
        actual.select("id", "kind", "n"), [(*key, n) for key, n in expected.items()]
    )


def test_semi_and_anti_joins_are_complementary_over_valid_points(any_strategy):
    inputs = create_df(any_strategy, POINTS), create_df(any_strategy, TARGETS)
    unmatched = [point for point in VALID_POINTS if not around(point, TARGETS, 0.2)]
    assert_same_rows(hood.lacking_neighbor(*inputs, 0.2), unmatched)
    assert_same_rows(
        hood.having_neighbor(*inputs, 0.2), list(set(VALID_POINTS) - set(unmatched))
    )


def test_count_pairs_by_ring(any_strategy):
    radii = [0.002, 0.01, 0.5, 20]
    inputs = create_df(any_strategy, POINTS), create_df(any_strategy, TARGETS)
    distances = (km(p, t) for p in VALID_POINTS for t in around(p, TARGETS, radii[-1]))
    expected = Counter(
        sum(distance > radius for radius in radii) for distance in distances
    )
    assert_same_rows(hood.count_pairs_by_ring(*inputs, radii), list(expected.items()))


def test_aggregate_as_of_uses_versions_valid_at_event_time(any_strategy):
    rng = random.Random(0)

    def random_timestamp():
        return START + timedelta(hours=rng.randrange(60))

    events = [(*point, random_timestamp()) for point in POINTS]
    versions = [(*t, t.id, None) for t in TARGETS if t.id < 60]
    versions += [
        (*t, rng.choice([7, t.id % 90]), random_timestamp())
        for t in TARGETS
        if t.id >= 60
    ]
    history = sorted(
        versions, key=lambda version: (version[4] or START - timedelta(1), version[0])
    )

    def expected_row(point, event_time):
        past_versions = (
            version for version in history if not version[4] or version[4] <= event_time
        )
        current_ids = {
            place_id: version_id for version_id, _, _, place_id, _ in past_versions
        }
        return point.id, sum(
            t.id in current_ids.values() for t in around(point, TARGETS, 1)
        )

    schema = "id BIGINT, lat DOUBLE, lon DOUBLE"
    changes = create_df(
        any_strategy, versions, f"{schema}, place BIGINT, since TIMESTAMP"
    )
    actual = aggregate_as_of(
        create_df(any_strategy, events, f"{schema}, at TIMESTAMP"),
        with_validity(changes, "place", "since", "id"),
        1,
        {"n": count()},
        key=["id"],
        happened_at="at",
    )
    expected = [
        expected_row(point, event[3])
        for point, event in zip(POINTS, events)
        if is_valid(point)
    ]
    assert_same_rows(actual.select("id", "n"), expected)


def test_aggregation_adds_no_shuffle_after_join(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    inputs = create_df(spark, POINTS), create_df(spark, TARGETS)
    plan = physical_plan(hood.aggregate_within(*inputs, 1, {"n": count()}, key=["id"]))
    assert plan.count("Exchange") == 2 and "SortAggregate" not in plan
