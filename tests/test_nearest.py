import math
import random

import pytest

from arcmatch import nearest
from arcmatch.operators.extremes import closest_pairs, most_isolated
from arcmatch.operators.nearest import distance_to_each_kind
from arcmatch.plans.limits import TASK_ROWS
from tests.support import (
    BROADCAST_LIMIT,
    Point,
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
    km,
    near,
    physical_plan,
    measure_shuffled_rows,
)

pytestmark = pytest.mark.concurrent

POINTS = generate_edge_case_points(8)
TARGETS = generate_edge_case_points(9)
VALID_POINTS = list(filter(is_valid, POINTS))
TARGET_SCHEMA = "target BIGINT, lat DOUBLE, lon DOUBLE"
RESULT_COLUMNS = ["id", "neighbor_rank", "target", "distance_km"]


def brute_force_knn(k, max_km, penalty=lambda target: 0):
    rows = []
    for point in VALID_POINTS:
        candidates = around(point, TARGETS, max_km)
        candidates.sort(
            key=lambda t: (round(km(point, t) * 1e6) + round(penalty(t) * 1e6), t.id)
        )
        top_k = [
            (point.id, rank, t.id, km(point, t))
            for rank, t in enumerate(candidates[:k], 1)
        ]
        rows += top_k or [(point.id, None, None, None)]
    return rows


@pytest.mark.parametrize(("k", "max_km"), [(1, None), (4, 2.0)])
def test_nearest_matches_brute_force(any_strategy, k, max_km):
    inputs = create_df(any_strategy, POINTS), create_df(
        any_strategy, TARGETS, TARGET_SCHEMA
    )
    actual = nearest(*inputs, key=["id"], target_id="target", k=k, max_km=max_km)
    assert_same_rows(
        actual.select(RESULT_COLUMNS), brute_force_knn(k, max_km or math.inf)
    )


def test_penalty_affects_ranking_but_not_max_distance(any_strategy):
    targets = create_df(any_strategy, TARGETS, TARGET_SCHEMA)
    targets = targets.selectExpr("*", "pmod(target, 7) / 4 AS toll")
    options = {"k": 2, "max_km": 1, "penalty_km": "toll", "how": "inner"}
    actual = nearest(
        create_df(any_strategy, POINTS),
        targets,
        key=["id"],
        target_id="target",
        **options
    )
    expected = brute_force_knn(2, 1, lambda target: target.id % 7 / 4)
    assert_same_rows(actual.select(RESULT_COLUMNS), [row for row in expected if row[1]])


def test_finds_antipodal_target_when_k_exceeds_target_count(spark):
    inputs = create_df(spark, [(1, 0.0, 0.0)]), create_df(
        spark, [(2, 0.0, 180.0)], TARGET_SCHEMA
    )
    actual = nearest(*inputs, key=["id"], target_id="target", k=3)
    assert_same_rows(actual.select(RESULT_COLUMNS), [(1, 1, 2, math.pi * 6371)])


def test_rejects_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="already have the columns"):
        nearest(
            create_df(spark, POINTS),
            create_df(spark, TARGETS),
            key=["id"],
            target_id="id",
        )


def test_ranking_candidates_adds_no_shuffle(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    inputs = create_df(spark, POINTS), create_df(spark, TARGETS, TARGET_SCHEMA)
    plan = physical_plan(
        nearest(*inputs, key=["id"], target_id="target", k=3, max_km=1)
    )
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_distance_to_each_kind(any_strategy):
    targets = create_df(any_strategy, TARGETS).selectExpr(
        "*", "nullif(pmod(id, 4), 0) AS kind"
    )
    actual = distance_to_each_kind(
        create_df(any_strategy, POINTS), targets, "kind", 1, key=["id"]
    )
    expected = []
    for point in VALID_POINTS:
        farthest_first = sorted(around(point, TARGETS, 1), key=lambda t: -km(point, t))
        closest = {t.id % 4: km(point, t) for t in farthest_first if t.id % 4} or {
            None: None
        }
        expected += [(point.id, *item) for item in closest.items()]
    assert_same_rows(actual.select("id", "kind", "distance_km"), expected)


def test_most_isolated_points(spark):
    isolation_km = {
        p.id: sorted(km(p, other) for other in VALID_POINTS)[2] for p in VALID_POINTS
    }
    top_ids = sorted(
        isolation_km, key=lambda point_id: (-round(isolation_km[point_id], 6), point_id)
    )[:2]
    expected = [
        (rank, point_id, isolation_km[point_id])
        for rank, point_id in enumerate(top_ids, 1)
    ]
    assert_same_rows(most_isolated(create_df(spark, POINTS), "id", k=2, n=2), expected)


def test_closest_pairs_preserves_duplicate_rows(spark):
    left = create_df(
        spark, [(1, 0.0, 0.0)] * 2 + [(1, 0.0, 0.3), (2, 5.0, 5.0), (3, 9.0, 9.0)]
    )
    right = create_df(spark, [(1, 0.0, 0.1)] * 2 + [(2, 5.0, 5.0), (3, 0.0, 0.0)])
    ranked = closest_pairs(left, right, 5, 50, ["id"]).select(
        "id", "pair_rank", "left_lon"
    )
    assert_same_rows(
        ranked, [(1, rank, 0.0) for rank in range(1, 5)] + [(1, 5, 0.3), (2, 1, 5.0)]
    )


def check_mixed_density_search(spark, k, max_km, how):
    """Run `check_search` on points of widely varying density and return the shuffle ratio."""
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(TASK_ROWS.key, "4000")
    rng = random.Random(5)
    spreads = [0.02, 0.2, 2, 20, 200, 4000]
    points, targets = (
        [Point(n, *near(rng, (48.2, 16.4), rng.choice(spreads))) for n in range(size)]
        for size in (200, 1000)
    )
    return check_search(spark, points, targets, k, max_km, how)


def check_uniform_density_search(spark, sizes, k, how):
    """Run `check_search` on uniform points spanning several regions and return the shuffle ratio.

    `sizes` is a (point count, target count) tuple.
    """
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(TASK_ROWS.key, str(4 * sizes[1]))
    rng = random.Random(6)
    points, targets = (
        [
            Point(n, rng.uniform(48.1, 48.3), rng.uniform(16.3, 16.6))
            for n in range(size)
        ]
        for size in sizes
    )
    return check_search(spark, points, targets, k, 5.0, how)


def check_search(spark, points, targets, k, max_km, how):
    """Assert that `nearest` matches brute force and return the shuffle ratio.

    The ratio is the number of shuffled rows divided by the total of input and output rows.
    """
    inputs = create_df(spark, points + points[:20]), create_df(
        spark, targets, TARGET_SCHEMA
    )
    options = {
        "key": ["id"],
        "target_id": "target",
        "k": k,
        "max_km": max_km,
        "how": how,
    }
    actual, shuffled_rows = measure_shuffled_rows(
        spark, lambda: nearest(*inputs, **options).select(RESULT_COLUMNS).collect()
    )
    expected = []
    for point in points:
        candidates = around(point, targets, max_km or math.inf)
        candidates.sort(key=lambda target: (round(km(point, target) * 1e6), target.id))
        top_k = [
            (point.id, rank, t.id, km(point, t))
            for rank, t in enumerate(candidates[:k], 1)
        ]
        expected += top_k or [(point.id, None, None, None)] * (how == "left")
    assert_same_rows(actual, expected)
    return shuffled_rows / (len(points) + len(targets) + len(actual))


def test_targets_are_not_replicated_per_distance_scale(spark):
    assert check_mixed_density_search(spark, 1, None, "left") < 4


def test_knn_search_in_dense_area_limits_replication(spark):
    assert check_mixed_density_search(spark, 8, 5.0, "left") < 4


def test_inner_search_in_dense_area_limits_replication(spark):
    assert check_mixed_density_search(spark, 1, 5.0, "inner") < 4


def test_cross_region_search_shuffles_only_boundary_targets(spark):
    assert check_uniform_density_search(spark, (150, 8000), 8, "left") < 2.2


def test_single_region_results_are_not_shuffled(spark):
    assert check_uniform_density_search(spark, (4000, 500), 1, "inner") < 0.85


def test_tie_breaking_and_max_distance_are_exact_in_every_region(spark):
    spark.conf.set(TASK_ROWS.key, "2000")
    points = [Point(n, 1 + n // 20 * 0.01, 1 + n % 20 * 0.01) for n in range(200)]
    degrees_per_km = 180 / math.pi / 6371
    # Distances that round to the same millimetre are tie-broken by id, so the farther target
    # ranks first. The last offset exceeds max_km by 2 micrometres.
    offsets_km = [
        (0.1000002, -0.1),
        (0.1, -0.2000002, 0.2),
        (0.2, -0.1),
        (0.1, -0.300000002),
    ]
    targets = [
        Point(10 * point.id + n, point.lat + offset * degrees_per_km, point.lon)
        for point in points
        for n, offset in enumerate(offsets_km[point.id % 4])
    ]
    colocated_targets = [Point(-n, 2.0, 2.0) for n in range(1, 400)]
    check_search(spark, points, targets + colocated_targets, 2, 0.3, "left")
