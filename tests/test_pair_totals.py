"""Test that hotspot pair totals are exact and shuffle far less than one row per point and ring."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from arcmatch.operators.measures import Aggregation
from arcmatch.operators.neighborhood import count_pairs_by_ring
from arcmatch.plans import zones
from arcmatch.plans.balance import SALT, BalancedJoin
from arcmatch.plans.crowds import process_probes
from arcmatch.plans.limits import HOTSPOT_ROWS, TASK_PAIRS, TASK_ROWS
from tests.support import (
    INVALID_POSITIONS,
    Point,
    assert_same_rows,
    create_df,
    is_valid,
    km,
    near,
    physical_plan,
    measure_shuffled_rows,
)
from tests.test_rim import compute_pairwise_distances

pytestmark = pytest.mark.concurrent


def town(seed, size, spread_km=8):
    rng = random.Random(seed)
    return [
        Point(point_id, *near(rng, (48.2, 16.4), spread_km)) for point_id in range(size)
    ]


def test_hotspot_is_not_shuffled_per_point_and_ring(spark):
    spark.conf.set(HOTSPOT_ROWS.key, "24")
    spark.conf.set(TASK_PAIRS.key, "5000")
    left, right = town(1, 1000), town(2, 200)

    def collect_histogram():
        return count_pairs_by_ring(
            create_df(spark, left), create_df(spark, right), range(1, 51)
        ).collect()

    actual, shuffled_rows = measure_shuffled_rows(spark, collect_histogram)
    expected = Counter(int(km(a, b)) for a in left for b in right if km(a, b) <= 50)
    assert_same_rows(actual, list(expected.items()))
    assert shuffled_rows < 10 * len(left)


def test_grouped_counts_handle_duplicate_and_invalid_rows(any_strategy):
    def generate_rows(seed):
        positions = [point[1:] for point in town(seed, 60, 2)] + INVALID_POSITIONS
        points = [
            Point(group, *position) for group in (1, 2, None) for position in positions
        ]
        return points + points[::3] + points[:1] * 5

    left, right = generate_rows(3), generate_rows(4)
    pairs = ((a, b) for a in filter(is_valid, left) for b in filter(is_valid, right))
    ring_counts = Counter(
        (a.id, int(km(a, b))) for a, b in pairs if a.id and a.id == b.id
    )
    inputs = create_df(any_strategy, left), create_df(any_strategy, right)
    expected = [
        (group, ring, count) for (group, ring), count in ring_counts.items() if ring < 6
    ]
    assert_same_rows(count_pairs_by_ring(*inputs, range(1, 7), on=["id"]), expected)
    assert_same_rows(
        count_pairs_by_ring(create_df(any_strategy, []), inputs[1], range(1, 7)), []
    )


def test_pairs_on_equal_width_ring_boundaries(any_strategy):
    points = [Point(n, 0.0, math.degrees(n / 6371)) for n in range(60)]
    distances = (
        d
        for row in compute_pairwise_distances(any_strategy, points, points)
        for d in row
        if d <= 50
    )
    expected = Counter(max(math.ceil(d) - 1, 0) for d in distances)
    df = create_df(any_strategy, points)
    assert_same_rows(count_pairs_by_ring(df, df, range(1, 51)), list(expected.items()))


def test_equal_width_rings_need_fewer_comparisons(spark):
    def count_comparisons(edges):
        aggregation = Aggregation({}, ring_edges_km=edges)
        df = create_df(spark, town(5, 5))
        pairs = aggregation.join(df, df, 50).pairs(zones.is_within_search_radius())
        return physical_plan(aggregation.evaluate(pairs)).count("if ((_chord")

    assert (
        count_comparisons(range(1, 50))
        == 1
        < count_comparisons([n * n / 50 for n in range(1, 50)])
    )


def test_adjacent_sites_share_salt_bucket(spark):
    for limit, value in ((HOTSPOT_ROWS, 24), (TASK_PAIRS, 1000), (TASK_ROWS, 25_600)):
        spark.conf.set(limit.key, str(value))
    points = create_df(spark, [Point(n, 48.2, 16.4 + n / 1e5) for n in range(1000)])
    probes = zones.with_position_columns(points, zones.PROBE)
    targets = zones.with_position_columns(points, zones.TARGET)

    def process_regular(join):
        return join.left.select(zones.PROBE.lon, lit(-1).alias(SALT))

    def process_hotspot(hotspot):
        return (
            BalancedJoin(hotspot.sites, hotspot.targets, hotspot.keys)
            .shuffled(False, 250_000)
            .left
        )

    salted = process_probes(
        zones.cell_join(probes, targets, 50),
        process_regular,
        process_hotspot,
        pooled=True,
    )
    salts = [salt for _, salt in sorted(salted.collect())]
    assert len(salts) == 1000 and max(Counter(salts).values()) <= 400
    assert sum(a != b for a, b in zip(salts, salts[1:])) < 40
