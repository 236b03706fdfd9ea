"""Test that every code path includes pairs exactly at the radius and excludes those just beyond."""

import math
import random
from collections import Counter

import pytest

from arcmatch import nearest, with_distance
from arcmatch.operators import neighborhood as hood
from arcmatch.operators.measures import count
from arcmatch.operators.selection import thin_points
from tests.support import Point, assert_same_rows, create_df, near, collect_rows

pytestmark = pytest.mark.concurrent

RNG = random.Random(11)
POINTS, TARGETS = (
    [Point(n, *near(RNG, (48.2, 16.4), 0.1)) for n in range(60)] for _ in range(2)
)


def compute_pairwise_distances(spark, points=POINTS, targets=TARGETS):
    """Return the point-to-target distance matrix, bit-for-bit as the library computes it."""
    schema = "a INT, left_lat DOUBLE, left_lon DOUBLE, b INT, right_lat DOUBLE, right_lon DOUBLE"
    pairs = with_distance(
        create_df(spark, [(*a, *b) for a in points for b in targets], schema)
    )
    distances = {
        (a, b): km for a, b, km in collect_rows(pairs.select("a", "b", "distance_km"))
    }
    return [[distances[a.id, b.id] for b in targets] for a in points]


def get_boundary_radius(index, distance_km):
    return math.nextafter(distance_km, 0) if index % 2 else distance_km


def create_points_with_radii(spark, radii):
    rows = [(*point, radius) for point, radius in zip(POINTS, radii)]
    return create_df(spark, rows, "id BIGINT, lat DOUBLE, lon DOUBLE, reach DOUBLE")


def test_per_point_radius_boundary(any_strategy):
    distances = compute_pairwise_distances(any_strategy)
    radii = [get_boundary_radius(n, distances[n][n]) for n in range(len(POINTS))]
    inputs = create_points_with_radii(any_strategy, radii), create_df(
        any_strategy, TARGETS
    )
    actual = hood.aggregate_within(*inputs, "reach", {"n": count()}, key=["id"])
    expected = [
        (n, sum(d <= radius for d in distances[n])) for n, radius in enumerate(radii)
    ]
    assert_same_rows(actual.select("id", "n"), expected)


def test_inner_and_outer_radius_boundaries(any_strategy):
    distances = compute_pairwise_distances(any_strategy)
    radii = sorted(
        get_boundary_radius(side, distances[n][n]) for n in range(5) for side in (0, 1)
    )
    inputs = create_df(any_strategy, POINTS), create_df(any_strategy, TARGETS)
    actual = hood.count_by_radius(*inputs, radii, key=["id"]).select(
        "id", "radius_km", "neighbors"
    )
    expected = [
        (n, r, sum(d <= r for d in row))
        for n, row in enumerate(distances)
        for r in radii
    ]
    assert sorted(collect_rows(actual)) == expected
    ring_counts = Counter(
        sum(d > r for r in radii) for row in distances for d in row if d <= radii[-1]
    )
    assert_same_rows(
        hood.count_pairs_by_ring(*inputs, radii), list(ring_counts.items())
    )


def test_semi_and_anti_join_radius_boundary(any_strategy):
    radii = [
        get_boundary_radius(n, min(row))
        for n, row in enumerate(compute_pairwise_distances(any_strategy))
    ]
    inputs = create_points_with_radii(any_strategy, radii), create_df(
        any_strategy, TARGETS
    )
    assert_same_rows(hood.having_neighbor(*inputs, "reach").drop("reach"), POINTS[::2])
    assert_same_rows(
        hood.lacking_neighbor(*inputs, "reach").drop("reach"), POINTS[1::2]
    )


@pytest.mark.parametrize("side", [0, 1])
def test_nearest_max_distance_boundary(any_strategy, side):
    distances = compute_pairwise_distances(any_strategy)
    max_km = get_boundary_radius(side, max(map(min, distances)))
    points = create_df(any_strategy, POINTS)
    targets = create_df(any_strategy, TARGETS)
    targets = targets.withColumnRenamed("id", "other")
    actual = nearest(
        points, targets, key=["id"], target_id="other", max_km=max_km, how="inner"
    )
    expected = [
        (n, row.index(min(row)))
        for n, row in enumerate(distances)
        if min(row) <= max_km
    ]
    assert_same_rows(actual.select("id", "other"), expected)


@pytest.mark.parametrize("side", [0, 1])
def test_thinning_radius_boundary(any_strategy, side):
    distances = [
        row[0] for row in compute_pairwise_distances(any_strategy, POINTS, POINTS[:1])
    ]
    radius = get_boundary_radius(side, max(distances))
    expected = [(n, 0 if d <= radius else n) for n, d in enumerate(distances)]
    assert_same_rows(
        thin_points(create_df(any_strategy, POINTS), "id", [], radius), expected
    )
