import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from arcmatch import distance_join, self_join, with_distance, within_radius
from arcmatch.sources.tables import read_table
from tests.support import (
    BROADCAST_LIMIT,
    INVALID_POSITIONS,
    Point,
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
    km,
    physical_plan,
)

pytestmark = pytest.mark.concurrent

PAIR_COLUMNS = ["left_id", "right_id", "distance_km"]
PAIR_SCHEMA = "left_lat DOUBLE, left_lon DOUBLE, right_lat DOUBLE, right_lon DOUBLE"


def brute_force_join(left, right, get_radius):
    valid_left = filter(is_valid, left)
    return [
        (a.id, b.id, km(a, b))
        for a in valid_left
        for b in around(a, right, get_radius(a))
    ]


def test_distances_between_known_positions(spark):
    expected = {
        (0.0, 0.0, 0.0, 0.0): 0.0,
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (60.0, 0.0, 60.0, 1.0): 55.596934,
        (0.0, 179.5, 0.0, -179.5): 111.194927,
        (0.0, 0.0, 90.0, 0.0): 10007.543398,
        (0.0, 0.0, 0.0, 180.0): 20015.086796,
    }
    actual = with_distance(create_df(spark, expected, PAIR_SCHEMA)).collect()
    assert {row[:4]: round(row.distance_km, 6) for row in actual} == expected


def test_distance_to_invalid_position_is_null(spark):
    pairs = [
        pair
        for invalid in INVALID_POSITIONS
        for pair in ((*invalid, 1.0, 1.0), (1.0, 1.0, *invalid))
    ]
    actual = with_distance(create_df(spark, pairs, PAIR_SCHEMA))
    assert {row.distance_km for row in actual.collect()} == {None}
    assert within_radius(actual, 30_000).isEmpty()


@pytest.mark.parametrize("radius_km", [0.003, 1, 50, 3000, 20_016])
def test_join_matches_brute_force(any_strategy, radius_km):
    left = generate_edge_case_points(1, 16)
    right = generate_edge_case_points(2, 16)
    pairs = distance_join(
        create_df(any_strategy, left), create_df(any_strategy, right), radius_km
    )
    assert_same_rows(
        pairs.select(PAIR_COLUMNS), brute_force_join(left, right, lambda _: radius_km)
    )


def test_join_with_per_row_radius(any_strategy):
    radii = [None, math.nan, math.inf, -1.0, 0.002, 0.125, 1.0, 1.001, 8.0, 700.0, 1e9]
    left = generate_edge_case_points(3, 16)
    right = generate_edge_case_points(4, 16)
    rows = [(*point, radii[point.id % len(radii)]) for point in left]
    left_df = create_df(
        any_strategy, rows, "id BIGINT, lat DOUBLE, lon DOUBLE, reach DOUBLE"
    )
    radius_by_id = {
        row[0]: row[3] if row[3] and math.isfinite(row[3]) else -1 for row in rows
    }
    pairs = distance_join(
        left_df, create_df(any_strategy, right).withColumn("reach", lit(0)), "reach"
    )
    assert_same_rows(
        pairs.select(PAIR_COLUMNS),
        brute_force_join(left, right, lambda point: radius_by_id[point.id]),
    )


positions = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=20, max_size=40
)


@settings(
    max_examples=8, deadline=timedelta(minutes=2), database=None, derandomize=True
)
@given(positions, st.floats(1e-3, 21_000))
def test_self_join_matches_brute_force_for_arbitrary_positions(
    spark, positions, radius_km
):
    points = [Point(point_id, *position) for point_id, position in enumerate(positions)]
    pairs = self_join(create_df(spark, points), "id", radius_km).select(
        "first_id", "second_id"
    )
    expected = [
        (a, b)
        for a, b, _ in brute_force_join(points, points, lambda _: radius_km)
        if a < b
    ]
    assert_same_rows(pairs, expected)


def test_radius_is_inclusive_at_exact_boundary(spark):
    left = create_df(spark, [(1, 45.0, 45.0)])
    right = create_df(spark, [(2, 45.003, 45.01)])
    distance = distance_join(left, right, 5).first().distance_km
    assert distance_join(left, right, distance).count() == 1
    assert distance_join(left, right, math.nextafter(distance, 0)).count() == 0


def test_zero_radius_matches_equal_positions_and_preserves_duplicates(spark):
    left = create_df(spark, [(1, 10.0, 180.0), (1, 10.0, 180.0), (2, 10.000001, 180.0)])
    right = create_df(spark, [(7, 10.0, 180.0), (8, 10.0, 179.999999)])
    assert_same_rows(
        distance_join(left, right, 0).select(PAIR_COLUMNS), [(1, 7, 0.0), (1, 7, 0.0)]
    )


def test_columns_of_any_type_pass_through(any_strategy):
    extra_columns = [
        "map('a', id) AS `a map`",
        "array(id) AS `dotted.name`",
        "id % 2 AS lot",
    ]
    left = create_df(any_strategy, [(n, 1.0, 1.0) for n in range(300)]).selectExpr(
        "*", *extra_columns
    )
    right = create_df(any_strategy, [(5, 1.0, 1.0)]).selectExpr("*", "int(1) AS lot")
    pairs = distance_join(left, right, 1, on=["lot"], prefixes=("a_", "b_"))
    assert pairs.columns == [
        *("a_id", "a_lat", "a_lon", "a map", "dotted.name", "lot"),
        *("b_id", "b_lat", "b_lon", "distance_km"),
    ]
    assert sorted(row["a map"]["a"] for row in pairs.collect()) == list(
        range(1, 300, 2)
    )


@pytest.mark.parametrize("radius_km", [-0.1, math.nan, math.inf])
def test_rejects_invalid_radius(spark, radius_km):
    with pytest.raises(ValueError, match="radius"):
        distance_join(create_df(spark, []), create_df(spark, []), radius_km)


def test_large_join_uses_single_native_equi_join_on_pruned_scans(spark, folders):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    input_dfs = (
        read_table(spark, folders["small"], table)
        for table in ("restaurants", "hotels")
    )
    plan = physical_plan(
        distance_join(*input_dfs, 1).select("restaurant_id", "hotel_id")
    )
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange") == 2
    assert "struct<hotel_id:bigint,lat:double,lon:double>" in plan
    assert "GreaterThanOrEqual(lat,-90.0)" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "Broadcast")
    )
