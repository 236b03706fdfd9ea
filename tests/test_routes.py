import math

import pytest

from arcmatch.operators.routes import join_points_to_routes
from arcmatch.plans.limits import TASK_ROWS
from tests.support import (
    BROADCAST_LIMIT,
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
    measure_shuffled_rows,
)

pytestmark = pytest.mark.concurrent

ROUTE_SCHEMA = (
    "route INT, from_lat DOUBLE, from_lon DOUBLE, to_lat DOUBLE, to_lon DOUBLE"
)


def test_long_routes_are_not_shuffled_per_segment(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    spark.conf.set(TASK_ROWS.key, "800")
    routes = create_df(
        spark, [(lon, -40, lon, 40, lon) for lon in range(100)], ROUTE_SCHEMA
    )
    points = create_df(
        spark, [(n, 0, n // 4 + (0, 0.005, 0.01, 0.5)[n % 4]) for n in range(400)]
    )
    actual, shuffled_rows = measure_shuffled_rows(
        spark,
        lambda: join_points_to_routes(points, routes, 1)[
            "route", "id", "distance_km"
        ].collect(),
    )
    expected = [
        (n // 4, n, n % 4 * math.radians(0.005) * 6371) for n in range(400) if n % 4 < 2
    ]
    assert_same_rows(actual, expected)
    assert shuffled_rows < 2000


@pytest.mark.parametrize("radius_km", [0.7, 30_000])
def test_zero_length_routes_match_distance_join(spark, radius_km):
    spark.conf.set(TASK_ROWS.key, "600")
    points = generate_edge_case_points(3)
    stops = generate_edge_case_points(4, per_place=4)
    routes = create_df(
        spark, [(*stop, stop.lat, stop.lon) for stop in stops], ROUTE_SCHEMA
    )
    actual = join_points_to_routes(create_df(spark, points), routes, radius_km)
    expected = [
        (stop.id, point.id)
        for stop in filter(is_valid, stops)
        for point in around(stop, points, radius_km)
    ]
    assert_same_rows(actual.select("route", "id"), expected)
