"""Test ties, nulls and boundary values in the catalog queries against hand-computed results."""

import math
from datetime import timedelta

import pytest

from arcmatch.catalog import all_queries
from arcmatch.operators.routes import join_points_to_routes
from tests import world
from tests.support import assert_same_rows, create_df
from tests.world import START

pytestmark = pytest.mark.concurrent

KM_PER_DEGREE = 6371 * math.pi / 180


def run(spark, data_dir, name, **tables):
    return all_queries()[name].run(spark, world.write(data_dir, tables))


def create_places_df(entity, extra_columns, *rows):
    """Build row dicts with ``lat``, ``lon``, the extra columns and sequential ids from 1."""
    columns = [f"{entity}_id", "lat", "lon", *extra_columns.split()]
    return [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows, 1)]


def after(**duration):
    return START + timedelta(**duration)


def test_audit_reports_first_applicable_finding(spark, tmp_path):
    cases = [
        ((None, 0.0, 1), "missing"),
        ((math.nan, 500.0, 1), "missing"),
        ((0.0, 0.0, 1), "zero"),
        ((120.0, 10.0, 1), "swapped"),
        ((120.0, 10.0, None), "out_of_range"),
        ((10.45, 120.0, 1), "far"),
        ((10.449, 120.0, 1), None),
        ((50.0, 50.0, 2), None),
        *[((10.0, 120.0, 1), "stacked")] * 5,
    ]
    result_df = run(
        *(spark, tmp_path, "coordinate_audit"),
        restaurants=create_places_df(
            "restaurant", "town_id", *(row for row, _ in cases)
        ),
        hotels=create_places_df("hotel", "town_id", *[(10.0, 120.0, 1)] * 4),
        towns=create_places_df("town", "", (10.0, 120.0), (None, None)),
    )
    expected = [
        ("restaurant", n, finding) for n, (_, finding) in enumerate(cases, 1) if finding
    ]
    assert_same_rows(result_df, expected)


def test_skyline_keeps_hotels_tied_on_price_and_distance(spark, tmp_path):
    tied = [(0.0, 1.0, 1, 50), (0.0, -1.0, 1, 50)]
    dominated = [(0.0, 1.0, 1, 51), (0.0, 2.0, 1, 50)]
    excluded = [(0.0, 0.0, 1, 0), (0.0, 0.0, 1, None), (0.0, 0.0, 9, 5)]
    hotels = create_places_df(
        "hotel", "town_id price", *tied, (0.0, 3.0, 1, 49), *dominated, *excluded
    )
    result_df = run(
        spark,
        tmp_path,
        "hotel_skyline",
        hotels=hotels,
        towns=create_places_df("town", "", (0, 0)),
    )
    expected = [
        (1, 1, 50, KM_PER_DEGREE),
        (2, 1, 50, KM_PER_DEGREE),
        (3, 1, 49, 3 * KM_PER_DEGREE),
    ]
    assert_same_rows(result_df, expected)


def test_cross_match_requires_mutual_nearest_neighbors_per_partner(spark, tmp_path):
    rows = (
        (0.0, 0.0005, "a"),
        (0.0, -0.0005, "a"),
        (0.0, 0.0008, "A"),
        (0.0, 0.0009, "b"),
    )
    result_df = run(
        *(spark, tmp_path, "cross_match_listings"),
        partner_listings=create_places_df(
            "listing", "partner", *rows, (None, 0.0, "a")
        ),
        hotels=create_places_df("hotel", "", (0.0, 0.0), (0.0, 0.0)),
    )
    matched = [(1, "a", 1, 0.0005 * KM_PER_DEGREE), (3, "A", 1, 0.0008 * KM_PER_DEGREE)]
    assert_same_rows(result_df, [*matched, (2, "a", None, None), (4, "b", None, None)])


def test_colocation_normalizes_cuisines_but_preserves_accents(spark, tmp_path):
    colocated = [
        (0.0, 0.0, cuisine) for cuisine in (" Cafe", "cafe ", "CAFÉ", "", None)
    ]
    restaurants = create_places_df(
        "restaurant", "cuisine", *colocated, (0.0, 0.0009, "cafe")
    )
    result_df = run(spark, tmp_path, "cuisine_colocation", restaurants=restaurants)
    assert_same_rows(result_df, [("cafe", "café", 2, 2 / 3, 1.0, 2 / 3)])


def test_hot_spots_wrap_longitude_and_deduplicate_searches(spark, tmp_path):
    searches = create_places_df(
        "search", "", (0.0, 0.005), (0.0, -0.005), *[(5.0, 5.0)] * 4
    )
    result_df = run(
        spark, tmp_path, "search_hot_spots", searches=searches + searches[:1]
    )
    # The counts 1, 1 and 4 have mean 2 and standard deviation sqrt(2).
    z = math.sqrt(2)
    assert_same_rows(result_df, [(0, 0, 1, -z), (0, 35999, 1, -z), (500, 500, 4, z)])
    zero_variance_df = run(spark, tmp_path, "search_hot_spots", searches=searches[1:3])
    assert_same_rows(zero_variance_df, [(0, 35999, 1, None), (500, 500, 1, None)])


def test_autocorrelation_includes_colocated_pairs_and_ignores_unknown_prices(
    spark, tmp_path
):
    cheap = [(0.0, 0.0, 10)] * 2
    expensive = [(0.0, 0.02, 1000)] * 2
    hotels = create_places_df(
        "hotel", "price", *cheap, *expensive, (0.0, 0.0, 0), (0.0, 0.0, None)
    )
    result_df = run(spark, tmp_path, "price_autocorrelation", hotels=hotels)
    correlated = [(radius, 2, 1.0) for radius in (0.01, 0.1, 1.0)]
    assert_same_rows(
        result_df, correlated + [(radius, 6, -1 / 3) for radius in (5.0, 10.0, 50.0)]
    )


def test_travel_breaks_ties_by_id_and_flags_zero_duration_as_too_fast(spark, tmp_path):
    trajectory = [(0.0, 1.0, 1, START), (0.0, 0.0, 1, START), (0.0, 0.1, 1, START)]
    trajectory += [(0.0, 2.1, 1, after(hours=1)), (None, 0.0, 1, after(hours=2))]
    other_devices = (0.0, 0.0, 2, START), (0.0, 0.0, None, START)
    searches = create_places_df(
        "search", "device_id searched_at", *trajectory, *other_devices
    )
    result_df = run(
        spark, tmp_path, "device_travel", searches=searches[::-1] + searches[:2]
    )
    assert_same_rows(
        result_df,
        [(1, 4, 3.1 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 1), (2, 1, 0.0, 0.0, 0)],
    )


def test_encounters_use_inclusive_time_limit_and_count_distinct_searches(
    spark, tmp_path
):
    matching = [(0.0, 0.0, 2, START)] * 2 + [(0.0, 0.0005, 1, after(minutes=5))]
    non_matching = (0.0, 0.0, 3, after(minutes=10, seconds=1)), (0.0, 0.0, None, START)
    searches = create_places_df(
        "search", "device_id searched_at", *matching, *non_matching
    )
    result_df = run(spark, tmp_path, "device_encounters", searches=searches * 2)
    first_micros, last_micros = (
        round(ts.timestamp() * 1e6) for ts in (START, after(minutes=5))
    )
    assert_same_rows(
        result_df, [(1, 2, 2, first_micros, last_micros, 0.0005 * KM_PER_DEGREE)]
    )


def test_supply_gaps_match_zero_radius_only_at_exact_position(spark, tmp_path):
    served = [(0.01, 0.01, 0.0), (0.05, 0.01, 1e9)]
    ignored = [(0.05, 0.01, math.inf)]
    searches = create_places_df(
        "search", "radius_km", *[(0.02, 0.01, 0.0)] * 5, *served, *ignored
    )
    hotels = create_places_df("hotel", "", (0.01, 0.01))
    result_df = run(
        spark, tmp_path, "search_supply_gaps", searches=searches * 2, hotels=hotels
    )
    assert_same_rows(result_df, [(0, 0, 7, 5, 5 / 7)])


def test_route_join_handles_antimeridian_pole_and_zero_length_routes(spark):
    endpoints = [(0, 170, 0, -170), (80, 20, 80, -160), (5, 5, 5, 5), (0, 0, 0, 180)]
    schema = "route INT, from_lat DOUBLE, from_lon DOUBLE, to_lat DOUBLE, to_lon DOUBLE"
    routes_df = create_df(
        spark, [(route_id, *row) for route_id, row in enumerate(endpoints)], schema
    )
    positions = [
        (0.005, 180),
        (0, -170),
        (0, -169.995),
        (0.01, 175),
        (89.995, 110),
        (5, 5),
        (0, 0),
    ]
    points_df = create_df(
        spark, [(point_id, *position) for point_id, position in enumerate(positions)]
    )
    result_df = join_points_to_routes(points_df, routes_df, 1).select(
        "route", "id", "distance_km"
    )
    nearby = [
        (route, point, 0.005 * KM_PER_DEGREE)
        for route, point in ((0, 0), (0, 2), (1, 4))
    ]
    assert_same_rows(result_df, [*nearby, (0, 1, 0.0), (2, 5, 0.0)])
