"""Check approximate results against exact ones, within each estimator's error bound."""

import math
import random

import numpy as np
import pytest

from arcmatch.analytics import hotels, join_sizes, maps, regions, searches
from arcmatch.functions import sql
from arcmatch.operators.centres import compute_footprints, compute_geometric_medians
from arcmatch.operators.estimates import approx_distinct_within
from arcmatch.plans.limits import HOTSPOT_ROWS
from arcmatch.sources.tables import read_points
from tests.support import (
    Point,
    around,
    assert_same_rows,
    create_df,
    km,
    near,
    collect_rows,
    run_sql,
)

pytestmark = pytest.mark.concurrent


def run_exact_query(data_dir, query):
    return collect_rows(run_sql(data_dir, query))


DISTANCES_SQL = f"""(
    SELECT hotel_id, stars, {sql.km("r", "h")} AS km FROM {sql.RESTAURANTS} r, {sql.HOTELS} h
)"""


@pytest.mark.parametrize("folder", ["odd", "dense"])
def test_pair_count_estimates(spark, folders, folder):
    data_dir = folders[folder]
    count_sql = f"""SELECT radius_km, count(*) FILTER (km <= radius_km)
        FROM {DISTANCES_SQL}, {sql.STANDARD_RADII} GROUP BY ALL"""
    expected = dict(run_exact_query(data_dir, count_sql))
    estimates = dict(
        sorted(collect_rows(join_sizes.estimate_pair_counts(spark, data_dir)))
    )
    assert estimates == pytest.approx(expected, rel=0.05)
    assert list(estimates.values()) == sorted(estimates.values())


@pytest.mark.parametrize("folder", ["odd", "dense"])
def test_distance_quantiles(spark, folders, folder):
    data_dir = folders[folder]
    pairs = run_sql(
        data_dir,
        f"FROM {DISTANCES_SQL} WHERE km <= 10 AND stars IS NOT NULL ORDER BY km",
    )
    star_ratings = pairs["stars"].to_numpy()
    distances = pairs["km"].to_numpy()
    actual = collect_rows(join_sizes.approx_distance_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == list(np.unique(star_ratings))
    for stars, count, *quantiles in actual:
        sorted_distances = distances[star_ratings == stars]
        assert count == len(sorted_distances)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = math.floor((probability - 0.005) * count), math.ceil(
                (probability + 0.005) * count
            )
            low, high = sorted_distances[np.clip(ranks, 1, count) - 1]
            assert low - 1e-9 <= value <= high + 1e-9


@pytest.mark.parametrize("folder", ["odd", "dense"])
def test_dining_density(spark, folders, folder):
    data_dir = folders[folder]
    density_sql = (
        f"SELECT hotel_id, sum(exp(-km * km / 50)) FROM {DISTANCES_SQL} GROUP BY ALL"
    )
    expected = dict(run_exact_query(data_dir, density_sql))
    actual = dict(collect_rows(hotels.approx_dining_density(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=0.03, abs=0.005)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_devices_near_hotels(spark, folders, folder):
    data_dir = folders[folder]
    expected = run_exact_query(
        data_dir,
        f"""SELECT hotel_id, count(DISTINCT device_id) FILTER ({sql.km("h", "s")} <= 1)
            FROM {sql.HOTELS} h, {sql.SEARCHES} s GROUP BY ALL""",
    )
    actual = dict(collect_rows(searches.approx_devices_near_hotel(spark, data_dir)))
    assert actual == pytest.approx(dict(expected), rel=0.06, abs=1)
    assert all(
        (actual[hotel_id] == 0) == (device_count == 0)
        for hotel_id, device_count in expected
    )


def test_distinct_counts_at_cardinalities_far_above_register_count(spark):
    cardinalities = {0: 3000, 1: 12_000, 2: 200_000}
    lat_expr = (
        "double(CASE WHEN id < 3000 THEN 0 WHEN id < 15000 THEN 1 ELSE 2 END) AS lat"
    )
    targets = spark.range(sum(cardinalities.values())).selectExpr(
        "id AS value", lat_expr, "0D AS lon"
    )
    points = create_df(
        spark, [(point_id, float(point_id), 0.0) for point_id in cardinalities]
    )
    actual = approx_distinct_within(
        points, targets.union(targets), 1, "value", key=["id"]
    )
    assert dict(collect_rows(actual)) == pytest.approx(cardinalities, rel=0.06)


def test_hotspot_distinct_counts_are_independent_of_block_size_and_row_order(spark):
    rng = random.Random(1)
    targets = [Point(i % 2500, *near(rng, (5, 180), 0.7)) for i in range(4000)]
    points = [Point(i, *near(rng, (5, 180), 1.5)) for i in range(150)]

    def estimate_counts(target_rows):
        input_dfs = create_df(spark, points), create_df(spark, target_rows)
        return dict(
            collect_rows(approx_distinct_within(*input_dfs, 1, "id", key=["id"]))
        )

    actual = estimate_counts(targets)
    expected = {
        point.id: len({t.id for t in around(point, targets, 1)}) for point in points
    }
    assert actual == pytest.approx(expected, rel=0.06) and 0 in expected.values()
    spark.conf.set(HOTSPOT_ROWS.key, "5")
    assert estimate_counts(targets[::-1] * 2) == actual


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_approx_nearest_restaurant_matches_exact_result(spark, folders, folder):
    data_dir = folders[folder]
    nearest_sql = f"""SELECT search_id, restaurant_id, {sql.km("s", "r")} AS km
        FROM {sql.SEARCHES} s, {sql.RESTAURANTS} r
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(km, 6), restaurant_id) = 1
    """
    assert_same_rows(
        searches.approx_nearest_restaurant(spark, data_dir),
        run_exact_query(data_dir, nearest_sql),
    )


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_busiest_cells(spark, folders, folder):
    data_dir = folders[folder]
    cell_counts_sql = f"SELECT {sql.cell(100)}, count(*) AS n FROM {sql.points('searches')} p GROUP BY ALL"
    expected = run_exact_query(
        data_dir, f"FROM ({cell_counts_sql}) QUALIFY n >= 0.01 * sum(n) OVER ()"
    )
    assert expected
    assert_same_rows(
        maps.approx_busiest_cells(spark, data_dir, min_share=0.01), expected
    )


def estimate_min_total_distance(points):
    """Estimate the minimum total distance by random search, starting from the best sampled point."""
    rng = random.Random(0)

    def total_distance(position):
        return sum(km(Point(0, *position), point) for point in points)

    best = min({(point.lat, point.lon) for point in points[:60]}, key=total_distance)
    for step in range(200):
        best = min(best, near(rng, best, 20 * 0.95**step), key=total_distance)
    return total_distance(best)


def assert_nearly_optimal(medians, groups):
    assert {row[0] for row in medians} == set(groups)
    for key, count, lat, lon, total_km in medians:
        assert count == len(groups[key])
        expected_km = sum(km(Point(0, lat, lon), point) for point in groups[key])
        assert total_km == pytest.approx(expected_km, abs=1e-6)
        assert (
            total_km
            <= estimate_min_total_distance(groups[key]) * 1.0005 + 0.0005 * count
        )


def test_geometric_median_edge_cases(spark):
    rng = random.Random(4)
    cases = [
        [(10.0, 10.0)],
        *([(20.0 + n, 10.0), (20.000011 + n, 10.0)] for n in range(12)),
        [(0.0, 179.9), (0.0, -179.9)],
        [(0.0, 0.0)] * 101 + [(0.0, 0.4)] * 100,
        [(0.0, step / 50) for step in range(7)],
        [near(rng, (90, 0), 10) for _ in range(50)],
        [near(rng, (40, 0), 0.02) for _ in range(400)] + [(40.3, 0.3)] * 30,
    ]
    groups = {
        key: [Point(key, *position) for position in positions]
        for key, positions in enumerate(cases)
    }
    points = create_df(spark, [point for group in groups.values() for point in group])
    assert_nearly_optimal(collect_rows(compute_geometric_medians(points, "id")), groups)


def test_town_medians_exclude_outliers(spark, folders):
    restaurants = read_points(spark, folders["odd"], "restaurants").collect()
    groups = {
        town.town_id: [
            r for r in restaurants if r.town_id == town.town_id and km(r, town) <= 50
        ]
        for town in read_points(spark, folders["odd"], "towns").collect()
    }
    medians = collect_rows(regions.town_median_point(spark, folders["odd"]))
    assert_nearly_optimal(
        medians, {town_id: group for town_id, group in groups.items() if group}
    )


def test_footprint_of_antipodal_points_has_null_centre(spark):
    points = create_df(
        spark, [(1, 0.0, 0.0), (1, 0.0, 180.0), (2, 0.0, 179.0), (2, 0.0, -178.0)]
    )
    actual = compute_footprints(points, "id").select("id", "centre_lon", "lon_span")
    assert_same_rows(actual, [(1, None, 180.0), (2, -179.5, 3.0)])
