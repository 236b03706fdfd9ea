import math
from collections import Counter

import pytest

from arcmatch.analytics.maps import sample_points_by_cell, thin_map_pins
from arcmatch.operators.selection import greedy_cover, sample_by_cell, thin_points
from arcmatch.sources.tables import read_points
from tests.support import (
    Point,
    around,
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
    collect_rows,
)

pytestmark = pytest.mark.concurrent


def expected_thinned_rows(ranked_points, radius_km):
    selected, rows = [], []
    for point in ranked_points:
        nearby_pins = around(point, selected, radius_km)
        selected += [] if nearby_pins else [point]
        rows.append((point[0], (nearby_pins or [point])[0][0]))
    return rows


def test_thinning_matches_sequential_reference(any_strategy):
    # Build a dependency chain: whether each point is selected depends on all preceding points.
    chain = [Point(1000 + step, -30.0, step * 0.007) for step in range(300)]
    points = generate_edge_case_points(13) + chain
    actual = thin_points(create_df(any_strategy, points), "id", [], 1)
    assert_same_rows(actual, expected_thinned_rows(filter(is_valid, points), 1))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_thin_map_pins_prefers_higher_rated_hotels(spark, folders, folder):
    data_dir = folders[folder]
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "stars").collect()
    hotels.sort(key=lambda hotel: (-(hotel.stars or 0), hotel.hotel_id))
    expected = [
        (hotel_id, hotel_id == pin_id, pin_id)
        for hotel_id, pin_id in expected_thinned_rows(hotels, 1)
    ]
    assert_same_rows(thin_map_pins(spark, data_dir), expected)


@pytest.mark.parametrize(("radius_km", "picks"), [(0.7, 12), (300, 40)])
def test_greedy_cover_matches_sequential_reference(spark, radius_km, picks):
    sites = generate_edge_case_points(14)
    demand = generate_edge_case_points(15)
    coverage = {
        site.id: set(around(site, demand, radius_km))
        for site in filter(is_valid, sites)
    }
    covered, expected = set(), []
    for rank in range(1, picks + 1):
        best_id = min(
            coverage, key=lambda site_id: (-len(coverage[site_id] - covered), site_id)
        )
        if gain := len(coverage[best_id] - covered):
            covered |= coverage[best_id]
            expected.append((rank, best_id, gain, len(covered)))
    actual = greedy_cover(
        create_df(spark, sites), "id", create_df(spark, demand), radius_km, picks
    )
    assert_same_rows(actual, expected)


def test_sample_weights_sum_to_cell_counts(spark, folders):
    points = read_points(spark, folders["odd"], "restaurants").collect()
    cell_by_id = {
        p[0]: (math.floor(p.lat * 10), math.floor(p.lon * 10) % 3600) for p in points
    }
    cell_counts = Counter(cell_by_id.values())
    sample = sample_points_by_cell(spark, folders["odd"]).collect()
    assert len({row.restaurant_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        cell: min(n, 10) for cell, n in cell_counts.items()
    }
    for point_id, *cell, weight in sample:
        assert tuple(cell) == cell_by_id[point_id] and weight == max(
            cell_counts[tuple(cell)] / 10, 1
        )


def test_sample_is_unbiased_and_deterministic_per_seed(spark):
    points = spark.range(8000).selectExpr("id", "double(id % 80) AS lat", "0D AS lon")
    sample = collect_rows(sample_by_cell(points, "id", 1, 10))
    assert abs(sum(1 if row[0] < 4000 else -1 for row in sample)) < 4 * math.sqrt(
        len(sample)
    )
    assert_same_rows(sample_by_cell(points.repartition(7), "id", 1, 10), sample)
    assert set(collect_rows(sample_by_cell(points, "id", 1, 10, seed=1))) != set(sample)
