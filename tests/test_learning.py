"""Check that models beat their baselines on held-out rows, without label leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from arcmatch.functions import sql
from arcmatch.learning.cuisines import run_cuisine_model
from arcmatch.learning.listings import run_listing_model
from arcmatch.learning.picks import (
    HOLDOUT_START,
    _build_pairwise_examples,
    _with_hotel_features,
    distance_decay,
    fit_distance_decay,
    run_ranking_model,
)
from arcmatch.learning.prices import run_price_model
from arcmatch.learning.service_zones import learn_service_zones, run_zoning
from arcmatch.sources.tables import read_points, read_searches, read_table
from tests.support import Point, assert_same_rows, create_df, km, collect_rows, run_sql

pytestmark = pytest.mark.concurrent


def replace_labels(df, condition, column, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def test_price_model_beats_median_baseline(spark, folders, tmp_path):
    data_dir = folders["medium"]
    hotels, restaurants = (
        read_table(spark, data_dir, t) for t in ("hotels", "restaurants")
    )
    run = run_price_model(hotels, restaurants, str(tmp_path))
    eval_rows = (
        run.predictions.join(hotels, "hotel_id")
        .filter("held_out AND price > 0")
        .collect()
    )
    error = np.mean(
        [abs(math.log(row.predicted_price / row.price)) for row in eval_rows]
    )
    assert error == pytest.approx(run.quality["error"])
    assert error < 0.6 * run.quality["baseline_error"]
    assert (tmp_path / "metadata").exists()


def test_price_model_ignores_held_out_labels_and_covers_edge_cases(
    spark, folders, tmp_path
):
    hotels, restaurants = (
        read_table(spark, folders["odd"], t) for t in ("hotels", "restaurants")
    )
    relabelled = replace_labels(hotels, expr("hotel_id % 5 = 0"), "price", 777)
    runs = (
        run_price_model(df, restaurants, str(tmp_path)) for df in (hotels, relabelled)
    )
    predictions, relabelled_predictions = (run.predictions for run in runs)
    assert_same_rows(predictions, relabelled_predictions)
    expected_sql = f"""SELECT hotel_id, hotel_id % 5 = 0 AS held_out, true FROM {sql.HOTELS}
        WHERE held_out OR coalesce(price, 0) <= 0"""
    actual = predictions.selectExpr(
        "hotel_id", "held_out", "predicted_price BETWEEN 1 AND 1e6"
    )
    assert_same_rows(actual, run_sql(folders["odd"], expected_sql))


def test_models_train_on_one_example_and_predict_null_without_training_data(
    spark, tmp_path
):
    place = {"lat": 1.0, "lon": 1.0, "price": 80, "cuisine": " Soup"}
    hotels = create_df(spark, [{**place, "hotel_id": n} for n in (1, 5)], "hotels")
    restaurants = create_df(
        spark, [{**place, "restaurant_id": n} for n in (1, 5)], "restaurants"
    )
    for id_filter, price, cuisine in [
        ("> 0", pytest.approx(80, rel=0.01), "soup"),
        ("= 5", None, None),
    ]:
        price_run = run_price_model(
            hotels.filter(f"hotel_id {id_filter}"), restaurants, str(tmp_path)
        )
        assert collect_rows(price_run.predictions) == [(5, True, price)]
        cuisine_run = run_cuisine_model(
            restaurants.filter(f"restaurant_id {id_filter}"), str(tmp_path)
        )
        assert collect_rows(cuisine_run.predictions) == [(5, True, cuisine)]


def test_cuisine_model_beats_majority_baseline_and_ignores_held_out_labels(
    spark, folders, tmp_path
):
    restaurants = read_table(spark, folders["medium"], "restaurants")
    relabelled = replace_labels(
        restaurants, expr("restaurant_id % 5 = 0"), "cuisine", "gruel"
    )
    run = run_cuisine_model(restaurants, str(tmp_path / "first"))
    relabelled_run = run_cuisine_model(relabelled, str(tmp_path / "second"))
    assert_same_rows(run.predictions, relabelled_run.predictions)
    labelled = restaurants.filter("trim(cuisine) <> ''")
    eval_rows = run.predictions.join(labelled, "restaurant_id").collect()
    accuracy = np.mean(
        [row.predicted_cuisine == row.cuisine.strip().lower() for row in eval_rows]
    )
    assert all(row.held_out for row in eval_rows)
    assert accuracy == pytest.approx(run.quality["accuracy"])
    assert accuracy > run.quality["baseline_accuracy"] + 0.25


def test_listing_model_is_accurate_and_ignores_held_out_and_unreviewed_labels(
    spark, folders, tmp_path
):
    data_dir = folders["medium"]
    listings, hotels = (
        read_table(spark, data_dir, t) for t in ("partner_listings", "hotels")
    )
    excluded_from_training = expr("listing_id % 5 = 0 OR NOT reviewed")
    relabelled = replace_labels(listings, excluded_from_training, "hotel_id", 1)
    run = run_listing_model(listings, hotels, str(tmp_path))
    assert_same_rows(
        run.predictions,
        run_listing_model(relabelled, hotels, str(tmp_path)).predictions,
    )
    eval_rows = (
        run.predictions.join(listings, "listing_id").filter("reviewed").collect()
    )
    accuracy = np.mean([row.predicted_hotel_id == row.hotel_id for row in eval_rows])
    assert accuracy == pytest.approx(run.quality["accuracy"]) and accuracy > 0.88


def test_listing_model_matches_misspelled_name_over_closer_similar_hotels(
    spark, folders, tmp_path
):
    data_dir = folders["medium"]
    listings, hotels = (
        read_table(spark, data_dir, t) for t in ("partner_listings", "hotels")
    )
    # Synthetic names that share a prefix and a suffix.
    names = ["Marqqqqqqqqqqqqina", "Marzzzzzzzzzzzzina", "Marbellavistoriolina"]
    hotel_rows = [(-n, name, -70 + n / 10_000, 3.0) for n, name in enumerate(names, 1)]
    listing = (-5, "a", "Marbelavistoriolina", -70.0, 3.0, False)
    listings = listings.union(create_df(spark, [listing], "partner_listings"))
    run = run_listing_model(
        listings, hotels.union(create_df(spark, hotel_rows, "hotels")), str(tmp_path)
    )
    assert run.predictions.filter("listing_id = -5").first().predicted_hotel_id == -3


def test_ranking_model_beats_nearest_hotel_baseline(spark, folders, tmp_path):
    searches = read_searches(spark, folders["medium"], "searched_at", "picked_hotel_id")
    run = run_ranking_model(
        searches, read_table(spark, folders["medium"], "hotels"), str(tmp_path)
    )
    top_ranked = run.predictions.filter("hotel_rank = 1")
    hits = top_ranked.join(searches, "search_id").filter("hotel_id = picked_hotel_id")
    assert hits.count() / run.quality["searches"] == pytest.approx(
        run.quality["top_share"]
    )
    assert run.quality["top_share"] > run.quality["nearest_share"] + 0.03


def test_ranking_model_returns_hotels_in_range_and_ignores_held_out_labels(
    spark, folders, tmp_path
):
    searches = read_searches(spark, folders["odd"], "searched_at", "picked_hotel_id")
    held_out = col("searched_at") >= HOLDOUT_START
    relabelled = replace_labels(searches, held_out, "picked_hotel_id", 3)
    hotels = read_table(spark, folders["odd"], "hotels")
    runs = (
        run_ranking_model(df, hotels, str(tmp_path)) for df in (searches, relabelled)
    )
    predictions, relabelled_predictions = (run.predictions for run in runs)
    assert_same_rows(predictions, relabelled_predictions)
    candidates_sql = f"""SELECT search_id, list(hotel_id) FROM {sql.SEARCHES} s JOIN {sql.HOTELS} h
        ON {sql.near("s", "h", 1)}
        WHERE epoch(searched_at) >= {HOLDOUT_START.timestamp()} GROUP BY ALL"""
    candidates = dict(collect_rows(run_sql(folders["odd"], candidates_sql)))
    rankings = defaultdict(dict)
    for search_id, rank, hotel_id in collect_rows(predictions):
        rankings[search_id][rank] = hotel_id
    assert rankings.keys() == candidates.keys()
    for search_id, ranking in rankings.items():
        assert sorted(ranking) == [1, 2, 3][: len(candidates[search_id])]
        assert len(set(ranking.values()) & set(candidates[search_id])) == len(ranking)


@pytest.mark.parametrize("rivals", [1, 12])
def test_negatives_are_sampled_across_full_radius_for_every_pick_in_range(
    spark, rivals
):
    feature_exprs = "3 AS stars", "10 AS rooms", "100 AS price"
    hotels = spark.range(400).selectExpr(
        "id AS hotel_id", "0D AS lat", "id / 3e4 AS lon", *feature_exprs
    )
    # Hotel n is picked n + 1 times, so the weight identifies the pick. 270 hotels are within 1 km.
    pick_expr = "explode(array_repeat(id, int(id) + 1)) AS picked_hotel_id"
    searches = spark.range(400).selectExpr(pick_expr, "0D AS lat", "0D AS lon")
    examples = _build_pairwise_examples(
        searches, _with_hotel_features(hotels), 1.0, rivals
    ).collect()
    counts = Counter(row.weight for row in examples)
    assert len(counts) == 270
    assert counts == dict.fromkeys(range(1, 271), rivals)
    spacing_km = km(Point(0, 0, 0), Point(0, 0, 1 / 3e4))
    sampled_pairs = {
        (
            row.weight - 1,
            row.weight
            - 1
            - round(row.distance_km / spacing_km) * (1 if row.label else -1),
        )
        for row in examples
    }
    assert len(sampled_pairs) == len(examples)
    assert all(
        negative_id != picked_id and 0 <= negative_id < 270
        for picked_id, negative_id in sampled_pairs
    )
    assert np.mean([negative_id for _, negative_id in sampled_pairs]) == pytest.approx(
        135, abs=20
    )


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_distance_decay_matches_maximum_likelihood_fit(spark, folders, folder):
    query = f"""SELECT 1, {sql.km("s", "h")}, CAST(hotel_id = picked_hotel_id AS INT) AS picked
        FROM {sql.SEARCHES} s JOIN {sql.HOTELS} h ON {sql.near("s", "h", 1)}
        WHERE picked IS NOT NULL"""
    examples = np.array(collect_rows(run_sql(folders[folder], query)))
    features = examples[:, :2]
    labels = examples[:, 2]
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    (fit,) = collect_rows(fit_distance_decay(spark, folders[folder]))
    assert fit == pytest.approx((len(labels), labels.sum(), *weights), rel=1e-8)


def test_distance_decay_with_one_billion_examples_at_two_locations(spark):
    position_exprs = "0D AS lat", "if(id < 10, 0D, 0.004D) AS lon"
    hotels = spark.range(20_000).selectExpr("id AS hotel_id", *position_exprs)
    pick_expr = "if(id % 4 = 0, 10L, 0L) AS picked_hotel_id"
    searches = spark.range(50_000).selectExpr(pick_expr, "0D AS lat", "0D AS lon")
    near_logit, far_logit = (
        math.log(share / (n - share)) for share, n in [(0.75, 10), (0.25, 19_990)]
    )
    slope = (far_logit - near_logit) / km(Point(0, 0, 0), Point(0, 0, 0.004))
    (fit,) = collect_rows(distance_decay(searches, hotels, 1))
    assert fit == pytest.approx((10**9, 50_000, near_logit, slope), rel=1e-8)


@pytest.mark.parametrize(("picked_hotel_id", "positives"), [(1, 1), (9, 0)])
def test_distance_decay_returns_null_coefficients_without_class_overlap(
    spark, picked_hotel_id, positives
):
    hotels = create_df(
        spark, [{"hotel_id": n, "lat": 0.0, "lon": n / 1000} for n in (1, 2)], "hotels"
    )
    search = {"lat": 0.0, "lon": 0.0, "picked_hotel_id": picked_hotel_id}
    searches = create_df(spark, [search], "searches")
    assert collect_rows(distance_decay(searches, hotels, 1)) == [
        (2, positives, None, None)
    ]


def test_distance_decay_detects_submillimetre_class_overlap(spark):
    longitudes = [0.001, 0.001 + 1e-9, 0.002]
    hotels = create_df(
        spark, [(n, "", 0.0, lon) for n, lon in enumerate(longitudes)], "hotels"
    )
    searches = create_df(
        spark, [{"lat": 0.0, "lon": 0.0, "picked_hotel_id": 1}], "searches"
    )
    assert distance_decay(searches, hotels, 1).first().slope < 0


@pytest.mark.parametrize("folder", ["odd", "small", "dense"])
def test_service_zones_converge_and_are_compact(spark, folders, folder):
    restaurants = read_points(spark, folders[folder], "restaurants", "restaurant_id")
    zones = learn_service_zones(spark, folders[folder])
    assignments = restaurants.join(zones, "restaurant_id", "left").collect()
    centres = {Point(row.zone, row.centre_lat, row.centre_lon) for row in assignments}
    assert sorted(centre.id for centre in centres) == list(range(20))
    for centre in centres:
        members = [row for row in assignments if row.zone == centre.id]
        assert all(
            km(row, centre) <= km(row, other) + 1e-6
            for row in members
            for other in centres
        )
        lat, lon = np.radians([(row.lat, row.lon) for row in members]).T
        x, y, z = np.sum(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
        )
        centroid = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        assert km(centre, Point(0, *centroid)) < 5.001

    cell_counts = Counter(
        (row.lat // 10 * 10 + 5, row.lon // 10 * 10 + 5) for row in assignments
    )
    baseline_centres = [
        Point(0, *cell_centre) for cell_centre, _ in cell_counts.most_common(20)
    ]

    def compute_inertia(cluster_centres):
        return sum(
            min(km(row, centre) for centre in cluster_centres) ** 2
            for row in assignments
        )

    assert compute_inertia(centres) <= compute_inertia(baseline_centres)


def test_assigns_one_zone_per_distinct_position_when_zones_outnumber_positions(
    spark, tmp_path
):
    points = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.000001, 0.0), (4, 0.0, 180.0)]
    assignments = run_zoning(create_df(spark, points), 20, str(tmp_path))
    assert_same_rows(
        assignments.selectExpr("id", "centre_lat", "abs(centre_lon)"), points
    )
    assert sorted(row.zone for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        1,
        2,
    ]
