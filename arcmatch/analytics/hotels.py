"""Analyses of the restaurants near each hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from arcmatch.functions.cleaning import clean_label, clean_rating
from arcmatch.functions.sphere import STANDARD_RADII_KM
from arcmatch.operators.estimates import kernel_density
from arcmatch.operators.nearest import distance_to_each_kind, nearest
from arcmatch.operators.measures import weighted_total
from arcmatch.operators.neighborhood import (
    aggregate_within,
    count_by_radius,
    lacking_neighbor,
)
from arcmatch.operators.selection import greedy_cover
from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.tables import read_points

_HOTEL_KEY = ["hotel_id"]


def hotel_radius_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants within each standard radius of every hotel."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    restaurants = read_points(spark, data_dir, "restaurants")
    counts = count_by_radius(hotels, restaurants, STANDARD_RADII_KM, key=_HOTEL_KEY)
    return counts.select("hotel_id", "radius_km", col("neighbors").alias("restaurants"))


def hotels_without_restaurant(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return the hotels with no restaurant within ``radius_km``, which the distance join drops."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "name")
    return lacking_neighbor(
        hotels, read_points(spark, data_dir, "restaurants"), radius_km
    )


def k_nearest_restaurants(
    spark: SparkSession, data_dir: str, k: int = 5, radius_km: float = 50.0
) -> DataFrame:
    """Return each hotel's ``k`` nearest restaurants within ``radius_km``, ranked by distance."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    knn_options = {
        "key": _HOTEL_KEY,
        "target_id": "restaurant_id",
        "k": k,
        "max_km": radius_km,
    }
    matches = nearest(hotels, restaurants, **knn_options, how="inner")
    return matches.select("hotel_id", "neighbor_rank", "restaurant_id", "distance_km")


def top_hotels_by_dining(
    spark: SparkSession, data_dir: str, per_town: int = 3, radius_km: float = 1.0
) -> DataFrame:
    """Return the top ``per_town`` hotels in each town by dining score.

    The score is the sum of nearby restaurant ratings, with weights that decay linearly from 1 at
    the hotel to 0 at ``radius_km``.
    """
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "town_id")
    hotels = hotels.filter(col("town_id").isNotNull())
    rated = read_points(spark, data_dir, "restaurants").filter(
        clean_rating().isNotNull()
    )
    score = weighted_total("rating", lambda distance_km: 1 - distance_km / radius_km)
    scored = aggregate_within(
        hotels, rated, radius_km, {"dining_score": score}, key=_HOTEL_KEY
    )
    sort_order = [F.round("dining_score", 6).desc(), "hotel_id"]
    ranked = top_per_group(scored, ["town_id"], sort_order, per_town, "hotel_rank")
    return ranked.select("town_id", "hotel_rank", "hotel_id", "dining_score")


def cuisine_cover_radius(
    spark: SparkSession, data_dir: str, choice: int = 5, radius_km: float = 5.0
) -> DataFrame:
    """Count the cuisines near each hotel and find the smallest radius with ``choice`` of them."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    cuisine = clean_label("cuisine").alias("cuisine")
    restaurants = read_points(spark, data_dir, "restaurants", cuisine)
    distance_rank = row_number().over(
        Window.partitionBy(_HOTEL_KEY).orderBy("distance_km")
    )
    return (
        distance_to_each_kind(hotels, restaurants, "cuisine", radius_km, key=_HOTEL_KEY)
        .withColumn("place", distance_rank)
        .groupBy(_HOTEL_KEY)
        .agg(
            count("cuisine").alias("cuisines"),
            F.max(when(col("place") == choice, col("distance_km"))).alias("cover_km"),
        )
    )


def approx_dining_density(
    spark: SparkSession, data_dir: str, bandwidth_km: float = 5.0
) -> DataFrame:
    """Estimate the kernel density of restaurants at each hotel, avoiding a hard radius cutoff."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    restaurants = read_points(spark, data_dir, "restaurants")
    return kernel_density(hotels, restaurants, bandwidth_km, key=_HOTEL_KEY).drop(
        "lat", "lon"
    )


def pick_coverage_sites(
    spark: SparkSession, data_dir: str, picks: int = 20, radius_km: float = 1.0
) -> DataFrame:
    """Greedily select hotels as pickup sites, each covering the most uncovered restaurants."""
    hotels, restaurants = (
        read_points(spark, data_dir, name) for name in ("hotels", "restaurants")
    )
    return greedy_cover(hotels, "hotel_id", restaurants, radius_km, picks)
