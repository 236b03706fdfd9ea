"""Analyses of restaurants, their potential guests and their competitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from arcmatch.functions.cleaning import clean_label, clean_tags, clean_rating
from arcmatch.operators.joins import distance_join, self_join
from arcmatch.operators.nearest import nearest
from arcmatch.operators.measures import count, weighted_total
from arcmatch.operators.neighborhood import aggregate_within, having_neighbor
from arcmatch.operators.similarity import similar_sets_nearby
from arcmatch.plans.checkpoints import materialize
from arcmatch.sources.tables import read_points

_RESTAURANT_KEY = ["restaurant_id"]


def nearest_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's nearest hotel, however far away it is."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    matches = nearest(restaurants, hotels, key=_RESTAURANT_KEY, target_id="hotel_id")
    return matches.select("restaurant_id", "hotel_id", "distance_km")


def restaurants_near_top_hotel(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Return the restaurants that have a five-star hotel within ``radius_km``."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id", "name")
    top_hotels = read_points(spark, data_dir, "hotels").filter(col("stars") == 5)
    return having_neighbor(restaurants, top_hotels, radius_km)


def delivery_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotels within each restaurant's delivery radius."""
    restaurants = read_points(
        spark, data_dir, "restaurants", "restaurant_id", "delivery_km"
    )
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    pairs = distance_join(restaurants, hotels, "delivery_km")
    return pairs.select("restaurant_id", "hotel_id", "distance_km")


def restaurant_guest_share(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Estimate each restaurant's potential guests by allocating hotel rooms by inverse distance."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "rooms").filter(
        col("rooms") > 0
    )

    def distance_decay(distance_km: Column) -> Column:
        return 1 / (distance_km + 0.1)

    weight_measures = {"appeal": weighted_total(lit(1.0), distance_decay)}
    hotels = aggregate_within(
        hotels, restaurants, radius_km, weight_measures, key=["hotel_id"]
    )
    matched_hotels = materialize(hotels.filter(col("appeal") > 0))
    share_measures = {
        "hotels": count(),
        "rooms_share": weighted_total(expr("rooms / appeal"), distance_decay),
    }
    shares = aggregate_within(
        restaurants, matched_hotels, radius_km, share_measures, key=_RESTAURANT_KEY
    )
    return shares.select("restaurant_id", "hotels", "rooms_share")


def interpolate_ratings(
    spark: SparkSession, data_dir: str, k: int = 8, radius_km: float = 5.0
) -> DataFrame:
    """Impute missing ratings from the nearest rated restaurants by inverse squared distance."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id", "rating")
    unrated = restaurants.filter(clean_rating().isNull()).drop("rating")
    rated = restaurants.filter(clean_rating().isNotNull())
    rated = rated.withColumnRenamed("restaurant_id", "rated_id")
    weight = when(col("rating").isNotNull(), greatest("distance_km", lit(0.01)) ** -2)
    return (
        nearest(
            unrated,
            rated,
            key=_RESTAURANT_KEY,
            target_id="rated_id",
            k=k,
            max_km=radius_km,
        )
        .groupBy("restaurant_id")
        .agg(
            F.count("rating").alias("neighbors"),
            (F.sum(weight * col("rating")) / F.sum(weight)).alias("estimated_rating"),
        )
    )


def competitor_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1
) -> DataFrame:
    """Return pairs of restaurants within ``radius_km`` that have the same cuisine."""
    pairs = self_join(
        _read_restaurants_with_cuisine(spark, data_dir),
        "restaurant_id",
        radius_km,
        on=["cuisine"],
    )
    return pairs.select("first_id", "second_id", "cuisine", "distance_km")


def similar_restaurants_nearby(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 1.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return pairs of restaurants within ``radius_km`` that have similar tag sets."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id", "tags")
    return similar_sets_nearby(
        restaurants,
        "restaurant_id",
        clean_tags(),
        radius_km,
        min_similarity,
        min_shared=2,
    )


def cuisine_colocation(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1
) -> DataFrame:
    """Find co-located cuisine pairs and the share of each one's restaurants near the other."""
    restaurants = _read_restaurants_with_cuisine(spark, data_dir)
    neighbors = restaurants.withColumnRenamed("cuisine", "other")
    cuisine_totals = restaurants.groupBy("cuisine").agg(F.count("*").alias("total"))
    neighbor_counts = aggregate_within(
        restaurants,
        neighbors,
        radius_km,
        {"n": count()},
        key=_RESTAURANT_KEY,
        by=["other"],
    )
    directed_pairs = (
        neighbor_counts.filter(col("cuisine") != col("other"))
        .groupBy("cuisine", "other")
        .agg(F.sum("n").alias("pairs"), F.count("*").alias("beside"))
        .join(cuisine_totals, "cuisine")
        .withColumn("share", col("beside") / col("total"))
    )
    is_a_to_b = col("cuisine") < col("other")
    return directed_pairs.groupBy(
        least("cuisine", "other").alias("cuisine_a"),
        greatest("cuisine", "other").alias("cuisine_b"),
    ).agg(
        F.max("pairs").alias("pairs"),
        F.max(when(is_a_to_b, col("share"))).alias("share_a"),
        F.max(when(~is_a_to_b, col("share"))).alias("share_b"),
        F.min("share").alias("participation"),
    )


def _read_restaurants_with_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    cuisine = clean_label("cuisine").alias("cuisine")
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id", cuisine)
    return restaurants.filter(col("cuisine").isNotNull())
