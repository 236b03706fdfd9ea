"""Data quality checks and repairs for place records, to run before joining them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnan, lit, when

from arcmatch.functions.cleaning import normalize_name
from arcmatch.functions.sphere import haversine_km, is_invalid_position
from arcmatch.operators.extremes import most_isolated
from arcmatch.operators.nearest import nearest
from arcmatch.operators.points import aggregate_by_position, tag_source, union_points
from arcmatch.operators.similarity import group_near_duplicates
from arcmatch.plans.balance import LookupTable, balanced_join
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.files import write_files
from arcmatch.sources.tables import read_points, read_table, read_town_centres


def coordinate_audit(
    spark: SparkSession,
    data_dir: str,
    town_radius_km: float = 50.0,
    stack_size: int = 5,
) -> DataFrame:
    """Flag restaurants and hotels with suspect coordinates, reporting the first matching finding.

    The findings, in order, are 'missing', 'zero', 'swapped' (swapping latitude and longitude would
    put the place in its town), 'out_of_range', 'far' (from its town) and 'stacked' (at least
    ``stack_size`` places from the same source share the coordinates).
    """
    places = union_points(
        *(
            tag_source(read_table(spark, data_dir, f"{source}s"), source).select(
                "source", col(f"{source}_id").alias("place_id"), "town_id", "lat", "lon"
            )
            for source in ("restaurant", "hotel")
        )
    )
    colocated = aggregate_by_position(places, count("*").alias("stack"), by=["source"])
    colocated = LookupTable(
        colocated.filter(col("stack") >= stack_size), ["source", "lat", "lon"]
    )
    centres = read_town_centres(spark, data_dir)

    def is_in_town(lat: str, lon: str) -> Column:
        is_within_radius = (
            haversine_km(lat, lon, "town_lat", "town_lon") <= town_radius_km
        )
        return ~is_invalid_position(lat, lon) & is_within_radius

    lat, lon = col("lat"), col("lon")
    finding = (
        when(lat.isNull() | lon.isNull() | isnan(lat) | isnan(lon), "missing")
        .when((lat == 0) & (lon == 0), "zero")
        .when(~is_in_town("lat", "lon") & is_in_town("lon", "lat"), "swapped")
        .when(is_invalid_position(), "out_of_range")
        .when(~is_in_town("lat", "lon"), "far")
        .when(col("stack").isNotNull(), "stacked")
    )
    places = balanced_join(colocated.join(places, "left"), centres, ["town_id"], "left")
    return places.select("source", "place_id", finding.alias("finding")).dropna(
        subset=["finding"]
    )


def assign_towns(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Find each restaurant's nearest town and compare it with the recorded ``town_id``."""
    restaurants = read_points(
        spark, data_dir, "restaurants", "restaurant_id", "town_id"
    )
    towns = read_points(
        spark, data_dir, "towns", col("town_id").alias("nearest_town_id")
    )
    status = (
        when(col("nearest_town_id").isNull(), "no_town")
        .when(col("town_id").isNull(), "filled")
        .when(col("town_id") == col("nearest_town_id"), "confirmed")
        .otherwise("differs")
    )
    matches = nearest(
        restaurants,
        towns,
        key=["restaurant_id"],
        target_id="nearest_town_id",
        max_km=radius_km,
    )
    return matches.select(
        "restaurant_id", "nearest_town_id", "distance_km", status.alias("status")
    )


def cross_match_listings(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1
) -> DataFrame:
    """Match each partner's listings one-to-one with hotels by mutual nearest neighbor."""
    listings = read_points(spark, data_dir, "partner_listings", "listing_id", "partner")
    position_cols = (col(name).alias(f"hotel_{name}") for name in ("lat", "lon"))
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", *position_cols)
    find_nearest = partial(nearest, key=["listing_id"], max_km=radius_km, how="inner")
    nearest_hotels = find_nearest(listings, hotels, target_id="hotel_id").selectExpr(
        "listing_id", "partner", "hotel_id", "hotel_lat AS lat", "hotel_lon AS lon"
    )
    candidates = listings.withColumnRenamed("listing_id", "chosen_id")
    mutual_matches = (
        find_nearest(
            materialize(nearest_hotels),
            candidates,
            target_id="chosen_id",
            on=["partner"],
        )
        .filter("chosen_id = listing_id")
        .selectExpr("listing_id", "hotel_id AS matched_hotel_id", "distance_km")
    )
    return listings.select("listing_id", "partner").join(
        mutual_matches, "listing_id", "left"
    )


def isolated_restaurants(
    spark: SparkSession, data_dir: str, k: int = 3, n: int = 100
) -> DataFrame:
    """Return the ``n`` restaurants farthest from their ``k``-th nearest neighbor.

    These outliers often have incorrect coordinates.
    """
    return most_isolated(
        read_points(spark, data_dir, "restaurants"), "restaurant_id", k, n
    )


def run_restaurant_merge(
    restaurants: DataFrame, output: str, radius_km: float = 0.1
) -> DataFrame:
    """Deduplicate restaurants and overwrite ``output`` with the surviving records.

    Nearby listings with nearly identical names are linked, and each connected component is treated
    as one restaurant. Returns each ``restaurant_id`` with its group's ``survivor_id`` and
    ``group_size``.
    """
    groups = group_near_duplicates(
        restaurants, "restaurant_id", normalize_name(), radius_km
    )
    duplicates = materialize(groups.filter(col("restaurant_id") != col("component")))
    write_files(restaurants.join(duplicates, "restaurant_id", "left_anti"), output)

    survivor_id = coalesce("component", "restaurant_id").alias("survivor_id")
    mapping = restaurants.join(duplicates, "restaurant_id", "left").select(
        "restaurant_id", survivor_id
    )
    duplicate_counts = duplicates.groupBy(col("component").alias("survivor_id")).count()
    return (
        LookupTable(duplicate_counts, ["survivor_id"])
        .join(mapping, "left")
        .select(
            "restaurant_id",
            "survivor_id",
            (coalesce("count", lit(0)) + 1).alias("group_size"),
        )
    )


def merge_duplicate_restaurants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map duplicate restaurant listings to a single surviving ID."""
    restaurants = read_table(spark, data_dir, "restaurants")
    return run_restaurant_merge(
        restaurants, output or new_checkpoint_path(spark, "survivors")
    )
