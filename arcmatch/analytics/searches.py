"""Search results and analytics for the "hotels near me" search log."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from arcmatch.functions.cleaning import clean_price
from arcmatch.functions.clock import HOUR_MICROS, MINUTE_MICROS, micros_between
from arcmatch.functions.sphere import haversine_km, is_invalid_position, is_valid_radius
from arcmatch.operators.estimates import approx_distinct_within
from arcmatch.operators.grid import assign_cells
from arcmatch.operators.joins import distance_join, with_distance
from arcmatch.operators.measures import at_smallest, count, smallest
from arcmatch.operators.nearest import nearest
from arcmatch.operators.neighborhood import aggregate_within, lacking_neighbor
from arcmatch.operators.points import aggregate_by_position, prefix_columns
from arcmatch.operators.temporal import aggregate_as_of, with_validity
from arcmatch.plans.balance import balanced_join
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.ordered import with_previous, with_sort_key
from arcmatch.sources.tables import read_points, read_searches, read_table

_SEARCH_KEY = ["search_id"]


def picked_hotel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's distance to the picked hotel and check it against the search radius."""
    picks = read_table(spark, data_dir, "searches").withColumnRenamed(
        "picked_hotel_id", "hotel_id"
    )
    picks = picks.filter(col("hotel_id").isNotNull()).dropDuplicates(["search_id"])
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    hotels = prefix_columns(hotels, "right_", ["lat", "lon"])
    pairs = balanced_join(picks, hotels, ["hotel_id"], "left")
    distances = with_distance(pairs, lat_a="lat", lon_a="lon")
    is_within = when(
        is_valid_radius("radius_km"), col("distance_km") <= col("radius_km")
    )
    return distances.select(
        "search_id", "hotel_id", "distance_km", is_within.alias("within_radius")
    )


def answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel count and the cheapest hotel within each search's radius."""
    searches = read_table(spark, data_dir, "searches")
    searches = materialize(
        searches.select("search_id", "lat", "lon", "radius_km").distinct()
    )
    hotels = read_points(
        spark, data_dir, "hotels", "hotel_id", clean_price().alias("price")
    )
    hotels = with_sort_key(hotels, ["price", "hotel_id"], "dearness")
    measures = {
        "hotels": count(),
        "cheapest_hotel_id": at_smallest("hotel_id", "dearness"),
        "lowest_price": smallest("price"),
        "dearness": smallest(when(col("price").isNotNull(), col("dearness"))),
    }
    status = (
        when(is_invalid_position(), "bad_position")
        .when(is_valid_radius("radius_km"), "ok")
        .otherwise("bad_radius")
    )
    results = aggregate_within(
        searches, hotels, "radius_km", measures, key=_SEARCH_KEY
    ).selectExpr(
        "search_id", "'ok' AS status", "hotels", "cheapest_hotel_id", "lowest_price"
    )
    rejected = searches.select("search_id", status.alias("status")).filter(
        "status <> 'ok'"
    )
    return results.unionByName(rejected, allowMissingColumns=True)


def searches_as_of(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return the nearby hotel count and lowest price as of each search's timestamp."""
    hotel_cols = ["hotel_id", "lat", "lon", "price"]
    snapshot = read_table(spark, data_dir, "hotels").selectExpr(
        *hotel_cols, "false AS is_deleted"
    )
    changes = read_table(spark, data_dir, "hotel_changes")
    changes = changes.select(
        *hotel_cols, "is_deleted", "changed_at", "change_id"
    ).distinct()
    versions = changes.unionByName(snapshot, allowMissingColumns=True)
    versions = with_validity(versions, "hotel_id", "changed_at", "change_id")
    return aggregate_as_of(
        materialize(read_searches(spark, data_dir, "searched_at")),
        versions.filter(~col("is_deleted")),
        radius_km,
        {"hotels": count(), "lowest_price": smallest(clean_price())},
        key=_SEARCH_KEY,
        happened_at="searched_at",
    ).select("search_id", "hotels", "lowest_price")


def stay_and_dine(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Find the shortest route from each search to a hotel and then to a highly rated restaurant.

    The second leg does not depend on the search, so it is computed once per hotel.
    """
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id", "rating")
    top_rated = restaurants.filter(col("rating").between(4.0, 5.0)).drop("rating")
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    find_nearest = partial(nearest, max_km=radius_km, how="inner")
    onward_legs = find_nearest(
        hotels, top_rated, key=["hotel_id"], target_id="restaurant_id"
    )
    onward_legs = materialize(
        onward_legs.withColumnRenamed("distance_km", "onward_km").drop("neighbor_rank")
    )
    searches = materialize(read_searches(spark, data_dir))
    routes = find_nearest(
        searches,
        onward_legs,
        key=_SEARCH_KEY,
        target_id="hotel_id",
        penalty_km="onward_km",
    )
    total_km = col("distance_km") + col("onward_km")
    return routes.select(
        "search_id", "hotel_id", "restaurant_id", total_km.alias("total_km")
    )


def hotel_catchment(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Count the searches for which each hotel was the nearest.

    A search counts as ``won`` if that hotel was picked and as ``lost`` if another one was.
    """
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    searches = materialize(read_searches(spark, data_dir, "picked_hotel_id"))
    is_picked = col("picked_hotel_id") == col("hotel_id")
    counts = (
        nearest(
            searches,
            hotels,
            key=_SEARCH_KEY,
            target_id="hotel_id",
            max_km=radius_km,
            how="inner",
        )
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("searches"),
            count_if(is_picked).alias("won"),
            count_if(~is_picked).alias("lost"),
        )
    )
    return hotels.select("hotel_id").join(counts, "hotel_id", "left").fillna(0)


def device_travel(
    spark: SparkSession,
    data_dir: str,
    jump_km: float = 50.0,
    top_speed_kmh: float = 1000.0,
) -> DataFrame:
    """Sum each device's distance between consecutive searches and count implausibly fast jumps."""
    searches = read_searches(spark, data_dir, "device_id", "searched_at")
    device_searches = searches.filter(col("device_id").isNotNull())
    segments = with_previous(
        device_searches, ["device_id"], ["searched_at", "search_id"], ["lat", "lon"]
    )
    distance = coalesce(
        haversine_km("previous.lat", "previous.lon", "lat", "lon"), lit(0.0)
    )
    duration = micros_between("previous.searched_at", "searched_at") / HOUR_MICROS
    segments = segments.withColumns({"km": distance, "hours": duration})
    km = col("km")
    return segments.groupBy("device_id").agg(
        F.count("*").alias("searches"),
        F.sum(km).alias("total_km"),
        F.max(km).alias("longest_km"),
        count_if((km > jump_km) & (km > top_speed_kmh * col("hours"))).alias("jumps"),
    )


def approx_nearest_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest restaurant for each search, with no distance limit.

    An approximate nearest neighbor would be acceptable, but verifying its error bound requires the
    same join as an exact search, so the result is exact.
    """
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    searches = materialize(read_searches(spark, data_dir))
    matches = nearest(searches, restaurants, key=_SEARCH_KEY, target_id="restaurant_id")
    return matches.select("search_id", "restaurant_id", "distance_km")


def approx_devices_near_hotel(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Estimate the number of distinct devices that searched within ``radius_km`` of each hotel."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    searches = read_points(spark, data_dir, "searches", "device_id")
    counts = approx_distinct_within(
        hotels, searches, radius_km, "device_id", key=["hotel_id"]
    )
    return counts.withColumnRenamed("distinct", "devices")


def search_supply_gaps(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: float = 10.0,
    min_unserved: int = 5,
) -> DataFrame:
    """Return the grid cells where at least ``min_unserved`` searches had no hotel in range."""
    searches = read_searches(spark, data_dir, "radius_km").filter(
        is_valid_radius("radius_km")
    )
    demand = aggregate_by_position(
        searches, F.count("*").alias("searches"), by=["radius_km"]
    )
    demand = materialize(assign_cells(demand, cells_per_degree))
    unserved = lacking_neighbor(
        demand, read_points(spark, data_dir, "hotels"), "radius_km"
    )
    return (
        demand.withColumn("unserved", lit(0))
        .union(
            unserved.withColumn("unserved", col("searches")).withColumn(
                "searches", lit(0)
            )
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("unserved").alias("unserved_searches"),
        )
        .filter(col("unserved_searches") >= min_unserved)
        .withColumn("unserved_share", col("unserved_searches") / col("searches"))
    )


def device_encounters(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1, minutes: float = 5.0
) -> DataFrame:
    """Count how often each pair of devices searched within ``radius_km`` and ``minutes``.

    A time bucket is part of the join key, so each search is matched only with later searches in the
    same or the next bucket.
    """
    if not 0 <= minutes < math.inf:
        raise ValueError(
            f"the time limit must be finite and not negative, got {minutes!r}"
        )
    max_gap_micros = round(minutes * MINUTE_MICROS)
    searches = read_searches(spark, data_dir, "device_id", "searched_at").dropna(
        subset="device_id"
    )
    search_counts = aggregate_by_position(
        searches, F.count("*").alias("count"), by=["device_id", "searched_at"]
    )
    time_bucket = floor(unix_micros("searched_at") / (max_gap_micros + 1000))
    bucketed = materialize(search_counts.withColumn("slot", time_bucket))
    replicated = bucketed.withColumn(
        "slot", explode(array(col("slot"), col("slot") - 1))
    )
    device_cols = "left_device_id", "right_device_id"
    gap_micros = micros_between("left_searched_at", "right_searched_at")
    is_ordered = (gap_micros > 0) | (gap_micros == 0) & expr(
        "left_device_id < right_device_id"
    )
    return (
        distance_join(bucketed, replicated, radius_km, on=["slot"])
        .filter(
            is_ordered
            & (gap_micros <= max_gap_micros)
            & expr("left_device_id <> right_device_id")
        )
        .groupBy(
            least(*device_cols).alias("first_device_id"),
            greatest(*device_cols).alias("second_device_id"),
        )
        .agg(
            expr("sum(left_count * right_count) AS encounters"),
            F.min("left_searched_at").alias("first_at"),
            F.max("right_searched_at").alias("last_at"),
            F.min("distance_km").alias("closest_km"),
        )
    )
