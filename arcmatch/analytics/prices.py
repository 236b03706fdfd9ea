"""Spatial analyses of hotel prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    ln,
    percentile,
    shiftright,
    try_divide,
)

from arcmatch.functions.sphere import STANDARD_RADII_KM, haversine_km, km_to_millimetres
from arcmatch.operators.measures import RING, count, total
from arcmatch.operators.neighborhood import (
    compute_partial_aggregates,
    summarise_kinds_within,
)
from arcmatch.operators.points import prefix_columns
from arcmatch.plans.balance import LookupTable, balanced_join
from arcmatch.plans.ordered import with_preceding_max
from arcmatch.sources.tables import create_parameter_df, read_points, read_town_centres


def hotel_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's Pareto-optimal hotels by price and distance to the town centre."""
    hotels = _read_priced_hotels(spark, data_dir, "town_id")
    hotels = (
        balanced_join(hotels, read_town_centres(spark, data_dir), ["town_id"])
        .withColumn("centre_km", haversine_km("lat", "lon", "town_lat", "town_lon"))
        .withColumn("nearness", -km_to_millimetres("centre_km"))
    )
    # A hotel is non-dominated if none at its price is closer and all cheaper ones are farther out.
    candidates = hotels.groupBy("town_id", "price").agg(
        F.max("nearness").alias("nearness")
    )
    candidates = with_preceding_max(
        candidates, ["town_id"], ["price"], col("nearness"), "cheaper"
    )
    pareto_front = candidates.filter(
        col("cheaper").isNull() | (col("cheaper") < col("nearness"))
    )
    skyline = LookupTable(pareto_front, ["town_id", "price", "nearness"]).join(
        hotels, "left_semi"
    )
    return skyline.select("hotel_id", "town_id", "price", "centre_km")


def price_against_neighbors(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Compare each hotel's price with the median of other nearby hotels within one star of it."""
    hotels = _read_priced_hotels(spark, data_dir, "stars").filter(
        col("stars").isNotNull()
    )
    self_count_sql = "int(peer_stars = stars AND peer_price = price)"
    peer_count = expr(
        f"if(abs(bigint(stars) - peer_stars) <= 1, offers - {self_count_sql}, 0)"
    )
    peer_stats = summarise_kinds_within(
        hotels,
        prefix_columns(hotels, "peer_", ["stars", "price"]),
        radius_km,
        {"offers": count()},
        {
            "peers": F.sum(peer_count),
            "median_price": percentile("peer_price", 0.5, peer_count),
        },
        key=["hotel_id"],
        by=["peer_stars", "peer_price"],
        using=["stars", "price"],
    )
    ratio = col("price") / col("median_price")
    return peer_stats.select(
        "hotel_id", "peers", "median_price", ratio.alias("price_ratio")
    )


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of log prices at each standard radius."""
    hotels = _read_priced_hotels(spark, data_dir)
    num_hotels, mean, variance, has_variance = hotels.selectExpr(
        "count(*)", "avg(ln(price))", "var_pop(ln(price))", "min(price) < max(price)"
    ).first()
    hotels = hotels.withColumn("z", ln("price") - (mean or 0.0))
    *ring_edges, radius_km = STANDARD_RADII_KM
    measures = {"others": count(), "others_z": total("z")}
    ring_totals = (
        compute_partial_aggregates(
            hotels, hotels, radius_km, measures, ring_edges_km=ring_edges
        )
        .groupBy(RING)
        .agg(
            F.sum("others").alias("pairs"), expr("sum(z * others_z)").alias("products")
        )
    )
    # The sums (one row per radius) count each pair in both directions and include self-pairs.
    cumulative_window = Window.orderBy(RING)
    pairs = coalesce(F.sum("pairs").over(cumulative_window), lit(0)) - num_hotels
    products = F.sum("products").over(cumulative_window) - num_hotels * (
        variance or 0.0
    )
    autocorrelation = try_divide(products, pairs * (variance if has_variance else 0.0))
    return (
        create_parameter_df(spark, STANDARD_RADII_KM, RING, "radius_km")
        .join(ring_totals, RING, "left")
        .select("radius_km", shiftright(pairs, 1), autocorrelation)
        .toDF("radius_km", "pairs", "autocorrelation")
    )


def _read_priced_hotels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "price", *columns)
    return hotels.filter(col("price") > 0)
