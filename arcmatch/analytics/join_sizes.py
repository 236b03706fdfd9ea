"""Restaurant-hotel join cardinality by radius, for choosing a radius before running the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from arcmatch.functions.sphere import STANDARD_RADII_KM
from arcmatch.operators import estimates
from arcmatch.operators.measures import RING
from arcmatch.operators.neighborhood import count_pairs_by_ring
from arcmatch.sources.tables import create_parameter_df, read_points


def pair_distance_histogram(
    spark: SparkSession, data_dir: str, up_to_km: int = 50
) -> DataFrame:
    """Return the exact pair count and cumulative pair count for each 1 km distance bin."""
    restaurants, hotels = (
        read_points(spark, data_dir, name) for name in ("restaurants", "hotels")
    )
    bin_edges = range(1, up_to_km + 1)
    bins = create_parameter_df(spark, bin_edges, RING, "upper_km")
    bins = bins.join(
        count_pairs_by_ring(restaurants, hotels, bin_edges), RING, "left"
    ).fillna(0)
    # The unpartitioned window is cheap because there is only one row per bin.
    cumulative = F.sum("pairs").over(Window.orderBy("upper_km"))
    return bins.select(
        "upper_km", "pairs", cumulative.alias("cumulative_pairs")
    ).withColumn(
        "hotels_per_restaurant",
        try_divide("cumulative_pairs", restaurants.agg(count("*")).scalar()),
    )


def estimate_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pairs the join would return at each standard radius."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    hotels = read_points(spark, data_dir, "hotels", "hotel_id")
    return estimates.estimate_pair_counts(restaurants, hotels, STANDARD_RADII_KM)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Estimate the p50, p90 and p99 distance to matched restaurants, by hotel star rating."""
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "stars")
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    quantiles = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
    probabilities = list(quantiles.values())
    stats = estimates.distance_quantiles(
        hotels, restaurants, radius_km, "stars", probabilities
    )
    columns = (
        col("quantiles_km")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return stats.select("stars", "pairs", *columns)
