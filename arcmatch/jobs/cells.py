"""Queries that map places to lat/lon grid cells, for consumers that key their data by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arcmatch.functions.sphere import STANDARD_RADII_KM
from arcmatch.operators import grid
from arcmatch.operators.points import joint_extent
from arcmatch.sources.tables import read_table


def assign_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: float = 10.0
) -> DataFrame:
    """Return the grid cell indices and cell key for each restaurant."""
    cells = grid.assign_cells(
        read_table(spark, data_dir, "restaurants"), cells_per_degree
    )
    return grid.with_cell_key(cells).select(
        "restaurant_id", "cell_y", "cell_x", "cell_key"
    )


def with_cell_key(
    spark: SparkSession, data_dir: str, cells_per_degree: float = 10.0
) -> DataFrame:
    """Return the grid cell key for each hotel."""
    cells = grid.assign_cells(read_table(spark, data_dir, "hotels"), cells_per_degree)
    return grid.with_cell_key(cells).select("hotel_id", "cell_key")


def expand_neighbors(
    spark: SparkSession, data_dir: str, cells_per_degree: float = 1.0, ring: int = 2
) -> DataFrame:
    """Return each hotel's grid cell and its neighbouring cells."""
    cells = grid.assign_cells(read_table(spark, data_dir, "hotels"), cells_per_degree)
    cells = cells.select("hotel_id", "cell_y", "cell_x")
    return grid.expand_neighbors(cells, cells_per_degree, ring)


def candidate_pairs(
    spark: SparkSession, data_dir: str, cells_per_degree: float = 1000.0, ring: int = 2
) -> DataFrame:
    """Return restaurant-hotel pairs in neighbouring grid cells, before distance filtering."""
    restaurants = read_table(spark, data_dir, "restaurants").select(
        "restaurant_id", "lat", "lon"
    )
    hotels = read_table(spark, data_dir, "hotels").select("hotel_id", "lat", "lon")
    pairs = grid.candidate_pairs(restaurants, hotels, cells_per_degree, ring)
    return pairs.select("restaurant_id", "hotel_id")


def grid_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest safe grid level for each country, ladder and radius."""
    restaurants, hotels, towns = (
        read_table(spark, data_dir, table)
        for table in ("restaurants", "hotels", "towns")
    )
    extents = (
        joint_extent(restaurants, hotels, by=["town_id"])
        .join(towns.filter(col("country").isNotNull()), "town_id")
        .groupBy("country")
        .agg(F.max("max_abs_lat").alias("max_abs_lat"))
    )
    return grid.choose_grids(extents, [*STANDARD_RADII_KM, 1000.0]).drop("max_abs_lat")
