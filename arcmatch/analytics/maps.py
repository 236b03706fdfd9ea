"""Map layers: densities, hot spots, samples and pins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from arcmatch.functions import grid
from arcmatch.operators.grid import assign_cells, expand_neighbors
from arcmatch.operators.points import tag_source, union_points
from arcmatch.operators.selection import sample_by_cell, thin_points
from arcmatch.plans.checkpoints import materialize
from arcmatch.sources.tables import read_points, read_searches

_CELL_KEY = ["cell_y", "cell_x"]


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants and hotels per grid cell at every resolution, for a zoomable map."""
    sources = ("restaurants", "hotels")
    tables = (
        read_points(spark, data_dir, source).select("lat", "lon") for source in sources
    )
    places = union_points(*map(tag_source, tables, sources))
    resolution = "cells_per_degree"
    return (
        places.withColumn(resolution, explode(lit(list(grid.RESOLUTIONS))))
        .withColumns(
            {"cell_y": grid.cell_y(resolution), "cell_x": grid.cell_x(resolution)}
        )
        .groupBy(resolution, *_CELL_KEY)
        .agg(*(count_if(col("source") == source).alias(source) for source in sources))
    )


def search_hot_spots(
    spark: SparkSession, data_dir: str, cells_per_degree: float = 100.0
) -> DataFrame:
    """Compute the Getis-Ord Gi* hot spot z-score for each grid cell with at least one search."""
    searches = assign_cells(read_searches(spark, data_dir), cells_per_degree)
    cells = materialize(searches.groupBy(_CELL_KEY).agg(count("*").alias("searches")))
    global_stats = cells.agg(count("*"), avg("searches"), stddev_pop("searches"))
    num_cells, mean, stddev = global_stats.first()

    # Replicate each cell's count across its 3x3 neighborhood, including the cell itself.
    expanded = cells.withColumn("origin", struct(*_CELL_KEY))
    expanded = expand_neighbors(expanded, cells_per_degree, ring=1)
    cell_searches = F.max(when(col("origin") == struct(*_CELL_KEY), col("searches")))
    local_cells = count("*")
    local_sum = F.sum("searches")
    std_error = sqrt(
        try_divide(local_cells * (num_cells - local_cells), lit(num_cells - 1))
    ) * (stddev or 0.0)
    z_score = try_divide(local_sum - local_cells * (mean or 0.0), std_error)
    scored = expanded.groupBy(_CELL_KEY).agg(
        cell_searches.alias("searches"), z_score.alias("z_score")
    )
    return scored.filter(col("searches").isNotNull())


def approx_busiest_cells(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: float = 100.0,
    min_share: float = 0.001,
) -> DataFrame:
    """Return the grid cells with at least ``min_share`` of all searches, which would skew a join.

    Counts are partially aggregated in each task before the shuffle, so hot cells add no extra cost
    and the results are exact.
    """
    searches = assign_cells(read_points(spark, data_dir, "searches"), cells_per_degree)
    cells = searches.groupBy(_CELL_KEY).agg(count("*").alias("estimated_rows"))
    total_rows = cells.agg(F.sum("estimated_rows")).scalar()
    return cells.filter(col("estimated_rows") / total_rows >= min_share)


def sample_points_by_cell(
    spark: SparkSession, data_dir: str, per_cell: int = 10, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of restaurants, stratified to cover every non-empty grid cell."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    sampled = sample_by_cell(restaurants, "restaurant_id", 10.0, per_cell, seed)
    return sampled.select("restaurant_id", *_CELL_KEY, "weight")


def thin_map_pins(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Thin hotel pins to a minimum spacing and map each hotel to the pin that represents it.

    Hotels with more stars take priority.
    """
    hotels = read_points(spark, data_dir, "hotels", "hotel_id", "stars")
    return thin_points(
        hotels, "hotel_id", [desc_nulls_last("stars")], radius_km
    ).select(
        "hotel_id",
        (col("kept_id") == col("hotel_id")).alias("shown"),
        col("kept_id").alias("pin_hotel_id"),
    )
