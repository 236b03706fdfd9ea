"""Ingest points from uploaded CSV lines, a synthetic data generator or other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arcmatch.operators import points
from arcmatch.plans.balance import ensure_parallelism
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.csv_lines import BAD_STATUSES, parse_point_lines
from arcmatch.sources.files import write_files
from arcmatch.sources.synthetic import Box, generate_uniform_points
from arcmatch.sources.tables import read_table


def run_load(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Parse raw lines (``line_id``, ``file_name``, ``line``) and quarantine the invalid ones.

    Overwrites ``output/points`` and ``output/quarantine``; header lines are excluded from both.
    With ``strict``, an invalid line raises `InvalidInputError` before anything is written. Returns
    the ``status`` and parsed values of every line.
    """
    parsed_df = materialize(parse_point_lines(ensure_parallelism(lines)))
    invalid_df = parsed_df.filter(col("status").isin(*BAD_STATUSES))
    invalid_df = invalid_df.select("line_id", "file_name", "line", "status")
    if strict:
        for row in invalid_df.take(1):
            raise points.InvalidInputError(
                f"{row.file_name}: {row.status} line {row.line!r}"
            )
    valid_df = parsed_df.filter(col("status") == "ok").select(
        "line_id", "lat", "lon", "name"
    )
    write_files(valid_df, f"{output}/points")
    write_files(invalid_df, f"{output}/quarantine")
    return parsed_df.select("line_id", "status", "lat", "lon", "name")


def load_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines into typed points, with the rejection reason for skipped lines."""
    output = output or new_checkpoint_path(spark, "load")
    return run_load(read_table(spark, data_dir, "point_lines"), output)


def generate_points(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a reproducible baseline of uniform points, sized to match the restaurants table."""
    num_points = read_table(spark, data_dir, "restaurants").count()
    return generate_uniform_points(spark, num_points, Box.centred(35, 70), seed)


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left points tagged with their source."""
    return points.tag_source(
        read_table(spark, data_dir, "left_points"), points.LEFT_SOURCE
    )


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the right points with the ``right_`` column prefix used in pair tables."""
    right = read_table(spark, data_dir, "right_points")
    return points.prefix_columns(right, "right_", ["lat", "lon", "name"])


def union_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the left and right points without validation, tagging each row with its source."""
    left, right = (
        read_table(spark, data_dir, f"{side}_points") for side in ("left", "right")
    )
    return points.union_join_sides(left, right)
