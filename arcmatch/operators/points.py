"""Validate, tag, union and summarize point tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from arcmatch.functions.sphere import is_invalid_position, is_valid_position

# The source tags of the left and the right table.
LEFT_SOURCE = "FirstOne"
RIGHT_SOURCE = "SecondOne"


class InvalidInputError(ValueError):
    """The input is missing a column, or has an invalid row and the caller asked to fail on those."""


def as_points(
    df: DataFrame, *, lat: str = "lat", lon: str = "lon", on_invalid: str = "drop"
) -> DataFrame:
    """Convert a DataFrame to a point table, whose ``lat`` and ``lon`` are valid degrees.

    Rows with invalid coordinates are dropped (``on_invalid="drop"``), or make this call raise
    `InvalidInputError` eagerly, before any downstream computation (``"fail"``).
    """
    if on_invalid not in ("drop", "fail"):
        raise ValueError(f"on_invalid must be 'drop' or 'fail', got {on_invalid!r}")
    coordinates = {
        "lat": col(lat).try_cast("double"),
        "lon": col(lon).try_cast("double"),
    }
    points = df.withColumns(coordinates).drop(
        *(n for n in (lat, lon) if n.lower() not in coordinates)
    )
    if on_invalid == "fail":
        for row in points.filter(is_invalid_position()).take(1):
            raise InvalidInputError(f"invalid position in {row}")
    return points.filter(is_valid_position())


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Prepend a literal ``source`` column, replacing any existing one."""
    return df.drop("source").select(lit(label).alias("source"), "*")


def union_points(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, tables)


def union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the two sides of a join, tagging each row with its source."""
    return union_points(tag_source(left, LEFT_SOURCE), tag_source(right, RIGHT_SOURCE))


def prefix_columns(
    df: DataFrame, prefix: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Prefix the names of the given columns (all columns by default)."""
    columns = df.columns if columns is None else columns
    return df.toDF(*(prefix + name if name in columns else name for name in df.columns))


def prefix_shared_columns(
    left: DataFrame, right: DataFrame, prefixes: tuple[str, str], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prefix the non-key columns present on both sides to avoid name collisions in a join."""
    shared = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    return prefix_columns(left, prefixes[0], shared), prefix_columns(
        right, prefixes[1], shared
    )


def aggregate_by_position(
    points: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Group valid points by ``by`` and position, and compute the given aggregates."""
    return (
        points.filter(is_valid_position()).groupBy(*by, "lat", "lon").agg(*aggregates)
    )


def bounding_box(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count of valid points and their minimum and maximum coordinates."""
    return (
        points.filter(is_valid_position())
        .groupBy(*by)
        .agg(
            count("*").alias("points"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )


def joint_extent(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the overall max absolute latitude and max longitude, and valid point counts per side."""
    return (
        union_join_sides(
            left.select(*by, "lat", "lon"), right.select(*by, "lat", "lon")
        )
        .filter(is_valid_position())
        .groupBy(*by)
        .agg(
            F.max(F.abs("lat")).alias("max_abs_lat"),
            F.max("lon").alias("max_lon"),
            count_if(col("source") == LEFT_SOURCE).alias("left_count"),
            count_if(col("source") == RIGHT_SOURCE).alias("right_count"),
        )
    )
