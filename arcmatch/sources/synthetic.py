"""Deterministic pseudo-random points, generated in parallel."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

_MICRO = 1_000_000


class Box(NamedTuple):
    """A bounding box in degrees, inclusive of its southern and western edges only.

    A box whose ``east`` is less than its ``west`` crosses the antimeridian.
    """

    south: float
    north: float
    west: float
    east: float

    @classmethod
    def centred(cls, half_height: float, half_width: float) -> Box:
        return cls(-half_height, half_height, -half_width, half_width)


# Bounding boxes of the standard study, as degrees of latitude and longitude either side of (0, 0).
STANDARD_BOXES = (Box.centred(10, 10), Box.centred(35, 70), Box.centred(70, 140))


def generate_uniform_points(
    spark: SparkSession, count: int, box: Box, seed: int = 0, name_prefix: str = "L"
) -> DataFrame:
    """Generate ``count`` points at whole microdegrees, uniform in degrees (not area) over ``box``.

    Coordinates are hashes of the seed and ``point_id``, so each point is independent of ``count``,
    partitioning and task retries. Its ``name`` is ``<name_prefix>-<point_id>``.
    """
    south, north, west, east = (round(edge * _MICRO) for edge in box)
    width = east - west if east >= west else east - west + 360 * _MICRO
    in_bounds = (
        -90 <= box.south
        and box.north <= 90
        and max(abs(box.west), abs(box.east)) <= 180
    )
    if not (in_bounds and south < north and width > 0):
        raise ValueError(f"{box} is empty or not on the globe")
    if count < 0:
        raise ValueError(f"the number of points must not be negative, got {count!r}")

    def sample_offset(axis: str, span: int) -> Column:
        return pmod(xxhash64(lit(seed).cast("long"), lit(axis), "id"), lit(span))

    lon = (
        pmod(sample_offset("lon", width) + (west + 180 * _MICRO), lit(360 * _MICRO))
        - 180 * _MICRO
    )
    return spark.range(count).select(
        col("id").alias("point_id"),
        concat(lit(f"{name_prefix}-"), col("id").cast("string")).alias("name"),
        ((sample_offset("lat", north - south) + south) / _MICRO).alias("lat"),
        (lon / _MICRO).alias("lon"),
    )
