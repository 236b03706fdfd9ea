"""Schemas and readers for the tables in a data directory.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from arcmatch.functions.sphere import is_valid_position

_SCENARIO_POINTS_SCHEMA = "scenario_id BIGINT, lat DOUBLE, lon DOUBLE, name STRING"

SCHEMAS = {
    "restaurants": (
        "restaurant_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, town_id BIGINT,"
        " cuisine STRING, rating DOUBLE, delivery_km DOUBLE, tags ARRAY<STRING>"
    ),
    "hotels": (
        "hotel_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, town_id BIGINT,"
        " stars INT, rooms INT, price INT"
    ),
    "left_points": _SCENARIO_POINTS_SCHEMA,
    "right_points": _SCENARIO_POINTS_SCHEMA,
    "searches": (
        "search_id BIGINT, device_id BIGINT, searched_at TIMESTAMP, received_at TIMESTAMP,"
        " lat DOUBLE, lon DOUBLE, radius_km DOUBLE, town_id BIGINT, picked_hotel_id BIGINT"
    ),
    "hotel_changes": (
        "change_id BIGINT, hotel_id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP,"
        " is_deleted BOOLEAN, name STRING, lat DOUBLE, lon DOUBLE, price INT"
    ),
    "partner_listings": (
        "listing_id BIGINT, partner STRING, name STRING, lat DOUBLE, lon DOUBLE,"
        " reviewed BOOLEAN, hotel_id BIGINT"
    ),
    "point_lines": "line_id BIGINT, file_name STRING, line STRING",
    "towns": "town_id BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE",
    "airports": "airport_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_points(
    spark: SparkSession, data_dir: str, table: str, *columns: Column | str
) -> DataFrame:
    """Read rows with a valid position. If ``columns`` are given, select those and the position."""
    points = read_table(spark, data_dir, table).filter(is_valid_position())
    return points.select(*columns, "lat", "lon") if columns else points


def read_searches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each search's ID, ``columns`` and valid position, deduplicating redelivered events."""
    return read_points(spark, data_dir, "searches", "search_id", *columns).distinct()


def read_town_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``town_id``, ``town_lat`` and ``town_lon`` for towns with a valid centre."""
    return read_points(spark, data_dir, "towns", "town_id").toDF(
        "town_id", "town_lat", "town_lon"
    )


def create_parameter_df(
    spark: SparkSession, values: Sequence, index_column: str, value_column: str
) -> DataFrame:
    """Create an indexed DataFrame of parameter values, so a report can include a row for each."""
    exploded = posexplode(lit(list(values))).alias(index_column, value_column)
    return spark.range(1, numPartitions=1).select(exploded)
