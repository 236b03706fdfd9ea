"""Jobs that distance-join two raw point tables and write the matching pairs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from arcmatch.functions.names import quoted
from arcmatch.functions.sphere import validate_radius
from arcmatch.operators import joins
from arcmatch.operators.extremes import closest_id_pairs
from arcmatch.operators.points import (
    InvalidInputError,
    as_points,
    prefix_columns,
    union_points,
)
from arcmatch.plans.balance import balanced_join
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.files import read_files, write_files
from arcmatch.sources.tables import SCHEMAS, read_points, read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PointSource:
    """The storage location and column mapping for one side of a join.

    Attributes:
        label: Prefix for this side's columns in the pair table, e.g. ``<label>_id``.
        schema: File schema as a DDL string. Defaults to a BIGINT id, a name and two DOUBLEs.
    """

    path: str
    label: str
    id_column: str = "id"
    name_column: str | None = "name"
    lat_column: str = "lat"
    lon_column: str = "lon"
    file_format: str = "parquet"
    schema: str | None = None

    def read(self, spark: SparkSession, on_invalid: str = "drop") -> DataFrame:
        """Read points as ``<label>_id``, ``<label>_name`` (if configured), ``lat`` and ``lon``."""
        columns = [
            (self.id_column, "BIGINT", f"{self.label}_id"),
            (self.name_column, "STRING", f"{self.label}_name"),
            (self.lat_column, "DOUBLE", "lat"),
            (self.lon_column, "DOUBLE", "lon"),
        ]
        columns = [column for column in columns if column[0]]
        if self.file_format == "parquet":
            # A declared column that is missing from the files would silently be read as nulls.
            file_columns = {
                name.lower() for name in spark.read.parquet(self.path).columns
            }
            if missing := [
                name for name, *_ in columns if name.lower() not in file_columns
            ]:
                raise InvalidInputError(
                    f"{self.path} has no column {', '.join(missing)}"
                )
        schema = self.schema or ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype, _ in columns
        )
        df = read_files(spark, self.path, schema, self.file_format)
        renamed_df = df.select(
            *(col(quoted(name)).alias(alias) for name, _, alias in columns)
        )
        return as_points(renamed_df, on_invalid=on_invalid)


class JoinResult(NamedTuple):
    """The pairs written by a distance join and their row count."""

    pairs: DataFrame
    matches: int


class WideJoinResult(NamedTuple):
    """A distance join result that also includes the size of the inputs' Cartesian product."""

    pairs: DataFrame
    matches: int
    possible_pairs: int


def run_distance_join(
    spark: SparkSession,
    left: PointSource,
    right: PointSource,
    radius_km: float,
    output: str,
    *,
    on_invalid: str = "drop",
    file_format: str = "parquet",
) -> JoinResult:
    """Write all pairs within the radius to ``output``, overwriting any existing output.

    ``on_invalid`` controls whether a row with invalid coordinates is dropped or fails the job.
    Such a failure leaves the existing output unchanged.
    """
    radius_km = validate_radius(radius_km)
    if left.label == right.label:
        raise ValueError(f"both inputs are labelled {left.label!r}")
    inputs = left.read(spark, on_invalid), right.read(spark, on_invalid)
    pairs = joins.distance_join(
        *inputs, radius_km, prefixes=(f"{left.label}_", f"{right.label}_")
    )
    written_df = write_files(pairs, output, file_format)
    result = JoinResult(written_df, written_df.count())
    log.info("%d pairs are within %g km", result.matches, radius_km)
    return result


def run_wide_join(
    spark: SparkSession,
    left: PointSource,
    right: PointSource,
    radius_km: float,
    output: str,
) -> WideJoinResult:
    """Run `run_distance_join` into ``output/pairs`` for a radius covering much of the globe.

    Also writes one JSON record with ``matches`` and ``possible_pairs`` to ``output/counts``.
    """
    pairs, matches = run_distance_join(spark, left, right, radius_km, f"{output}/pairs")
    possible_pairs = left.read(spark).count() * right.read(spark).count()
    count_cols = lit(matches).alias("matches"), lit(possible_pairs).alias(
        "possible_pairs"
    )
    write_files(
        spark.range(1, numPartitions=1).select(*count_cols), f"{output}/counts", "json"
    )
    log.info("%d of %d possible pairs match", matches, possible_pairs)
    return WideJoinResult(pairs, matches, possible_pairs)


def export_pairs(pairs: DataFrame, output: str) -> DataFrame:
    """Write ``output/csv`` and ``output/json``, then read both back with a ``format`` column."""
    pairs = materialize(pairs)
    return union_points(
        *(
            write_files(pairs, f"{output}/{fmt}", fmt).select(
                lit(fmt).alias("format"), "*"
            )
            for fmt in ("csv", "json")
        )
    )


def distance_join(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Write and return all restaurant-hotel pairs within the radius."""
    restaurants = _build_point_source(data_dir, "restaurants", "restaurant", "name")
    hotels = _build_point_source(data_dir, "hotels", "hotel", "name")
    output = output or new_checkpoint_path(spark, "pairs")
    return run_distance_join(spark, restaurants, hotels, radius_km, output).pairs


def distance_join_all_pairs(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 2000.0,
    output: str | None = None,
) -> DataFrame:
    """Return the hotel-airport pairs within a radius too large for any square-degree grid."""
    hotels = _build_point_source(data_dir, "hotels", "hotel")
    airports = _build_point_source(data_dir, "airports", "airport")
    result = run_wide_join(
        spark,
        hotels,
        airports,
        radius_km,
        output or new_checkpoint_path(spark, "pairs"),
    )
    return result.pairs.select("hotel_id", "airport_id", "distance_km")


def write_results(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 0.1,
    output: str | None = None,
) -> DataFrame:
    """Export restaurant-hotel pairs within the radius as CSV and JSON Lines, and read both back."""
    inputs = _read_restaurants_and_hotels(spark, data_dir)
    pairs = joins.distance_join(
        *inputs, radius_km, prefixes=("restaurant_", "hotel_")
    ).select(
        "restaurant_id", "hotel_id", "restaurant_name", "hotel_name", "distance_km"
    )
    return export_pairs(pairs, output or new_checkpoint_path(spark, "export"))


def preview_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return the 20 closest restaurant-hotel pairs for spot-checking a join."""
    inputs = _read_restaurants_and_hotels(spark, data_dir)
    return closest_id_pairs(*inputs, "restaurant_id", "hotel_id", 20, radius_km)


def with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join hotels to towns and return each distance to the town centre, null if unknown."""
    hotels = prefix_columns(
        read_table(spark, data_dir, "hotels"), "left_", ["lat", "lon"]
    )
    towns = read_table(spark, data_dir, "towns").select("town_id", "lat", "lon")
    towns = prefix_columns(towns, "right_", ["lat", "lon"])
    distances_df = joins.with_distance(balanced_join(hotels, towns, ["town_id"]))
    return distances_df.select("hotel_id", "town_id", "distance_km")


def within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return the hotels within the radius of their town's centre."""
    return joins.within_radius(with_distance(spark, data_dir), radius_km)


def _build_point_source(
    data_dir: str, table: str, label: str, name_column: str | None = None
) -> PointSource:
    path = table_path(data_dir, table)
    return PointSource(path, label, f"{label}_id", name_column, schema=SCHEMAS[table])


def _read_restaurants_and_hotels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    labels = ("restaurant", "hotel")
    return [
        read_points(spark, data_dir, f"{label}s", f"{label}_id", "name")
        for label in labels
    ]
