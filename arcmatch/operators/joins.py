"""The distance join, and operators on the pairs it returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from arcmatch.functions.sphere import (
    validate_radius,
    haversine_km,
    km_to_millimetres,
    is_valid_position,
)
from arcmatch.operators.points import prefix_shared_columns
from arcmatch.plans import zones


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float | str,
    *,
    on: Sequence[str] = (),
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Return all pairs of left and right points that are at most ``radius_km`` apart.

    The result is exact for any radius and anywhere on the globe. Each pair appears once, duplicate
    rows produce duplicate pairs, and rows without a valid position match nothing.

    Args:
        left: A point table.
        right: A point table. Pass the smaller one, as it is broadcast or replicated to nearby cells.
        radius_km: A fixed radius, or the name of a left column with a per-row radius. Rows whose
            radius is null, negative or not finite match nothing.
        on: Additional equi-join keys.
        prefixes: Prefixes for column names present on both sides, such as ``lat`` and ``lon``.

    Returns:
        The columns of both sides, and ``distance_km``.
    """
    if isinstance(radius_km, str):
        left = left.withColumn(zones.SEARCH_RADIUS_KM, col(radius_km))
        radius_km = zones.SEARCH_RADIUS_KM
    sides = zones.with_position_columns(left, zones.PROBE), zones.with_position_columns(
        right, zones.TARGET
    )
    probes, targets = prefix_shared_columns(*sides, prefixes, on)
    pairs = zones.cell_join(probes, targets, radius_km, on).pairs(
        zones.is_within_search_radius()
    )
    return pairs.withColumn("distance_km", zones.pair_distance_km()).drop(
        *zones.HIDDEN_COLUMNS
    )


def self_join(
    points: DataFrame, id_column: str, radius_km: float, *, on: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of distinct points within the radius once.

    Columns are prefixed ``first_`` for the point with the smaller id and ``second_`` for the other;
    the ids are ``first_id`` and ``second_id``.
    """
    points = points.withColumnRenamed(id_column, "id")
    pairs = distance_join(
        points, points, radius_km, on=on, prefixes=("first_", "second_")
    )
    return pairs.filter(col("first_id") < col("second_id"))


def with_distance(
    pairs: DataFrame,
    *,
    lat_a: str = "left_lat",
    lon_a: str = "left_lon",
    lat_b: str = "right_lat",
    lon_b: str = "right_lon",
) -> DataFrame:
    """Add ``distance_km`` to each pair. It is null, never NaN, if either position is invalid."""
    both_valid = is_valid_position(lat_a, lon_a) & is_valid_position(lat_b, lon_b)
    distance = when(both_valid, haversine_km(lat_a, lon_a, lat_b, lon_b))
    return pairs.withColumn("distance_km", distance)


def within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Filter to the pairs whose ``distance_km`` is at most the radius."""
    return pairs.filter(col("distance_km") <= validate_radius(radius_km))


def preview_pairs(
    pairs: DataFrame, tie_breakers: Sequence[str | Column], n: int = 20
) -> DataFrame:
    """Return the ``n`` closest pairs as a deterministic preview."""
    return pairs.orderBy(km_to_millimetres("distance_km"), *tie_breakers).limit(n)
