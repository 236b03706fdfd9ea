"""Cluster points into compact service zones with spherical k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from arcmatch.functions.sphere import (
    chord_of,
    vector_to_lat_lon,
    double_sql,
    unit_vector,
    is_valid_position,
)
from arcmatch.plans.checkpoints import new_checkpoint_path
from arcmatch.plans.zones import CHORD_TOLERANCE
from arcmatch.sources.files import write_files
from arcmatch.sources.tables import read_points

_AXES = ("x", "y", "z")
_MAX_ITERATIONS = 200


def run_zoning(
    points: DataFrame, num_zones: int, centroids_path: str, tolerance_km: float = 5.0
) -> DataFrame:
    """Add ``zone``, ``centre_lat`` and ``centre_lon`` to the valid points, and save the centroids.

    Every point is assigned to its nearest centroid, no zone is empty, and every centroid is within
    the tolerance of the mean of its points. Fewer than ``num_zones`` zones are returned only if
    there are fewer distinct positions.

    Lloyd's algorithm is seeded with the 10-degree grid cells that hold the most points. The early
    iterations, where centroids move the most, run on sums per half-degree cell (about 260,000
    worldwide), so only a few passes over the full data are needed.
    """
    points = points.filter(is_valid_position())
    vectors_df = points.withColumns(dict(zip(_AXES, unit_vector(), strict=True)))
    centroids = _initialize_centroids(vectors_df, num_zones)
    tolerance = chord_of(tolerance_km)
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_zones(vectors_df, centroids)
        zone_sums = _collect_as_matrix(
            assigned_df.groupBy("zone").agg(*map(F.sum, _AXES))
        )
        new_centroids = _update_centroids(
            zone_sums[:, 0].astype(int), zone_sums[:, 1:], centroids
        )
        if len(new_centroids) < num_zones:
            new_centroids = np.vstack(
                [
                    new_centroids,
                    _find_farthest_points(assigned_df, num_zones - len(new_centroids)),
                ]
            )
        same_zone_count = len(zone_sums) == len(new_centroids) == len(centroids)
        if same_zone_count and np.all(
            np.linalg.norm(new_centroids - centroids, axis=1) <= tolerance
        ):
            centroids_df = write_files(
                _centroids_to_df(points.sparkSession, centroids), centroids_path
            )
            return assigned_df.join(broadcast(centroids_df), "zone").select(
                *points.columns, *centroids_df.columns
            )
        centroids = new_centroids
    raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} passes")


def learn_service_zones(
    spark: SparkSession, data_dir: str, zones: int = 20, output: str | None = None
) -> DataFrame:
    """Cluster all restaurants into compact service zones."""
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    output = output or new_checkpoint_path(spark, "zone-centres")
    return run_zoning(restaurants, zones, output).drop("lat", "lon")


def _initialize_centroids(vectors_df: DataFrame, num_zones: int) -> np.ndarray:
    cell_centres = (
        expr(f"floor({name} / 10) * 10 + 5 AS {name}") for name in ("lat", "lon")
    )
    top_cells = (
        vectors_df.groupBy(*cell_centres)
        .count()
        .orderBy(desc("count"), "lat", "lon")
        .limit(num_zones)
    )
    centroids = _collect_as_matrix(top_cells.select(unit_vector()))

    cells = vectors_df.groupBy(expr("floor(lat * 2)"), expr("floor(lon * 2)"))
    cell_sums = _collect_as_matrix(cells.agg(*map(F.sum, _AXES)))[:, 2:]
    for _ in range(_MAX_ITERATIONS if len(cell_sums) else 0):
        assignments = np.einsum("ij,kj->ik", cell_sums, centroids).argmax(axis=1)
        centroids, prev_centroids = (
            _update_centroids(assignments, cell_sums, centroids),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return centroids


def _update_centroids(
    assignments: np.ndarray, vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each non-empty zone's mean direction, or its old centroid if the vectors cancel."""
    sums = np.column_stack(
        [np.bincount(assignments, axis, len(centroids)) for axis in vectors.T]
    )
    sums = (sums + centroids * 1e-13)[np.unique(assignments)]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _find_farthest_points(assigned_df: DataFrame, count: int) -> np.ndarray:
    """Return the positions farthest from their centroids, used to seed missing zones."""
    candidates = (
        assigned_df.filter(col("misfit") > CHORD_TOLERANCE**2)
        .select("misfit", *_AXES)
        .distinct()
    )
    return _collect_as_matrix(
        candidates.orderBy(desc("misfit"), *_AXES).limit(count).select(*_AXES)
    )


def _assign_zones(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``zone`` and its squared chord distance as ``misfit``."""
    distance_template = "pow(x - {}, 2) + pow(y - {}, 2) + pow(z - {}, 2)"
    distances_sql = ", ".join(
        distance_template.format(*map(double_sql, centroid)) for centroid in centroids
    )
    chords_sql = f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>) AS chords"
    zone_sql = "coalesce(int(array_position(chords, array_min(chords)) - 1), 0) AS zone"
    return vectors_df.selectExpr("*", chords_sql).selectExpr(
        "*", zone_sql, "array_min(chords) AS misfit"
    )


def _centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    columns = [np.arange(len(centroids), dtype=np.int32), *centroids.T]
    lat, lon = vector_to_lat_lon(*_AXES)
    df = spark.createDataFrame(pa.table(columns, names=["zone", *_AXES]))
    return df.select("zone", lat.alias("centre_lat"), lon.alias("centre_lon"))


def _collect_as_matrix(small_df: DataFrame) -> np.ndarray:
    return np.column_stack(small_df.toArrow().columns).astype(float)
