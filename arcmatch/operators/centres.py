"""Centroids and geometric medians of grouped points on the sphere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    sqrt,
    when,
)

from arcmatch.functions.sphere import (
    EARTH_RADIUS_KM,
    vector_to_lat_lon,
    haversine_km,
    unit_vector,
    is_valid_position,
)
from arcmatch.kernels.medians import compute_spherical_medians
from arcmatch.operators.points import aggregate_by_position, union_points
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import estimate_shuffle_partitions
from arcmatch.plans.ordered import with_preceding_max

_AXES = ("x", "y", "z")

# The centroid is undefined if the mean of the unit vectors has a norm below this threshold.
_MIN_MEAN_NORM = 1e-9

# Maximum bin width, as a fraction of a point's distance from the current median estimate.
_SUMMARY_RESOLUTION = 1 / 64
_MAX_MEDIAN_PASSES = 12


def compute_footprints(points: DataFrame, key: str) -> DataFrame:
    """Compute the centroid and spatial extent per non-null ``key``, handling the antimeridian.

    Returns ``points`` (the point count), ``centre_lat`` and ``centre_lon`` (the direction of the
    mean unit vector), ``reach_km`` (the maximum distance from that centroid) and ``lon_span`` (the
    width of the narrowest longitude arc containing all points).
    """
    points = points.filter(is_valid_position() & col(key).isNotNull()).select(
        key, "lat", "lon"
    )
    x, y, z = (avg(axis) for axis in unit_vector())
    has_centroid = sqrt(x * x + y * y + z * z) >= _MIN_MEAN_NORM
    lat, lon = (when(has_centroid, angle) for angle in vector_to_lat_lon(x, y, z))
    centroids = points.groupBy(key).agg(
        lat.alias("centre_lat"), lon.alias("centre_lon")
    )

    # The narrowest arc is the complement of the largest gap between consecutive longitudes.
    position_counts = aggregate_by_position(
        points, count("*").alias("points"), by=[key]
    )
    with_previous_lon = with_preceding_max(
        position_counts, [key], ["lon", "lat"], col("lon"), "previous_lon"
    )
    max_inner_gap = F.max(col("lon") - col("previous_lon"))
    return (
        LookupTable(centroids, [key])
        .join(with_previous_lon)
        .groupBy(key, "centre_lat", "centre_lon")
        .agg(
            F.sum("points").alias("points"),
            F.max(haversine_km("centre_lat", "centre_lon", "lat", "lon")).alias(
                "reach_km"
            ),
            least(F.max("lon") - F.min("lon"), 360 - max_inner_gap).alias("lon_span"),
        )
    )


def compute_geometric_medians(
    points: DataFrame, key: str, *, tolerance: float = 5e-4, slack_km: float = 5e-4
) -> DataFrame:
    """Approximate each ``key``'s geometric median, which minimises total distance to its points.

    Returns ``points``, ``lat``, ``lon`` and ``total_km``. The total exceeds the optimum by at most
    the relative ``tolerance`` plus ``slack_km`` per point. Groups should span no more than a few
    thousand kilometres so that the minimum is unique.

    No task loads all the points of a group. Points are pre-aggregated on a grid that is fine near
    the current estimate and coarse far from it, which bounds the summary size. Binning can only
    reduce the minimum total distance, so the summary's optimum is a lower bound that serves as a
    convergence check. Groups that have not converged run another iteration, with the new median
    as their estimate.
    """
    points = points.filter(is_valid_position() & col(key).isNotNull()).select(
        key, "lat", "lon"
    )
    lat, lon = vector_to_lat_lon(*(F.sum(axis) for axis in unit_vector()))
    estimates = points.groupBy(key).agg(lat.alias("guess_lat"), lon.alias("guess_lon"))
    is_converged = (
        col("total_km") <= col("least_km") * (1 + tolerance) + col("points") * slack_km
    )
    converged_dfs = []
    for _ in range(_MAX_MEDIAN_PASSES):
        summaries = _bin_around_estimate(
            LookupTable(estimates, [key]).join(points), key, slack_km / 4
        )
        medians = _solve_medians(summaries, key, tolerance / 4, slack_km / 4)
        distance = haversine_km("guess_lat", "guess_lon", "lat", "lon")
        totals = materialize(
            LookupTable(medians, [key])
            .join(points)
            .groupBy(medians.columns)
            .agg(count("*").alias("points"), F.sum(distance).alias("total_km"))
        )
        converged_dfs.append(totals.filter(is_converged))
        estimates = totals.filter(~is_converged).select(key, "guess_lat", "guess_lon")
        if estimates.isEmpty():
            position_exprs = "guess_lat AS lat", "guess_lon AS lon"
            return union_points(*converged_dfs).selectExpr(
                key, "points", *position_exprs, "total_km"
            )
    raise RuntimeError(f"no median within the tolerance for {estimates.first()}")


def _bin_around_estimate(points: DataFrame, key: str, min_bin_km: float) -> DataFrame:
    """Return one row per group, with each bin's unit vector sum and point count in ``bins``.

    Each doubling of the distance from the estimate adds at most 70,000 bins, regardless of the
    number of points.
    """
    distance_km = haversine_km("guess_lat", "guess_lon", "lat", "lon")
    distance_km = greatest(distance_km, lit(min_bin_km / _SUMMARY_RESOLUTION))
    width = F.pow(2.0, floor(log2(distance_km))) * (
        _SUMMARY_RESOLUTION / EARTH_RADIUS_KM
    )
    vectors = points.withColumns(
        {"width": width, **dict(zip(_AXES, unit_vector(), strict=True))}
    )
    return (
        vectors.groupBy(
            key, "width", *(floor(col(axis) / col("width")) for axis in _AXES)
        )
        .agg(array(*map(F.sum, _AXES), count("*").cast("double")).alias("bin"))
        .repartition(estimate_shuffle_partitions(points), key)
        .groupBy(key)
        .agg(flatten(sort_array(collect_list("bin"))).alias("bins"))
    )


def _solve_medians(
    summaries: DataFrame, key: str, tolerance: float, smoothing_km: float
) -> DataFrame:
    smoothing_rad = smoothing_km / EARTH_RADIUS_KM

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = batch["bins"].flatten().to_numpy().reshape(-1, 4)
            group_sizes = batch["bins"].value_lengths().to_numpy() // 4
            centroids = bins[:, :3] / np.linalg.norm(bins[:, :3], axis=1, keepdims=True)
            medians, lower_bounds = compute_spherical_medians(
                centroids, bins[:, 3], group_sizes, tolerance, smoothing_rad
            )
            yield pa.record_batch(
                [batch[key], *medians.T, lower_bounds], names=[key, *"xyz", "least"]
            )

    key_type = summaries.schema[key].dataType.simpleString()
    lat, lon = vector_to_lat_lon(*_AXES)
    return summaries.mapInArrow(
        solve_partition,
        f"`{key}` {key_type}, x DOUBLE, y DOUBLE, z DOUBLE, least DOUBLE",
    ).select(
        key,
        lat.alias("guess_lat"),
        lon.alias("guess_lon"),
        (col("least") * EARTH_RADIUS_KM).alias("least_km"),
    )
