"""Bounded-cost approximations of aggregates whose exact cost grows with the number of pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode,
    xxhash64,
)

from arcmatch.functions.sphere import (
    validate_radii,
    vector_to_lat_lon,
    double_sql,
    unit_vector,
    is_valid_position,
)
from arcmatch.operators.joins import distance_join
from arcmatch.operators.measures import RING, count, weighted_total
from arcmatch.operators.neighborhood import aggregate_within, compute_partial_aggregates
from arcmatch.operators.points import LEFT_SOURCE, union_join_sides, union_points
from arcmatch.plans import zones
from arcmatch.plans.balance import LookupTable, row_hash
from arcmatch.plans.blocks import MAX_CHORD_SQL, BlockLevel, subdivide_blocks
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import HOTSPOT_ROWS
from arcmatch.plans.zones import PROBE, SEARCH_RADIUS_CHORD, TARGET, clique_cell

# A count estimated from this many sampled pairs has a standard error of 1%.
_PAIRS_PER_COUNT = 10_000

# A quantile estimated from this many sampled pairs has a standard error of 0.05% in rank.
_PAIRS_PER_QUANTILE = 1_000_000

# Radii within this factor of each other share a sample.
_RADII_PER_SAMPLE = 50

# 4096 HyperLogLog registers give a standard error of 1.6%.
_REGISTER_BITS = 12

# Merging a block's sketch costs far more than adding a value, so use a few large blocks.
_SPLITS_PER_AXIS = 8
_HOTSPOTS_PER_BLOCK = 8


def estimate_pair_counts(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float]
) -> DataFrame:
    """Return the distance join's ``estimated_pairs`` per ``radius_km``, to within a few percent.

    Rows are hashed into N buckets and joined only within their bucket, which samples one in N
    pairs. Unlike row sampling, this remains accurate under skew, when a few rows account for most
    matches. Rows must be distinct, for example by including an id. Small joins are counted exactly.
    One pass chooses the bucket counts for all radii, and a single join computes all estimates.
    """
    radii = validate_radii(radii_km)
    radius_groups: list[list[float]] = []
    for radius in radii:
        if radius_groups and radius <= radius_groups[-1][0] * _RADII_PER_SAMPLE:
            radius_groups[-1].append(radius)
        else:
            radius_groups.append([radius])

    lower_bounds = _count_guaranteed_pairs(
        left, right, [group[0] for group in radius_groups]
    )
    bucket_counts = [max(1, pairs // _PAIRS_PER_COUNT) for pairs in lower_bounds]
    samples = [
        (double_sql(group[-1]), n)
        for group, n in zip(radius_groups, bucket_counts, strict=True)
    ]
    samples_sql = ", ".join(
        f"struct({km} AS _draw_km, {n}L AS _lots)" for km, n in samples
    )
    bucketed_sides = (
        _assign_hash_buckets(
            side.selectExpr("*", f"inline(array({samples_sql}))"), col("_lots"), seed
        )
        for seed, side in enumerate((left, right))
    )
    sample_counts = compute_partial_aggregates(
        *bucketed_sides,
        "_draw_km",
        {"pairs": count()},
        on=["_draw_km", "_lot"],
        ring_edges_km=radii[:-1],
    )
    sample_km_by_ring = [
        double_sql(group[-1]) for group in radius_groups for _ in group
    ]
    scaled_exprs = [
        f"sum(if(_draw_km = {km} AND {RING} <= {ring}, pairs * _lots, 0))"
        for ring, km in enumerate(sample_km_by_ring)
    ]
    # A running maximum keeps estimates from different samples monotonic in the radius.
    stack_args = ", ".join(
        f"{double_sql(radius)}, coalesce(array_max(slice(scaled, 1, {ring + 1})), 0)"
        for ring, radius in enumerate(radii)
    )
    totals = sample_counts.selectExpr(f"array({', '.join(scaled_exprs)}) AS scaled")
    return totals.selectExpr(
        f"stack({len(radii)}, {stack_args}) AS (radius_km, estimated_pairs)"
    )


def distance_quantiles(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    by: str,
    quantiles: Sequence[float],
) -> DataFrame:
    """Compute approximate distance quantiles per non-null value of the ``by`` column of ``points``.

    Returns the exact number of ``pairs`` within the radius and the ``quantiles_km`` array, with a
    rank error of about 0.3%. Groups with many millions of pairs are sampled, as in
    `estimate_pair_counts`.
    """
    points = points.filter(col(by).isNotNull())
    pair_count = F.sum("partners")
    n_buckets = F.pow(
        4.0, floor(log(4.0, greatest(pair_count / _PAIRS_PER_QUANTILE, lit(1.0))))
    )
    grouped = compute_partial_aggregates(
        points, targets, radius_km, {"partners": count()}
    ).groupBy(by)
    group_sizes = LookupTable(
        grouped.agg(pair_count.alias("pairs"), n_buckets.cast("long").alias("_lots")),
        [by],
    )
    # Bucket counts are powers of four, so there are only a few distinct values.
    bucket_counts = group_sizes.table.agg(collect_set("_lots")).first()[0] or [1]
    targets = targets.withColumn(
        "_lots", explode(lit(bucket_counts).cast("array<long>"))
    )
    sampled_pairs = distance_join(
        _assign_hash_buckets(targets, col("_lots"), 0),
        _assign_hash_buckets(group_sizes.join(points), col("_lots"), 1),
        radius_km,
        on=["_lots", "_lot"],
    )
    quantiles_km = percentile_approx("distance_km", list(quantiles), accuracy=2000)
    return sampled_pairs.groupBy(by, "pairs").agg(quantiles_km.alias("quantiles_km"))


def approx_distinct_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    column: str,
    *,
    key: Sequence[str],
) -> DataFrame:
    """Estimate the number of distinct ``column`` values in range of each point.

    Returns each point's ``key`` and ``distinct``. Dense regions are subdivided into blocks, down to
    individual hotspots, each with a HyperLogLog sketch of its values. For each point, the sketches
    of blocks entirely in range are merged with a sketch of the remaining values in range. The count
    is 0 only if no value is in range, and it does not depend on row order.
    """
    merged_sketch = hll_union_agg("_sketch").alias("_sketch")
    sketch = hll_sketch_agg("_value", _REGISTER_BITS).alias("_sketch")
    valid_targets = targets.filter(is_valid_position() & col(column).isNotNull())
    target_values = materialize(
        valid_targets.select("lat", "lon", xxhash64(column).alias("_value")).distinct()
    )
    points = points.filter(is_valid_position()).select(*key, "lat", "lon")
    probes = zones.with_position_columns(
        materialize(points.select("lat", "lon").distinct()), PROBE
    )
    sketch_dfs = []

    def process_level(level: BlockLevel) -> DataFrame:
        visits = level.visits()
        is_contained = expr(f"{MAX_CHORD_SQL} < {SEARCH_RADIUS_CHORD}")
        sketch_dfs.append(visits.filter(is_contained))
        return visits.filter(~is_contained)

    join = zones.cell_join(
        probes,
        zones.with_position_columns(target_values, TARGET).drop("lat", "lon"),
        radius_km,
    )
    block_rows = _HOTSPOTS_PER_BLOCK * HOTSPOT_ROWS.of(points.sparkSession)
    join = subdivide_blocks(join, process_level, [sketch], block_rows, _SPLITS_PER_AXIS)
    remaining_pairs = join.arrange_for_many(True, left_key=["lat", "lon"]).join(
        "inner", zones.is_within_search_radius()
    )
    sketch_dfs.append(remaining_pairs.groupBy("lat", "lon").agg(sketch))
    sketches = union_points(*(df.select("lat", "lon", "_sketch") for df in sketch_dfs))
    # Unioning a sketch with itself discards its running estimate, which depends on row order.
    estimate = hll_sketch_estimate(hll_union("_sketch", "_sketch")).alias("distinct")
    distinct_counts = (
        sketches.groupBy("lat", "lon").agg(merged_sketch).select("lat", "lon", estimate)
    )
    result = LookupTable(distinct_counts, ["lat", "lon"]).join(points, "left")
    return result.select(*key, "distinct").fillna({"distinct": 0})


def kernel_density(
    points: DataFrame, targets: DataFrame, bandwidth_km: float, *, key: Sequence[str]
) -> DataFrame:
    """Add ``density``, the sum of a Gaussian kernel over all targets, accurate to 3% plus 0.005.

    Targets are binned into small cells, each represented by its centroid and count, which bounds
    the work per point regardless of the number of targets. The kernel is truncated at the distance
    where all targets combined would contribute less than the absolute error.
    """
    if not 0 < bandwidth_km < math.inf:
        raise ValueError(
            f"the bandwidth must be positive and finite, got {bandwidth_km!r}"
        )
    targets = targets.filter(is_valid_position())
    cutoff_sigmas = math.sqrt(2 * math.log(max(targets.count(), 1) / 0.005))
    # With this cell width, the worst-case error at the cutoff is a factor of cosh(0.24).
    cell_columns = clique_cell(0.48 * bandwidth_km / cutoff_sigmas)
    lat, lon = vector_to_lat_lon(*(F.sum(axis) for axis in unit_vector()))
    centroids = materialize(
        targets.groupBy(*cell_columns.values())
        .agg(lat.alias("lat"), lon.alias("lon"), F.count("*").alias("mass"))
        .select("lat", "lon", "mass")
    )
    density = weighted_total(
        "mass", lambda km: math.e ** ((km / bandwidth_km) ** 2 / -2)
    )
    cutoff_km = cutoff_sigmas * bandwidth_km
    return aggregate_within(points, centroids, cutoff_km, {"density": density}, key=key)


def _count_guaranteed_pairs(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float]
) -> list[int]:
    """Return a lower bound on the join size per radius by counting pairs in the same clique cell."""
    is_left = col("source") == LEFT_SOURCE
    cell_hashes = array(
        *(xxhash64(*clique_cell(radius).values()) for radius in radii_km)
    )
    totals = (
        union_join_sides(left.select("lat", "lon"), right.select("lat", "lon"))
        .filter(is_valid_position())
        .select("source", posexplode(cell_hashes).alias("radius", "cell"))
        .groupBy("radius", "cell")
        .agg((count_if(is_left).cast("double") * count_if(~is_left)).alias("pairs"))
        .groupBy("radius")
        .sum("pairs")
    )
    pair_counts = dict(totals.collect())
    return [int(pair_counts.get(index, 0)) for index in range(len(radii_km))]


def _assign_hash_buckets(
    points: DataFrame, n_buckets: int | Column, seed: int
) -> DataFrame:
    return points.withColumn(
        "_lot", pmod(xxhash64(lit(seed), row_hash(points)), lit(n_buckets))
    )
