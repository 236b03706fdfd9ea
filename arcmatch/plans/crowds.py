"""Compute a result per probe, with separate strategies for regular cells and hotspot cells.

In a regular cell, a probe joins a bounded number of targets, and its result is computed in the
join task without another shuffle. Hotspot cells are processed separately: probes at the same
location are deduplicated, and the caller supplies a method that avoids evaluating every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from arcmatch.functions.names import quoted_columns, quoted
from arcmatch.functions.sphere import z_order_index
from arcmatch.plans.balance import (
    RUN,
    PreparedJoinSides,
    BalancedJoin,
    LookupTable,
    is_fixed_width,
    ensure_parallelism,
)
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import HOTSPOT_ROWS, TASK_PAIRS, TASK_ROWS
from arcmatch.plans.zones import PROBE, SEARCH_RADIUS_CHORD, SEARCH_RADIUS_KM

SITE = "_site"
PROBE_COUNT = "_visitors"

# Isolating hotspots takes a dozen small jobs, which cost about as much as this many join tasks.
_TASKS_PER_HOTSPOT_PLAN = 20

# Runs of neighbouring sites per task: enough to distribute the rows evenly.
_RUNS_PER_TASK = 512


class Hotspots(NamedTuple):
    """The hotspot cells of a join: distinct probes (sites), identified by `SITE`, and targets.

    Sites with equal ``answer_keys`` are aggregated into a single result.
    """

    sites: DataFrame
    targets: DataFrame
    keys: list[str]
    answer_keys: Sequence[str] = (SITE,)


def has_hotspots(join: BalancedJoin) -> bool:
    """Return whether a cell is too large for a task, or hotspots have enough pairs to isolate."""
    hotspot_rows, task_rows, task_pairs = _get_limits(join)
    hot_keys = {
        key: rows
        for key, rows in join.right_profile.commonest.items()
        if rows > hotspot_rows
    }
    if max(hot_keys.values(), default=0) > task_rows:
        return True
    pair_counts = (join.left_profile.rows(key) * rows for key, rows in hot_keys.items())
    return (
        sum(count for count in pair_counts if count > task_pairs)
        > _TASKS_PER_HOTSPOT_PLAN * task_pairs
    )


def process_probes(
    join: BalancedJoin,
    process_regular: Callable[[BalancedJoin], DataFrame],
    process_hotspots: Callable[[Hotspots], DataFrame],
    how: str = "left",
    also: Sequence[str] = (),
    pooled: bool = False,
) -> DataFrame:
    """Run ``process_hotspots`` on the hotspot cells and ``process_regular`` on the rest.

    Args:
        join: Probes and targets, keyed by cell.
        process_regular: Returns probe columns and result columns.
        process_hotspots: Returns `SITE` and the same result columns.
        how: 'left' keeps probes with no result from ``process_hotspots``; 'inner' drops them.
        also: Probe columns, besides position and search radius, that the result depends on.
        pooled: Whether only totals over many probes are needed. If so, each site has a
            `PROBE_COUNT`, and ``process_hotspots`` returns the same columns as
            ``process_regular``. Its rows are not joined back to the probes.
    """
    if not has_hotspots(join):
        return process_regular(join)
    keys = join.keys
    hot_cells = LookupTable(_find_hot_cells(join), keys)
    flagged_sides = [hot_cells.join(side, "left") for side in (join.left, join.right)]
    regular_sides = [
        side.filter("_crowd IS NULL").drop("_crowd") for side in flagged_sides
    ]
    hot_probes, hot_targets = (
        side.filter("_crowd IS NOT NULL").drop("_crowd") for side in flagged_sides
    )
    regular_results = process_regular(BalancedJoin(*regular_sides, keys))

    site_keys = [*keys, PROBE.lat, PROBE.lon, SEARCH_RADIUS_KM, *also]
    sites = hot_probes.select(*site_keys, *PROBE.vector, SEARCH_RADIUS_CHORD)
    if pooled:
        sites = _group_sites_into_runs(
            sites.groupBy(sites.columns).agg(F.count("*").alias(PROBE_COUNT)), keys
        )
        totals = process_hotspots(
            Hotspots(sites, hot_targets, keys, [*keys, PROBE_COUNT])
        )
        return regular_results.union(totals.select(quoted_columns(regular_results)))
    sites = sites.dropDuplicates(site_keys)
    sites = materialize(sites.withColumn(SITE, monotonically_increasing_id()))
    site_results = process_hotspots(Hotspots(sites, hot_targets, keys))
    site_results = LookupTable(
        sites.select(SITE, *site_keys).join(site_results.hint("merge"), SITE), site_keys
    )
    return regular_results.union(
        site_results.join(ensure_parallelism(hot_probes), how).select(
            quoted_columns(regular_results)
        )
    )


def group_by_probe(
    pairs: DataFrame,
    sides: PreparedJoinSides,
    key: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the joined rows by ``key``, keeping all probe columns.

    Fixed-width columns pass through as ``first`` aggregates, which Spark prunes when unused. Other
    types would turn the hash aggregation into a sort, so they are added to the grouping key.
    """
    non_key_fields = [
        field for field in sides.left.schema if field.name not in (*sides.keys, *key)
    ]
    group_cols = [
        *sides.keys,
        *key,
        *(quoted(f.name) for f in non_key_fields if not is_fixed_width(f)),
    ]
    fixed_width_cols = (
        quoted(field.name) for field in non_key_fields if is_fixed_width(field)
    )
    passthrough_aggs = (expr(f"first({name}) AS {name}") for name in fixed_width_cols)
    return pairs.groupBy(list(dict.fromkeys(group_cols))).agg(
        *passthrough_aggs, *aggregates
    )


def _group_sites_into_runs(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each site a `SITE` id and a run of neighbouring sites that will share a tile.

    The closer a tile's sites are, the more targets can be resolved for all of them at once. If
    distributed individually, they would be equally spread out in every tile, however dense the
    hotspot.
    """
    rows_per_run = max(1, TASK_ROWS.of(sites.sparkSession) // _RUNS_PER_TASK)
    run_id = expr(f"{SITE} div {rows_per_run} + hash(spark_partition_id())")
    sorted_sites = sites.orderBy(*keys, z_order_index(PROBE.lat, PROBE.lon))
    indexed_sites = sorted_sites.withColumn(SITE, monotonically_increasing_id())
    return materialize(indexed_sites.withColumn(RUN, run_id))


def _find_hot_cells(join: BalancedJoin) -> DataFrame:
    """Return the hotspot cells, based on exact row counts."""
    hotspot_rows, task_rows, task_pairs = _get_limits(join)
    exceeds_pair_limit = f"double(_probes) * _crowd > {task_pairs}"
    return (
        join.left.select(*join.keys, lit(True).alias("_is_probe"))
        .union(join.right.select(*join.keys, lit(False)))
        .groupBy(join.keys)
        .agg(
            expr("count_if(_is_probe) AS _probes"),
            expr("count_if(NOT _is_probe) AS _crowd"),
        )
        .filter(
            f"_crowd > {task_rows} OR (_crowd > {hotspot_rows} AND {exceeds_pair_limit})"
        )
        .drop("_probes")
    )


def _get_limits(join: BalancedJoin) -> list[int]:
    return [
        limit.of(join.left.sparkSession)
        for limit in (HOTSPOT_ROWS, TASK_ROWS, TASK_PAIRS)
    ]
