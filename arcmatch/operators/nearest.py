"""Exact nearest-neighbour joins, with an optional maximum distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from arcmatch.functions.names import check_no_column_conflicts, quoted_columns
from arcmatch.functions.sphere import (
    HALF_CIRCUMFERENCE_KM,
    validate_radius,
    chord_to_km_sql,
)
from arcmatch.plans import zones
from arcmatch.plans.balance import BalancedJoin, LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import SITE, Hotspots, process_probes, group_by_probe
from arcmatch.plans.ranking import RANK, NearestSearch
from arcmatch.plans.zones import PAIR_CHORD_SQL, PROBE, TARGET

# Up to this many targets per result, a cell scan is faster than a space-filling curve sort.
_SCANNED_PER_RESULT = 16


def nearest(
    points: DataFrame,
    targets: DataFrame,
    *,
    key: Sequence[str],
    target_id: str,
    k: int = 1,
    max_km: float | None = None,
    on: Sequence[str] = (),
    penalty_km: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join each point that has a valid position with its ``k`` nearest targets.

    Distances are compared in whole millimetres, and ties go to the smaller ``target_id``.

    Args:
        points: A point table.
        targets: A point table that shares only its position and ``on`` columns with ``points``.
        key: The columns that uniquely identify a point.
        target_id: The column that uniquely identifies a target.
        k: The number of targets to find per point; intended for up to a few dozen.
        max_km: Targets farther away are ignored. By default there is no limit.
        on: Additional equi-join keys.
        penalty_km: A non-null, non-negative target column that is added to the distance for
            ranking, such as the length of an onward journey.
        how: 'left' keeps each unmatched point with null target columns; 'inner' drops it.

    Returns:
        The point columns, the target columns except the position, ``distance_km``, and a 1-based
        ``neighbor_rank``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', got {how!r}")
    limit_km = HALF_CIRCUMFERENCE_KM if max_km is None else validate_radius(max_km)
    payload_columns = [
        name for name in targets.columns if name not in ("lat", "lon", *on)
    ]
    check_no_column_conflicts(points, [*payload_columns, "distance_km", RANK])
    search = NearestSearch(k, target_id, payload_columns, limit_km, penalty_km)
    probes = zones.with_position_columns(points, PROBE)
    targets = zones.with_position_columns(targets, TARGET).drop("lat", "lon")
    scan_threshold = _SCANNED_PER_RESULT * (k + 2)
    if (
        max_km is not None
        and _estimate_targets_per_cell(targets, max_km, on) <= scan_threshold
    ):
        neighbors = search.within_reach(
            zones.cell_join(probes, targets, max_km, on), key, how
        )
    elif on:
        pruned_targets = materialize(search.best_per_spot(targets, on))
        neighbors = search.within_bound(
            search.with_bound(probes, pruned_targets, on), pruned_targets, key, on, how
        )
    else:
        neighbors = search.by_region(points, targets, key, how)
    return neighbors.select(*quoted_columns(points), *search.answer)


def distance_to_each_kind(
    points: DataFrame,
    targets: DataFrame,
    category_column: str,
    max_km: float,
    *,
    key: Sequence[str],
) -> DataFrame:
    """Return the minimum ``distance_km`` per point and non-null target category within ``max_km``.

    A point with no such target gets one row with a null category and distance.
    """
    search = NearestSearch(
        1, category_column, [category_column], validate_radius(max_km)
    )

    def process_regular(join: BalancedJoin) -> DataFrame:
        sides = join.arrange_for_many(left_key=key)
        pairs = sides.join("left", zones.is_within_search_radius())
        min_chord = expr(f"min({PAIR_CHORD_SQL}) AS _chord")
        grouped = group_by_probe(pairs, sides, [*key, category_column], [min_chord])
        distance = expr(
            f"if(_chord IS NULL, NULL, {chord_to_km_sql('_chord')}) AS distance_km"
        )
        return grouped.select(*quoted_columns(points), category_column, distance)

    def process_hotspots(hotspots: Hotspots) -> DataFrame:
        """Run a separate nearest-neighbour search for each site and each category in its cell."""
        category_lookup = LookupTable(
            hotspots.targets.select(*hotspots.keys, category_column).distinct(),
            hotspots.keys,
        )
        searches = category_lookup.join(hotspots.sites).withColumnRenamed(
            SITE, "_origin"
        )
        searches = materialize(searches.withColumn(SITE, monotonically_increasing_id()))
        neighbors = search.in_crowd(
            Hotspots(searches, hotspots.targets, [*hotspots.keys, category_column])
        )
        site_mapping = searches.select(SITE, "_origin").hint("merge")
        return neighbors.join(site_mapping, SITE).withColumn(SITE, col("_origin"))

    targets = zones.with_position_columns(
        targets.dropna(subset=[category_column]), TARGET
    ).select(*TARGET, category_column)
    join = zones.cell_join(zones.with_position_columns(points, PROBE), targets, max_km)
    return process_probes(join, process_regular, process_hotspots)


def _estimate_targets_per_cell(
    targets: DataFrame, radius_km: float, on: Sequence[str]
) -> float:
    """Return the target-weighted mean number of targets per cell for a join at this radius."""
    cell = zones.containing_cell(radius_km * zones.CELL_RADII, TARGET.lat, TARGET.lon)
    cell_counts = targets.groupBy(*on, cell).count()
    return cell_counts.selectExpr(
        "coalesce(sum(double(count) * count) / sum(count), 0)"
    ).first()[0]
