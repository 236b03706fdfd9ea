"""Exact counts, sums, minima and maxima within a radius, without enumerating all pairs.

``radius_km`` and ``on`` behave as in `distance_join`, and points without a valid position or
radius are dropped. ``key`` names the columns that uniquely identify a point.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arcmatch.functions.names import quoted_columns
from arcmatch.functions.sphere import validate_radii, double_sql
from arcmatch.operators.measures import RING, Aggregation, Measure, count
from arcmatch.plans import zones
from arcmatch.plans.balance import BalancedJoin
from arcmatch.plans.crowds import (
    SITE,
    PROBE_COUNT,
    Hotspots,
    process_probes,
    group_by_probe,
)
from arcmatch.plans.ranking import NearestSearch
from arcmatch.plans.zones import PROBE, TARGET


def aggregate_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    measures: Mapping[str, Measure],
    *,
    key: Sequence[str],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per measure to ``points``, aggregated over the targets within the radius.

    With ``by``, return one row per point and distinct value of those target columns in range.
    """
    aggregation = Aggregation(measures, by)
    how = "inner" if by else "left"

    def process_regular(join: BalancedJoin) -> DataFrame:
        sides = join.arrange_for_many(left_key=key)
        pairs = aggregation.evaluate(sides.join(how, zones.is_within_search_radius()))
        grouped = group_by_probe(pairs, sides, [*key, *by], aggregation.merged())
        return grouped.select(*quoted_columns(points), *by, *measures)

    join = aggregation.join(points, targets, radius_km, on)
    return aggregation.with_defaults(
        process_probes(join, process_regular, aggregation.in_crowd, how)
    )


def summarise_kinds_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    measures: Mapping[str, Measure],
    summary_exprs: Mapping[str, Column],
    *,
    key: Sequence[str],
    by: Sequence[str],
    using: Sequence[str] = (),
) -> DataFrame:
    """Roll up the per-``by`` rows of `aggregate_within` into one row per point.

    ``summary_exprs`` may reference ``by``, the measures and the point columns in ``using``. For a
    point with no targets, their input is one row of nulls. Co-located points in a hotspot share a
    single computation.
    """
    aggregation = Aggregation(measures, by)
    aggregates = [column.alias(name) for name, column in summary_exprs.items()]

    def process_regular(join: BalancedJoin) -> DataFrame:
        sides = join.arrange_for_many(left_key=key)
        pairs = aggregation.evaluate(
            sides.join("left", zones.is_within_search_radius())
        )
        category_measures = group_by_probe(
            pairs, sides, [*key, *by], aggregation.merged()
        )
        return group_by_probe(category_measures, sides, key, aggregates).select(
            *quoted_columns(points), *summary_exprs
        )

    def process_hotspots(hotspots: Hotspots) -> DataFrame:
        category_measures = aggregation.in_crowd(hotspots).hint("merge")
        sites = hotspots.sites.select(SITE, *using)
        return (
            sites.join(category_measures, SITE, "left").groupBy(SITE).agg(*aggregates)
        )

    join = aggregation.join(points, targets, radius_km)
    return process_probes(join, process_regular, process_hotspots, also=using)


def count_by_radius(
    points: DataFrame,
    targets: DataFrame,
    radii_km: Iterable[float],
    *,
    key: Sequence[str],
) -> DataFrame:
    """Count ``neighbors`` for each point and ``radius_km``, using a single join."""
    radius_by_column = {
        f"_within_{index}": radius
        for index, radius in enumerate(validate_radii(radii_km))
    }
    measures = {
        name: count(within_km=radius) for name, radius in radius_by_column.items()
    }
    stack_args = ", ".join(
        f"{double_sql(radius)}, {name}" for name, radius in radius_by_column.items()
    )
    wide_counts = aggregate_within(
        points, targets, max(radius_by_column.values()), measures, key=key
    )
    unpivot_sql = (
        f"stack({len(radius_by_column)}, {stack_args}) AS (radius_km, neighbors)"
    )
    return wide_counts.selectExpr(*quoted_columns(points), unpivot_sql)


def having_neighbor(
    points: DataFrame, targets: DataFrame, radius_km: float | str
) -> DataFrame:
    """Return the points with at least one target within the radius (left semi join)."""
    return _filter_by_neighbor(points, targets, radius_km, "left_semi")


def lacking_neighbor(
    points: DataFrame, targets: DataFrame, radius_km: float | str
) -> DataFrame:
    """Return the points with no target within the radius (left anti join)."""
    return _filter_by_neighbor(points, targets, radius_km, "left_anti")


def compute_partial_aggregates(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    measures: Mapping[str, Measure],
    *,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    ring_edges_km: Sequence[float] = (),
    cell_radii: float = zones.CELL_RADII,
    pooled: bool = False,
) -> DataFrame:
    """Return partial aggregates of the targets around each point, for totals over many points.

    Every target within the radius of a point contributes to exactly one row. Each row has the point
    columns, the target columns ``by``, the measures, and `RING`: the number of ascending
    ``ring_edges_km`` that its targets lie beyond.

    With ``pooled``, a row may cover many points, and only their ``on`` columns are kept.
    """
    aggregation = Aggregation(measures, by, ring_edges_km)

    def process_regular(join: BalancedJoin) -> DataFrame:
        pairs = aggregation.evaluate(join.pairs(zones.is_within_search_radius()))
        if pooled:
            return pairs.groupBy(*on, *by, RING).agg(*aggregation.merged())
        return pairs.select(*quoted_columns(points), *by, *measures, RING)

    def process_hotspots(hotspots: Hotspots) -> DataFrame:
        partial_aggregates = aggregation.in_crowd(hotspots, RING)
        if not pooled:
            return partial_aggregates
        sum_columns = (
            name for name, measure in measures.items() if measure.merge == "sum"
        )
        return partial_aggregates.withColumns(
            {name: col(name) * col(PROBE_COUNT) for name in sum_columns}
        )

    join = aggregation.join(points, targets, radius_km, on, cell_radii)
    return process_probes(
        join, process_regular, process_hotspots, "inner", pooled=pooled
    )


def count_pairs_by_ring(
    left: DataFrame,
    right: DataFrame,
    radii_km: Iterable[float],
    *,
    on: Sequence[str] = (),
) -> DataFrame:
    """Count ``pairs``, grouped by ``on`` and `RING`.

    A pair's ring is the index of the smallest radius that contains it. Empty rings are omitted.
    """
    *edges_km, radius_km = validate_radii(radii_km)
    left = left.select(*on, "lat", "lon")
    measures = {"pairs": count()}
    partial_counts = compute_partial_aggregates(
        left, right, radius_km, measures, on=on, ring_edges_km=edges_km, pooled=True
    )
    return partial_counts.groupBy(*on, RING).agg(F.sum("pairs").alias("pairs"))


def _filter_by_neighbor(
    points: DataFrame, targets: DataFrame, radius_km: float | str, how: str
) -> DataFrame:
    def process_regular(join: BalancedJoin) -> DataFrame:
        return (
            join.arrange()
            .join(how, zones.is_within_search_radius())
            .select(quoted_columns(points))
        )

    def process_hotspots(hotspots: Hotspots) -> DataFrame:
        """Look up only the nearest target, which is much faster than counting all in range."""
        matched_sites = (
            NearestSearch(1, TARGET.lat, []).in_crowd(hotspots).hint("merge")
        )
        return hotspots.sites.select(SITE).join(matched_sites, SITE, how)

    targets = zones.with_position_columns(targets, TARGET).select(*TARGET)
    join = zones.cell_join(
        zones.with_position_columns(points, PROBE), targets, radius_km
    )
    return process_probes(join, process_regular, process_hotspots, "inner")
