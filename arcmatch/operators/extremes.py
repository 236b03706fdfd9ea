"""Top-N closest pairs and most isolated points, pruned with distance upper bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    when,
)

from arcmatch.functions.sphere import (
    validate_radius,
    km_to_millimetres,
    is_valid_position,
)
from arcmatch.operators.joins import distance_join, preview_pairs
from arcmatch.operators.points import aggregate_by_position, prefix_columns
from arcmatch.plans import zones
from arcmatch.plans.balance import BalancedJoin, LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.ordered import top_per_group
from arcmatch.plans.ranking import BOUND_KM, RANK, NearestSearch
from arcmatch.plans.zones import PROBE, TARGET

# Number of candidates evaluated exactly in the first pass, as a multiple of the result size.
_CANDIDATE_FACTOR = 5


def closest_pairs(
    left: DataFrame, right: DataFrame, n: int, max_km: float, on: Sequence[str]
) -> DataFrame:
    """Return the ``n`` closest pairs within ``max_km`` per ``on`` group, ranked by ``pair_rank``.

    Ties are broken by both positions. Each group's join radius is limited to the distance that
    covers ``n`` candidate pairs found by sorting along a space-filling curve.
    """
    search = NearestSearch(1, "right_lat", [], validate_radius(max_km))
    capped_count = least(count("*"), lit(n)).alias("copies")

    def deduplicate_positions(
        points: DataFrame, side: zones.SideColumns, prefix: str
    ) -> DataFrame:
        unique_positions = zones.with_position_columns(
            materialize(aggregate_by_position(points, capped_count, by=on)), side
        )
        return prefix_columns(unique_positions, prefix, ["lat", "lon", "copies"])

    probes = deduplicate_positions(left, PROBE, "left_")
    targets = deduplicate_positions(right, TARGET, "right_")
    nth_bound = least(when(count("*") == n, F.max(BOUND_KM)), lit(search.limit_km))
    smallest_bounds = top_per_group(
        search.with_bound(probes, targets, on), on, [BOUND_KM], n
    )
    radius_lookup = LookupTable(
        smallest_bounds.groupBy(*on).agg(nth_bound.alias("_radius")), on
    )
    probes = radius_lookup.join(probes)
    targets = radius_lookup.join(targets)
    keyed_sides = zones.key_by_cell(
        zones.with_search_radius(probes, "_radius"), targets, "_radius"
    )
    pairs = BalancedJoin(*keyed_sides, [zones.CELL, *on]).pairs(
        zones.is_within_search_radius()
    )

    position_columns = ["left_lat", "left_lon", "right_lat", "right_lon"]
    sort_order = [km_to_millimetres("distance_km"), *position_columns]
    top_pairs = top_per_group(
        pairs.withColumn("distance_km", zones.pair_distance_km()), on, sort_order, n
    )
    exploded_pairs = top_pairs.selectExpr(
        "*", "explode(sequence(1, left_copies * right_copies)) AS copy"
    )
    ranked_pairs = top_per_group(exploded_pairs, on, ["rank", "copy"], n, "pair_rank")
    return ranked_pairs.select(*on, "pair_rank", *position_columns, "distance_km")


def closest_id_pairs(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    n: int,
    max_km: float,
) -> DataFrame:
    """Return both ids and ``distance_km`` for the ``n`` closest pairs within ``max_km``.

    Ties are broken by id. As in `closest_pairs`, the join radius is limited to cover ``n`` pairs.
    """
    search = NearestSearch(1, right_id, [], validate_radius(max_km))

    def select_candidates(points: DataFrame, id_column: str) -> DataFrame:
        valid_points = points.filter(is_valid_position()).select(
            id_column, "lat", "lon"
        )
        return materialize(
            top_per_group(valid_points, ["lat", "lon"], [id_column], n).drop("rank")
        )

    left = select_candidates(left, left_id)
    right = select_candidates(right, right_id)
    bounded_probes = search.with_bound(
        zones.with_position_columns(left, PROBE),
        zones.with_position_columns(right, TARGET),
        on=[],
    )
    bounds = [
        row[0] for row in bounded_probes.select(BOUND_KM).orderBy(BOUND_KM).take(n)
    ]
    pairs = distance_join(left, right, min([*bounds[n - 1 :], search.limit_km]))
    return preview_pairs(
        pairs.select(left_id, right_id, "distance_km"), [left_id, right_id], n
    )


def most_isolated(points: DataFrame, id_column: str, k: int, n: int) -> DataFrame:
    """Return the ``n`` points that are farthest from their ``k``-th nearest neighbour.

    The result has ``isolation_rank``, the id and ``isolation_km``; ties go to the smaller id. The
    neighbour search runs first for the points with the largest upper bounds, then for any remaining
    points whose bound could still place them in the top ``n``.
    """
    points = points.filter(is_valid_position()).select(id_column, "lat", "lon")
    # Co-located points are equally isolated, so only the first few per position affect the result.
    points = materialize(
        top_per_group(points, ["lat", "lon"], [id_column], max(n, k + 1))
    )
    targets = zones.with_position_columns(points.filter(col("rank") <= k + 1), TARGET)
    targets = targets.select(*TARGET, col(id_column).alias("_neighbor"))
    # Every point is its own nearest target, hence k + 1.
    search = NearestSearch(k + 1, "_neighbor", ["_neighbor"])
    bounded_probes = search.with_bound(
        zones.with_position_columns(points, PROBE), targets, on=[]
    )
    sort_order = [km_to_millimetres("isolation_km").desc(), col(id_column)]

    def rank_by_isolation(probes: DataFrame) -> DataFrame:
        neighbors = search.within_bound(
            probes, targets, [id_column], on=[], how="inner"
        )
        kth_neighbors = neighbors.filter(col(RANK) > k)
        isolation = kth_neighbors.select(
            id_column, col("distance_km").alias("isolation_km")
        )
        return materialize(isolation.orderBy(sort_order).limit(n))

    candidates = materialize(
        bounded_probes.orderBy(desc(BOUND_KM), id_column).limit(_CANDIDATE_FACTOR * n)
    )
    top_points = rank_by_isolation(candidates)
    remaining = bounded_probes.filter(
        col(BOUND_KM) >= top_points.agg(F.min("isolation_km")).first()[0]
    )
    remaining = remaining.join(
        broadcast(candidates.select(id_column)), id_column, "left_anti"
    )
    if not remaining.isEmpty():
        top_points = (
            top_points.union(rank_by_isolation(remaining)).orderBy(sort_order).limit(n)
        )
    rank = row_number().over(Window.orderBy(sort_order))
    return top_points.select(rank.alias("isolation_rank"), id_column, "isolation_km")
