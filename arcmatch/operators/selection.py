"""Select subsets of points: spatial thinning, greedy maximum coverage and stratified sampling.

The two greedy algorithms are sequential by definition. They are computed exactly in a few parallel
passes, because each decision depends only on higher-ranked points nearby (Blelloch, Fineman and
Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on Average", 2012).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from arcmatch.functions.sphere import validate_radius, chord_of, is_valid_position
from arcmatch.kernels.tiles import find_guaranteed_survivors
from arcmatch.operators.grid import assign_cells
from arcmatch.operators.measures import at_smallest, count, smallest
from arcmatch.operators.neighborhood import (
    aggregate_within,
    having_neighbor,
    lacking_neighbor,
)
from arcmatch.operators.points import union_points
from arcmatch.plans import zones
from arcmatch.plans.balance import PreparedJoinSides
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import HOTSPOT_ROWS
from arcmatch.plans.ordered import top_per_group, with_sort_key
from arcmatch.plans.zones import CELL, PROBE, TARGET

# Tile widths, in radii, that thinning cycles through: wide for sparse points and long dependency
# chains, narrow for dense areas. Their boundaries differ, so no point stays undecided on one.
_TILE_RADII = (400.0, 48.0, 55.0)

# Top-ranked candidates evaluated at once in a pass. Spark applies limits up to this in every task.
_MAX_TOP_CANDIDATES = 1000


def thin_points(
    points: DataFrame, id_column: str, order: Sequence[Column | str], radius_km: float
) -> DataFrame:
    """Greedily keep each point, ranked by ``order``, unless a kept point lies within the radius.

    Returns every valid point's id and ``kept_id``: its own id if it is kept, and otherwise that of
    the highest-ranked kept point within the radius.
    """
    radius_km = validate_radius(radius_km)
    ranked = with_sort_key(
        points.filter(is_valid_position()), [*order, id_column], "priority"
    )
    undecided = ranked.select(col(id_column).alias("kept_id"), "lat", "lon", "priority")
    kept_batches = []
    for tile_radii in itertools.cycle(_TILE_RADII):
        tile_km = tile_radii * max(radius_km, 0.01)
        kept_batches.append(
            materialize(_thin_within_tiles(undecided, radius_km, tile_km))
        )
        undecided = materialize(
            lacking_neighbor(undecided, kept_batches[-1], radius_km)
        )
        if undecided.isEmpty():
            break

    points = ranked.select(id_column, "lat", "lon")
    measures = {
        "priority": smallest("priority"),
        "kept_id": at_smallest("kept_id", "priority"),
    }
    assigned = aggregate_within(
        points, union_points(*kept_batches), radius_km, measures, key=[id_column]
    )
    return assigned.select(id_column, "kept_id")


def greedy_cover(
    sites: DataFrame,
    id_column: str,
    demand: DataFrame,
    radius_km: float,
    max_picks: int,
) -> DataFrame:
    """Greedily pick up to ``max_picks`` sites, each covering the most uncovered demand points.

    Ties are broken by the smaller id. Returns ``pick_number``, the id, ``newly_covered`` and
    ``total_covered``.
    """
    if max_picks < 1:
        raise ValueError(f"at least one pick is needed, got {max_picks!r}")
    gain_order = [desc("gain"), col(id_column)]
    candidates = sites.filter(is_valid_position()).select(id_column, "lat", "lon")
    uncovered = demand.filter(is_valid_position()).select("lat", "lon")
    selected_batches, demand_pruned = [], False
    for _ in range(max_picks):
        measures = {"gain": count()}
        gains = aggregate_within(
            candidates, uncovered, radius_km, measures, key=[id_column]
        )
        gains = materialize(gains.filter("gain > 0"))
        batch = materialize(_select_non_conflicting_sites(gains, id_column, radius_km))
        selected_batches.append(batch)
        selected = union_points(*selected_batches).orderBy(gain_order).limit(max_picks)

        # Gains never increase, so once all picks are filled, sites with a lower gain can be pruned.
        num_selected, min_gain = selected.agg(F.count("*"), F.min("gain")).first()
        gains = (
            gains.filter(col("gain") >= min_gain)
            if num_selected == max_picks
            else gains
        )
        candidates = gains.join(broadcast(batch), id_column, "left_anti").drop("gain")
        if candidates.isEmpty():
            break
        uncovered = lacking_neighbor(uncovered, batch, radius_km)
        if num_selected == max_picks and not demand_pruned:
            uncovered = having_neighbor(uncovered, candidates, radius_km)
            demand_pruned = True
        uncovered = materialize(uncovered)

    pick_window = Window.orderBy(gain_order)
    return selected.select(
        row_number().over(pick_window).alias("pick_number"),
        id_column,
        col("gain").alias("newly_covered"),
        F.sum("gain").over(pick_window).alias("total_covered"),
    )


def sample_by_cell(
    points: DataFrame,
    id_column: str,
    cells_per_degree: float,
    per_cell: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_cell`` points per grid cell, with a ``weight`` that sums to its count.

    The sample is deterministic: it depends only on the seed and the ids.
    """
    cell_keys = ["cell_y", "cell_x"]
    with_cells = assign_cells(points, cells_per_degree)
    sample_hash = xxhash64(lit(seed).cast("long"), id_column)
    sampled = top_per_group(with_cells, cell_keys, [sample_hash, id_column], per_cell)
    weight = F.count("*") / least(F.count("*"), lit(per_cell))
    weights = with_cells.groupBy(cell_keys).agg(weight.alias("weight"))
    return sampled.join(weights, cell_keys).select(*with_cells.columns, "weight")


def _thin_within_tiles(
    undecided: DataFrame, radius_km: float, tile_km: float
) -> DataFrame:
    """Return the points that are certain to be kept, using only their tile and its margin.

    A dense tile evaluates only its highest-ranked points. Their outcome does not depend on the
    others, which are either suppressed by them or deferred to the next pass.
    """
    spark = undecided.sparkSession
    chord = chord_of(radius_km)
    columns, axes = undecided.columns, TARGET.vector

    def thin_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("priority")
        vectors = np.array([tile[axis].to_numpy() for axis in axes])
        return tile.select(columns).filter(
            find_guaranteed_survivors(vectors, tile["at_home"].to_numpy(), chord)
        )

    replicated = zones.replicate_to_cells(
        zones.with_position_columns(undecided, TARGET), radius_km, tile_km
    )
    in_own_cell = col(CELL) == zones.containing_cell(tile_km)
    return (
        top_per_group(
            replicated,
            [CELL],
            ["priority"],
            min(HOTSPOT_ROWS.of(spark), _MAX_TOP_CANDIDATES),
        )
        .select(*columns, *axes, CELL, in_own_cell.alias("at_home"))
        .groupBy(CELL)
        .applyInArrow(thin_tile, undecided.schema)
    )


def _select_non_conflicting_sites(
    gains: DataFrame, id_column: str, radius_km: float
) -> DataFrame:
    """Return top sites that cannot share demand with a higher-ranked one, so their gain is final.

    A site's outcome depends only on the sites ranked above it, so the top of the ranking can be
    evaluated on its own. The remaining sites stay candidates for the next pass.
    """
    sort_key = struct((-col("gain")).alias("loss"), id_column)
    ranking = gains.withColumn("standing", sort_key).orderBy("standing")
    top_sites = materialize(ranking.limit(_MAX_TOP_CANDIDATES))
    targets = zones.with_position_columns(top_sites, TARGET).selectExpr(
        *TARGET, "standing AS better"
    )
    overlap_join = zones.cell_join(
        zones.with_position_columns(top_sites, PROBE),
        targets,
        2 * radius_km * (1 + 1e-9),
    )
    is_outranked = expr("better < standing") & zones.is_within_search_radius()
    sides = PreparedJoinSides(
        overlap_join.left, overlap_join.right, overlap_join.keys, "broadcast"
    )
    return sides.join("left_anti", is_outranked).select(gains.columns)
