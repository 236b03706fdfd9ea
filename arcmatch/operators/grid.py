"""Cell assignment, neighbour expansion and joins on a latitude/longitude grid.

A grid is defined by its cells per degree and its ring size: two points are a candidate pair if
their cell indices differ by at most the ring size on both axes. Longitude wraps; latitude does not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from arcmatch.functions import grid
from arcmatch.functions.sphere import validate_radii, is_valid_position
from arcmatch.operators.joins import distance_join, with_distance, within_radius
from arcmatch.operators.points import (
    LEFT_SOURCE,
    joint_extent,
    prefix_shared_columns,
    union_join_sides,
)
from arcmatch.plans.balance import BalancedJoin, LookupTable, ensure_parallelism
from arcmatch.plans.checkpoints import materialize_with_metric

_GRID_COLUMNS = ("cells_per_degree", "ring")
_HELPER_COLUMNS = ("_tile", "_y", "_x", "_other_y", "_other_x")
_LON_CELL_COUNT_SQL = grid.longitude_cell_count_sql("cells_per_degree")

# Chebyshev distance between the two cells of a pair, with longitude wraparound.
_X_DISTANCE_SQL = (
    f"least(abs(_x - _other_x), {_LON_CELL_COUNT_SQL} - abs(_x - _other_x))"
)
_CELL_DISTANCE_SQL = f"greatest(abs(_y - _other_y), {_X_DISTANCE_SQL})"
_IN_RING_SQL = f"{_CELL_DISTANCE_SQL} <= ring"


class GridJoin(NamedTuple):
    """Pairs with their ``cells_per_degree`` and ``ring``, and grids with a ``candidates`` count."""

    pairs: DataFrame
    grids: DataFrame


def assign_cells(points: DataFrame, cells_per_degree: float) -> DataFrame:
    """Filter to points with a valid position and add ``cell_y`` and ``cell_x``."""
    grid.validate_grid(cells_per_degree)
    return points.filter(is_valid_position()).withColumns(
        {
            "cell_y": grid.cell_y(cells_per_degree),
            "cell_x": grid.cell_x(cells_per_degree),
        }
    )


def with_cell_key(cells: DataFrame) -> DataFrame:
    """Add the ``cell_key`` label to rows that have cell indices."""
    return cells.withColumn("cell_key", grid.cell_key())


def expand_neighbors(cells: DataFrame, cells_per_degree: float, ring: int) -> DataFrame:
    """Replicate each row to every distinct cell within ``ring`` of its own, including its own."""
    grid.validate_grid(cells_per_degree, ring)
    lon_cell_count = round(360 * cells_per_degree)
    offsets = list(range(-ring, ring + 1))
    return (
        cells.withColumn("_north", explode(lit(offsets)))
        .withColumn("_east", explode(lit(offsets[:lon_cell_count])))
        .withColumn("cell_y", col("cell_y") + col("_north"))
        .withColumn("cell_x", pmod(col("cell_x") + col("_east"), lit(lon_cell_count)))
        .drop("_north", "_east")
    )


def choose_grids(
    extents: DataFrame,
    radii_km: Sequence[float],
    ladders: Sequence[str] = tuple(grid.LADDERS),
) -> DataFrame:
    """Select the tightest grid that covers the radius, for each extent, ladder and radius.

    An extent is a row with ``max_abs_lat``; a ladder is a named sequence of grid levels. Adds
    ``ladder``, ``radius_km``, ``cells_per_degree``, ``ring`` and ``step_km``. The last three are
    null if the extent is null or no level covers the radius, as happens near a pole.
    """

    def select_level(ladder: str) -> Column:
        level = grid.select_grid_level(ladder, "max_abs_lat", "radius_km")
        level_or_null = when(col("max_abs_lat").isNotNull(), level)
        return struct(lit(ladder).alias("ladder"), level_or_null.alias("rung"))

    return (
        ensure_parallelism(extents)
        .withColumn("radius_km", explode(lit(validate_radii(radii_km))))
        .select("*", inline(array(*map(select_level, ladders))))
        .select(*extents.columns, "ladder", "radius_km", "rung.*")
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    cells_per_degree: float,
    ring: int,
    *,
    on: Sequence[str] = (),
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Return each pair of points in neighbouring cells once, without filtering by distance."""
    grid.validate_grid(cells_per_degree, ring)
    grid_columns = {"cells_per_degree": lit(float(cells_per_degree)), "ring": lit(ring)}
    sides = (
        _with_cell_indices(side.filter(is_valid_position()).withColumns(grid_columns))
        for side in (left, right)
    )
    return (
        _tile_join(*sides, on, prefixes)
        .pairs(expr(_IN_RING_SQL))
        .drop(*_HELPER_COLUMNS, *_GRID_COLUMNS)
    )


def grid_distance_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    ladder: str,
    on: Sequence[str] = (),
) -> GridJoin:
    """Perform a distance join on the tightest grid of a ladder, chosen per ``on`` group.

    Groups with no suitable grid fall back to `distance_join` on latitude zones, not a cross join.
    """
    grids, fallback_group_count = materialize_with_metric(
        choose_grids(joint_extent(left, right, on), [radius_km], [ladder]),
        expr("count_if(ring IS NULL AND left_count > 0 AND right_count > 0)"),
    )
    expand_by_grid = _make_grid_expander(grids.select(*on, *_GRID_COLUMNS), on)
    left, right = (
        expand_by_grid(side.filter(is_valid_position())) for side in (left, right)
    )
    indexed_sides = [
        _with_cell_indices(side.filter("ring IS NOT NULL")) for side in (left, right)
    ]
    candidates = (
        _tile_join(*indexed_sides, on).pairs(expr(_IN_RING_SQL)).drop(*_HELPER_COLUMNS)
    )
    pairs = within_radius(with_distance(candidates), radius_km)
    if fallback_group_count:
        fallback_sides = left.filter("ring IS NULL"), right.filter("ring IS NULL").drop(
            *_GRID_COLUMNS
        )
        pairs = pairs.unionByName(distance_join(*fallback_sides, radius_km, on=on))
    points = union_join_sides(
        *(side.select(*on, *_GRID_COLUMNS, "_y", "_x") for side in indexed_sides)
    )
    return GridJoin(pairs, _with_candidate_counts(grids, points, on))


def count_candidates(
    left: DataFrame, right: DataFrame, grids: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add ``candidates`` to ``grids``: the number of pairs each grid would test in its group.

    Point pairs are never enumerated. Points are counted per cell, the cells are joined once per
    resolution, and the counts for all ring sizes are derived from that join. ``grids`` must come
    from `choose_grids` on the tables' `joint_extent`.
    """
    by_resolution = grids.filter("ring IS NOT NULL").groupBy(*on, "cells_per_degree")
    expand_by_grid = _make_grid_expander(
        by_resolution.agg(F.max("ring").alias("ring")), on
    )
    points = union_join_sides(
        *(side.select(*on, "lat", "lon") for side in (left, right))
    )
    return _with_candidate_counts(
        grids,
        _with_cell_indices(expand_by_grid(points.filter(is_valid_position()))),
        on,
    )


def _make_grid_expander(
    grids: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that replicates each point once per grid in its group."""
    if on:
        return LookupTable(grids, on).join
    # Without groups there is at most one row per resolution, so collecting is safe.
    grid_structs = [
        struct(lit(row.cells_per_degree).cast("double"), lit(row.ring).cast("int"))
        for row in grids.collect()
    ]
    grid_array = array(*grid_structs).cast(
        "ARRAY<STRUCT<cells_per_degree: DOUBLE, ring: INT>>"
    )
    return lambda points: points.select("*", inline(grid_array))


def _with_candidate_counts(
    grids: DataFrame, points: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``candidates``, given both sides' points indexed at every resolution of their group."""
    resolution_keys = [*on, "cells_per_degree"]
    by_cell = points.groupBy(*resolution_keys, "ring", "_y", "_x", "source")
    cell_counts = by_cell.agg(count("*").alias("points"))
    is_left = col("source") == LEFT_SOURCE
    # A tile has a bounded number of cells at any point density, so no skew handling is needed.
    tile_join = _tile_join(
        cell_counts.filter(is_left), cell_counts.filter(~is_left), resolution_keys
    )
    ring_sum_exprs = (
        f"sum(if(gap <= {ring}, pairs, 0))" for ring in range(grid.MAX_RING + 1)
    )
    ring_counts = (
        tile_join.left.join(tile_join.right.hint("merge"), tile_join.keys)
        .filter(_IN_RING_SQL)
        .selectExpr(
            "*", f"{_CELL_DISTANCE_SQL} AS gap", "left_points * right_points AS pairs"
        )
        .groupBy(resolution_keys)
        .agg(array(*map(expr, ring_sum_exprs)).alias("by_ring"))
    )
    grids_with_counts = grids.join(ring_counts, resolution_keys, "left")
    return grids_with_counts.select(
        *grids.columns, _resolve_candidate_count("by_ring[ring]")
    )


def _resolve_candidate_count(count_sql: str) -> Column:
    """Return the ``candidates`` column, using the cross join size where there is no grid."""
    total = expr(
        f"if(ring IS NULL, left_count * right_count, coalesce({count_sql}, 0))"
    )
    return total.alias("candidates")


def _with_cell_indices(points: DataFrame) -> DataFrame:
    """Add the cell indices ``_y`` and ``_x``, using each row's ``cells_per_degree``."""
    index_columns = {
        "_y": grid.cell_y("cells_per_degree"),
        "_x": grid.cell_x("cells_per_degree"),
    }
    return points.withColumns(index_columns)


def _tile_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> BalancedJoin:
    """Build an equi-join that includes each pair of rows within ``ring`` cells exactly once.

    Rows with equal ``on`` values must share a grid. Replicating a row to each cell of its ring
    would create up to 361 copies. The join key is instead a tile twice as wide as the whole ring,
    so a ring overlaps about two tiles.
    """
    tile_width = "(4 * ring + 2)"
    tiles_per_row = f"greatest({_LON_CELL_COUNT_SQL} DIV {tile_width}, 1)"

    def tile_row_sql(y: str) -> str:
        return f"floor(({y}) / {tile_width})"

    def tile_column_sql(x: str) -> str:
        return f"floor(({x}) * {tiles_per_row} / {_LON_CELL_COUNT_SQL})"

    def tile_key_sql(row: str, column: str) -> str:
        return f"coalesce({row} * {tiles_per_row} + pmod({column}, {tiles_per_row}), 0) AS _tile"

    west_column = tile_column_sql("_x - ring")
    east_column = (
        f"least({tile_column_sql('_x + ring')}, {west_column} + {tiles_per_row} - 1)"
    )
    explode_rows_sql = f"explode(sequence({tile_row_sql('_y - ring')}, {tile_row_sql('_y + ring')})) AS _row"
    left = left.selectExpr("*", tile_key_sql(tile_row_sql("_y"), tile_column_sql("_x")))
    right = (
        right.selectExpr("*", explode_rows_sql)
        .selectExpr("*", f"explode(sequence({west_column}, {east_column})) AS _column")
        .selectExpr("*", tile_key_sql("_row", "_column"))
        .drop("_row", "_column", *(name for name in _GRID_COLUMNS if name not in on))
        .withColumnsRenamed({"_y": "_other_y", "_x": "_other_x"})
    )
    join_keys = ["_tile", *on]
    return BalancedJoin(
        *prefix_shared_columns(left, right, prefixes, join_keys), join_keys
    )
