"""Lat/lon grid expressions, and the ladders (sets of grid levels) used to pick a safe resolution.

``cells_per_degree`` is either a number or the name of a numeric column.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arcmatch.functions.sphere import double_sql, chord_to_km_sql


class GridLevel(NamedTuple):
    """A grid resolution and the number of rings of neighbouring cells to search."""

    cells_per_degree: float
    ring: int

    @property
    def degrees(self) -> float:
        return self.ring / self.cells_per_degree


# Cells per degree at every resolution, from 10-degree cells down to cells of about 11 m.
RESOLUTIONS = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

# The coarse ladder (7 levels) keeps rings small; the fine one (46) fits the radius more tightly.
LADDERS = {
    "coarse": (GridLevel(1.0, 2), *(GridLevel(m, 1) for m in RESOLUTIONS)),
    "fine": (
        GridLevel(0.1, 1),
        *(GridLevel(m, k) for m in RESOLUTIONS[1:] for k in range(1, 10)),
    ),
}

MAX_RING = max(level.ring for levels in LADDERS.values() for level in levels)

# Variant name used for each ladder in run records and reports.
VARIANTS = {"coarse": "version1", "fine": "version2"}


def validate_grid(cells_per_degree: float, ring: int = 0) -> None:
    """Raise ``ValueError`` unless cells divide 360 degrees evenly and ``ring`` is an int >= 0."""
    n_cells = 360 * cells_per_degree
    if not (
        1 <= n_cells < math.inf and math.isclose(n_cells, round(n_cells), rel_tol=1e-12)
    ):
        raise ValueError(
            f"360 * cells_per_degree must be a positive whole number, got {n_cells!r}"
        )
    if not isinstance(ring, int) or ring < 0:
        raise ValueError(
            f"the ring must be a whole number of cells, zero or more, got {ring!r}"
        )


def longitude_cell_count_sql(cells_per_degree: float | str) -> str:
    """Return SQL for the number of cells in 360 degrees of longitude."""
    return f"floor({double_sql(cells_per_degree)} * 360 + 0.5D)"


def cell_y(cells_per_degree: float | str) -> Column:
    return expr(f"floor(lat * {double_sql(cells_per_degree)})")


def cell_x(cells_per_degree: float | str) -> Column:
    """Return the cell index east of the prime meridian. Longitudes 180 and -180 share a cell."""
    unwrapped = f"floor(lon * {double_sql(cells_per_degree)})"
    return expr(f"pmod({unwrapped}, {longitude_cell_count_sql(cells_per_degree)})")


def cell_key() -> Column:
    """Return a display label such as ``-1|3599``. Joins use the two integer indices instead."""
    return expr("concat(string(cell_y), '|', string(cell_x))")


def select_grid_level(ladder: str, max_abs_lat: str, radius_km: str) -> Column:
    """Return the smallest grid level whose step strictly exceeds the radius, or null if none does.

    The step is measured between two points at ``max_abs_lat``, where a degree of longitude is
    shortest. The result is a struct of ``cells_per_degree``, ``ring`` and ``step_km``.
    """
    if ladder not in LADDERS:
        raise ValueError(f"unknown ladder {ladder!r}; choose from {sorted(LADDERS)}")
    sorted_levels = sorted(LADDERS[ladder], key=lambda level: level.degrees)
    levels_sql = ", ".join(f"struct({m}D AS m, {k} AS k)" for m, k in sorted_levels)
    step_km = chord_to_km_sql(
        f"2 * cos(radians({max_abs_lat})) * sin(radians(r.k / r.m) / 2)"
    )
    smallest_level = (
        f"slice(filter(array({levels_sql}), r -> {step_km} > {radius_km}), 1, 1)"
    )
    level_struct = f"struct(r.m AS cells_per_degree, r.k AS ring, {step_km} AS step_km)"
    return expr(f"get(transform({smallest_level}, r -> {level_struct}), 0)")
