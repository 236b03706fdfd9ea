"""Convert a distance predicate into an equi-join key.

The globe is divided into latitude bands, and each band into roughly square cells (after Gray,
Nieto-Santisteban and Szalay, "The Zones Algorithm", 2006). One side of a join, the probes, is keyed
by the containing cell. The other, the targets, is replicated to every cell within the search
radius. A probe therefore finds each of its matches exactly once in a single cell, even across the
antimeridian or a pole.

Both sides store their position and its unit vector in hidden columns, so that candidates can be
rejected without any trigonometry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from arcmatch.functions.sphere import (
    CHORD_TOLERANCE,
    HALF_CIRCUMFERENCE_KM,
    KM_PER_DEGREE,
    validate_radius,
    chord_of,
    km_to_chord_sql,
    double_sql,
    haversine_km,
    unit_vector_sql,
    is_valid_position,
    is_valid_radius,
)
from arcmatch.plans.balance import BalancedJoin
from arcmatch.plans.limits import get_broadcast_threshold


class SideColumns(NamedTuple):
    """The names of one join side's hidden position columns."""

    lat: str
    lon: str
    x: str
    y: str
    z: str

    @property
    def vector(self) -> tuple[str, str, str]:
        return self.x, self.y, self.z


PROBE = SideColumns(*(f"_probe_{field}" for field in SideColumns._fields))
TARGET = SideColumns(*(f"_target_{field}" for field in SideColumns._fields))
CELL = "_cell"
SEARCH_RADIUS_KM = "_reach_km"
SEARCH_RADIUS_CHORD = "_reach_chord"
HIDDEN_COLUMNS = (*PROBE, *TARGET, CELL, SEARCH_RADIUS_KM, SEARCH_RADIUS_CHORD)

# Cells this many radii wide give a target replication factor of 2.25. A shuffled row costs as much
# as a hundred rejected candidates, so narrower cells only pay off in hotspots.
CELL_RADII = 4.0

# Cells are at least a metre wide, so that band and column indices fit in 26 bits each.
_MIN_CELL_DEGREES = 1e-5
_INDEX_RANGE = 1 << 26

# Per-row radii are joined in tiers, each covering radii up to this multiple of the previous tier.
_TIER_RATIO = 8

# Deliberately overestimates the size of a broadcast cell id, so only short lists are broadcast.
_BYTES_PER_LISTED_CELL = 1024


def length_sql(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


# Chord length between probe and target: cheap to compute, and monotonic in their distance.
PAIR_CHORD_SQL = length_sql(
    [f"{p} - {t}" for p, t in zip(PROBE.vector, TARGET.vector, strict=True)]
)


def pair_distance_km() -> Column:
    return haversine_km(PROBE.lat, PROBE.lon, TARGET.lat, TARGET.lon)


def is_within_search_radius() -> Column:
    """Test ``pair_distance_km() <= radius`` exactly, using the haversine only near the boundary."""
    possibly_within = expr(
        f"{PAIR_CHORD_SQL} <= {SEARCH_RADIUS_CHORD} + {CHORD_TOLERANCE}"
    )
    definitely_within = expr(
        f"{PAIR_CHORD_SQL} < {SEARCH_RADIUS_CHORD} - {CHORD_TOLERANCE}"
    )
    return possibly_within & (
        definitely_within | (pair_distance_km() <= col(SEARCH_RADIUS_KM))
    )


def with_position_columns(points: DataFrame, side: SideColumns) -> DataFrame:
    """Keep the rows with a valid ``lat`` and ``lon``, and add the side's hidden columns."""
    values = ("double(lat)", "double(lon)", *unit_vector_sql())
    position_exprs = (
        f"{_non_null_sql(value)} AS {name}"
        for name, value in zip(side, values, strict=True)
    )
    return points.filter(is_valid_position()).selectExpr("*", *position_exprs)


def with_search_radius(probes: DataFrame, radius_km: float | str) -> DataFrame:
    """Set each probe's search radius, both in kilometres and as a chord length."""
    km_sql = _non_null_sql(f"double({double_sql(radius_km)})")
    chord_sql = _non_null_sql(km_to_chord_sql(km_sql))
    return probes.withColumns(
        {SEARCH_RADIUS_KM: expr(km_sql), SEARCH_RADIUS_CHORD: expr(chord_sql)}
    )


def cell_join(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    on: Sequence[str] = (),
    *,
    cell_radii: float = CELL_RADII,
    finest_tier_km: float = 1 / 64,
) -> BalancedJoin:
    """Build a join on cell and ``on`` that includes every probe-target pair within the radius.

    Both sides must have position columns. ``radius_km`` may be a SQL expression over the probes,
    in which case probes without a valid radius are dropped. It may also name one of the ``on``
    columns, which must then hold valid radii.
    """
    if radius_km in on:
        keyed_sides = key_by_cell(
            with_search_radius(probes, radius_km), targets, radius_km, cell_radii
        )
    elif isinstance(radius_km, str):
        probes = with_search_radius(
            probes.filter(is_valid_radius(radius_km)), radius_km
        )
        return _join_by_tier(probes, targets, [CELL, *on], finest_tier_km, cell_radii)
    else:
        probes = with_search_radius(probes, validate_radius(radius_km))
        keyed_sides = key_by_cell(probes, targets, radius_km, cell_radii)
    return BalancedJoin(*keyed_sides, [CELL, *on])


def key_by_cell(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    cell_radii: float = CELL_RADII,
    grid_number: str = "0",
) -> tuple[DataFrame, DataFrame]:
    """Add the `CELL` join key to probes and targets that have position columns.

    ``radius_km`` is a constant, or a column with the same value on both sides.
    """
    cell_km = f"{double_sql(radius_km)} * {double_sql(cell_radii)}"
    probe_cell = containing_cell(cell_km, PROBE.lat, PROBE.lon, grid_number)
    return probes.withColumn(CELL, probe_cell), replicate_to_cells(
        targets, radius_km, cell_km, grid_number
    )


def containing_cell(
    cell_km: float | str, lat: str = "lat", lon: str = "lon", grid_number: str = "0"
) -> Column:
    """Return the id of the cell of the given width that contains a valid position."""
    cell_degrees = _cell_degrees_sql(cell_km)
    band = f"floor(({lat} + 90) / {cell_degrees})"
    column_count = _column_count_sql(band, cell_degrees)
    return expr(
        _cell_id_sql(
            grid_number, band, _column_index_sql(lon, column_count), column_count
        )
    )


def replicate_to_cells(
    targets: DataFrame,
    radius_km: float | str,
    cell_km: float | str,
    grid_number: str = "0",
) -> DataFrame:
    """Replicate each target to every cell that intersects the bounding box of its search circle."""
    lat = TARGET.lat
    lon = TARGET.lon
    cell_degrees = _cell_degrees_sql(cell_km)
    radius_degrees = (
        f"least({double_sql(radius_km)} / {KM_PER_DEGREE}D * (1 + 1e-9) + 1e-9, 180)"
    )
    lon_delta = (
        f"degrees(asin(least(sin(radians({radius_degrees})) / cos(radians({lat})), 1)))"
    )
    south = f"floor(greatest({lat} + 90 - {radius_degrees}, 0) / {cell_degrees})"
    north = f"floor(least({lat} + 90 + {radius_degrees}, 180) / {cell_degrees})"
    west = _column_index_sql(f"{lon} - _half_width", "_columns")
    east = f"least({_column_index_sql(f'{lon} + _half_width', '_columns')}, {west} + _columns - 1)"
    return (
        targets.selectExpr(
            "*",
            f"if(abs({lat}) + {radius_degrees} >= 90, 180, {lon_delta}) AS _half_width",
        )
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
        .selectExpr("*", f"{_column_count_sql('_band', cell_degrees)} AS _columns")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS _column")
        .withColumn(
            CELL, expr(_cell_id_sql(grid_number, "_band", "_column", "_columns"))
        )
        .drop("_half_width", "_band", "_columns", "_column")
    )


def clique_cell(diameter_km: float) -> dict[str, Column]:
    """Return the key columns of a cube in which any two positions are within ``diameter_km``."""
    edge_length = double_sql(max(chord_of(diameter_km) / math.sqrt(3) * 0.99, 1e-18))
    axes = zip("xyz", unit_vector_sql(), strict=True)
    return {
        f"_cube_{axis}": expr(_non_null_sql(f"floor({coord} / {edge_length})"))
        for axis, coord in axes
    }


def _join_by_tier(
    probes: DataFrame,
    targets: DataFrame,
    keys: list[str],
    finest_km: float,
    cell_radii: float,
) -> BalancedJoin:
    """Assign each probe a grid tier by search radius, so a huge radius does not slow the others.

    Targets are replicated to each tier in use, of which there can only be a few. If there are few
    probes, replicas in cells without a probe are dropped before the shuffle. A single pass over
    the probes finds both the active tiers and the skewed cells.
    """
    finest_km = double_sql(finest_km)
    clamped_radius = (
        f"least(greatest({SEARCH_RADIUS_KM}, {finest_km}), {HALF_CIRCUMFERENCE_KM}D)"
    )
    tier = _non_null_sql(
        f"ceil(log({_TIER_RATIO}, {clamped_radius} / {finest_km}) - 1e-12)"
    )
    probes = probes.selectExpr("*", f"{tier} AS _tier")

    def key_by_tiers(tier_mask: int) -> tuple[DataFrame, DataFrame]:
        tiers = ", ".join(
            f"{n}L" for n in range(tier_mask.bit_length()) if tier_mask >> n & 1
        )
        sides = (
            side.selectExpr("*", f"pow({_TIER_RATIO}, _tier) * {finest_km} AS _tier_km")
            for side in (
                probes,
                targets.selectExpr("*", f"explode(array({tiers})) AS _tier"),
            )
        )
        return key_by_cell(*sides, "_tier_km", cell_radii, grid_number="_tier")

    # A probe's join key does not depend on which tiers the targets are replicated to.
    profiling_join = BalancedJoin(*key_by_tiers(1), keys)
    profile = profiling_join.profile(
        profiling_join.left.select(*keys, "_tier"), "shiftleft(1L, int(_tier))"
    )
    left, right = (
        side.drop("_tier", "_tier_km") for side in key_by_tiers(profile.flags or 1)
    )
    if profile.total_rows * _BYTES_PER_LISTED_CELL <= get_broadcast_threshold(
        probes.sparkSession
    ):
        right = right.join(broadcast(left.select(CELL)), CELL, "left_semi")
    return BalancedJoin(left, right, keys, profile)


def _cell_degrees_sql(cell_km: float | str) -> str:
    return f"least(greatest({double_sql(cell_km)} / {KM_PER_DEGREE}D, {_MIN_CELL_DEGREES}), 360)"


def _column_count_sql(band: str, cell_degrees: str) -> str:
    return f"greatest(floor(sin(radians(({band} + 0.5D) * {cell_degrees})) * 360 / {cell_degrees}), 1)"


def _column_index_sql(lon: str, column_count: str) -> str:
    return f"floor(({lon} + 180) / 360 * {column_count})"


def _cell_id_sql(
    grid_number: str, band: str, column_index: str, column_count: str
) -> str:
    row_index = f"{grid_number} * {_INDEX_RANGE}L + {band}"
    return _non_null_sql(
        f"({row_index}) * {_INDEX_RANGE}L + pmod({column_index}, {column_count})"
    )


def _non_null_sql(value: str) -> str:
    """Mark a value as non-null. Otherwise Spark computes it twice, once for an inferred filter."""
    return f"coalesce({value}, 0)"
