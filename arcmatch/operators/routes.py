"""Point-to-line distance joins: find the points along great-circle routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, when

from arcmatch.functions.names import check_no_column_conflicts, quoted_columns
from arcmatch.functions.sphere import (
    CHORD_TOLERANCE,
    EARTH_RADIUS_KM,
    validate_radius,
    haversine_km,
    unit_vector_sql,
    is_valid_position,
)
from arcmatch.kernels.corridors import RouteSearch
from arcmatch.plans import zones
from arcmatch.plans.balance import row_hash, ensure_parallelism
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import TASK_PAIRS
from arcmatch.plans.regions import Regions
from arcmatch.plans.zones import PROBE, length_sql

# Approximate speedup of searching a region over evaluating all its pairs in a join.
_TILE_SPEEDUP = 30

# A route's orthonormal basis: its start, its initial heading, and the pole of its great circle.
_START, _HEADING, _POLE = (
    [f"_{name}_{axis}" for axis in "xyz"] for name in ("a", "b", "c")
)


def join_points_to_routes(
    points: DataFrame, routes: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every route within the radius, adding their minimum ``distance_km``.

    A route is the shorter great-circle arc from ``from_lat``, ``from_lon`` to ``to_lat``,
    ``to_lon``. A route with equal endpoints is treated as a point. Routes with antipodal or invalid
    endpoints are dropped.

    Points are partitioned into regions, and a route is replicated only to the regions it passes. It
    is thus shuffled a few times rather than once per segment, and yields few false candidates.
    """
    check_no_column_conflicts(points, [*routes.columns, "distance_km"])
    search = RouteSearch(
        validate_radius(radius_km), (_START, _HEADING, _POLE), "_angle", PROBE[:2]
    )
    regions = Regions(points.filter(is_valid_position()), ["lat", "lon"])
    route_regions = materialize(
        regions.visiting(_with_route_basis(ensure_parallelism(routes)), search.regions)
    )
    tile_rows = max(
        TASK_PAIRS.of(points.sparkSession) * _TILE_SPEEDUP // regions.region_rows, 1
    )
    position = {PROBE.lat: expr("double(lat)"), PROBE.lon: expr("double(lon)")}
    pairs = regions.search(
        route_regions, search.pairs, tile_rows, row_hash(route_regions), position
    )
    pairs = zones.with_position_columns(pairs, PROBE)

    along_track_angle = expr(
        f"atan2({_dot(PROBE.vector, _HEADING)}, {_dot(PROBE.vector, _START)})"
    )
    projects_onto_arc = (along_track_angle > 0) & (along_track_angle < col("_angle"))
    cross_track_km = (
        expr(f"asin(least(abs({_dot(PROBE.vector, _POLE)}), 1))") * EARTH_RADIUS_KM
    )
    to_start_km, to_end_km = (
        haversine_km(f"{end}_lat", f"{end}_lon", *PROBE[:2]) for end in ("from", "to")
    )
    distance = least(to_start_km, to_end_km, when(projects_onto_arc, cross_track_km))
    matches = pairs.filter(distance <= radius_km)
    return matches.select(
        *quoted_columns(points), *quoted_columns(routes), distance.alias("distance_km")
    )


def _with_route_basis(routes: DataFrame) -> DataFrame:
    """Add each route's basis vectors and arc ``_angle``. Zero-length routes have only a start."""

    def with_exprs(
        df: DataFrame, names: Sequence[str], exprs: Sequence[str]
    ) -> DataFrame:
        return df.withColumns(dict(zip(names, map(expr, exprs), strict=True)))

    start = unit_vector_sql("from_lat", "from_lon")
    end = unit_vector_sql("to_lat", "to_lon")
    sum_norm = length_sql([f"{a} + {b}" for a, b in zip(start, end, strict=True)])
    is_valid = is_valid_position("from_lat", "from_lon") & is_valid_position(
        "to_lat", "to_lon"
    )
    routes = with_exprs(
        routes.filter(is_valid & expr(f"{sum_norm} > {CHORD_TOLERANCE}")), _START, start
    )
    # Derive the pole from the difference of the endpoints, which stays accurate for short routes.
    routes = with_exprs(
        routes, _HEADING, [f"{b} - {a}" for a, b in zip(_START, end, strict=True)]
    )
    chord = length_sql(_HEADING)
    angle = f"if({chord} > {CHORD_TOLERANCE}, 2 * atan2({chord}, {sum_norm}), 0)"
    routes = with_exprs(routes, [*_POLE, "_angle"], [*_cross(_START, _HEADING), angle])
    routes = with_exprs(
        routes, _POLE, [f"if(_angle > 0, {c} / {length_sql(_POLE)}, 0)" for c in _POLE]
    )
    return with_exprs(routes, _HEADING, _cross(_POLE, _START))


def _dot(a: Sequence[str], b: Sequence[str]) -> str:
    return " + ".join(f"{x} * {y}" for x, y in zip(a, b, strict=True))


def _cross(a: Sequence[str], b: Sequence[str]) -> list[str]:
    return [f"{a[i]} * {b[j]} - {a[j]} * {b[i]}" for i, j in ((1, 2), (2, 0), (0, 1))]
