"""Compare grid join strategies across many independent scenarios in a single job.

A scenario is one pair of point sets. Both inputs require ``lat`` and ``lon``; ``name`` is optional.
If both have ``scenario_id``, it is used as a join key, so points only match within a scenario.
Otherwise the two tables are treated as a single scenario and the results omit that column.

A ladder ("coarse" or "fine") is the set of grid resolutions that a join chooses from.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from arcmatch.functions.grid import VARIANTS
from arcmatch.functions.sphere import STANDARD_RADII_KM, validate_radii, double_sql
from arcmatch.operators import extremes, points
from arcmatch.operators.grid import choose_grids, count_candidates, grid_distance_join
from arcmatch.operators.measures import RING
from arcmatch.operators.neighborhood import count_pairs_by_ring
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.files import write_files
from arcmatch.sources.synthetic import STANDARD_BOXES, Box, generate_uniform_points
from arcmatch.sources.tables import read_points, read_table

_SCENARIO_KEY = ["scenario_id"]
_EXTENT_COLUMNS = ["lat_limit", "lon_limit"]

# Spatial extents to compare, as (maximum absolute latitude, maximum absolute longitude).
STANDARD_EXTENTS = ((10, 10), (35, 70), (70, 140), (90, 180))

_PAIR_COLUMNS = (
    *("cells_per_degree", "ring"),
    *(
        "left_name",
        "left_lat",
        "left_lon",
        "right_name",
        "right_lat",
        "right_lon",
        "distance_km",
    ),
)


class GridJoinResult(NamedTuple):
    """The pairs and per-scenario run records written by a grid join."""

    pairs: DataFrame
    records: DataFrame


def run_grid_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    ladder: str,
    output: str,
    show: int = 20,
) -> GridJoinResult:
    """Join each scenario on the finest grid in ``ladder`` that covers the radius.

    Overwrites ``output/pairs`` and ``output/runs``, and prints up to ``show`` pairs. Each run
    record holds the grid selected for a scenario, its candidate pair count and its match count.
    """
    left, right, keys = _prepare_scenario_inputs(left, right)
    result = grid_distance_join(left, right, radius_km, ladder, keys)
    pairs = write_files(result.pairs.select(*keys, *_PAIR_COLUMNS), f"{output}/pairs")
    if keys:
        stats = result.grids.join(
            pairs.groupBy(keys).agg(count("*").alias("matches")), keys, "left"
        )
    else:
        stats = result.grids.withColumn("matches", lit(pairs.count()).cast("long"))
    records = write_files(_build_run_records(stats, keys), f"{output}/runs")
    if show:
        pairs.show(show)
    return GridJoinResult(pairs, records)


def run_radius_sweep(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float], output: str
) -> DataFrame:
    """Write the `compare_ladders` report to ``output/csv`` and ``output/text`` (JSON Lines)."""
    return _save_report(compare_ladders(left, right, radii_km), output)


def run_extent_study(
    left: DataFrame,
    right: DataFrame,
    radii_km: Sequence[float],
    extents: Sequence[tuple[float, float]],
    output: str,
) -> DataFrame:
    """Write the `run_radius_sweep` report for two point tables, with one scenario per extent.

    Each extent includes the points whose absolute coordinates are within its ``lat_limit`` and
    ``lon_limit``. Extents that contain no points are still reported.
    """
    radii, (*inputs, _) = validate_radii(radii_km), _prepare_scenario_inputs(
        left, right
    )
    structs = (
        struct(*map(lit, extent)) for extent in dict.fromkeys(map(tuple, extents))
    )
    limit_cols = inline(array(*structs)).alias(*_EXTENT_COLUMNS)
    in_extent = "abs(lat) <= lat_limit AND abs(lon) <= lon_limit"
    left, right = (
        df.select(limit_cols, "lat", "lon").filter(in_extent) for df in inputs
    )
    extents_df = left.sparkSession.range(1, numPartitions=1).select(limit_cols)
    stats = extents_df.join(
        points.joint_extent(left, right, _EXTENT_COLUMNS), _EXTENT_COLUMNS, "left"
    )
    stats = stats.fillna(0, ["left_count", "right_count"])
    return _save_report(
        _build_ladder_comparison(left, right, stats, radii, _EXTENT_COLUMNS), output
    )


def compare_ladders(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float]
) -> DataFrame:
    """Return a run record per scenario, radius and ladder without materializing the pairs."""
    left, right, keys = _prepare_scenario_inputs(left, right)
    return _build_ladder_comparison(
        left, right, points.joint_extent(left, right, keys), radii_km, keys
    )


def count_matches_by_radius(
    left: DataFrame, right: DataFrame, radii_km: Sequence[float], on: Sequence[str] = ()
) -> DataFrame:
    """Count ``matches`` for each ``radius_km`` using a single join at the largest radius.

    Results are grouped by the join keys in ``on``. Groups with no match at any radius are omitted.
    """
    radii = validate_radii(radii_km)
    ring_counts = count_pairs_by_ring(left, right, radii, on=on)
    rings = range(len(radii))
    totals = (
        expr(f"coalesce(sum(if({RING} <= {n}, pairs, 0)), 0) AS _{n}") for n in rings
    )
    stack_args = ", ".join(
        f"{double_sql(radius)}, _{n}" for n, radius in enumerate(radii)
    )
    unpivot_expr = f"stack({len(radii)}, {stack_args}) AS (radius_km, matches)"
    return ring_counts.groupBy(*on).agg(*totals).selectExpr(*on, unpivot_expr)


def generate_random_scenarios(
    spark: SparkSession,
    sizes: Sequence[int],
    boxes: Sequence[Box] = STANDARD_BOXES,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Generate left and right uniform points, one scenario per (size, box) in product order."""
    scenarios = list(enumerate(itertools.product(sizes, boxes)))

    def generate_side(side_index: int, label: str) -> DataFrame:
        base_seed = (2 * seed + side_index) * len(scenarios)
        return points.union_points(
            *(
                generate_uniform_points(
                    spark, size, box, base_seed + scenario_id, label
                ).select(
                    lit(scenario_id).cast("long").alias("scenario_id"),
                    "lat",
                    "lon",
                    "name",
                )
                for scenario_id, (size, box) in scenarios
            )
        )

    return generate_side(0, "L"), generate_side(1, "R")


def distance_join_coarse(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 50.0,
    output: str | None = None,
) -> DataFrame:
    """Return each scenario's pairs within the radius, using a grid from the coarse ladder."""
    output = output or new_checkpoint_path(spark, "coarse-join")
    return run_grid_join(
        *_read_join_inputs(spark, data_dir), radius_km, "coarse", output
    ).pairs


def distance_join_fine(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 5.0,
    output: str | None = None,
) -> DataFrame:
    """Return each scenario's pairs within the radius, using a grid from the fine ladder."""
    output = output or new_checkpoint_path(spark, "fine-join")
    return run_grid_join(
        *_read_join_inputs(spark, data_dir), radius_km, "fine", output
    ).pairs


def radius_sweep_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the grid, candidate count and match count per scenario, standard radius and ladder."""
    output = output or new_checkpoint_path(spark, "sweep")
    return run_radius_sweep(
        *_read_join_inputs(spark, data_dir), STANDARD_RADII_KM, output
    )


def plain_tables_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare both ladders on restaurants and hotels at every standard radius and extent."""
    tables = (read_table(spark, data_dir, name) for name in ("restaurants", "hotels"))
    output = output or new_checkpoint_path(spark, "extent-study")
    return run_extent_study(*tables, STANDARD_RADII_KM, STANDARD_EXTENTS, output)


def pair_counts(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Count candidate pairs and matches per scenario and ladder at a single radius."""
    records = compare_ladders(*_read_join_inputs(spark, data_dir), [radius_km])
    return records.drop("radius_km", "left_count", "right_count")


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per scenario at each standard radius, including zero counts."""
    left, right = _read_join_inputs(spark, data_dir)
    scenarios = points.union_points(left, right).select(_SCENARIO_KEY).distinct()
    scenario_radii = scenarios.withColumn(
        "radius_km", explode(lit(list(STANDARD_RADII_KM)))
    )
    matches = count_matches_by_radius(left, right, STANDARD_RADII_KM, _SCENARIO_KEY)
    return scenario_radii.join(matches, scenario_radii.columns, "left").fillna(
        0, "matches"
    )


def closest_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Return the 20 closest pairs per scenario as a deterministic preview."""
    return extremes.closest_pairs(
        *_read_join_inputs(spark, data_dir), 20, radius_km, _SCENARIO_KEY
    )


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count and bounding box for each scenario and source."""
    all_points = points.union_join_sides(*_read_join_inputs(spark, data_dir))
    return points.bounding_box(all_points, by=[*_SCENARIO_KEY, "source"])


def joint_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's maximum absolute latitude and maximum longitude over both inputs."""
    extents = points.joint_extent(*_read_join_inputs(spark, data_dir), by=_SCENARIO_KEY)
    return extents.select(*_SCENARIO_KEY, "max_abs_lat", "max_lon")


def _read_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_points(spark, data_dir, "left_points"), read_points(
        spark, data_dir, "right_points"
    )


def _prepare_scenario_inputs(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Normalize both inputs to one point schema and return them with the scenario key, if any."""
    column_sets = [{name.lower() for name in df.columns} for df in (left, right)]
    keys = [name for name in _SCENARIO_KEY if name in column_sets[0] | column_sets[1]]

    def normalize(df: DataFrame, columns: set[str], label: str) -> DataFrame:
        if missing := [name for name in (*keys, "lat", "lon") if name not in columns]:
            raise points.InvalidInputError(
                f"the {label} table has no column {', '.join(missing)}"
            )
        name_col = col("name") if "name" in columns else lit(None)
        return points.as_points(
            df.select(*keys, "lat", "lon", name_col.cast("string").alias("name"))
        )

    return (
        normalize(left, column_sets[0], "left"),
        normalize(right, column_sets[1], "right"),
        keys,
    )


def _build_ladder_comparison(
    left: DataFrame,
    right: DataFrame,
    extents: DataFrame,
    radii_km: Sequence[float],
    keys: list[str],
) -> DataFrame:
    grids = count_candidates(
        left, right, materialize(choose_grids(extents, radii_km)), keys
    )
    matches = count_matches_by_radius(left, right, radii_km, keys)
    return _build_run_records(grids.join(matches, [*keys, "radius_km"], "left"), keys)


def _build_run_records(grids: DataFrame, keys: Sequence[str]) -> DataFrame:
    variant = create_map(*map(lit, itertools.chain(*VARIANTS.items())))[col("ladder")]
    return grids.select(
        *keys,
        "radius_km",
        variant.alias("variant"),
        *("left_count", "right_count", "cells_per_degree", "ring", "candidates"),
        coalesce("matches", lit(0)).alias("matches"),
    )


def _save_report(report: DataFrame, output: str) -> DataFrame:
    report = materialize(report)
    write_files(report, f"{output}/csv", "csv")
    write_files(report, f"{output}/text", "json")
    return report
