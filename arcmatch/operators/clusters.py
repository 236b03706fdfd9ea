"""Spatial clustering based on connected components of nearby points.

Enumerating all edges would be quadratic in dense regions. Instead, targets that are guaranteed to
be connected are grouped, and each point gets an edge to just one member of each group in range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from arcmatch.operators.graphs import connected_components
from arcmatch.operators.measures import count, smallest
from arcmatch.operators.neighborhood import aggregate_within, compute_partial_aggregates
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.zones import clique_cell

# Generate edges in large cells so that most paths stay within a single partition.
_CELL_RADII = 12.0


def density_clusters(
    points: DataFrame, id_column: str, radius_km: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on the sphere and return each valid point's BIGINT id, ``role`` and ``cluster_id``.

    A 'core' point has at least ``min_points`` within the radius, including itself. Core points
    within the radius of each other share a cluster, identified by its smallest core id. A 'border'
    point is within the radius of a core point and is assigned the smallest cluster id in range.
    All other points are 'noise'.
    """
    points = points.select(col(id_column).alias("node"), "lat", "lon")
    neighbor_counts = aggregate_within(
        points, points, radius_km, {"around": count()}, key=["node"]
    )
    neighbor_counts = materialize(neighbor_counts)
    is_core = col("around") >= min_points

    cores = neighbor_counts.filter(is_core)
    components = connected_components(build_spanning_edges(cores, cores, radius_km))
    cores = materialize(cores.join(components.hint("merge"), "node"))

    measures = {"component": smallest("component")}
    non_cores = aggregate_within(
        neighbor_counts.filter(~is_core), cores, radius_km, measures, key=["node"]
    )
    role = when(col("component").isNull(), "noise").otherwise("border")
    return (
        cores.select("node", lit("core"), "component")
        .union(non_cores.select("node", role, "component"))
        .toDF(id_column, "role", "cluster_id")
    )


def bipartite_clusters(
    left: DataFrame, right: DataFrame, id_column: str, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Find the connected components of the bipartite graph formed by a distance join.

    Returns the ids of the matched rows on each side, with ``cluster_id`` set to the smallest right
    id in their component.
    """
    left, right = (side.select(id_column, "lat", "lon") for side in (left, right))
    # Each left point's anchor is its smallest right id in range. Points sharing one are connected.
    anchored = aggregate_within(
        left, right, radius_km, {"b": smallest(id_column)}, key=[id_column]
    )
    anchored = materialize(anchored.filter("b IS NOT NULL"))
    probes = right.withColumnRenamed(id_column, "a")
    edges = compute_partial_aggregates(
        probes,
        anchored,
        radius_km,
        {"links": count()},
        by=["b"],
        cell_radii=_CELL_RADII,
    )
    clusters = LookupTable(connected_components(edges).toDF("b", "cluster_id"), ["b"])
    output_columns = id_column, "cluster_id"
    return clusters.join(anchored).select(*output_columns), clusters.table.toDF(
        *output_columns
    )


def build_spanning_edges(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a subset of edges ``a``-``b`` between ``node`` ids that preserves connectivity.

    ``points`` and ``targets`` must contain the same nodes. Targets that share a clique cell and
    the same ``by`` values must be connected to each other, so that one can represent the group.
    """
    cell_columns = clique_cell(radius_km)
    return compute_partial_aggregates(
        points.withColumnRenamed("node", "a"),
        targets.withColumns(cell_columns),
        radius_km,
        {"b": smallest("node")},
        on=on,
        by=[*by, *cell_columns],
        cell_radii=_CELL_RADII,
    )
