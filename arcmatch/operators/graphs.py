"""Connected components and shortest paths on proximity graphs.

These graphs have long chains, so advancing one hop per Spark job would take hundreds of jobs. Both
algorithms first solve each partition locally and iterate only on what crosses partition
boundaries, which is little when the edges are partitioned spatially.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, least, lit, xxhash64

from arcmatch.kernels.chunks import concat_into_chunks
from arcmatch.kernels.graphs import relax_edges, find_connected_components
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import TASK_ROWS
from arcmatch.plans.ordered import SLICE, assign_range_slices

_MIN_SLICES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``a``-``b`` with the smallest node of its ``component``.

    Each task contracts its own edges without a shuffle. Nodes shared between tasks link the local
    components into a smaller graph, which is repartitioned and contracted again. Nodes are BIGINT.
    """
    chunk_rows = TASK_ROWS.of(edges.sparkSession)
    node_window = Window.partitionBy("node").orderBy("root")
    levels = []
    while True:
        # A retried task may form different chunks, so materialize the result before the shuffle.
        local_labels = materialize(_compute_local_components(edges, chunk_rows))
        local_labels = materialize(
            local_labels.withColumn(
                "component", F.min("root").over(node_window)
            ).distinct()
        )
        levels.append(local_labels.filter("root = component").drop("root"))
        edges = local_labels.filter("root <> component").selectExpr(
            "root AS a", "component AS b"
        )
        if edges.count() < chunk_rows:
            break
        # Partitioning by the endpoint with the smaller hash shortens every chain by at least a third.
        endpoint_hashes = (xxhash64(lit(len(levels)), endpoint) for endpoint in "ab")
        edges = (
            edges.distinct()
            .withColumn("end", least(*endpoint_hashes))
            .hint("rebalance", "end")
        )
        edges = edges.sortWithinPartitions("end")

    # The count above guarantees that the remaining edges fit in one chunk.
    labels = _compute_local_components(edges.repartition(1), chunk_rows)
    for level_labels in reversed(levels):
        labels = LookupTable(labels.toDF("component", "merged"), ["component"]).join(
            level_labels, "left"
        )
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, locality_key: Column
) -> DataFrame:
    """Return the minimum ``cost`` of reaching each reachable ``node``.

    Args:
        edges: Directed edges with BIGINT ``source`` and ``target``, and a non-negative ``length``.
        start_nodes: Rows of ``node`` and its initial ``cost``.
        locality_key: A sort key that keeps nearby edges together.
    """
    chunk_rows = TASK_ROWS.of(edges.sparkSession)
    edges = materialize(
        edges.select("source", "target", "length", locality_key.alias("place"))
    )
    # Each slice boundary can add an iteration, so use only as many slices as the data size requires.
    num_slices = max(_MIN_SLICES, math.ceil(edges.count() / chunk_rows))
    edges = materialize(
        assign_range_slices(edges, ["place", "target"], num_slices).drop("place")
    )

    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in concat_into_chunks(
            (batch.columns for batch in batches), chunk_rows
        ):
            yield pa.record_batch(list(relax_edges(*chunk)), names=["node", "cost"])

    costs = materialize(start_nodes.groupBy("node").agg(F.min("cost").alias("cost")))
    improved_costs = costs
    while True:
        frontier = LookupTable(improved_costs.toDF("source", "cost"), ["source"])
        active_slices = (
            frontier.join(edges, "left_semi").agg(collect_set(SLICE)).first()[0]
        )
        if not active_slices:
            return costs
        candidate_costs = (
            frontier.join(edges.filter(col(SLICE).isin(active_slices)), "left")
            .repartition(2 * len(active_slices), SLICE)
            .sortWithinPartitions(SLICE)
            .select(
                "source",
                "target",
                "length",
                coalesce("cost", lit(math.inf)).alias("cost"),
            )
            .mapInArrow(relax_partition, "node BIGINT, cost DOUBLE")
        )
        merged_costs = materialize(
            candidate_costs.unionByName(
                costs.withColumn("before", col("cost")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
        )
        costs = merged_costs.drop("before")
        improved_costs = merged_costs.filter(
            ~col("cost").eqNullSafe(col("before"))
        ).drop("before")


def _compute_local_components(edges: DataFrame, chunk_rows: int) -> DataFrame:
    """Return one row per edge chunk and ``node``, with its smallest connected node as ``root``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in concat_into_chunks(
            (batch.columns for batch in batches), chunk_rows
        ):
            yield pa.record_batch(
                list(find_connected_components(a, b)), names=["node", "root"]
            )

    endpoints = edges.selectExpr("bigint(a)", "bigint(b)")
    return endpoints.mapInArrow(label_partition, "node BIGINT, root BIGINT")
