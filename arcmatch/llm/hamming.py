"""Hamming-distance self-join of 64-bit fingerprints, using binary tries.

Trie nodes are traversed in pairs. A pair is pruned as soon as the number of bits in which its two
paths differ exceeds the maximum distance.

Nothing can be pruned near the root, so those levels are skipped. With a maximum distance of d, two
matching fingerprints agree on at least one of d + 1 bit blocks. Each block has its own trie, with
that block as the prefix, and traversal starts below the prefix with each node paired with itself.
Spark distributes these node pairs across tasks. A pair with too many fingerprints for one task is
expanded in Spark, with the same pruning rule, until its descendant pairs fit. Each task then
completes the traversal for many pairs at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from arcmatch.kernels.chunks import concat_into_chunks
from arcmatch.kernels.graphs import find_connected_components
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import TASK_ROWS, partitions_for_rows

# Identifies a node pair: the trie, the path length, and the two paths in ascending order.
_NODE_PAIR_KEY = ["rotation", "depth", "low", "high"]

_BITS_PER_STEP = 2
_MAX_PAIRS_PER_CHUNK = 1 << 15
_MAX_ROWS_PER_CHUNK = 1 << 16


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all matching pairs.

    ``fingerprints`` must have distinct BIGINT ``fingerprint`` values and is scanned several times.
    Each task reduces its matches to a spanning forest, so dense clusters are never output pairwise.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"the distance must be from 0 to 63, got {max_distance!r}")
    spark, depth = fingerprints.sparkSession, 64 // (max_distance + 1)
    rotations = lit([block * depth for block in range(max_distance + 1)])
    df = fingerprints.select("fingerprint", explode(rotations).alias("rotation"))
    df = _with_node_pair_key(df, depth, _node_prefix(depth))
    ready_dfs, total_rows = [], 0
    while True:
        total_rows += df.count()
        oversized = LookupTable(
            _find_oversized_pairs(df, max(TASK_ROWS.of(spark), 2)), _NODE_PAIR_KEY
        )
        if oversized.table.isEmpty():
            break
        flagged_df = oversized.join(df, "left")
        ready_dfs.append(flagged_df.filter("is_two_sided IS NULL").drop("is_two_sided"))
        step = min(_BITS_PER_STEP, 64 - depth)
        df = materialize(
            _expand_node_pairs(
                flagged_df.filter("is_two_sided"), depth, step, max_distance
            )
        )
        depth += step

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_node_pair(batches):
            yield _link_to_representatives(batch, max_distance)

    return (
        reduce(DataFrame.unionByName, ready_dfs, df)
        .repartition(partitions_for_rows(spark, total_rows), *_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY)
        .select(*_NODE_PAIR_KEY, "is_low", _path().alias("path"), "fingerprint")
        .mapInArrow(build_edges, "a BIGINT, b BIGINT")
    )


class TrieForest:
    """Path-compressed binary tries, one per run of sorted, distinct paths.

    Nodes are numbered with the roots first. Each stores the index of its ``first`` path, an ``open``
    mask of the bits not yet fixed by its prefix, and its children ``zero`` and ``one``. A leaf has
    no open bits.
    """

    def __init__(self, paths: np.ndarray, starts: np.ndarray):
        levels, num_nodes = [], 0
        low = starts
        high = np.append(starts[1:], len(paths))
        while len(low):
            open_bits = paths[low] ^ paths[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                open_bits |= open_bits >> shift
            is_internal = open_bits > 0
            num_nodes += len(low)
            zero = num_nodes + np.cumsum(is_internal) - 1
            levels.append((low, open_bits, zero, zero + is_internal.sum()))
            low, high = low[is_internal], high[is_internal]
            middle = _bisect_right(
                paths, paths[low] | open_bits[is_internal] >> 1, low, high - 1
            )
            low = np.concatenate([low, middle])
            high = np.concatenate([middle, high])
        self.first, self.open, self.zero, self.one = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.path = paths[self.first]

    def close_pairs(
        self, a: np.ndarray, b: np.ndarray, max_distance: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield index pairs of the paths within ``max_distance`` under node pairs ``a``, ``b``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if len(a) > _MAX_PAIRS_PER_CHUNK:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)
                continue
            open_bits = self.open[a] | self.open[b]
            is_candidate = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & ~open_bits)
                <= max_distance
            )
            is_match = is_candidate & (open_bits == 0) & (a != b)
            yield [self.first[a[is_match]], self.first[b[is_match]]]
            to_expand = is_candidate & (open_bits > 0)
            self_pairs, a, b = (
                a[to_expand & (a == b)],
                a[to_expand & (a != b)],
                b[to_expand & (a != b)],
            )
            shallower = np.where(self.open[a] >= self.open[b], a, b)
            deeper = a + b - shallower
            zero = self.zero[self_pairs]
            one = self.one[self_pairs]
            if to_expand.any():
                a = np.concatenate(
                    [zero, zero, one, self.zero[shallower], self.one[shallower]]
                )
                stack.append((a, np.concatenate([zero, one, one, deeper, deeper])))


def _path() -> Column:
    """Rotate the fingerprint left into the bit order of its trie."""
    return expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation)"
    )


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned(_path(), 64 - depth)


def _with_node_pair_key(df: DataFrame, depth: int, partner: Column) -> DataFrame:
    """Key each fingerprint by the pair formed by its own node and ``partner``."""
    prefix = _node_prefix(depth)
    pair_cols = lit(depth), least(prefix, partner), greatest(prefix, partner)
    keyed_df = df.select("rotation", *pair_cols, prefix <= partner, "fingerprint")
    return keyed_df.toDF(*_NODE_PAIR_KEY, "is_low", "fingerprint")


def _find_oversized_pairs(df: DataFrame, max_rows: int) -> DataFrame:
    is_two_sided = expr("low = high OR (bool_or(is_low) AND NOT bool_and(is_low))")
    counts_df = df.groupBy(_NODE_PAIR_KEY).agg(
        count("*").alias("rows"), is_two_sided.alias("is_two_sided")
    )
    return counts_df.filter(col("rows") > max_rows).drop("rows")


def _expand_node_pairs(
    df: DataFrame, depth: int, step: int, max_distance: int
) -> DataFrame:
    """Expand node pairs by ``step`` bits, keeping the descendant pairs within ``max_distance``."""
    first_partner = shiftleft(expr("if(is_low, high, low)"), step)
    partners = array(*(first_partner + suffix for suffix in range(1 << step)))
    candidates_df = df.withColumn("partner", explode(partners))
    distance = bit_count(_node_prefix(depth + step).bitwiseXOR(col("partner")))
    return _with_node_pair_key(
        candidates_df.filter(distance <= max_distance), depth + step, col("partner")
    )


def _rebatch_by_node_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    buffered = []
    for batch in batches:
        starts = np.flatnonzero(_changes(batch, _NODE_PAIR_KEY))
        if len(starts) > 1 and sum(map(len, buffered)) >= _MAX_ROWS_PER_CHUNK:
            yield pa.concat_batches([*buffered, batch[: starts[-1]]])
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _link_to_representatives(
    batch: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Traverse complete node pairs and link each fingerprint to its cluster's representative."""
    is_pair_start = _changes(batch, _NODE_PAIR_KEY)
    paths = batch["path"].to_numpy().view(np.uint64)
    order = np.lexsort([paths, np.cumsum(is_pair_start)])
    batch = batch.take(order)
    roots = np.flatnonzero(is_pair_start | _changes(batch, ["is_low"]))
    self_pairs = np.flatnonzero(
        (batch["low"].to_numpy() == batch["high"].to_numpy())[roots]
    )
    high_roots = np.flatnonzero(~is_pair_start[roots])
    root_pairs = np.concatenate([self_pairs, high_roots - 1]), np.concatenate(
        [self_pairs, high_roots]
    )
    labels = np.arange(len(batch))
    for a, b in concat_into_chunks(
        TrieForest(paths[order], roots).close_pairs(*root_pairs, max_distance),
        len(batch),
    ):
        label_map = np.arange(len(batch))
        nodes, component_ids = find_connected_components(labels[a], labels[b])
        label_map[nodes] = component_ids
        labels = label_map[labels]
    linked = np.flatnonzero(labels != np.arange(len(batch)))
    fingerprints = batch["fingerprint"]
    return pa.record_batch(
        {"a": fingerprints.take(linked), "b": fingerprints.take(labels[linked])}
    )


def _changes(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of ``columns``."""
    changed = np.arange(len(batch)) == 0
    for values in (np.asarray(batch[name]) for name in columns):
        changed[1:] |= values[1:] != values[:-1]
    return changed


def _bisect_right(
    paths: np.ndarray, targets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary-search many ranges at once. Requires ``paths[low] <= targets < paths[high]``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_greater = paths[middle] > targets
        low = np.where(is_greater, low, middle)
        high = np.where(is_greater, middle, high)
    return high
