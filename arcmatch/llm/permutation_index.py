"""Approximate maximum inner product search with a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files",
2008. Each vector is represented by a permutation prefix (its nearest pivots, in order) and is added
to each of those pivots' posting lists along with the pivot's position. A query scans the posting
lists of its own nearest pivots, ranks vectors by the Spearman footrule distance between the two
permutations, and computes exact inner products only for the top candidates.

Vectors that share a nearest pivot form a cell. Cells are partitioned into shards of bounded size,
with similar cells adjacent, and each shard has its own inverted index. A query is first routed to
the shards of its highest-ranked cells, then to every other shard that could still improve its
results. Each task searches one shard for a block of queries, and Spark merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from arcmatch.functions.names import quoted
from arcmatch.llm.documents import bounded_sample, cast_id
from arcmatch.llm.ragged import lengths_to_offsets, concat_ranges
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import get_min_partitions
from arcmatch.plans.ordered import top_per_group

# Dtypes of a shard's serialized arrays. `copies` holds offsets into `ids` for each distinct vector;
# `files` holds offsets into `postings` and `positions` for each pivot.
_SHARD_ARRAY_DTYPES = {
    "vectors": "<f8",
    "copies": "<i8",
    "ids": "<i8",
    "files": "<i8",
    "postings": "<i4",
    "positions": "<i2",
}

_RANGES_TYPE = "ARRAY<STRUCT<low: INT, high: INT>>"
_ROUTED_QUERY_SCHEMA = (
    f"id BIGINT, vector ARRAY<DOUBLE>, wanted {_RANGES_TYPE}, visited {_RANGES_TYPE}"
)

# Exceeds the floating-point error of a cosine computed from angles.
_COSINE_TOLERANCE = 1e-6

_QUERY_BLOCK_SIZE = 4096
_SMALL_QUERY_COUNT = 32
_VECTOR_BATCH_SIZE = 2048
_RERANK_FACTOR = 10
_SAMPLES_PER_PIVOT = 3


class PivotCells(NamedTuple):
    """Unit-length ``pivots`` with each cell's row count, max norm and max angle to its pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    shard_count: int

    def shard(self, cells: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        """Map each row's cell to a shard id. ``salts`` spread a large cell across shards."""
        offsets = lengths_to_offsets(np.maximum(self.sizes, 1))
        positions = offsets[cells] + salts % np.diff(offsets)[cells]
        return (positions / offsets[-1] * self.shard_count).astype(np.int32)

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Rank all cells for each query, favouring similar pivots and large vector norms."""
        return np.argsort(-(1 + _normalize(queries) @ self.pivots.T) * self.norms)

    def probes_for(self, sample: np.ndarray, k: int, coverage: float) -> int:
        """Estimate how many cells to probe to find a ``coverage`` fraction of in-sample neighbours.

        The estimate is conservative: neighbours are farther apart in a sample than in the table.
        """
        sample_k = math.ceil(k * len(sample) / max(self.sizes.sum(), 1))
        if coverage >= 1 or not 0 < sample_k < len(sample):
            return len(self.pivots)
        products = sample @ sample.T
        np.fill_diagonal(products, -np.inf)
        neighbor_cells = _assign_pivot_cells(sample, self.pivots)[
            np.argpartition(-products, sample_k - 1)[:, :sample_k]
        ]
        cell_ranks = np.take_along_axis(
            np.argsort(self.by_promise(sample)), neighbor_cells, 1
        )
        return int(np.quantile(cell_ranks, coverage, method="higher")) + 1

    def promising(self, queries: np.ndarray, num_probes: int, k: int) -> np.ndarray:
        """Return a mask of each query's top ``num_probes`` cells, extended to over ``k`` rows."""
        order = self.by_promise(queries)
        ranks = np.arange(len(self.pivots))
        rows_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        is_probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            is_probed, order, (ranks < num_probes) | (rows_before <= k), 1
        )
        return is_probed

    def may_reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the cells whose inner product upper bound reaches each query's score."""
        min_angles = np.maximum(
            _angle(_normalize(queries) @ self.pivots.T) - self.angles, 0
        )
        norm_products = np.linalg.norm(queries, axis=1, keepdims=True) * self.norms
        upper_bounds = (
            np.maximum(np.cos(min_angles), 0) + _COSINE_TOLERANCE
        ) * norm_products
        return (self.sizes > 0) & ~(upper_bounds < scores[:, None])

    def runs(self, is_probed: np.ndarray) -> pa.ListArray:
        """Return the disjoint shard id ranges that cover each query's probed cells."""
        cells = np.arange(len(self.pivots))
        high = np.where(is_probed, self.shard(cells, -1), -1)
        first_uncovered = np.pad(
            np.maximum.accumulate(high, axis=1)[:, :-1] + 1, ((0, 0), (1, 0))
        )
        low = np.maximum(self.shard(cells, 0), first_uncovered)
        is_nonempty = low <= high
        ranges = pa.StructArray.from_arrays(
            [low[is_nonempty], high[is_nonempty]], ["low", "high"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_nonempty.sum(axis=1)).astype(np.int32), ranges
        )


class PermutationIndex(NamedTuple):
    """Cell statistics, the permutation prefix length, and a DataFrame with one row per shard.

    ``sample`` holds vectors sampled independently of pivot selection.
    """

    cells: PivotCells
    prefix: int
    shards: DataFrame
    sample: np.ndarray

    @property
    def pivots(self) -> np.ndarray:
        return self.cells.pivots

    @property
    def shard_count(self) -> int:
        return self.cells.shard_count


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 1024,
    prefix: int = 64,
    shard_values: int = 1 << 20,
) -> PermutationIndex:
    """Index each vector by its ``prefix`` nearest pivots, using at most ``pivots`` pivots in total.

    Pivots are selected by farthest-first traversal of a sample of three times as many vectors.
    Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated on id and vector. Shorter vectors are zero-padded to the
    maximum dimension. Each shard holds about ``shard_values`` vector components.
    """
    valid_df = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
    row_count, dim = valid_df.agg(
        F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    # Pivot selection uses up the outliers, so a second sample is needed to represent the table.
    candidates, sample = (
        _to_matrix(
            bounded_sample(df, _SAMPLES_PER_PIVOT * pivots).toArrow()["vector"], dim
        )
        for df in (valid_df, valid_df.withColumn("salt", lit(1)))
    )
    pivot_indices = _select_farthest_first(
        _normalize(candidates), min(pivots, math.ceil(len(candidates) / 2))
    )
    pivot_vectors = _order_by_nearest_neighbor(_normalize(candidates[pivot_indices]))
    prefix = min(prefix, math.ceil(len(pivot_vectors) / 4))
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivot_vectors)

    def build_shard_row(shard_rows: pa.Table) -> pa.Table:
        arrays = _build_shard(shard_rows, pivots_bc.value, prefix)
        serialized = {
            key: [arrays[key].astype(dtype).tobytes()]
            for key, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        return pa.table({"shard": shard_rows["shard"][:1], **serialized})

    shard_count = max(1, math.ceil(row_count * max(dim, prefix) / shard_values))
    cells, sharded_df = _partition_into_shards(valid_df, pivot_vectors, shard_count)
    schema = ", ".join(
        ["shard INT", *(f"{name} BINARY" for name in _SHARD_ARRAY_DTYPES)]
    )
    shards = materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard_row, schema)
    )
    return PermutationIndex(cells, prefix, shards, np.unique(sample, axis=0))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    coverage: float = 0.995,
    rerank_share: float = 0.1,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products, with ties broken by the smaller ``vec_id``.
    Queries are filtered as in `build_index`, and distinct queries that share an id are ranked
    separately. An empty index returns no rows.

    The first pass probes enough cells to find a ``coverage`` fraction of the neighbours in the
    index's sample. The second pass probes every cell that could still match the query's ``k``-th
    score, so a shard is pruned only if it cannot contain a neighbour. Reranking starts with a
    ``rerank_share`` fraction of each probed shard, or ten times ``k`` candidates if that is more,
    and expands automatically when the footrule ranks candidates poorly. With ``rerank_share=1``
    the search is exact. The default suits unclustered vectors, which are the worst case; use
    `measure_recall` to tune it down.
    """
    search_shards = partial(
        _visit, index, k=k, rerank_share=rerank_share, skip_own_id=skip_own_id
    )
    select_top_k = partial(
        top_per_group, keys=["id", "content"], order=[desc("score"), "vec_id"], k=k
    )
    valid_queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column)
    )
    top_k = select_top_k(
        search_shards(route_queries(index, valid_queries, k, coverage))
    )
    if index.shard_count > 1:
        top_k = materialize(top_k)
        kth_scores = top_k.filter(col("rank") == k).select("id", "content", "score")
        scored_queries = valid_queries.withColumn("content", xxhash64("vector"))
        scored_queries = scored_queries.join(kth_scores, ["id", "content"], "left")
        second_pass_routes = route_queries(
            index, scored_queries, k, coverage, to_match="score"
        )
        if not second_pass_routes.isEmpty():
            top_k = select_top_k(
                top_k.drop("rank").unionByName(search_shards(second_pass_routes))
            )
    return top_k.select(col("id").alias("query_id"), "rank", "vec_id", "score")


def _visit(
    index: PermutationIndex,
    visits: DataFrame,
    k: int,
    rerank_share: float,
    skip_own_id: bool,
) -> DataFrame:
    """Return the top ``k`` matches per probed shard for each (``id``, ``content``) query key."""
    spark, prefix = visits.sparkSession, index.prefix
    pivots_bc = spark.sparkContext.broadcast(index.pivots)
    shard_loads = LookupTable(
        visits.groupBy("shard").agg(F.count("*").alias("visitors")), ["shard"]
    )
    max_load, total_load = (
        n or 1
        for n in shard_loads.table.agg(F.max("visitors"), F.sum("visitors")).first()
    )
    min_blocks = min(
        math.ceil(get_min_partitions(spark) / index.shard_count),
        max_load // _SMALL_QUERY_COUNT,
    )
    block_size = math.ceil(
        max_load / max(math.ceil(max_load / _QUERY_BLOCK_SIZE), min_blocks)
    )

    def search_block(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        query_indices = []
        ids = [np.zeros(0, np.int64)]
        scores = [np.zeros(0)]
        if len(query_block) and len(shard_table):
            shard = _Shard(shard_table, pivots_bc.value.shape, prefix)
            vectors = _to_matrix(query_block["vector"], pivots_bc.value.shape[1])
            permutations = _find_nearest_pivots(vectors, pivots_bc.value, prefix)
            num_candidates = max(
                _RERANK_FACTOR * k, math.ceil(rerank_share * shard.size)
            )
            for row, query_id in enumerate(query_block["id"].to_numpy()):
                excluded_id = query_id if skip_own_id else None
                matches = shard.nearest(
                    vectors[row], permutations[row], k, num_candidates, excluded_id
                )
                query_indices += [row] * len(matches[0])
                ids.append(matches[0])
                scores.append(matches[1])
        table = query_block.select(["id", "content"]).take(
            np.array(query_indices, np.int64)
        )
        table = table.append_column("vec_id", [np.concatenate(ids)])
        return table.append_column("score", [np.concatenate(scores)])

    num_blocks = ceil(col("visitors") / block_size).cast("int")
    block_id = pmod(xxhash64("id", "vector"), num_blocks).cast("int")
    cogroup_inputs = (
        shard_loads.join(visits).withColumns(
            {"content": xxhash64("vector"), "block": block_id}
        ),
        shard_loads.join(index.shards).withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        ),
    )
    blocks_per_shard = math.ceil(total_load / block_size / index.shard_count)
    num_tasks = min(
        blocks_per_shard * index.shard_count,
        max(get_min_partitions(spark), blocks_per_shard, index.shard_count),
    )
    task_id = (
        (col("shard").cast("bigint") * blocks_per_shard + col("block")) % num_tasks
    ).cast("int")
    with_task_ids = (
        df.drop("visitors").withColumn("task", task_id) for df in cogroup_inputs
    )
    repartitioned = (df.repartitionById(num_tasks, "task") for df in with_task_ids)
    left, right = (df.groupBy("task", "shard", "block") for df in repartitioned)
    schema = "id BIGINT, content BIGINT, vec_id BIGINT, score DOUBLE"
    return left.cogroup(right).applyInArrow(search_block, schema)


def route_queries(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    coverage: float,
    to_match: str | None = None,
) -> DataFrame:
    """Explode each query (``id``, ``vector``) into one row per ``shard`` probed in the first pass.

    If ``to_match`` names a score column, route instead to all remaining shards that could reach
    that score. A null score prunes no shards.
    """
    num_probes = index.cells.probes_for(index.sample, k, coverage)
    cells_bc = queries.sparkSession.sparkContext.broadcast(tuple(index.cells))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = PivotCells(*cells_bc.value)
        for batch in batches:
            for rows in pa.table(batch).to_batches(_VECTOR_BATCH_SIZE):
                vectors = _to_matrix(rows["vector"], cells.pivots.shape[1])
                probe_mask = cells.promising(vectors, num_probes, k)
                visited_mask = np.zeros_like(probe_mask)
                if to_match:
                    scores = rows[to_match].fill_null(-math.inf).to_numpy()
                    probe_mask, visited_mask = (
                        cells.may_reach(vectors, scores),
                        probe_mask,
                    )
                routes = rows.select(["id", "vector"]).append_column(
                    "wanted", cells.runs(probe_mask)
                )
                yield routes.append_column("visited", cells.runs(visited_mask))

    def expand_ranges(ranges_column: str) -> Column:
        return flatten(
            transform(ranges_column, lambda bounds: sequence(bounds.low, bounds.high))
        )

    routed_df = materialize(
        queries.filter(lit(len(index.pivots) > 0)).mapInArrow(
            route_batches, _ROUTED_QUERY_SCHEMA
        )
    )
    unvisited_shards = array_except(expand_ranges("wanted"), expand_ranges("visited"))
    return routed_df.select("id", "vector", explode(unvisited_shards).alias("shard"))


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int, **options
) -> float:
    """Return the recall of `search` with ``options``, or 1 if there are no true neighbours."""
    retrieved = search(index, queries, k, **options).select("query_id", "vec_id")
    ground_truth = search(
        index, queries, k, **{**options, "coverage": 1.0, "rerank_share": 1.0}
    )
    ground_truth = materialize(ground_truth.select("query_id", "vec_id"))
    return 1 - ground_truth.exceptAll(retrieved).count() / max(ground_truth.count(), 1)


class _Shard:
    """A deserialized shard: its distinct vectors, their ids, and their inverted index."""

    def __init__(
        self, shard_table: pa.Table, pivots_shape: tuple[int, int], prefix: int
    ):
        buffers = (shard_table[name][0].as_buffer() for name in _SHARD_ARRAY_DTYPES)
        arrays = map(np.frombuffer, buffers, _SHARD_ARRAY_DTYPES.values())
        vectors, self._copies, self._ids, posting_offsets, postings, positions = arrays
        num_pivots, dim = pivots_shape
        self._vectors = vectors.reshape(-1, dim)
        self._prefix = prefix
        self.size = len(self._vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._postings = np.split(postings.astype(np.intp), posting_offsets[1:-1])
        self._positions = np.split(positions, posting_offsets[1:-1])
        self._file_lengths = np.diff(posting_offsets)
        # Expected footrule distance between two unrelated vectors.
        self._unrelated = (
            prefix * (prefix + 1) * (1 - (2 * prefix + 1) / (3 * num_pivots))
        )

    def footrules(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``order``; missing pivots rank at `prefix`."""
        postings = np.concatenate([self._postings[pivot] for pivot in order])
        vector_ranks = np.concatenate([self._positions[pivot] for pivot in order])
        query_ranks = np.repeat(
            np.arange(self._prefix, dtype=vector_ranks.dtype), self._file_lengths[order]
        )
        overlap = np.bincount(
            postings, self._prefix - np.maximum(query_ranks, vector_ranks), self.size
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap

    def rerank(
        self, query: np.ndarray, order: np.ndarray, top_n: int, num_candidates: int
    ) -> np.ndarray:
        """Return the indices of the ``top_n`` candidates by inner product, including possible ties.

        Candidates are selected by footrule distance. ``num_candidates`` is doubled for as long as
        the lower-ranked half of them contains a result.
        """
        # The footrule reflects only the angle, so weight it by the norm.
        weighted_distances = (self.footrules(order) - self._unrelated) * self._norms
        products = np.full(self.size, np.nan)
        while True:
            num_candidates = min(num_candidates, self.size)
            candidates = np.argpartition(
                weighted_distances, [num_candidates // 2, num_candidates - 1]
            )[:num_candidates]
            unscored = candidates[np.isnan(products[candidates])]
            products[unscored] = self._vectors.take(unscored, axis=0) @ query
            approx_scores = products[candidates]
            tolerance = 1e-12 * self._norms[candidates] * np.linalg.norm(query)
            cutoff = max(num_candidates - top_n, 0)
            is_top = (
                approx_scores + tolerance
                >= np.partition(approx_scores - tolerance, cutoff)[cutoff]
            )
            if num_candidates == self.size or not is_top[num_candidates // 2 :].any():
                return candidates[is_top]
            num_candidates *= 2

    def nearest(
        self,
        query: np.ndarray,
        order: np.ndarray,
        k: int,
        num_candidates: int,
        excluded_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` matches, skipping ``excluded_id``."""
        top_indices = self.rerank(
            query, order, k + np.count_nonzero(self._ids == excluded_id), num_candidates
        )
        # Sum left to right so that identical vectors get identical scores in every shard.
        scores = np.cumsum(self._vectors[top_indices] * query, axis=1)[:, -1]
        id_counts = np.minimum(
            self._copies[top_indices + 1] - self._copies[top_indices], k + 1
        )
        ids = self._ids[concat_ranges(self._copies[top_indices], id_counts)]
        scores = np.repeat(scores, id_counts)
        ranking = np.lexsort([ids, -scores])
        ranking = ranking[ids[ranking] != excluded_id][:k]
        return ids[ranking], scores[ranking]


def _build_shard(
    shard_rows: pa.Table, pivots: np.ndarray, prefix: int
) -> dict[str, np.ndarray]:
    """Build a shard's arrays, deduplicating vectors so duplicates cannot crowd out candidates."""
    ids = shard_rows["id"].to_numpy()
    matrix = _to_matrix(shard_rows["vector"], pivots.shape[1])
    vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    nearest_pivots = _find_nearest_pivots(vectors, pivots, prefix).ravel()
    postings, positions = np.divmod(np.argsort(nearest_pivots, kind="stable"), prefix)
    return {
        "vectors": vectors,
        "copies": lengths_to_offsets(np.bincount(inverse)),
        "ids": ids[np.lexsort([ids, inverse])],
        "files": lengths_to_offsets(np.bincount(nearest_pivots, minlength=len(pivots))),
        "postings": postings,
        "positions": positions,
    }


def _partition_into_shards(
    df: DataFrame, pivots: np.ndarray, shard_count: int
) -> tuple[PivotCells, DataFrame]:
    """Compute cell statistics over all rows and repartition the rows by ``shard``."""
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)
    sizes, (norms, angles) = np.zeros(len(pivots), np.int64), np.zeros((2, len(pivots)))

    def assign_cells(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots_bc.value.shape[1])
        cells = _assign_pivot_cells(matrix, pivots_bc.value)
        cosines = (_normalize(matrix) * pivots_bc.value[cells]).sum(axis=1)
        return pa.StructArray.from_arrays([cells, _angle(cosines)], ["cell", "angle"])

    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    assigned_df = df.withColumn(
        "home", arrow_udf(assign_cells, "cell BIGINT, angle DOUBLE")("vector")
    )
    cell_stats = assigned_df.groupBy("home.cell").agg(
        F.count("*"), F.max(norm), F.max("home.angle")
    )
    for cell, size, max_norm, max_angle in cell_stats.collect():
        sizes[cell], norms[cell], angles[cell] = size, max_norm, max_angle

    def assign_shards(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        cells = PivotCells(pivots_bc.value, sizes, norms, angles, shard_count)
        return pa.array(
            cells.shard(
                assign_cells(vectors).field("cell").to_numpy(), salts.to_numpy()
            )
        )

    shard_id = arrow_udf(assign_shards, "INT")("vector", xxhash64("id", "vector"))
    sharded_df = df.withColumn("shard", shard_id).repartitionById(shard_count, "shard")
    return PivotCells(pivots, sizes, norms, angles, shard_count), sharded_df


def _select_farthest_first(unit_vectors: np.ndarray, count: int) -> list[int]:
    """Select indices by farthest-first traversal, so that a dense cluster gets few pivots."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(count):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return sorted(set(selected))


def _order_by_nearest_neighbor(unit_vectors: np.ndarray) -> np.ndarray:
    """Order vectors along a greedy nearest-neighbour path, so that a cluster spans few shards."""
    ordered = unit_vectors.copy()
    for i in range(1, len(ordered)):
        nearest = i + np.argmax(ordered[i:] @ ordered[i - 1])
        ordered[[i, nearest]] = ordered[[nearest, i]]
    return ordered


def _assign_pivot_cells(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.split(
        vectors, range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE)
    )
    return np.concatenate([np.argmax(batch @ pivots.T, axis=1) for batch in batches])


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    permutations = np.empty((len(vectors), prefix), np.min_scalar_type(len(pivots)))
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        rows = slice(start, start + _VECTOR_BATCH_SIZE)
        distances = -_normalize(vectors[rows]) @ pivots.T
        nearest = np.argpartition(distances, prefix - 1)[:, :prefix]
        ranking = np.argsort(np.take_along_axis(distances, nearest, 1))
        permutations[rows] = np.take_along_axis(nearest, ranking, 1)
    return permutations


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(quoted(vector_column)).cast("array<double>")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    projected_df = df.select(cast_id(id_column).alias("id"), vector.alias("vector"))
    return projected_df.filter(
        col("id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating each row to ``dim`` values.

    Truncation does not affect inner products, as the extra values would be multiplied by zero.
    """
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten()
    return matrix[:, :dim]


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
