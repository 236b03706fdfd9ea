"""Pack documents into training sequences with as little padding as possible.

Only documents longer than a sequence are split. Chunks that do not fill a sequence are sorted by
length and assigned round-robin to shards of bounded size, so each shard has the same length
distribution as the corpus. Each shard is bin-packed by an island-model genetic algorithm (see
`genetic`), with the islands running as separate tasks. After every epoch, a shuffle migrates each
island's best packing to the next island in a ring topology.

All randomness is seeded by shard, island and epoch, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from arcmatch.llm.documents import select_id_and_text
from arcmatch.llm.genetic import Island
from arcmatch.llm.ragged import to_binary_array, concat_ranges
from arcmatch.llm.tokens import BroadcastEncoder, tokenize_batches
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import partitions_for_rows
from arcmatch.plans.ordered import top_per_group, with_preceding_sum

_CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_INDIVIDUAL_SCHEMA = (
    "shard BIGINT, island INT, bins BIGINT, evenness BIGINT, packing ARRAY<INT>"
)


class EvolutionConfig(NamedTuple):
    """Genetic search settings. Shards round up to whole sequences, so larger ones pad less."""

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    generations: int = 15
    seed: int = 0


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, ``ids`` (token ids as little-endian uint32) and ``ids_crc32``. Null or empty text
    produces one chunk containing only ``end_id``. Duplicate rows and rows with a null document id
    each get their own chunks.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, got {capacity!r}")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenize_batches(batches, encoder, end_id):
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_index = concat_ranges(0 * chunk_counts, chunk_counts)
            bounds = np.append(
                offsets[doc_index] + chunk_index * capacity, len(token_ids)
            )
            columns = [
                doc_ids.take(doc_index),
                chunk_index.astype(np.int32),
                chunk_index * capacity,
            ]
            columns += [np.diff(bounds), to_binary_array(token_ids, bounds)]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    chunks = select_id_and_text(docs, id_column, text_column).mapInArrow(
        chunk_batches, schema
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_chunks(
    chunks: DataFrame, capacity: int, config: EvolutionConfig | None = None
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a ``sequence_id`` and an ``offset`` in that sequence.

    The token ids are dropped, so they are never shuffled. A sequence holds at most ``capacity``
    tokens, contiguous from offset 0. Sequence ids are not consecutive. The result is independent
    of the input partitioning, and is empty for empty input.
    """
    spark = chunks.sparkSession
    config = config or EvolutionConfig()
    chunks = materialize(chunks.select(_CHUNK_COLUMNS))
    is_partial = col("length") < capacity
    num_chunks, num_partial, max_length = chunks.agg(
        count("*"), count_if(is_partial), F.max("length")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(f"a piece of {max_length} ids does not fit in {capacity}")
    num_shards = max(1, math.ceil(num_partial / config.shard_pieces))
    sort_columns = ["length", "doc_id", "piece", "ids_crc32"]
    ranked = with_preceding_sum(
        chunks, sort_columns, lit(1), "rank", partitions_for_rows(spark, num_chunks)
    )
    ranked = materialize(ranked.withColumn("shard", col("rank") % num_shards))

    # Collect each shard's items in descending length order. `shard_pieces` bounds the array size.
    sorted_arrays = (
        sort_array(collect_list(name), asc=False) for name in ("length", "rank")
    )
    shard_items = (
        ranked.filter(is_partial)
        .groupBy("shard")
        .agg(*sorted_arrays)
        .toDF("shard", "lengths", "ranks")
    )
    shard_items = materialize(shard_items)
    best_packings = _evolve(
        shard_items,
        capacity,
        config,
        partitions_for_rows(spark, num_partial * config.islands),
    )
    # Index the shard's ranks by bin number to get a globally unique sequence id for each bin.
    sequence_ids = transform(
        "packing", lambda bin_index: col("ranks")[bin_index]
    ).alias("sequence_id")
    assignments = best_packings.join(shard_items, "shard").select(
        inline(arrays_zip("ranks", sequence_ids))
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("length").over(sequence_window) - col("length")
    partial_chunks = ranked.filter(is_partial).join(
        assignments.toDF("rank", "sequence_id").hint("merge"), "rank"
    )
    full_chunks = ranked.filter(~is_partial).select(*_CHUNK_COLUMNS, "rank", lit(0))
    return partial_chunks.select(
        *_CHUNK_COLUMNS, "sequence_id", offset.alias("offset")
    ).union(full_chunks)


def assemble_sequences(chunks: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded token ``ids`` and chunk start ``offsets``."""
    join_key = struct(*_CHUNK_COLUMNS).alias("key")
    chunk_tokens = chunks.select(join_key, "ids").dropDuplicates(["key"])
    joined = assignments.select(join_key, "sequence_id", "offset").join(
        chunk_tokens.hint("merge"), "key"
    )
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = joined.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _evolve(
    shard_items: DataFrame, capacity: int, config: EvolutionConfig, num_partitions: int
) -> DataFrame:
    """Run the genetic search and return the best ``packing`` across islands for each ``shard``."""
    island_id = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    islands = shard_items.select("shard", island_id, "lengths")
    individuals = shard_items.sparkSession.createDataFrame(
        [], _INDIVIDUAL_SCHEMA
    ).limit(0)
    partition_id = (
        (col("shard") * config.islands + col("island")) % num_partitions
    ).cast("int")
    for epoch in range(config.epochs):
        epoch_input = islands.unionByName(individuals, allowMissingColumns=True)
        partitioned = epoch_input.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )
        evolve_island = _make_epoch_step(epoch, capacity, config)
        individuals = partitioned.groupBy("task", "shard", "island").applyInArrow(
            evolve_island, _INDIVIDUAL_SCHEMA
        )
    best_packings = top_per_group(
        individuals, ["shard"], ["bins", "evenness", "packing"], 1
    )
    return best_packings.select("shard", "packing")


def _make_epoch_step(epoch: int, capacity: int, config: EvolutionConfig):
    """Build the ``applyInArrow`` function that evolves one island for one epoch.

    It takes the island's items, population and incoming migrant, and returns the new population
    and a migrant for the next island.
    """

    def evolve_island(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, shard, island_id, epoch])
        input_packings = [
            packing.values.to_numpy() for packing in table["packing"].drop_null()
        ]
        for packing in sorted(input_packings, key=np.ndarray.tobytes):
            island.admit(packing)
        if not input_packings:
            island.found()
        island.evolve(config.generations)
        packings = [*island.population, island.population[0]]
        target_islands = [island_id] * (len(packings) - 1) + [
            (island_id + 1) % config.islands
        ]
        bin_counts, evenness = zip(*map(island.cost, packings), strict=True)
        columns = [
            [shard] * len(target_islands),
            pa.array(target_islands, pa.int32()),
            bin_counts,
            evenness,
        ]
        columns.append([packing.astype(np.int32) for packing in packings])
        return pa.table(
            columns, names=["shard", "island", "bins", "evenness", "packing"]
        )

    return evolve_island
