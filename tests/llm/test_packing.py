import math
import random

import numpy as np
import pytest

from arcmatch.llm import queries
from arcmatch.llm.genetic import Island
from arcmatch.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from arcmatch.llm.queries import WORD_TOKENIZER
from arcmatch.llm.tokens import resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    documents,
    encode_with_reference_tokenizer,
)
from tests.support import assert_same_rows, create_df

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def generate_triplet_lengths(num_bins):
    """Generate triplets of lengths that sum to 1000, which best fit alone packs suboptimally."""
    rng, lengths = random.Random(0), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), checksum(chunk)


def count_valid_sequences(placements, capacity):
    sequence_lengths = {}
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_evolution_improves_on_best_fit_without_exceeding_capacity():
    lengths = np.array(generate_triplet_lengths(40))
    island = Island(lengths, 1000, [0])
    island.found()
    initial_cost = island.cost(island.population[0])[0]
    island.evolve(400)
    assert island.cost(island.population[0])[0] <= 42 < initial_cost
    for packing in [*island.population, island.crossover(*island.population[:2])]:
        bin_loads = np.bincount(packing, lengths)
        assert bin_loads.min() > 0 and bin_loads.max() <= 1000


def test_crossover_injects_donor_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 5, 4, 2]), 10, [0])
    child = island.crossover(host=np.array([0, 1, 1, 0]), donor=np.array([0, 1, 0, 2]))
    assert child[0] == child[2] != child[1] == child[3]


@pytest.mark.concurrent
def test_evolution_improves_sharded_packing_regardless_of_partitioning(spark):
    chunks_df = create_df(
        spark,
        [(n, 0, 0, length, 0) for n, length in enumerate(generate_triplet_lengths(90))],
        PIECE_SCHEMA,
    )
    config = EvolutionConfig(shard_pieces=140, generations=80)
    placements = pack_chunks(chunks_df, 1000, config).collect()
    baseline = pack_chunks(
        chunks_df, 1000, config._replace(epochs=1, generations=0)
    ).collect()
    assert count_valid_sequences(placements, 1000) < count_valid_sequences(
        baseline, 1000
    )
    assert_same_rows(pack_chunks(chunks_df.repartition(5), 1000, config), placements)


@pytest.mark.concurrent
def test_chunks_packs_and_assembles_edge_case_documents(spark):
    chunks_df = chunk_documents(
        documents(spark), resolve_tokenizer_path(WORD_TOKENIZER), 64, end_id=0
    )
    placements_df = pack_chunks(chunks_df, 64, EvolutionConfig(shard_pieces=10))
    rows = placements_df.collect()
    expected = expected_pieces((row[:2] for row in EDGE_CASE_DOCUMENTS), 64)
    assert_same_rows([row[:5] for row in rows], list(expected))

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, placements_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 64)
    for row in rows:
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        assert (
            checksum(token_ids) == row.ids_crc32
            and row.offset in sequences[row.sequence_id].offsets
        )


@pytest.mark.concurrent
def test_handles_empty_input_and_full_chunks_and_rejects_oversized_chunks(spark):
    assert queries.pack_for_training(documents(spark, [])).collect() == []
    full_chunks_df = create_df(spark, [(1, 0, 0, 8, 0), (1, 1, 8, 8, 0)], PIECE_SCHEMA)
    assert count_valid_sequences(pack_chunks(full_chunks_df, 8).collect(), 8) == 2
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(full_chunks_df, 7)


@pytest.mark.concurrent
def test_packs_input_documents_within_one_sequence_of_lower_bound(spark):
    placements = queries.packed_documents(spark, corpus.get_data_dir()).collect()
    texts = (
        (row["doc_id"], row["text"]) for row in corpus.read_input_rows("documents")
    )
    assert_same_rows(
        [row[:5] for row in placements], list(expected_pieces(texts, 2048))
    )
    lower_bound = math.ceil(sum(row.length for row in placements) / 2048)
    assert count_valid_sequences(placements, 2048) <= lower_bound + 1
