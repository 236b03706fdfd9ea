import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from arcmatch.llm import queries, simple8b
from arcmatch.llm.queries import WORD_TOKENIZER
from arcmatch.llm.token_files import (
    read_token_file,
    read_token_files,
    write_token_files,
)
from arcmatch.llm.tokens import resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    documents,
    encode_with_reference_tokenizer,
    pack_token_ids,
)
from tests.support import assert_same_rows

RUNS = st.integers(0, 64).flatmap(
    lambda bits: st.tuples(st.integers(0, 2**bits - 1), st.integers(1, 130))
)


@given(st.lists(RUNS, max_size=12), st.sampled_from([1, 7, 120, 256]))
@settings(max_examples=300, deadline=None)
def test_blocks_decode_independently_from_their_offsets(runs, block_size):
    values = np.array([value for value, count in runs for _ in range(count)], np.uint64)
    words, offsets = simple8b.encode(values, block_size)
    assert simple8b.decode(words).tolist() == values.tolist()
    for block_index, block_words in enumerate(np.split(words, offsets)[1:]):
        assert (
            simple8b.decode(block_words).tolist()
            == values[block_index * block_size :][:block_size].tolist()
        )


@pytest.mark.parametrize("selector", range(1, 16))
def test_selector_packs_max_values_into_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    bits = int(simple8b.BITS[selector])
    words, _ = simple8b.encode(np.full(count, 2**bits - 1, np.uint64), 256)
    assert words.tolist() == [selector << 60 | 2 ** (count * bits) - 1]


def test_escapes_values_wider_than_60_bits():
    words, offsets = simple8b.encode(np.array([1, 2**63 + 5], np.uint64), 1)
    assert words.tolist() == [15 << 60 | 1, 8, 15 << 60 | 5] and offsets.tolist() == [
        0,
        1,
    ]


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="token file"):
        next(read_token_file(pa.BufferReader(bytes(100))))


@pytest.mark.concurrent
def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    output_dir = tmp_path / "with space"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        documents(spark),
        str(output_dir),
        tokenizer_path,
        2,
        ids_per_block=5,
        ids_per_file=9,
    )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [
        (n, pack_token_ids([*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 2]))
        for n, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in rows], expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(id_ for id_ in doc_ids if id_ is not None), None, None]
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(r.n_tokens for r in rows[:-1]),
    ]

    files = sorted(output_dir.glob("*.s8b"))
    stored_doc_ids = [
        batch_ids
        for path in files
        for batch_ids, *_ in read_token_file(pa.OSFile(str(path)))
    ]
    assert len(files) > 4 and pa.concat_arrays(stored_doc_ids).to_pylist() == doc_ids
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark), str(output_dir), tokenizer_path, 2)


@pytest.mark.concurrent
def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.concurrent
def test_report_matches_reference_tokenizer_on_input_documents(spark):
    expected, start = [], 0
    for row in sorted(
        corpus.read_input_rows("documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*encode_with_reference_tokenizer(WORD_TOKENIZER, row["text"]), 2]
        expected.append((row["doc_id"], start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert_same_rows(
        queries.token_file_contents(spark, corpus.get_data_dir()), expected
    )
