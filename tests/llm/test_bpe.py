from hashlib import sha256

import pyarrow as pa
import pytest

from arcmatch.llm import bpe, queries
from arcmatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from arcmatch.llm.tokens import BroadcastEncoder, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library,
    encode_with_reference_tokenizer,
    pack_token_ids,
)
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.concurrent


def library_text(ids):
    return library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_matches_reference_tokenizer_on_edge_cases(spark, name):
    encoded = bpe.encode(
        documents(spark), resolve_tokenizer_path(name), shard_bytes=20_000
    )
    expected = [
        (doc_id, encode_with_reference_tokenizer(name, text))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        encoded, [(doc_id, ids, pack_token_ids(ids)) for doc_id, ids in expected]
    )


@pytest.mark.parametrize("opening", ["I think so", "a, b and c", "y\tnada"])
def test_shard_row_order_can_differ_between_request_and_response(spark, opening):
    texts = [opening, "Then we think again"]
    encoder = BroadcastEncoder(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    batch = pa.record_batch({"doc_id": [0, 1], "text": texts})
    rows = pa.Table.from_batches(bpe._compress_texts([batch])).append_column(
        "shard", [[0, 0]]
    )
    for request_order, response_order in (([0, 1], [1, 0]), ([1, 0], [0, 1])):
        requests = bpe._Shard(rows.take(request_order), encoder.get(), 3).requests()
        responses = pa.Table.from_batches(
            bpe._lookup_word_encodings(requests.to_batches(), encoder)
        )
        encoded = bpe._Shard(rows.take(response_order), encoder.get(), 3).encoded(
            responses
        )
        assert encoded["ids"].to_pylist() == [
            encode_with_reference_tokenizer(BYTE_TOKENIZER, texts[i])
            for i in response_order
        ]


def test_decode_matches_reference_tokenizer_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    emoji_ids = encode_with_reference_tokenizer(BYTE_TOKENIZER, "🙂 語")
    # Synthetic ids: truncated UTF-8 characters, a special token, an unknown id and a long sequence.
    arrays = [
        emoji_ids,
        emoji_ids[1:],
        emoji_ids[:-1],
        [50256, 64],
        [99999, 64],
        [],
        [],
        list(range(400)),
    ]
    rows = [(pos, ids, "old") for pos, ids in enumerate([*arrays, None, [None, 64]])]
    encoded = spark.createDataFrame(rows, "pos INT, id ARRAY<INT>, text STRING")
    decoded = bpe.decode(
        corpus.add_conflicting_columns(encoded),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        "id",
    )
    expected = enumerate([*map(library_text, arrays), "", "a"])
    assert_same_rows(
        decoded,
        [(pos, *corpus.CONFLICTING_COLUMN_NAMES, text) for pos, text in expected],
    )


def test_load_vocabulary_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_empty_input_returns_no_rows(spark):
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_round_trip_matches_reference_and_scans_input_once(spark):
    def compute_digests(text):
        ids = encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
        return (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    report = queries.bpe_round_trip(spark, corpus.get_data_dir())
    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in corpus.read_input_rows("documents")
    ]
    assert_same_rows(report.collect(), expected)
    assert physical_plan(report).partition("Initial Plan")[0].count("FileScan") == 1
