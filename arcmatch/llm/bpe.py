"""Byte-level BPE encoding via a table of distinct words, and decoding via a vocabulary join.

Encoding is a distributed join between the word positions of all documents and the table of the
corpus's distinct words:

1. Documents are hash-partitioned into shards of a few megabytes. Each shard is split into words
   and requests each distinct word once, so even the most frequent word costs one entry per shard.
2. The word table is hash-partitioned into buckets. Each bucket's task encodes its words once for
   the whole corpus and returns the token ids to the shards that requested them.
3. The responses are joined back to their shard, and each word's ids are placed at every position
   where the word occurs.

The word table is never broadcast, so there is no limit on the number of distinct words. Texts are
shuffled once, in compressed form. Each request from a shard to a bucket is shuffled as a single
compressed list, about a third of the size of one row per word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, decoders

from arcmatch.functions.names import quoted_columns, quoted
from arcmatch.llm.documents import select_id_and_text
from arcmatch.llm.ragged import (
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    rebatch_by_text_size,
)
from arcmatch.llm.tokens import BroadcastEncoder, WordEncoder, gather_token_ids
from arcmatch.plans.limits import get_min_partitions

_SHARDS_PER_TASK = 8
_WORDS_PER_BATCH = 1 << 17
_BYTES_PER_BATCH = 2 << 20

# Bytes that a byte-level vocabulary maps to the character with the same code point.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Encode each document's full text as token ids, without adding special tokens.

    Returns one row per input row, including duplicates, with ``doc_id``, ``ids`` as an array, and
    ``packed_ids``, the same ids as little-endian unsigned 32-bit integers. Null or empty text
    yields no ids, and a null ``doc_id`` is preserved. Truncation and padding settings in the
    tokenizer file are ignored.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_path)
    texts_df = select_id_and_text(docs, id_column, text_column)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 32)).first()[0] or 0
    num_shards = max(get_min_partitions(spark), math.ceil(total_bytes / shard_bytes))
    num_buckets = num_tasks = max(
        get_min_partitions(spark), math.ceil(num_shards / _SHARDS_PER_TASK)
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        partitioned = df.withColumn("task", col("shard") % num_tasks).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "shard")

    def build_requests(documents: pa.Table) -> pa.Table:
        return _Shard(documents, encoder.get(), num_buckets).requests()

    def encode_words(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _lookup_word_encodings(requests, encoder)

    def assemble_token_ids(documents: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shard(documents, encoder.get(), num_buckets).encoded(responses)

    compressed = texts_df.mapInArrow(
        _compress_texts, "doc_id BIGINT, copies BIGINT, text BINARY"
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    sharded = group_by_shard(compressed.withColumn("shard", shard_id))
    responses = (
        sharded.applyInArrow(build_requests, "shard INT, bucket INT, words BINARY")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(encode_words, "shard INT, bucket INT, ids BINARY")
    )
    schema = "doc_id BIGINT, copies BIGINT, ids ARRAY<INT>, packed_ids BINARY"
    encoded = sharded.cogroup(group_by_shard(responses)).applyInArrow(
        assemble_token_ids, schema
    )
    return encoded.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def load_vocabulary(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Load a byte-level tokenizer's vocabulary as token ``id`` and raw ``piece`` bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": list(map(token_to_bytes, vocabulary))})
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Replace an array of token ids with its decoded ``text``, including special tokens.

    Other columns pass through, but an existing ``text`` is overwritten. A null or empty array
    decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

    Each distinct id in a row is joined to its piece, which is then placed at every position of that
    id. The vocabulary is bounded by the tokenizer file, so it is broadcast to avoid a shuffle.
    """
    vocabulary_df = broadcast(load_vocabulary(encoded.sparkSession, tokenizer_path))
    ids = coalesce(col(quoted(ids_column)).cast("array<int>"), array())
    row = struct(*quoted_columns(encoded.drop(ids_column, "text")), ids.alias("text"))
    exploded = encoded.select(row.alias("row"), posexplode_outer(array_distinct(ids)))
    joined = exploded.join(vocabulary_df, col("col") == col("id"), "left").select(
        when(coalesce("pos", lit(0)) == 0, col("row")).alias("row"), "id", "piece"
    )
    schema = (
        encoded.drop(ids_column, "text").withColumn("text", lit("")).schema.toNullable()
    )
    return joined.mapInArrow(_format_document_batches, schema)


class _Shard:
    """A shard split into words, with its distinct words sorted independently of input row order."""

    def __init__(self, documents: pa.Table, encoder: WordEncoder, num_buckets: int):
        self._documents = documents
        self._codec = _ListCodec()
        texts = map(
            self._codec.decompress, to_bytes_list(documents["text"].combine_chunks())
        )
        self._words, self._offsets = encoder.split(
            pa.array(list(texts), pa.large_binary())
        )
        distinct_words = self._words.dictionary
        hashes = np.fromiter(
            map(zlib.crc32, to_bytes_list(distinct_words)),
            np.int64,
            len(distinct_words),
        )
        word_buckets = pa.table(
            {"bucket": hashes % num_buckets, "word": distinct_words}
        )
        self._order = pc.sort_indices(
            word_buckets, [(name, "ascending") for name in word_buckets.column_names]
        )
        self._buckets = word_buckets["bucket"].take(self._order).to_numpy()

    def requests(self) -> pa.Table:
        """Return one lookup request for each bucket that contains words from this shard."""
        words = self._words.dictionary.take(self._order)
        buckets, starts, counts = np.unique(
            self._buckets, return_index=True, return_counts=True
        )
        payloads = [
            self._codec.pack(words.slice(*span))
            for span in zip(starts, counts, strict=True)
        ]
        shard_ids = pa.repeat(self._documents["shard"][0], len(buckets))
        columns = [shard_ids, buckets.astype(np.int32), pa.array(payloads, pa.binary())]
        return pa.table(columns, names=["shard", "bucket", "words"])

    def encoded(self, responses: pa.Table) -> pa.Table:
        """Assemble each document's token ids from the responses to `requests`."""
        bucket_encodings = map(
            self._codec.unpack, responses.sort_by("bucket")["ids"].to_pylist()
        )
        sorted_encodings = pa.chunked_array(
            list(bucket_encodings), pa.binary()
        ).combine_chunks()
        word_encodings = sorted_encodings.take(np.argsort(self._order.to_numpy()))
        id_chunks, packed_chunks = [], []
        for row_slice in iter_batch_slices(self._offsets, _WORDS_PER_BATCH):
            word_offsets = self._offsets[row_slice.start : row_slice.stop + 1]
            word_indices = self._words.indices[word_offsets[0] : word_offsets[-1]]
            ids, offsets = gather_token_ids(
                word_encodings, word_indices, word_offsets - word_offsets[0]
            )
            id_chunks.append(
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))
            )
            packed_chunks.append(to_binary_array(ids, offsets))
        table = self._documents.select(["doc_id", "copies"])
        table = table.append_column("ids", pa.chunked_array(id_chunks))
        return table.append_column("packed_ids", pa.chunked_array(packed_chunks))


class _ListCodec:
    """Serialize a list of binary values as one compressed blob of count, lengths and data."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor().compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, values: pa.Array) -> bytes:
        data, offsets = flatten_bytes(values)
        # Byte-shuffle the lengths so the mostly zero high bytes are contiguous and compress well.
        lengths = np.diff(offsets).astype("<u4").view(np.uint8).reshape(-1, 4).T
        return self.compress(
            len(values).to_bytes(4) + lengths.tobytes() + data.tobytes()
        )

    def unpack(self, packed: bytes) -> pa.Array:
        content = self.decompress(packed)
        count = int.from_bytes(content[:4])
        lengths, data = np.split(np.frombuffer(content, np.uint8)[4:], [4 * count])
        return to_binary_array(
            data, lengths_to_offsets(lengths.reshape(4, -1).T.copy().view("<u4"))
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts and collapse each batch's duplicate rows into a count to avoid shard skew."""
    compress = zstandard.ZstdCompressor().compress
    for batch in rebatch_by_text_size(batches, _BYTES_PER_BATCH):
        texts = pa.array(
            (compress(text.as_buffer()) for text in batch["text"]), pa.binary()
        )
        table = pa.table({"doc_id": batch["doc_id"], "text": texts})
        deduplicated = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        deduplicated = deduplicated.rename_columns({"count_all": "copies"})
        yield from deduplicated.select(["doc_id", "copies", "text"]).to_batches()


def _lookup_word_encodings(
    requests: Iterator[pa.RecordBatch], encoder: BroadcastEncoder
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for one bucket's requests, encoding and caching each word on first use."""
    codec, cache = _ListCodec(), {}
    for batch in requests:
        responses = []
        for request in batch["words"]:
            words = to_bytes_list(codec.unpack(request.as_buffer()))
            uncached_words = [word for word in words if word not in cache]
            cache.update(
                zip(
                    uncached_words,
                    map(encoder.get().encode_word, uncached_words),
                    strict=True,
                )
            )
            responses.append(
                codec.pack(pa.array([cache[word] for word in words], pa.binary()))
            )
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(responses, pa.binary())
        )


def _format_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the joined rows on document boundaries and decode them.

    Relies on the broadcast join keeping each document's rows contiguous. Only a document's first
    row has a non-null ``row``.
    """
    # A reused worker may still hold memory from encoding that a concurrent worker now needs.
    pa.default_memory_pool().release_unused()
    buffered = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["row"].is_valid())
        if len(doc_starts) and buffered:
            yield _token_ids_to_text(
                pa.concat_batches([*buffered, batch[: doc_starts[-1]]])
            )
            buffered, batch = [], batch[doc_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield _token_ids_to_text(pa.concat_batches(buffered))


def _token_ids_to_text(joined: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the token ids stored in each row's ``text`` field with the decoded string."""
    rows = pa.RecordBatch.from_struct_array(joined["row"].drop_null())
    piece_indices = pc.index_in(rows["text"].flatten(), joined["id"])
    data, piece_offsets = flatten_bytes(
        joined["piece"].take(piece_indices).fill_null(b"")
    )
    contents = to_binary_array(
        data, piece_offsets[lengths_to_offsets(rows["text"].value_lengths().to_numpy())]
    )
    texts = [content.decode(errors="replace") for content in to_bytes_list(contents)]
    return rows.drop_columns("text").append_column("text", pa.array(texts, pa.string()))
