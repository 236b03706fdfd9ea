"""Read and write a tokenized corpus as binary files of Simple-8b encoded token ids.

A corpus directory contains ``.s8b`` files, whose names sort in ``doc_id`` order, and a Parquet
``manifest`` with one row per file. The file layout is as follows (all values little-endian):

    words        uint64 each, see `simple8b`
    blocks       int64: the word offset of each block of ids, then the total word count
    doc ids      int64 per document
    offsets      int64: the token offset of each document, then the total token count
    null flags   one byte per document, 1 if its doc id is null
    footer       word, document and block counts and ids per block as int64, then 8 magic bytes

Tasks write through ``pyarrow.fs``, so the directory must be on a filesystem that it can access from
every executor. Files are renamed to their final name only once complete, task retries write
identical bytes, and Spark commits the manifest last, so executor failures never expose partial
output to readers.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from arcmatch.llm import simple8b
from arcmatch.llm.documents import select_id_and_text
from arcmatch.llm.ragged import to_binary_array, lengths_to_offsets, iter_batch_slices
from arcmatch.llm.tokens import ID_TYPE, BroadcastEncoder, tokenize_batches
from arcmatch.plans.limits import estimate_shuffle_partitions
from arcmatch.plans.ordered import with_preceding_sum

_MAGIC = b"S8BIDS\x00\x01"
_FOOTER_FORMAT = "<4q8s"
_INDEX_TYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = "file STRING, documents BIGINT, n_tokens BIGINT"
_IDS_PER_READ = 1 << 19
_DOCUMENT_BYTES = 1024


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ids_per_block: int = 256,
    ids_per_file: int = 1 << 26,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids in ascending doc id order.

    Null or empty text produces only ``end_id``. Rows are not deduplicated. Ties on doc id are
    broken by a hash of the text, and null ids sort last. Documents are never split across files,
    so a file may exceed ``ids_per_file``. Empty input produces an empty manifest. The write fails
    if ``output_dir`` already contains a manifest.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_path)
    uri = _qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        token_batches = tokenize_batches(batches, encoder, end_id)
        for file_index, first_batch in enumerate(token_batches):
            file_name = (
                f"ids-{TaskContext.get().partitionId():08d}-{file_index:05d}.s8b"
            )
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            fs.create_dir(root)
            with fs.open_output_stream(temp_path) as stream:
                writer = TokenFileWriter(stream, ids_per_block)
                for token_batch in itertools.chain([first_batch], token_batches):
                    writer.append(*token_batch)
                    if writer.n_ids >= ids_per_file:
                        break
                n_docs = writer.finish()
            fs.move(temp_path, f"{root}/{file_name}")
            manifest_row = {
                "file": file_name,
                "documents": n_docs,
                "n_tokens": writer.n_ids,
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    text_df = select_id_and_text(docs, id_column, text_column)
    n_partitions = estimate_shuffle_partitions(text_df, row_bytes=_DOCUMENT_BYTES)
    sorted_df = text_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the tokenized documents in ``input_dir``, using one task per file.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    uri = _qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            start = entry["start"]
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                for doc_ids, ids, offsets in read_token_file(file):
                    spans = {
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    columns = {
                        "doc_id": doc_ids,
                        **spans,
                        "ids": to_binary_array(ids, offsets),
                    }
                    yield pa.record_batch(columns)
                    start += len(ids)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    files = with_preceding_sum(manifest, ["file"], col("n_tokens"), "start")
    n_files, total_tokens = manifest.agg(F.count("*"), F.sum("n_tokens")).first()
    partition_id = (
        (col("start") + col("n_tokens") / 2) * n_files / lit(total_tokens)
    ).cast("int")
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return files.repartitionById(max(n_files, 1), partition_id).mapInArrow(
        read_partition, schema
    )


class TokenFileWriter:
    """Streaming writer that flushes blocks as they fill and keeps the index tables in memory."""

    def __init__(self, stream: pa.NativeFile, ids_per_block: int):
        self.n_ids = 0
        self._stream = stream
        self._ids_per_block = ids_per_block
        self._n_words = 0
        self._unwritten = np.zeros(0, ID_TYPE)
        self._blocks = []
        self._doc_ids = []
        self._lengths = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        # Copy the doc ids, because a slice would keep the entire text batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_ids += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(
            ids, [len(ids) - len(ids) % self._ids_per_block]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> int:
        """Write the final block, index tables and footer, and return the document count."""
        self._write_blocks(self._unwritten)
        block_offsets = np.concatenate([*self._blocks, [self._n_words]])
        doc_ids = pa.concat_arrays(self._doc_ids)
        for table in (
            block_offsets,
            doc_ids.fill_null(0),
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._stream.write(np.asarray(table, _INDEX_TYPE).tobytes())
        self._stream.write(np.asarray(doc_ids.is_null(), np.uint8).tobytes())
        footer_fields = (
            self._n_words,
            len(doc_ids),
            len(block_offsets) - 1,
            self._ids_per_block,
        )
        self._stream.write(struct.pack(_FOOTER_FORMAT, *footer_fields, _MAGIC))
        return len(doc_ids)

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, block_offsets = simple8b.encode(ids, self._ids_per_block)
        self._stream.write(words.tobytes())
        self._blocks.append(self._n_words + block_offsets)
        self._n_words += len(words)


def read_token_file(
    file: pa.NativeFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of doc ids, token ids and offsets, decoding only the blocks each one needs."""
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
    if len(footer) < footer_size or not footer.endswith(_MAGIC):
        raise ValueError("not a complete token file")
    n_words, n_docs, n_blocks, ids_per_block, _ = struct.unpack(_FOOTER_FORMAT, footer)

    def read_array(count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)

    file.seek(n_words * simple8b.WORD_TYPE.itemsize)
    block_offsets = read_array(n_blocks + 1, _INDEX_TYPE)
    doc_ids = read_array(n_docs, _INDEX_TYPE)
    offsets = read_array(n_docs + 1, _INDEX_TYPE)
    is_null = read_array(n_docs, np.dtype(bool))
    for rows in iter_batch_slices(offsets, _IDS_PER_READ):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        start_block = batch_offsets[0] // ids_per_block
        end_block = -(-batch_offsets[-1] // ids_per_block)
        file.seek(block_offsets[start_block] * simple8b.WORD_TYPE.itemsize)
        ids = simple8b.decode(
            read_array(
                block_offsets[end_block] - block_offsets[start_block],
                simple8b.WORD_TYPE,
            )
        )
        ids = ids[batch_offsets[0] % ids_per_block :][
            : batch_offsets[-1] - batch_offsets[0]
        ].astype(ID_TYPE)
        yield pa.array(
            doc_ids[rows], mask=is_null[rows]
        ), ids, batch_offsets - batch_offsets[0]


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to the fully qualified URI Spark uses, so tasks do not treat it as local."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
