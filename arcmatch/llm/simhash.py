"""Near-duplicate detection by SimHash (Charikar, 2002) over word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. Every shingle, including repeats, is hashed
with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. Documents
whose fingerprints are within a small Hamming distance are linked and grouped into connected
components. Fingerprints are deduplicated before the search.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from arcmatch.llm.documents import cast_id, text_or_empty
from arcmatch.llm.hamming import find_spanning_edges
from arcmatch.operators.graphs import connected_components
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.ordered import top_per_group

HASH_SEED = 42

_WHITESPACE = re.compile(rb"\s")

# A chunk has at most half this many words, so its per-bit counts fit in 16 bits.
_CHUNK_BYTES = 1 << 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of ``text`` as a BIGINT.

    Text with fewer than ``shingle_words`` words forms one shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words!r}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_buffer().to_pybytes(), shingle_words)
            for text in texts
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return arrow_udf(fingerprint_batch, "BIGINT")(coalesce(text, lit("")))


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges link
    fingerprints within Hamming distance ``max_distance``. Null and empty texts have fingerprint 0
    and are linked like any other. Duplicate rows are preserved. Rows with a null id are included,
    and a component of only such rows has a null id. Empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    components_df = _with_components(fingerprints_df, max_distance)
    component_ids = components_df.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labels_df = (
        LookupTable(component_ids, ["component"])
        .join(components_df)
        .select("fingerprint", "component_id")
    )
    labelled_df = LookupTable(labels_df, ["fingerprint"]).join(
        fingerprints_df.select("key.doc_id", "fingerprint")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return labelled_df.select("doc_id", hex_fingerprint, "component_id")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_copies` component, the one with the lowest id.

    Rows are anti-joined against the keys that are dropped or occur more than once. If the measured
    size of those keys is small enough to broadcast, the remaining rows are not shuffled.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    by_component = _with_components(fingerprints_df, max_distance).groupBy("component")
    canonical_keys = by_component.agg(F.min("key").alias("key"))
    key_counts = (
        fingerprints_df.groupBy("key").count().join(canonical_keys, "key", "left")
    )
    duplicate_keys = LookupTable(
        key_counts.filter("component IS NULL OR count > 1").drop("count"), ["key"]
    )
    keyed_df = docs.select(_row_key(id_column, text_column), struct("*").alias("row"))
    unique_df = duplicate_keys.join(keyed_df, "left_anti").select("row.*")
    repeated_canonical_keys = duplicate_keys.table.filter("component IS NOT NULL")
    if repeated_canonical_keys.isEmpty():
        return unique_df
    repeated_df = LookupTable(repeated_canonical_keys, ["key"]).join(
        keyed_df, "left_semi"
    )
    deduplicated_df = top_per_group(
        repeated_df, ["key"], [xxhash64(col("row").cast("string"))], 1
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to separate repeated/null ids."""
    doc_id = cast_id(id_column)
    content_hash = xxhash64(text_or_empty(text_column))
    fields = (
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    )
    return struct(*fields).alias("key")


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    return materialize(docs.select(_row_key(id_column, text_column), fingerprint))


def _with_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and ``component`` label."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    # Materialize, since two Python operators in one stage would double each executor's workers.
    edges_df = materialize(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = connected_components(edges_df)
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        labelled_df.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        seeds = itertools.repeat(HASH_SEED)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of ``text`` one chunk at a time, to limit memory use on long texts."""
    words, word_count, start = [], 0, 0
    while start < len(text):
        boundary = _WHITESPACE.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        word_count = word_count + len(chunk_words)
        start = end
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])
