"""Sort-based exact deduplication, using only DataFrame functions.

Sampled boundaries partition the normalised bytes into ranges of roughly equal size. Spark sorts
each range, spilling to disk if needed, so duplicates become adjacent and each text can be compared
in full with the previous one. Equality is never decided by a hash.

Boundaries must stay short for any input, and must be able to split texts with a common prefix as
well as duplicates of a single text. The range key therefore has three parts: a byte prefix, a hash
of the full content, and a salt that varies between duplicates. Texts whose duplicates may span a
boundary are resolved in a second pass, which compares one representative from each range.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    lag,
    lit,
    lpad,
    octet_length,
    rand,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from arcmatch.llm.documents import cast_id, text_or_empty
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import get_min_partitions
from arcmatch.plans.ordered import top_per_group

Normalizer = Callable[[Column], Column]

_PREFIX_BYTES = 16
_TEXT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _TEXT_KEY_BYTES + 8

_ROW_OVERHEAD_BYTES = 128
_RANGE_BYTES = 128 << 20

# Cap the sample at about a million keys and the boundaries at 4 MB, regardless of corpus size.
_MAX_RANGES = 1 << 17
_MAX_SAMPLE_SIZE = 1 << 20
_SAMPLE_PER_RANGE = 64

_KEEP_ORDERINGS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by collapsing whitespace, trimming and lowercasing."""
    return F.lower(trim(regexp_replace(text, r"(?U)\s+", " ")))


def find_exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Normalizer = unchanged,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows by normalised text and map each row to the one retained for its group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the
    normalised text. ``keep`` selects the 'smallest' or 'largest' id. Null text is treated as empty.
    A row with a null id is kept only if every id in its group is null. Exactly one row per group is
    kept, even if its id is duplicated. Empty input returns no rows.
    """
    keep_order = _get_keep_ordering(keep)
    df = docs.select(
        cast_id(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    range_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    is_first = col("is_first")
    runs_df = materialize(
        _compare_adjacent_rows(df, normalize(col("text")), keep_order)
        .select(
            *("range", "position", "doc_id", "is_first"),
            sha2("content", 256).alias("text_sha256"),
            when(is_first & col("is_divided"), col("content")).alias("content"),
        )
        .withColumn("run", count_if(is_first).over(range_window))
        .withColumn("keep_id", F.max(when(is_first, col("doc_id"))).over(run_window))
        .withColumn("group_size", count("*").over(run_window))
    )
    # Only the text at each end of a range can span ranges, so the range count bounds this table.
    content_window = Window.partitionBy("content").orderBy(keep_order, "range")
    merged_runs_df = runs_df.filter(col("content").isNotNull()).select(
        *("range", "run"),
        first("doc_id").over(content_window).alias("overall_id"),
        F.sum("group_size").over(Window.partitionBy("content")).alias("overall_size"),
        (row_number().over(content_window) == 1).alias("wins"),
    )
    return runs_df.join(broadcast(merged_runs_df), ["range", "run"], "left").select(
        "doc_id",
        coalesce("overall_id", "keep_id").alias("keep_id"),
        coalesce("overall_size", "group_size").alias("group_size"),
        (is_first & coalesce("wins", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Normalizer = unchanged,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows `find_exact_copies` keeps, unchanged, carrying them through one shuffle."""
    keep_order = _get_keep_ordering(keep)
    df = docs.select(cast_id(id_column).alias("doc_id"), struct("*").alias("row"))
    text = coalesce(col("row")[text_column].cast("string"), lit(""))
    deduped_df = _compare_adjacent_rows(df, normalize(text), keep_order).filter(
        "is_first"
    )
    cross_range_df = top_per_group(
        deduped_df.filter("is_divided"), ["content"], [keep_order, "range"], 1
    )
    return (
        deduped_df.filter("NOT is_divided")
        .select("row.*")
        .union(cross_range_df.select("row.*"))
    )


def _get_keep_ordering(keep: str) -> Column:
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {list(_KEEP_ORDERINGS)}, got {keep!r}")
    return _KEEP_ORDERINGS[keep]("doc_id")


def _compare_adjacent_rows(
    df: DataFrame, text: Column, keep_order: Column
) -> DataFrame:
    """Sort rows by ``content`` within each ``range`` and add the row number as ``position``.

    ``is_first`` flags rows whose content differs from the previous row. ``is_divided`` flags rows
    that may have duplicates in other ranges.
    """
    content = coalesce(text, lit("")).cast("binary")
    prefix = rpad(substring(content, 1, _PREFIX_BYTES), _PREFIX_BYTES, lit(b"\0"))
    key = concat(
        prefix, _hash_bytes(content), _hash_bytes("doc_id", spark_partition_id())
    )
    keyed_df = df.withColumn("key", key)
    boundaries = _sample_range_boundaries(
        keyed_df, octet_length(content) + _ROW_OVERHEAD_BYTES
    )
    packed_boundaries = lit(b"".join(boundaries))

    def get_lower_bound(range_id: Column, width: int) -> Column:
        """Return the first ``width`` bytes of the range's lower bound, or null if it has none."""
        start = (range_id - 1) * _KEY_BYTES + 1
        return when(
            range_id.between(1, len(boundaries)),
            substring(packed_boundaries, start, width),
        )

    def binary_search_step(range_id: Column, step: Column) -> Column:
        can_advance = get_lower_bound(range_id + step, _KEY_BYTES) <= col("key")
        return when(can_advance, range_id + step).otherwise(range_id)

    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    text_key = substring("key", 1, _TEXT_KEY_BYTES)
    lower, upper = (
        get_lower_bound(col("range") + offset, _TEXT_KEY_BYTES) for offset in (0, 1)
    )
    range_window = Window.partitionBy("range").orderBy("content", keep_order)
    return (
        keyed_df.withColumn("range", aggregate(lit(steps), lit(0), binary_search_step))
        .withColumn(
            "is_divided", text_key.eqNullSafe(lower) | text_key.eqNullSafe(upper)
        )
        .drop("key")
        .repartitionById(len(boundaries) + 1, "range")
        .withColumn("content", content)
        .select(
            "*",
            row_number().over(range_window).alias("position"),
            (~lag("content").over(range_window).eqNullSafe(col("content"))).alias(
                "is_first"
            ),
        )
    )


def _sample_range_boundaries(keyed_df: DataFrame, row_bytes: Column) -> list[bytes]:
    """Return sorted boundary keys that balance bytes across ranges, from a size-weighted sample."""
    sizes_df = materialize(keyed_df.select("key", row_bytes.alias("size")))
    total_bytes = sizes_df.agg(F.sum("size")).first()[0]
    if total_bytes is None:
        return []
    num_ranges = min(
        max(
            get_min_partitions(keyed_df.sparkSession),
            math.ceil(total_bytes / _RANGE_BYTES),
        ),
        _MAX_RANGES,
    )
    sample_rate_per_byte = (
        min(num_ranges * _SAMPLE_PER_RANGE, _MAX_SAMPLE_SIZE) / total_bytes
    )
    sampled_df = sizes_df.filter(rand(0) < col("size") * sample_rate_per_byte)
    sample = sorted(bytes(row.key) for row in sampled_df.select("key").collect())
    return sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})


def _hash_bytes(*values: Column | str) -> Column:
    return unhex(lpad(F.hex(xxhash64(*values)), 16, "0"))
