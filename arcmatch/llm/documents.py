"""Shared helpers for reading document tables.

Operators read only the columns they are configured with, and filters pack each input row into a
struct. This prevents name collisions between the caller's other columns and internal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from arcmatch.functions.names import quoted_columns, quoted

_OVERSAMPLING_FACTOR = 3


def cast_id(column: str) -> Column:
    return col(quoted(column)).cast("bigint")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` for every row."""
    return docs.select(
        cast_id(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` distinct rows.

    Rows are pre-filtered map-side, so only a small multiple of ``size`` rows is shuffled.
    """
    unit_hash = xxhash64(*quoted_columns(df)) / 2.0**64 + 0.5
    sampled_df = df.filter(
        unit_hash <= _OVERSAMPLING_FACTOR * (size + 10) / max(df.count(), 1)
    )
    return sampled_df.distinct().orderBy(unit_hash).limit(size)
