"""Parquet tables written in numbered batches, for jobs that need exactly-once recovery.

Each batch is a ``batch=<n>`` directory and is committed once Spark writes its ``_SUCCESS`` marker.
A job that failed mid-batch overwrites the same batch ID, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.files import conform_to_schema, glob_paths
from arcmatch.sources.parts import HashPartitionedTable

# Batch ID of a table's initial load; streaming batch IDs start at 0.
INITIAL_BATCH = -1

# Up to this many batches are looked up by ID before falling back to a full directory listing.
_RECENT_BATCHES = 32


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names

    def batches(
        self, before: int | None = None, since: int = INITIAL_BATCH
    ) -> list[int]:
        """Return committed batch IDs in ascending order. Short ranges glob only their own IDs."""
        if before is not None and before <= since:
            return []
        is_short_range = before is not None and before - since <= _RECENT_BATCHES
        id_glob = (
            f"{{{','.join(map(str, range(since, before)))}}}" if is_short_range else "*"
        )
        markers = glob_paths(self._spark, f"{self.path}/batch={id_glob}/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            n for n in batch_ids if n >= since and (before is None or n < before)
        )

    def last(self, before: int | None = None) -> list[int]:
        """Return the latest committed batch ID as a one-element list, or an empty list if none."""
        recent_ids = (
            [] if before is None else self.batches(before, before - _RECENT_BATCHES)
        )
        return (recent_ids or self.batches(before))[-1:]

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the written rows."""
        conform_to_schema(df, self._schema).write.mode("overwrite").parquet(
            self.folder(batch_id)
        )
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for state that is fully rewritten in every batch."""
        return self.read(self.last(before))

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID as the ``batch`` column."""
        schema = StructType(list(self._schema)).add("batch", "long")
        reader = self._spark.read.schema(schema)
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one current row per key; each batch writes only changed rows.

    Reads merge the changes into the latest snapshot. Every ``compact_every`` batches the result is
    compacted into a new snapshot, and older directories are no longer read. Snapshots are
    hash-partitioned by the first key column, so a lookup of a few keys scans few partitions.

    Args:
        keys: The primary key columns.
        version_columns: For rows with the same key, the highest version wins, then the later batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version_columns: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self._spark, self._schema = spark, schema
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._keys = keys
        self._version = version_columns
        self._compact_every = compact_every

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been written."""
        return max(self._snapshots.last() + self._changes.last(), default=None)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot. ``df`` must have one row per key."""
        self._snapshot(INITIAL_BATCH).write(df)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch of new and changed rows, and return the written rows."""
        written_df = self._changes.write(df, batch_id)
        snapshot_ids = self._snapshots.last(before=batch_id)
        if batch_id - max(snapshot_ids, default=INITIAL_BATCH) >= self._compact_every:
            self._snapshot(batch_id).write(
                self._merged(snapshot_ids, before=batch_id + 1)
            )
        return written_df

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state before the given batch.

        ``among`` holds values of the first key column; only matching rows are read and shuffled.
        """
        return self._merged(self._snapshots.last(before), before, among)

    def _snapshot(self, batch_id: int) -> HashPartitionedTable:
        path = self._snapshots.folder(batch_id)
        return HashPartitionedTable(self._spark, path, self._schema, self._keys[0])

    def _merged(
        self,
        snapshot_ids: list[int],
        before: int | None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        delta_ids = self._changes.batches(
            before, since=max(snapshot_ids, default=INITIAL_BATCH) + 1
        )
        df = self._changes.read_numbered(delta_ids)
        for batch_id in snapshot_ids:
            df = df.union(
                self._snapshot(batch_id).parts_with(among).select("*", lit(batch_id))
            )
        if among is not None:
            df = df.join(among, self._keys[0], "left_semi")
        if delta_ids:
            order_by = [desc_nulls_last(name) for name in (*self._version, "batch")]
            df = top_per_group(df, self._keys, order_by, 1, "_age")
        return df.select(self._changes.columns)


def split_by_arrival(feeds: Sequence[DataFrame], num_batches: int) -> list[Column]:
    """Return ``received_at`` predicates that split feeds into consecutive, equal time ranges."""
    if num_batches < 1:
        raise ValueError(f"at least one batch is needed, got {num_batches!r}")
    arrivals = reduce(DataFrame.union, (feed.select("received_at") for feed in feeds))
    range_df = arrivals.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    )
    first, last = (micros or 0 for micros in range_df.first())
    bounds = (
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    )
    timestamps = [timestamp_micros(lit(micros)) for micros in bounds]
    received_at = col("received_at")
    return [
        (received_at >= start) & (received_at < end)
        for start, end in pairwise(timestamps)
    ]
