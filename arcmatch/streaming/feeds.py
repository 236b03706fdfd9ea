"""Utilities for reading feeds as streams and running streaming jobs on them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arcmatch.functions.clock import HOUR_MICROS, MINUTE_MICROS, micros_between
from arcmatch.functions.sphere import is_valid_position
from arcmatch.plans.checkpoints import is_local
from arcmatch.plans.limits import get_min_partitions
from arcmatch.sources.batches import split_by_arrival
from arcmatch.sources.tables import SCHEMAS, read_table

# Jobs that order by event time drop rows whose arrival time differs from it by more than this.
MAX_CLOCK_GAP_MICROS = HOUR_MICROS

# Consecutive rows can have maximum clock skew in opposite directions; the delay must cover both.
_WATERMARK_DELAY = f"{2 * MAX_CLOCK_GAP_MICROS // MINUTE_MICROS + 1} minutes"

# No job waits for the watermark to emit results, so no-data micro-batches are unnecessary.
_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Use RocksDB on a cluster, where state may exceed the executor heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The local file system already has checksums, and Spark's default rename forks a process per file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job that stores its tables, state and checkpoints in the ``output`` directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    @abstractmethod
    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to its feeds and configure the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to `DataStreamWriter.trigger`."""
        writer = self.writer(*feeds).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        # The number of state partitions is fixed at the first start, and they are never coalesced.
        settings = {
            **_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_min_partitions(self.spark)),
        }
        settings |= _LOCAL_SETTINGS if is_local(self.spark) else _CLUSTER_SETTINGS
        with session_defaults(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*feeds, availableNow=True).awaitTermination()


def read_feed(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read the Parquet files landing in ``inbox`` as a stream with the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(inbox)


def validate_and_deduplicate(
    feed: DataFrame, id_column: str, event_time_column: str
) -> DataFrame:
    """Drop rows with an invalid position or excessive clock skew, then deduplicate.

    The feed must arrive in ``received_at`` order. The watermark then bounds all state without
    ever dropping a valid row as late.
    """
    has_valid_time = (
        F.abs(micros_between(event_time_column, "received_at")) <= MAX_CLOCK_GAP_MICROS
    )
    return (
        feed.filter(is_valid_position() & has_valid_time)
        .withWatermark(event_time_column, _WATERMARK_DELAY)
        .dropDuplicates([id_column, event_time_column])
    )


def replay(
    job: StreamJob, data_dir: str, tables: Sequence[str], batches: int
) -> DataFrame:
    """Replay historical tables through a job in arrival order, and return its result.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    source_dfs = [read_table(job.spark, data_dir, table) for table in tables]
    inboxes = [f"{job.output}/inbox/{table}" for table in tables]
    for batch_filter in split_by_arrival(source_dfs, batches):
        for source_df, inbox in zip(source_dfs, inboxes, strict=True):
            source_df.filter(batch_filter).write.mode("append").parquet(inbox)
        job.catch_up(
            *(read_feed(job.spark, *feed) for feed in zip(inboxes, tables, strict=True))
        )
    return job.result()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the session has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
