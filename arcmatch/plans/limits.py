"""Size limits that control partitioning. They affect speed and memory use, never results."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arcmatch.plans.checkpoints import is_local

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Approximate size of a point with an id in a Parquet file.
_POINT_BYTES = 32

# The size that Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


class Limit(NamedTuple):
    """A session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A cell is a hotspot if it has more targets than this and too many pairs for one task.
HOTSPOT_ROWS = Limit("spark.arcmatch.crowdedRows", 512)

# A join key is split across several tasks when it exceeds this many rows or pairs.
TASK_ROWS = Limit("spark.arcmatch.taskRows", 500_000)
TASK_PAIRS = Limit("spark.arcmatch.taskPairs", 10_000_000)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's broadcast threshold, applied here to measured sizes rather than estimates."""
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_min_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count for shuffles that adaptive execution must not coalesce.

    This is the session's number of shuffle partitions, and at least one per core. If that setting
    is unset, only a local session, whose core count is fixed, goes below Spark's default.
    `estimate_shuffle_partitions` and `partitions_for_rows` scale it up with the data size.
    """
    configured = [int(spark.conf.get(key, None) or 0) for key in _PARTITION_SETTINGS]
    default = 0 if is_local(spark) else int(spark.conf.get(_PARTITION_SETTINGS[0]))
    return max(*configured, default, spark.sparkContext.defaultParallelism)


def estimate_shuffle_partitions(df: DataFrame, row_bytes: int = _POINT_BYTES) -> int:
    """Estimate shuffle partitions for an unknown row count; see `estimate_source_partitions`."""
    return max(
        get_min_partitions(df.sparkSession), estimate_source_partitions(df, row_bytes)
    )


def partitions_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for a known row count, as a multiple of `get_min_partitions`."""
    min_partitions = get_min_partitions(spark)
    return min_partitions * max(
        1, math.ceil(row_count / (min_partitions * TASK_ROWS.of(spark)))
    )


def estimate_source_partitions(
    df: DataFrame, row_bytes: int | None = _POINT_BYTES
) -> int:
    """Estimate a partition count for ``df`` from its sources, without running a job.

    This is the number of partitions it is read in or was last repartitioned to, or more if each
    would hold over `TASK_ROWS` rows of ``row_bytes`` stored bytes. If ``row_bytes`` is None, row
    counts are ignored.
    """
    max_partition_bytes = _get_bytes_setting(
        df.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    task_rows = TASK_ROWS.of(df.sparkSession)

    def estimate_for_source(source) -> int:
        statistics = source.computeStats()
        size_bytes = int(statistics.sizeInBytes())
        row_count = statistics.rowCount()
        if size_bytes >= _UNKNOWN_BYTES:
            return 1
        estimated_rows = row_bytes and (
            int(row_count.get()) if row_count.isDefined() else size_bytes / row_bytes
        )
        return math.ceil(
            max(1, size_bytes / max_partition_bytes, (estimated_rows or 0) / task_rows)
        )

    def estimate_for_plan(plan) -> int:
        node_name = plan.nodeName()
        children = plan.children()
        if node_name == "LogicalRDD":
            return max(1, plan.rdd().getNumPartitions())
        estimates = [
            estimate_for_plan(children.apply(index)) for index in range(children.size())
        ]
        estimates = estimates or [estimate_for_source(plan)]
        if node_name in ("Repartition", "RepartitionByExpression"):
            estimates.append(plan.numPartitions())
        elif node_name == "Range" and plan.numSlices().isDefined():
            estimates.append(plan.numSlices().get())
        return sum(estimates) if node_name == "Union" else max(estimates)

    return estimate_for_plan(df._jdf.queryExecution().analyzed())


def _get_bytes_setting(spark: SparkSession, key: str) -> int:
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
