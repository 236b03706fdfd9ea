"""Order-dependent operations on groups of any size.

A plain window function sends an entire group to one task. The functions here avoid that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from arcmatch.functions.names import quoted_columns
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.limits import estimate_shuffle_partitions

SLICE = "_slice"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies the limit map-side, so each task shuffles at most ``k`` rows per group
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def with_sort_key(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique, non-consecutive id that increases with ``order``.

    The minimum of a number can use hash aggregation, whereas the minimum of a struct needs a sort.
    """
    return materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )


def assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order`` into roughly equal slices, numbered in `SLICE`.

    The range boundaries are sampled, so materialize the result before using it more than once.
    """
    num_slices = num_slices or estimate_shuffle_partitions(df)
    return df.repartitionByRange(num_slices, *order).withColumn(
        SLICE, spark_partition_id()
    )


def with_preceding_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows of the table, or 0 for the first row.

    ``df`` is read twice, once to sample the slice boundaries. Only the per-slice totals are
    shuffled to a single task.
    """
    num_slices = num_slices or estimate_shuffle_partitions(df)
    sliced = materialize(assign_range_slices(df, order, num_slices))

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_rows), lit(0))

    slice_offsets = (
        sliced.groupBy(SLICE)
        .agg(F.sum(value).alias("_carried"))
        .withColumn("_carried", sum_preceding(col("_carried"), Window.orderBy(SLICE)))
    )
    return (
        sliced.repartitionById(num_slices, SLICE)
        .withColumn(
            output_col, sum_preceding(value, Window.partitionBy(SLICE).orderBy(*order))
        )
        .join(broadcast(slice_offsets), SLICE)
        .select(
            *quoted_columns(df), (col(output_col) + col("_carried")).alias(output_col)
        )
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of each group, or null for the first row.

    Rows are split into even slices regardless of group. Each slice is scanned independently, then
    combined with the group's maximum from earlier slices. Keys must not be null.
    """
    sliced = materialize(assign_range_slices(df, [*keys, *order]))

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # Only a slice's first group can start in an earlier slice, so there is at most one row each.
    prior_slice_max = (
        sliced.groupBy(*keys, SLICE)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window(keys, [SLICE])))
        .filter(col("_carried").isNotNull())
    )
    return (
        sliced.withColumn(
            output_col, F.max(value).over(preceding_window([*keys, SLICE], order))
        )
        .join(broadcast(prior_slice_max), [*keys, SLICE], "left")
        .select(*quoted_columns(df), greatest(output_col, "_carried").alias(output_col))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` and ``columns`` of the group's preceding row."""
    return with_preceding_max(df, keys, order, struct(*order, *columns), "previous")
