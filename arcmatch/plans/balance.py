"""Skew-resistant equi-joins that stay balanced when one key dominates either side.

Adaptive query execution splits a skewed partition by its input bytes. A spatial join's cost is the
product of both sides, so a key of a few megabytes can still produce billions of pairs. The joins
here profile the data first: a right side that is measured to be small is broadcast, and otherwise
every hot key is salted into splits that run as separate tasks. Profiling takes one lightweight job
per side, which runs when the join is built; the left side is profiled only when needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from arcmatch.functions.names import quoted
from arcmatch.plans.checkpoints import materialize_with_metric
from arcmatch.plans.limits import (
    HOTSPOT_ROWS,
    TASK_PAIRS,
    TASK_ROWS,
    get_broadcast_threshold,
    estimate_source_partitions,
    get_min_partitions,
    estimate_shuffle_partitions,
    partitions_for_rows,
)

SALT = "_piece"

# Optional column of consecutive numbers. Salting keeps rows with the same value in the same split.
RUN = "_run"

# Key sizes are estimated from a sample with about this many rows per key at the hotspot threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 12

# Maximum keys listed in a profile. If more are hot, they are stored in a DataFrame instead.
_MAX_PROFILED_KEYS = 64

_BYTES_PER_SPLIT = 32

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class KeyProfile(NamedTuple):
    """The exact size of a join side, and estimated row counts of its top keys, by key hash.

    ``unlisted_rows`` is an upper bound for any key that is not listed. ``flags`` is the bitwise OR
    of all rows' flags; see `BalancedJoin.profile`.
    """

    bytes: float
    total_rows: float
    commonest: dict[int, float]
    unlisted_rows: float
    flags: int

    def rows(self, key_hash: int) -> float:
        return self.commonest.get(key_hash, self.unlisted_rows)


class PreparedJoinSides(NamedTuple):
    """Join sides that are ready for `join`. Grouping its output within ``keys`` needs no shuffle."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    strategy: str

    def join(self, how: str = "inner", condition: Column | None = None) -> DataFrame:
        # Spark's size estimates ignore exploded rows, so always hint the join strategy explicitly.
        key_aliases = {
            key: f"_right_key_{index}" for index, key in enumerate(self.keys)
        }
        right = self.right.withColumnsRenamed(key_aliases).hint(self.strategy)
        keys_match = expr(
            " AND ".join(
                f"{quoted(key)} = {alias}" for key, alias in key_aliases.items()
            )
        )
        on = keys_match if condition is None else keys_match & condition
        return self.left.join(right, on, how).drop(*key_aliases.values())


class BalancedJoin:
    """A skew-aware equi-join on ``keys``. Its key profiles are cached so callers can reuse them.

    Pass a ``left_profile`` computed earlier, for rows with the same keys, to avoid recomputing it.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        left_profile: KeyProfile | None = None,
    ):
        self.left = left
        self.right = right
        self.keys = list(keys)
        self._known_left = left_profile
        self._spark = left.sparkSession
        self._rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOTSPOT_ROWS.of(self._spark))

    @cached_property
    def left_profile(self) -> KeyProfile:
        return self._known_left or self.profile(self.left.select(self.keys))

    @cached_property
    def right_profile(self) -> KeyProfile:
        return self.profile(self.right)

    @property
    def total_rows(self) -> float:
        return self.left_profile.total_rows + self.right_profile.total_rows

    @property
    def broadcasts(self) -> bool:
        return self.right_profile.bytes <= get_broadcast_threshold(self._spark)

    def arrange(self, cut_right: bool = False) -> PreparedJoinSides:
        """Choose the join strategy, and salt the hot keys if it is a shuffle join.

        Unless ``cut_right`` is set, each left row is joined to all its matches in a single task, as
        outer joins require. Splitting both sides replicates fewer rows.
        """
        if self.broadcasts:
            return PreparedJoinSides(self.left, self.right, self.keys, "broadcast")
        return self.shuffled(cut_right, TASK_PAIRS.of(self._spark))

    def shuffled(self, cut_right: bool, task_pairs: int) -> PreparedJoinSides:
        """Prepare both sides for a shuffle join, salting hot keys so that each split fits a task."""
        split_counts = self._cuts(cut_right, task_pairs)
        if split_counts is None:
            return PreparedJoinSides(self.left, self.right, self.keys, "merge")
        matches_hot_key = expr(f"{self._key_hash} = _key_hash")
        left, right = (
            salt_rows(
                df.join(split_counts, matches_hot_key, "left").drop("_key_hash"), side
            )
            for df, side in ((self.left, "left"), (self.right, "right"))
        )
        return PreparedJoinSides(left, right, [*self.keys, SALT], "merge")

    def arrange_for_many(
        self, cut_right: bool = False, left_key: Sequence[str] = ()
    ) -> PreparedJoinSides:
        """Like `arrange`, for high fan-out joins that would get too few tasks based on input size.

        The joined rows can be grouped by the join keys and ``left_key`` without a shuffle.
        """
        sides = self.arrange(cut_right)
        if self.broadcasts and left_key:
            return sides._replace(
                left=sides.left.repartition(
                    estimate_shuffle_partitions(sides.left), *left_key
                )
            )
        if self.broadcasts:
            return sides._replace(left=ensure_parallelism(sides.left))
        num_partitions = partitions_for_rows(self._spark, self.total_rows)
        left, right = (
            side.repartition(num_partitions, *sides.keys)
            for side in (sides.left, sides.right)
        )
        return sides._replace(left=left, right=right)

    def pairs(self, condition: Column) -> DataFrame:
        """Return the inner join on the keys and ``condition``, partitioned for high fan-out."""
        return self.arrange_for_many(cut_right=True).join("inner", condition).drop(SALT)

    @cached_property
    def _key_hash(self) -> str:
        common_types = (
            self.left.select(self.keys).union(self.right.select(self.keys)).dtypes
        )
        return f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in common_types)})"

    def profile(self, side: DataFrame, flags: str = "0") -> KeyProfile:
        """Profile a join side in one pass, including the bitwise OR of the SQL expression ``flags``."""
        aggregates = (
            f"count(*) / {self._rate}D AS rows",
            "sum(bytes) AS bytes",
            "bit_or(bits) AS bits",
        )
        # Every row is counted under the null key, and sampled rows also under their own key.
        keys = f"if(rand(0) < {self._rate}D, array(NULL, {self._key_hash}), array(bigint(NULL)))"
        key_stats = (
            side.selectExpr(
                f"{keys} AS keys",
                f"{_row_bytes_sql(side)} AS bytes",
                f"{flags} AS bits",
            )
            .selectExpr("explode(keys) AS key", "bytes", "bits")
            .groupBy("key")
            .agg(*map(expr, aggregates))
            .orderBy(desc("rows"), "key")
            .take(1 + _MAX_PROFILED_KEYS)
        )
        top_keys = {row.key: row.rows for row in key_stats[1:]}
        unlisted_rows = (
            key_stats[-1].rows
            if len(top_keys) == _MAX_PROFILED_KEYS
            else 1 / self._rate
        )
        size = (
            (key_stats[0].bytes, key_stats[0].rows * self._rate)
            if key_stats
            else (0, 0)
        )
        return KeyProfile(
            *size, top_keys, unlisted_rows, key_stats[0].bits if key_stats else 0
        )

    def _cuts(self, cut_right: bool, task_pairs: int) -> DataFrame | None:
        """Return each hot key's split count per side, in the ratio that minimizes replication."""
        task_rows = TASK_ROWS.of(self._spark)
        left = col("left")
        right = col("right")

        def is_hot_key(left_rows, right_rows):
            exceeds_row_limit = (left_rows > task_rows) | (
                right_rows > task_rows
            ) & cut_right
            return exceeds_row_limit | (left_rows * right_rows > task_pairs)

        total_splits = ceil(left * right / task_pairs)
        balanced_splits = least(
            F.round(sqrt(total_splits * right / left)).cast("long"), total_splits
        )
        right_splits = (
            greatest(balanced_splits, ceil(right / task_rows)) if cut_right else lit(1)
        )
        left_splits = ceil(greatest(total_splits / right_splits, left / task_rows))
        columns = (
            "_key_hash",
            left_splits.alias("_left_cuts"),
            right_splits.alias("_right_cuts"),
        )

        left_profile = self.left_profile
        right_profile = self.right_profile
        if is_hot_key(left_profile.unlisted_rows, right_profile.unlisted_rows):
            hot_keys = self._key_sizes().filter(is_hot_key(left, right))
            split_counts, num_hot_keys = materialize_with_metric(
                hot_keys.select(*columns), count("*")
            )
            can_broadcast = num_hot_keys * _BYTES_PER_SPLIT <= get_broadcast_threshold(
                self._spark
            )
            return split_counts.hint("broadcast" if can_broadcast else "merge")
        profiled_hot_keys = [
            {
                "_key_hash": key,
                "left": left_profile.rows(key),
                "right": right_profile.rows(key),
            }
            for key in left_profile.commonest.keys() | right_profile.commonest.keys()
            if is_hot_key(left_profile.rows(key), right_profile.rows(key))
        ]
        if not profiled_hot_keys:
            return None
        key_sizes = self._spark.createDataFrame(pa.Table.from_pylist(profiled_hot_keys))
        return broadcast(key_sizes.select(*columns))

    def _key_sizes(self) -> DataFrame:
        """Estimate the ``left`` and ``right`` row counts of every key in the profiles' samples."""
        left, right = (
            side.select(self.keys)
            .filter(f"rand(0) < {self._rate}D")
            .selectExpr(f"{self._key_hash} AS _key_hash", f"'{name}' AS side")
            for name, side in (("left", self.left), ("right", self.right))
        )
        row_counts = (
            expr(f"greatest(count_if(side = '{name}'), 1) / {self._rate}D").alias(name)
            for name in ("left", "right")
        )
        return left.union(right).groupBy("_key_hash").agg(*row_counts)


def salt_rows(df: DataFrame, side: str) -> DataFrame:
    """Assign each row to one split of its own ``side``, and replicate it to every split of the other.

    Replaces ``_left_cuts`` and ``_right_cuts``, which are null for a key that is not split, with the
    additional join key `SALT`. Any left and right row of a key then share exactly one salt value.
    """
    other_side = {"left": "right", "right": "left"}[side]
    # Exclude strings and arrays from the hash, so that scans can still prune the unused ones.
    fixed_width_columns = (
        quoted(field.name) for field in df.schema if is_fixed_width(field)
    )
    split_key = (
        col(RUN)
        if RUN in df.columns
        else xxhash64(*fixed_width_columns, spark_partition_id())
    )
    return (
        df.withColumn(
            f"_{side}_cut", coalesce(pmod(split_key, f"_{side}_cuts"), lit(0))
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, coalesce(_{other_side}_cuts, 1) - 1)) AS _{other_side}_cut",
        )
        .selectExpr("*", f"_left_cut * coalesce(_right_cuts, 1) + _right_cut AS {SALT}")
        .drop("_left_cut", "_right_cut", "_left_cuts", "_right_cuts")
    )


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Skew-resistant ``left.join(right, keys, how)``. Pass the smaller side as ``right``.

    An inner join splits hot keys on both sides; left, semi and anti joins only on the left.
    """
    return BalancedJoin(left, right, keys).arrange(how == "inner").join(how).drop(SALT)


class LookupTable:
    """A derived table, such as totals per group, that is materialized once and reused in joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, size_bytes = materialize_with_metric(
            table, expr(f"sum({_row_bytes_sql(table)})")
        )
        self._keys = list(keys)
        self._is_small = (size_bytes or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table, by broadcast if it is small and otherwise by `balanced_join`."""
        if self._is_small:
            return PreparedJoinSides(df, self.table, self._keys, "broadcast").join(how)
        return balanced_join(df, self.table, self._keys, how)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores, before expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged.
    """
    min_partitions = get_min_partitions(df.sparkSession)
    if (
        len(df.inputFiles()) >= min_partitions
        or estimate_source_partitions(df, row_bytes=None) >= min_partitions
    ):
        return df
    return df.repartition(estimate_shuffle_partitions(df))


def row_hash(df: DataFrame) -> Column:
    """Hash each row's content. Unlike a random salt, the hash is stable across task retries."""
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*map(quoted, hashable_columns))


def is_fixed_width(field: StructField) -> bool:
    return isinstance(field.dataType, _FIXED_WIDTH_TYPES)


def _row_bytes_sql(df: DataFrame) -> str:
    """Build SQL for a row's in-memory size: a word per column, plus any variable-length content."""
    variable_width_columns = (
        field.name for field in df.schema if not is_fixed_width(field)
    )
    lengths = (
        f" + coalesce(octet_length(string({quoted(name)})), 0)"
        for name in variable_width_columns
    )
    return f"{8 * (len(df.columns) + 1)}D{''.join(lengths)}"
