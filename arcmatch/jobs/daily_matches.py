"""Daily aggregates of searches and their hotel matches, with support for late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from arcmatch.functions.clock import utc_date
from arcmatch.functions.sphere import is_valid_position
from arcmatch.operators.neighborhood import count_by_radius
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.files import read_files
from arcmatch.sources.tables import read_table

RADII_KM = (0.1, 1.0, 5.0)

_COUNTS = ("searches", "matched_searches", "matches")
_DAILY_SCHEMA = "search_date DATE, radius_km DOUBLE, " + ", ".join(
    f"{c} BIGINT" for c in _COUNTS
)


def run_daily_matches(
    searches: DataFrame,
    hotels: DataFrame,
    first_arrival: date,
    last_arrival: date,
    output: str,
    radii_km: Sequence[float] = RADII_KM,
) -> None:
    """Aggregate the searches received between two UTC dates, inclusive, into ``output/daily``.

    Each run joins only the searches received in its date range. It overwrites their counts in
    ``output/ledger``, which is partitioned by arrival date, and then re-aggregates the ledger for
    the affected search dates only. Both steps overwrite whole partitions, so runs are idempotent,
    may cover overlapping ranges and may execute in any order. Duplicates of a search share the
    same ``received_at``, so they are always deduplicated within a single run.
    """
    if last_arrival < first_arrival:
        raise ValueError(f"the range of arrival dates ends before {first_arrival}")
    start = datetime.combine(first_arrival, time.min, UTC)
    end = datetime.combine(last_arrival, time.max, UTC)
    date_cols = {
        "arrival_date": utc_date("received_at"),
        "search_date": utc_date("searched_at"),
    }
    batch_df = searches.filter(
        is_valid_position() & col("received_at").between(start, end)
    )
    batch_df = batch_df.withColumns(date_cols).select(
        "search_id", "lat", "lon", *date_cols
    )
    batch_df = materialize(batch_df.distinct())

    batch_counts = materialize(
        count_by_radius(batch_df, hotels, radii_km, key=["search_id"])
        .groupBy(*date_cols, "radius_km")
        .agg(
            count("*").alias("searches"),
            count_if(col("neighbors") > 0).alias("matched_searches"),
            F.sum("neighbors").alias("matches"),
        )
    )
    _overwrite_partitions(batch_counts, f"{output}/ledger", "arrival_date")

    daily_totals = (
        read_files(searches.sparkSession, f"{output}/ledger", batch_counts.schema)
        .join(batch_counts, "search_date", "left_semi")
        .groupBy("search_date", "radius_km")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    _overwrite_partitions(daily_totals, f"{output}/daily", "search_date")


def read_daily_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily aggregates from ``output/daily``."""
    daily_df = read_files(spark, f"{output}/daily", _DAILY_SCHEMA)
    return daily_df.select("search_date", "radius_km", *_COUNTS)


def backfill_daily_matches(
    spark: SparkSession, data_dir: str, num_runs: int = 3, output: str | None = None
) -> DataFrame:
    """Backfill search and match counts per day and radius in ``num_runs`` arrival-date batches."""
    searches, hotels = (
        read_table(spark, data_dir, table) for table in ("searches", "hotels")
    )
    output = output or new_checkpoint_path(spark, "daily-matches")
    bounds = searches.agg(
        utc_date(F.min("received_at")), utc_date(F.max("received_at"))
    ).first()
    min_date, max_date = (day or date.today() for day in bounds)
    interval = timedelta(days=(max_date - min_date).days // num_runs + 1)
    for start in (min_date + i * interval for i in range(num_runs)):
        run_daily_matches(
            searches, hotels, start, start + interval - timedelta(days=1), output
        )
    return read_daily_matches(spark, output)


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
