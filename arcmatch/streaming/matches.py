"""Streaming distance joins: stream-static for hotels and stream-stream for hotel changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arcmatch.functions.clock import (
    DAY_MICROS,
    MINUTE_MICROS,
    micros_between,
    period_start,
)
from arcmatch.functions.sphere import (
    validate_radius,
    is_invalid_position,
    is_valid_position,
)
from arcmatch.kernels.bundles import bundle_rows
from arcmatch.operators.joins import distance_join
from arcmatch.plans import zones
from arcmatch.plans.balance import SALT
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.zones import CELL, PROBE, TARGET
from arcmatch.sources.batches import INITIAL_BATCH, BatchTable, KeyedTable
from arcmatch.sources.files import read_files
from arcmatch.sources.parts import StaticPlacesTable
from arcmatch.sources.tables import SCHEMAS, read_table
from arcmatch.streaming.feeds import (
    StreamJob,
    validate_and_deduplicate,
    replay,
    session_defaults,
)

_DAY, _BUNDLE = "_day", "_bundle"

# A state store row costs far more than a shuffled row, so larger cells are cheaper overall.
_STATE_CELL_RADII = 2 * zones.CELL_RADII

# An availableNow run stops before Spark snapshots its state, so the next run would replay all
# earlier writes from the changelog. Checkpoint the state files and unload the store on commit.
_CATCH_UP_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Otherwise RocksDB preallocates megabytes of disk for each file, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class SearchMatches(StreamJob):
    """Appends each search's nearby hotels to ``pairs``, and invalid searches to ``quarantine``.

    Searches may arrive out of order and be redelivered at any time. Tracking every id would make
    the state grow without bound. Instead, ``arrivals`` indexes the batches that wrote rows for each
    minute of ``received_at``, and a batch is deduplicated only against those with a shared minute.
    """

    _PAIRS = (
        "search_id BIGINT, hotel_id BIGINT, searched_at TIMESTAMP, distance_km DOUBLE,"
        " received_at TIMESTAMP"
    )
    _ARRIVALS = "minute TIMESTAMP, stored_by BIGINT"

    def __init__(self, hotels: DataFrame, radius_km: float, output: str):
        super().__init__(hotels.sparkSession, output)
        self._radius_km = validate_radius(radius_km)
        hotels = hotels.select("hotel_id", "lat", "lon")
        self._hotels = StaticPlacesTable(hotels, self._radius_km, f"{output}/hotels")
        keys = ["minute", "stored_by"]
        self._arrivals = KeyedTable(
            self.spark, f"{output}/arrivals", self._ARRIVALS, keys
        )
        self._pairs = BatchTable(self.spark, f"{output}/pairs", self._PAIRS)
        self._quarantine = BatchTable(
            self.spark, f"{output}/quarantine", SCHEMAS["searches"]
        )

    def writer(self, searches: DataFrame) -> DataStreamWriter:
        return searches.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return self._pairs.read().drop("received_at")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated searches that have an invalid position."""
        return self._quarantine.read()

    def _process(self, searches: DataFrame, batch_id: int) -> None:
        minute = period_start("received_at", MINUTE_MICROS).alias("minute")
        # Find the batch's distinct minutes and its invalid searches in a single scan.
        rejected = when(is_invalid_position(), struct("*")).alias("rejected")
        summary = materialize(searches.select(minute, rejected).distinct())
        arrivals = self._arrivals.read(
            batch_id, among=summary.select("minute").distinct()
        )
        prior_batch_ids = arrivals.agg(collect_set("stored_by")).first()[0]

        def deduplicate(df: DataFrame, table: BatchTable) -> DataFrame:
            return df.distinct().join(
                table.read(prior_batch_ids), "search_id", "left_anti"
            )

        invalid = summary.filter("rejected IS NOT NULL").select("rejected.*")
        invalid = self._quarantine.write(
            deduplicate(invalid, self._quarantine), batch_id
        )
        valid = searches.select("search_id", "searched_at", "received_at", "lat", "lon")
        # The join computes input statistics first; materialize to avoid deduplicating twice.
        valid = materialize(deduplicate(valid.filter(is_valid_position()), self._pairs))
        hotels = materialize(self._hotels.around(valid))
        pairs = distance_join(valid, hotels, self._radius_km)
        minutes = (
            self._pairs.write(pairs, batch_id)
            .select(minute)
            .union(invalid.select(minute))
        )
        self._arrivals.upsert(
            minutes.distinct().withColumn("stored_by", lit(batch_id)), batch_id
        )


class ChangeAlerts(StreamJob):
    """Appends to ``alerts`` each hotel change that follows a nearby search within a day.

    Two watermarked streams are joined on cell and search day. A stream-stream join reads a key's
    searches from the state store once for every row on the other side, so each batch's changes are
    grouped into arrays per join key and exploded after the join.

    Any cell can become a hot key, so searches are salted by id into ``num_salts`` buckets with
    separate state, and the grouped changes are replicated to every bucket. Existing state cannot be
    repartitioned, so a job keeps the salt count it was first started with.
    """

    _ALERTS = "search_id BIGINT, change_id BIGINT, hotel_id BIGINT, price INT, distance_km DOUBLE"

    def __init__(
        self, spark: SparkSession, radius_km: float, output: str, num_salts: int = 4
    ):
        super().__init__(spark, output)
        if num_salts < 1:
            raise ValueError(f"at least one piece is needed, got {num_salts!r}")
        self._radius_km = validate_radius(radius_km)
        layout = BatchTable(spark, f"{output}/layout", "pieces INT")
        if not layout.batches():
            layout.write(
                spark.range(1).select(lit(num_salts).alias("pieces")), INITIAL_BATCH
            )
        self._pieces = layout.read().first().pieces

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        settings = _CATCH_UP_SETTINGS if trigger.get("availableNow") else {}
        with session_defaults(self.spark, settings):
            return super().start(*streams, **trigger)

    def writer(self, searches: DataFrame, changes: DataFrame) -> DataStreamWriter:
        searches = zones.with_position_columns(
            validate_and_deduplicate(searches, "search_id", "searched_at"), PROBE
        )
        changes = validate_and_deduplicate(
            changes.filter(~col("is_deleted")), "change_id", "changed_at"
        )
        changes = zones.with_position_columns(changes, TARGET)
        searches, changes = zones.key_by_cell(
            zones.with_search_radius(
                searches.select(*PROBE, "search_id", "searched_at"), self._radius_km
            ),
            changes.select(*TARGET, "change_id", "changed_at", "hotel_id", "price"),
            self._radius_km,
            _STATE_CELL_RADII,
        )
        salt = pmod(F.hash("search_id"), lit(self._pieces))
        searches = searches.withColumns(
            {_DAY: _day_start_micros("searched_at"), SALT: salt}
        )
        all_salts = expr(f"explode(sequence(0, {self._pieces - 1}))")
        # A group's event time is that of its latest change. This range lets Spark evict old state.
        in_time_range = expr(
            "changed_at BETWEEN searched_at AND searched_at + INTERVAL 48 HOURS"
        )
        within_a_day = micros_between("searched_at", "changed_at").between(
            0, DAY_MICROS
        )
        alerts = (
            searches.join(
                _group_changes_by_cell_and_day(changes).withColumn(SALT, all_salts),
                [CELL, _DAY, SALT],
            )
            .filter(in_time_range)
            .select(*searches.columns, inline(_BUNDLE))
            .filter(within_a_day & zones.is_within_search_radius())
            .withColumn("distance_km", zones.pair_distance_km())
            .select("search_id", "change_id", "hotel_id", "price", "distance_km")
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.output}/alerts"
        )

    def result(self) -> DataFrame:
        return read_files(self.spark, f"{self.output}/alerts", self._ALERTS)


def stream_distance_join(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Join streaming searches to hotels within 100 m, emitting each pair exactly once."""
    hotels = read_table(spark, data_dir, "hotels")
    job = SearchMatches(hotels, 0.1, output or new_checkpoint_path(spark, "matches"))
    return replay(job, data_dir, ["searches"], batches)


def stream_change_alerts(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Return alerts for hotel changes within 1 km of a search made in the preceding 24 hours."""
    job = ChangeAlerts(spark, 1.0, output or new_checkpoint_path(spark, "alerts"))
    return replay(job, data_dir, ["searches", "hotel_changes"], batches)


def _day_start_micros(timestamp_col: str) -> Column:
    return unix_micros(period_start(timestamp_col, DAY_MICROS))


def _group_changes_by_cell_and_day(changes: DataFrame) -> DataFrame:
    """Group changes into arrays by cell and search day (the change's day and the day before)."""
    day = _day_start_micros("changed_at")
    change = struct(*changes.drop(CELL).columns).alias(_BUNDLE)
    search_days = explode(array(day - DAY_MICROS, day)).alias(_DAY)
    keyed = changes.select(CELL, search_days, "changed_at", change)
    group_rows = partial(
        bundle_rows, keys=[CELL, _DAY], time="changed_at", value=_BUNDLE
    )
    # Reusing the input schema preserves the watermark metadata on ``changed_at``.
    schema = keyed.withColumn(_BUNDLE, array(_BUNDLE)).schema
    return keyed.repartition(CELL, _DAY).mapInArrow(group_rows, schema)
