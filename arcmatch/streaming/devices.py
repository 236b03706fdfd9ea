"""Stateful per-device processing of searches: sessionization and hotel geofence events.

Searches arrive slightly out of order. The watermark trails the latest arrival by one hour; a search
behind it is settled, as no earlier event can still arrive. Results for settled searches are final.
The rest are provisional and are recomputed in the next batch, so the output is always complete.

State is stored in tables and updated with DataFrame operations rather than a per-key state
function, because a single hot key, such as a crawler, could overload one task.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from arcmatch.functions.clock import MINUTE_MICROS, micros_between, period_start
from arcmatch.functions.sphere import validate_radius, haversine_km
from arcmatch.operators.joins import distance_join
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.ordered import top_per_group, with_previous
from arcmatch.sources.batches import BatchTable, KeyedTable
from arcmatch.sources.parts import StaticPlacesTable
from arcmatch.sources.tables import read_table
from arcmatch.streaming.feeds import (
    MAX_CLOCK_GAP_MICROS,
    StreamJob,
    validate_and_deduplicate,
    replay,
)

_SEARCH_SCHEMA = (
    "device_id BIGINT, searched_at TIMESTAMP, search_id BIGINT, lat DOUBLE, lon DOUBLE"
)
_DEVICE_KEY = ["device_id"]
_EVENT_ORDER_COLUMNS = ["searched_at", "search_id"]


class _DeviceJob(StreamJob):
    """Base job that processes searches with a device ID and writes final and provisional rows."""

    def __init__(self, spark: SparkSession, output: str, table: str, schema: str):
        super().__init__(spark, output)
        self._rows = BatchTable(
            spark, f"{output}/{table}", f"{schema}, is_final BOOLEAN"
        )

    def writer(self, searches: DataFrame) -> DataStreamWriter:
        searches = searches.select(
            *_DEVICE_KEY, *_EVENT_ORDER_COLUMNS, "lat", "lon", "received_at"
        )
        valid_df = validate_and_deduplicate(
            searches.dropna(subset=_DEVICE_KEY), "search_id", "searched_at"
        )
        return valid_df.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        batch_ids = self._rows.batches()
        is_current = col("is_final") | col("batch").isin(batch_ids[-1:])
        return (
            self._rows.read_numbered(batch_ids)
            .filter(is_current)
            .drop("is_final", "batch")
        )

    @abstractmethod
    def _advance(
        self, searches: DataFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        """Update state and return the batch's output. Events before ``watermark`` are settled."""

    def _process(self, searches: DataFrame, batch_id: int) -> None:
        searches = materialize(searches)
        last_arrival = searches.agg(unix_micros(F.max("received_at"))).first()[0]
        if last_arrival is not None:
            watermark = timestamp_micros(lit(last_arrival - MAX_CLOCK_GAP_MICROS))
            output_df = self._advance(searches.drop("received_at"), watermark, batch_id)
            self._rows.write(output_df, batch_id)


class GeofenceEvents(_DeviceJob):
    """Writes to ``events`` whenever a device enters or exits a hotel's circular geofence."""

    _EVENTS = "search_id BIGINT, hotel_id BIGINT, device_id BIGINT, searched_at TIMESTAMP, event STRING"

    def __init__(self, hotels: DataFrame, radius_km: float, output: str):
        super().__init__(hotels.sparkSession, output, "events", self._EVENTS)
        self._radius_km = validate_radius(radius_km)
        hotels = hotels.select("hotel_id", "lat", "lon")
        self._hotels = StaticPlacesTable(hotels, self._radius_km, f"{output}/hotels")
        self._unsettled = BatchTable(self.spark, f"{output}/unsettled", _SEARCH_SCHEMA)
        self._last_settled = KeyedTable(
            self.spark, f"{output}/last_settled", _SEARCH_SCHEMA, _DEVICE_KEY
        )

    def _advance(
        self, searches: DataFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        searches = searches.unionByName(self._unsettled.read_last(before=batch_id))
        previous_state = self._last_settled.read(
            batch_id, among=searches.select(_DEVICE_KEY).distinct()
        )
        is_settled = col("searched_at") < watermark
        latest_first = list(map(desc, _EVENT_ORDER_COLUMNS))
        latest_settled = top_per_group(
            searches.filter(is_settled), _DEVICE_KEY, latest_first, 1
        )
        self._last_settled.upsert(latest_settled, batch_id)
        self._unsettled.write(searches.filter(~is_settled), batch_id)

        # The last settled search from earlier batches only supplies the device's previous position.
        trajectory = searches.withColumn("is_final", is_settled)
        trajectory = trajectory.unionByName(previous_state, allowMissingColumns=True)
        moves = with_previous(
            trajectory, _DEVICE_KEY, _EVENT_ORDER_COLUMNS, ["lat", "lon"]
        )
        return self._crossings(materialize(moves.filter("is_final IS NOT NULL")))

    def _crossings(self, moves: DataFrame) -> DataFrame:
        """Return enter and exit events for hotels within the radius of just one end of a move."""
        current = "lat, lon"
        previous = "previous.lat, previous.lon"
        endpoints = moves.filter(
            "NOT (lat <=> previous.lat AND lon <=> previous.lon)"
        ).selectExpr(
            *_DEVICE_KEY,
            *_EVENT_ORDER_COLUMNS,
            "is_final",
            f"stack(2, 'enter', {current}, {previous}, 'exit', {previous}, {current})"
            " AS (event, lat, lon, other_lat, other_lon)",
        )
        other_endpoint_km = haversine_km(
            "other_lat", "other_lon", "right_lat", "right_lon"
        )
        matches = distance_join(
            endpoints, materialize(self._hotels.around(endpoints)), self._radius_km
        )
        return matches.filter(coalesce(other_endpoint_km > self._radius_km, lit(True)))


class SearchSessions(_DeviceJob):
    """Sessionizes each device's searches by inactivity gap and writes them to ``sessions``.

    The settled part of an open session is kept as one state row, regardless of session length.
    """

    _TOTALS = (
        "started_at TIMESTAMP, ended_at TIMESTAMP, searches BIGINT, reach_km DOUBLE"
    )

    def __init__(self, spark: SparkSession, gap_minutes: int, output: str):
        super().__init__(spark, output, "sessions", f"device_id BIGINT, {self._TOTALS}")
        self._gap_micros = gap_minutes * MINUTE_MICROS
        schema = f"{_SEARCH_SCHEMA}, {self._TOTALS}, is_final BOOLEAN"
        self._pieces = BatchTable(spark, f"{output}/pieces", schema)

    def _advance(
        self, searches: DataFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        # A segment is one search, or the settled prefix of a session keyed by its first search.
        new_segments = searches.withColumns(
            {"ended_at": col("searched_at"), "searches": lit(1)}
        )
        open_segments = self._pieces.read_last(before=batch_id).filter("NOT is_final")
        segments = new_segments.unionByName(open_segments, allowMissingColumns=True)
        segments = segments.withColumn(
            "first", struct(*_EVENT_ORDER_COLUMNS, "lat", "lon")
        )

        km_from_start = haversine_km("start.lat", "start.lon", "lat", "lon")
        reach_km = when(col("searches") > 1, col("reach_km")).otherwise(km_from_start)
        segment_key = when(col("ended_at") < watermark, col("start")).otherwise(
            col("first")
        )
        aggregates = F.max("ended_at").alias("ended_at"), F.sum("searches").alias(
            "searches"
        )
        merged_segments = (
            self._with_session_start(segments)
            .groupBy(
                *_DEVICE_KEY,
                col("start.searched_at").alias("started_at"),
                segment_key.alias("piece"),
            )
            .agg(*aggregates, F.max(reach_km).alias("reach_km"))
            .withColumn(
                "is_final", micros_between("ended_at", watermark) > self._gap_micros
            )
        )
        return (
            self._pieces.write(merged_segments.select("*", "piece.*"), batch_id)
            .groupBy(*_DEVICE_KEY, "started_at", "is_final")
            .agg(*aggregates, F.max("reach_km").alias("reach_km"))
        )

    def _with_session_start(self, segments: DataFrame) -> DataFrame:
        """Add ``start``, the first search of each segment's session.

        Searches are bucketed into time slots as wide as the session gap. All searches in a slot
        share a session, so only slots need sorting, and even a high-volume device has few of them.
        """
        segments = segments.withColumn(
            "slot", period_start("ended_at", self._gap_micros)
        )
        device_window = Window.partitionBy(_DEVICE_KEY).orderBy("slot")
        idle_micros = micros_between(
            lag("ended_at").over(device_window), "first.searched_at"
        )
        session_start = when(
            idle_micros.isNull() | (idle_micros > self._gap_micros), col("first")
        )
        slots = (
            segments.groupBy(*_DEVICE_KEY, "slot")
            .agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"))
            .withColumn("opening", session_start)
            .select(
                *_DEVICE_KEY,
                "slot",
                F.max("opening").over(device_window).alias("start"),
            )
        )
        return LookupTable(slots, [*_DEVICE_KEY, "slot"]).join(segments)


def stream_geofence_events(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Return an event for each time a device enters or exits the 100 m geofence around a hotel."""
    hotels = read_table(spark, data_dir, "hotels")
    job = GeofenceEvents(hotels, 0.1, output or new_checkpoint_path(spark, "geofence"))
    return replay(job, data_dir, ["searches"], batches)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Return device sessions, split at gaps over 30 minutes, with max distance from the start."""
    job = SearchSessions(spark, 30, output or new_checkpoint_path(spark, "sessions"))
    return replay(job, data_dir, ["searches"], batches)
