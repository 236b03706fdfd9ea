"""Streaming aggregations of search activity, by grid cell and by hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from arcmatch.functions.clock import HOUR_MICROS, period_start
from arcmatch.functions.sphere import validate_radius
from arcmatch.operators.grid import assign_cells
from arcmatch.operators.measures import total, weighted_total
from arcmatch.operators.neighborhood import aggregate_within
from arcmatch.operators.points import aggregate_by_position
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.sources.batches import BatchTable, KeyedTable
from arcmatch.sources.parts import StaticPlacesTable
from arcmatch.sources.tables import read_table
from arcmatch.streaming.feeds import (
    MAX_CLOCK_GAP_MICROS,
    StreamJob,
    validate_and_deduplicate,
    replay,
)


class CellCounts(StreamJob):
    """Maintains search and pick counts per grid cell and UTC hour, including the current hour."""

    _COUNTS = "hour_start TIMESTAMP, cell_y BIGINT, cell_x BIGINT, searches BIGINT, picks BIGINT"

    def __init__(self, spark: SparkSession, cells_per_degree: float, output: str):
        super().__init__(spark, output)
        self._cells_per_degree = cells_per_degree
        keys = ["hour_start", "cell_y", "cell_x"]
        self._counts = KeyedTable(spark, f"{output}/counts", self._COUNTS, keys)

    def writer(self, searches: DataFrame) -> DataStreamWriter:
        counts = (
            assign_cells(
                validate_and_deduplicate(searches, "search_id", "searched_at"),
                self._cells_per_degree,
            )
            .groupBy(window("searched_at", "1 hour"), "cell_y", "cell_x")
            .agg(count("*").alias("searches"), count("picked_hotel_id").alias("picks"))
            .withColumn("hour_start", col("window.start"))
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._counts.upsert)

    def result(self) -> DataFrame:
        return self._counts.read()


class HotelDemand(StreamJob):
    """Maintains the one-day sliding windows with at least ``min_searches`` searches near a hotel.

    Windows slide by six hours. Hotel-search pairs are pre-aggregated once into six-hour panes,
    which are rolled up into windows. Only panes of open windows are kept as state between batches.
    """

    _PANE_MICROS = 6 * HOUR_MICROS
    _PANES_PER_WINDOW = 4
    _PANES = "hotel_id BIGINT, pane BIGINT, searches BIGINT, total_km DOUBLE"
    _WINDOWS = (
        "hotel_id BIGINT, window_start TIMESTAMP, searches BIGINT, mean_km DOUBLE"
    )

    def __init__(
        self, hotels: DataFrame, radius_km: float, min_searches: int, output: str
    ):
        super().__init__(hotels.sparkSession, output)
        self._radius_km = validate_radius(radius_km)
        self._min_searches = min_searches
        hotels = hotels.select("hotel_id", "lat", "lon")
        self._hotels = StaticPlacesTable(hotels, self._radius_km, f"{output}/hotels")
        self._panes = BatchTable(self.spark, f"{output}/panes", self._PANES)
        keys = ["hotel_id", "window_start"]
        self._windows = KeyedTable(self.spark, f"{output}/windows", self._WINDOWS, keys)

    def writer(self, searches: DataFrame) -> DataStreamWriter:
        searches = validate_and_deduplicate(searches, "search_id", "searched_at")
        return searches.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _process(self, searches: DataFrame, batch_id: int) -> None:
        pane = unix_micros(period_start("searched_at", self._PANE_MICROS))
        aggregates = count("*").alias("searches"), F.min("received_at").alias(
            "received_at"
        )
        searches = searches.withColumn("pane", pane)
        position_counts = materialize(
            aggregate_by_position(searches, *aggregates, by=["pane"])
        )
        first_arrival = position_counts.agg(unix_micros(F.min("received_at"))).first()[
            0
        ]
        if first_arrival is None:
            return
        window_micros = self._PANES_PER_WINDOW * self._PANE_MICROS
        eviction_cutoff = first_arrival - MAX_CLOCK_GAP_MICROS - window_micros

        total_km = weighted_total("searches", lambda km: km)
        measures = {"searches": total("searches"), "total_km": total_km}
        hotels = self._hotels.around(position_counts)
        new_panes = aggregate_within(
            hotels,
            position_counts,
            self._radius_km,
            measures,
            key=["hotel_id"],
            by=["pane"],
        )
        retained_panes = self._panes.read_last(before=batch_id).filter(
            col("pane") > eviction_cutoff
        )
        panes = self._panes.write(
            new_panes.select(self._panes.columns)
            .union(retained_panes)
            .groupBy("hotel_id", "pane")
            .agg(
                F.sum("searches").alias("searches"), F.sum("total_km").alias("total_km")
            ),
            batch_id,
        )
        window_starts = (
            col("pane") - offset
            for offset in range(0, window_micros, self._PANE_MICROS)
        )
        windows = (
            panes.withColumn("start", explode(array(*window_starts)))
            .filter(col("start") > eviction_cutoff)
            .groupBy("hotel_id", timestamp_micros("start").alias("window_start"))
            .agg(
                F.sum("searches").alias("searches"), F.sum("total_km").alias("total_km")
            )
            .filter(col("searches") >= self._min_searches)
            .withColumn("mean_km", col("total_km") / col("searches"))
        )
        self._windows.upsert(windows, batch_id)


def stream_cell_counts(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Count hourly searches and picks per 0.1-degree grid cell, for a live demand map."""
    job = CellCounts(spark, 10.0, output or new_checkpoint_path(spark, "cell-counts"))
    return replay(job, data_dir, ["searches"], batches)


def stream_hotel_demand(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Return the one-day windows with at least ten searches within 1 km of a hotel."""
    output = output or new_checkpoint_path(spark, "demand")
    job = HotelDemand(read_table(spark, data_dir, "hotels"), 1.0, 10, output)
    return replay(job, data_dir, ["searches"], batches)
