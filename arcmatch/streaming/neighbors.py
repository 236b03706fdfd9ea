"""Incrementally update each restaurant's nearby hotel aggregates as hotels open, close and move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter

from arcmatch.functions.cleaning import clean_price
from arcmatch.functions.sphere import validate_radius
from arcmatch.jobs.hotel_feed import HotelStore
from arcmatch.operators.measures import count, smallest
from arcmatch.operators.neighborhood import aggregate_within, having_neighbor
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.batches import KeyedTable
from arcmatch.sources.parts import AREA, StaticPlacesTable, find_nearby_areas, with_area
from arcmatch.sources.tables import read_table
from arcmatch.streaming.feeds import StreamJob, replay

_RESTAURANT_KEY = ["restaurant_id"]
_HOTEL_AREA_KEY = [AREA, "hotel_id"]


class NeighborCounts(StreamJob):
    """Maintains the count and minimum price of the hotels near each restaurant.

    A minimum is not invertible, so each batch recomputes and upserts only the restaurants near the
    old or new position of a changed hotel. Changes may arrive out of order. Hotels are indexed both
    by id and by area, so a batch reads only the data near its changes.
    """

    _COUNTS = "restaurant_id BIGINT, hotels BIGINT, lowest_price INT"
    _SITES = f"{AREA} BIGINT, hotel_id BIGINT, lat DOUBLE, lon DOUBLE, price INT, is_here BOOLEAN"

    def __init__(
        self, restaurants: DataFrame, hotels: DataFrame, radius_km: float, output: str
    ):
        super().__init__(restaurants.sparkSession, output)
        restaurants = restaurants.select(*_RESTAURANT_KEY, "lat", "lon")
        self._radius_km = validate_radius(radius_km)
        self._restaurants = StaticPlacesTable(
            restaurants, self._radius_km, f"{output}/restaurants"
        )
        self._hotels = HotelStore(self.spark, f"{output}/hotels")
        self._sites = KeyedTable(
            self.spark, f"{output}/sites", self._SITES, _HOTEL_AREA_KEY
        )
        self._counts = KeyedTable(
            self.spark, f"{output}/counts", self._COUNTS, _RESTAURANT_KEY
        )
        self._hotels.initialize(hotels)
        if self._counts.last_batch() is None:
            self._sites.initialize(self._filed(hotels, is_here=True))
            self._counts.initialize(self._count(restaurants, hotels))

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        return changes.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _process(self, changes: DataFrame, batch_id: int) -> None:
        changed_ids = self._hotels.merge(changes, batch_id)
        old, new = (
            self._hotels.read(before, changed_ids)
            for before in (batch_id, batch_id + 1)
        )
        sites = self._filed(old, is_here=False).union(self._filed(new, is_here=True))
        changed_sites = materialize(sites)
        self._sites.upsert(
            top_per_group(changed_sites, _HOTEL_AREA_KEY, [desc("is_here")], 1),
            batch_id,
        )
        candidates = self._restaurants.around(changed_sites)
        affected = materialize(
            having_neighbor(candidates, changed_sites, self._radius_km)
        )
        sites = self._sites.read(
            batch_id + 1, among=find_nearby_areas(affected, self._radius_km)
        )
        self._counts.upsert(
            self._count(affected, materialize(sites.filter("is_here"))), batch_id
        )

    def _filed(self, hotels: DataFrame, is_here: bool) -> DataFrame:
        """Build area index entries for the hotels; ``is_here=False`` marks them as tombstones."""
        return with_area(hotels, self._radius_km).withColumn("is_here", lit(is_here))

    def _count(self, restaurants: DataFrame, hotels: DataFrame) -> DataFrame:
        aggregates = {"hotels": count(), "lowest_price": smallest(clean_price())}
        return aggregate_within(
            restaurants, hotels, self._radius_km, aggregates, key=_RESTAURANT_KEY
        )


def stream_neighbor_counts(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Replay the change feed and return hotel aggregates within 1 km of each restaurant."""
    restaurants, hotels = (
        read_table(spark, data_dir, name) for name in ("restaurants", "hotels")
    )
    job = NeighborCounts(
        restaurants,
        hotels,
        1.0,
        output or new_checkpoint_path(spark, "neighbor-counts"),
    )
    return replay(job, data_dir, ["hotel_changes"], batches)
