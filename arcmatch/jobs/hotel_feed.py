"""Incrementally update the hotel table and its derived pair table from the hotel change feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from arcmatch.operators.joins import distance_join
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.ordered import top_per_group
from arcmatch.sources.batches import KeyedTable, split_by_arrival
from arcmatch.sources.tables import read_table

_HOTEL_COLUMNS = ["hotel_id", "name", "lat", "lon", "price"]
_VERSION_COLUMNS = ["changed_at", "change_id"]
_PAIR_KEY = ["restaurant_id", "hotel_id"]


class HotelStore:
    """A persisted hotel table that is updated by upserting batches of changes.

    The latest change, ordered by ``changed_at`` and then ``change_id``, determines a hotel's state.
    Deleted hotels are kept as tombstones so that an older, late-arriving change cannot restore them.
    """

    _SCHEMA = (
        "hotel_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, price INT,"
        " is_deleted BOOLEAN, changed_at TIMESTAMP, change_id BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["hotel_id"], _VERSION_COLUMNS
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None before `initialize` is called."""
        return self._table.last_batch()

    def initialize(self, hotels: DataFrame) -> None:
        """Write the initial hotel snapshot, unless the table is already initialized."""
        if self.last_batch() is None:
            defaults = {
                "is_deleted": lit(False),
                **dict.fromkeys(_VERSION_COLUMNS, lit(None)),
            }
            self._table.initialize(hotels.select(_HOTEL_COLUMNS).withColumns(defaults))

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of changes and return the ``hotel_id`` of each hotel in the batch."""
        latest = top_per_group(
            changes, ["hotel_id"], [desc(name) for name in _VERSION_COLUMNS], 1
        )
        return self._table.upsert(latest, batch_id).select("hotel_id")

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return non-deleted hotels with ``last_change_id``. See `KeyedTable.read` for options."""
        active_df = self._table.read(before, among).filter(~col("is_deleted"))
        return active_df.select(
            *_HOTEL_COLUMNS, col("change_id").alias("last_change_id")
        )


class PairStore:
    """An incrementally maintained table of the restaurant-hotel pairs within a radius.

    The result matches a full recompute, but each batch joins only the hotels that were inserted,
    deleted or moved.
    """

    _SCHEMA = "restaurant_id BIGINT, hotel_id BIGINT, change STRING, old_km DOUBLE, new_km DOUBLE"

    def __init__(self, restaurants: DataFrame, radius_km: float, path: str):
        spark = restaurants.sparkSession
        self._restaurants = restaurants.select("restaurant_id", "lat", "lon")
        self._radius_km = radius_km
        self._hotels = HotelStore(spark, f"{path}/hotels")
        self._pairs = KeyedTable(spark, f"{path}/pairs", self._SCHEMA, _PAIR_KEY)

    def initialize(self, hotels: DataFrame) -> None:
        """Write the initial hotels and their pairs, skipping any table already initialized."""
        self._hotels.initialize(hotels)
        if self._pairs.last_batch() is None:
            pairs = self._join(hotels.select("hotel_id", "lat", "lon"))
            added_exprs = "'added' AS change", "NULL AS old_km", "distance_km AS new_km"
            self._pairs.initialize(pairs.selectExpr(*_PAIR_KEY, *added_exprs))

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply hotel changes and return the pairs that were 'added', 'removed' or 'moved'.

        The pair table is written last, so an interrupted call can be recovered by retrying it.
        """
        batch_id = self._pairs.last_batch() + 1
        hotel_ids = self._hotels.merge(changes, batch_id)
        old = self._hotels.read(before=batch_id, among=hotel_ids).withColumn(
            "step", lit(-1)
        )
        new = self._hotels.read(before=batch_id + 1, among=hotel_ids).withColumn(
            "step", lit(1)
        )
        # If a hotel's position is unchanged, its old (-1) and new (+1) rows sum to zero.
        deltas = (
            old.union(new)
            .groupBy("hotel_id", "lat", "lon")
            .agg(F.sum("step").alias("step"))
        )
        change_expr = (
            "if(old_km IS NULL, 'added', if(new_km IS NULL, 'removed', 'moved'))"
        )
        pair_changes = (
            self._join(materialize(deltas.filter("step <> 0")))
            .groupBy(_PAIR_KEY)
            .agg(
                expr("max(distance_km) FILTER (WHERE step < 0) AS old_km"),
                expr("max(distance_km) FILTER (WHERE step > 0) AS new_km"),
            )
            .withColumn("change", expr(change_expr))
        )
        return self._pairs.upsert(pair_changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current pairs with their ``distance_km``."""
        active_df = self._pairs.read().filter(col("change") != "removed")
        return active_df.select(*_PAIR_KEY, col("new_km").alias("distance_km"))

    def _join(self, hotels: DataFrame) -> DataFrame:
        return distance_join(self._restaurants, hotels, self._radius_km)


def run_hotel_upsert(
    hotels: DataFrame, batches: Iterable[DataFrame], output: str
) -> DataFrame:
    """Write ``hotels`` to ``output``, upsert each batch of changes in order, and return the result.

    A rerun with the same batches, or with more appended, resumes after the last committed batch.
    """
    store = HotelStore(hotels.sparkSession, output)
    store.initialize(hotels)
    last_batch_id = store.last_batch()
    for batch_id, changes in enumerate(batches):
        if batch_id > last_batch_id:
            store.merge(changes, batch_id)
    return store.read()


def upsert_hotels(
    spark: SparkSession, data_dir: str, num_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the full change feed in batches and return the resulting hotel table."""
    hotels, changes = (
        read_table(spark, data_dir, table) for table in ("hotels", "hotel_changes")
    )
    batches = [
        changes.filter(predicate)
        for predicate in split_by_arrival([changes], num_batches)
    ]
    return run_hotel_upsert(
        hotels, batches, output or new_checkpoint_path(spark, "hotels")
    )


def refresh_pairs(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Apply the change feed and return the added, removed and moved restaurant-hotel pairs."""
    restaurants = read_table(spark, data_dir, "restaurants")
    store = PairStore(
        restaurants, radius_km, output or new_checkpoint_path(spark, "pair-store")
    )
    store.initialize(read_table(spark, data_dir, "hotels"))
    return store.refresh(read_table(spark, data_dir, "hotel_changes"))
