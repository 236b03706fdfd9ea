"""Write-once partitioned tables that use partition pruning to keep small batch reads cheap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from arcmatch.functions.sphere import is_valid_position
from arcmatch.plans import zones
from arcmatch.plans.limits import estimate_source_partitions
from arcmatch.sources.files import conform_to_schema, glob_paths

AREA = "area"

# Minimum area width, which limits the globe to at most half a million areas.
_AREA_KM = 32.0


class HashPartitionedTable:
    """A table partitioned by a hash of ``key``. The partition count scales with the table size."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return bool(glob_paths(self._spark, f"{self._path}/_SUCCESS"))

    def write(self, df: DataFrame) -> None:
        """Write the table, overwriting any previous attempt."""
        num_partitions = estimate_source_partitions(df)
        partition_columns = {
            "parts": lit(num_partitions),
            "part": self._part(num_partitions),
        }
        df = conform_to_schema(df, self._schema).withColumns(partition_columns)
        rebalanced_df = df.hint("rebalance", "part") if num_partitions > 1 else df
        rebalanced_df.write.mode("overwrite").partitionBy(*partition_columns).parquet(
            self._path
        )

    def parts_with(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows of the partitions that ``keys`` hash to, or the whole table by default."""
        paths = glob_paths(self._spark, f"{self._path}/parts=*")
        num_partitions = int(paths[0].rpartition("=")[2]) if paths else 0
        if keys is not None and num_partitions > 1:
            partition_ids = ",".join(
                map(str, keys.agg(collect_set(self._part(num_partitions))).first()[0])
            )
            paths = glob_paths(self._spark, f"{paths[0]}/part={{{partition_ids}}}")
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def _part(self, num_partitions: int) -> Column:
        key = col(self._key).cast(self._schema[self._key].dataType)
        return pmod(xxhash64(key), lit(num_partitions))


class StaticPlacesTable:
    """The static side of a stream-static join, written on the first run and partitioned by area."""

    def __init__(self, places: DataFrame, radius_km: float, path: str):
        indexed_df = with_area(places, radius_km)
        self._radius_km = radius_km
        self._table = HashPartitionedTable(
            places.sparkSession, path, indexed_df.schema.toDDL(), AREA
        )
        if not self._table.exists():
            self._table.write(indexed_df)

    def around(self, points: DataFrame) -> DataFrame:
        """Return candidate places: those whose area is within the radius of any of the points."""
        areas = find_nearby_areas(points, self._radius_km)
        return self._table.parts_with(areas).join(areas, AREA, "left_semi").drop(AREA)


def with_area(places: DataFrame, radius_km: float) -> DataFrame:
    """Filter to places with a valid position and add their `AREA` key for the given radius."""
    area = zones.containing_cell(_area_km(radius_km))
    return places.filter(is_valid_position()).withColumn(AREA, area)


def find_nearby_areas(points: DataFrame, radius_km: float) -> DataFrame:
    """Return the distinct `AREA` keys within the radius of any point; small enough to broadcast."""
    positions = zones.with_position_columns(points.select("lat", "lon"), zones.TARGET)
    cells = zones.replicate_to_cells(positions, radius_km, _area_km(radius_km))
    return broadcast(cells.select(col(zones.CELL).alias(AREA)).distinct())


def _area_km(radius_km: float) -> float:
    return max(_AREA_KM, radius_km * zones.CELL_RADII)
