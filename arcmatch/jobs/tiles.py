"""Store places in adaptive map tiles so that spatial queries can prune partitions.

Level ``l`` divides latitudes and longitudes into ``2 ** l`` tiles each. Each place is assigned to
the coarsest tile that is within capacity, falling back to the tile at the finest level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from arcmatch.functions.sphere import is_valid_position
from arcmatch.operators.points import tag_source, union_points
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import new_checkpoint_path, materialize
from arcmatch.plans.limits import estimate_shuffle_partitions
from arcmatch.plans.ordered import SLICE, assign_range_slices, top_per_group
from arcmatch.sources.files import read_files, write_files
from arcmatch.sources.tables import read_table

MAX_TILE_LEVEL = 20

# Each pass covers one range of levels. Only places in over-capacity tiles go on to the next pass.
_LEVEL_RANGES = (range(11), range(11, 16), range(16, MAX_TILE_LEVEL + 1))

_TILE_KEY = ["tile_level", "tile_y", "tile_x"]
_PLACES_SCHEMA = (
    "source STRING, place_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE,"
    " tile_level INT, tile_y BIGINT, tile_x BIGINT, tile_places BIGINT, part INT"
)


def assign_tiles(points: DataFrame, per_tile: int) -> DataFrame:
    """Add ``tile_level``, ``tile_y``, ``tile_x`` and ``tile_places`` to the valid points."""
    if per_tile < 1:
        raise ValueError(f"a tile must hold at least one place, got {per_tile!r}")
    pending_df = points.filter(is_valid_position())
    assigned_dfs = []
    for levels in _LEVEL_RANGES:
        grid_size = 1 << levels[-1]
        pending_df = pending_df.selectExpr(
            "*",
            f"least(floor((lat + 90) / 180 * {grid_size}), {grid_size - 1}) AS _y",
            f"pmod(floor((lon + 180) / 360 * {grid_size}), {grid_size}) AS _x",
        )
        tile_lookup = LookupTable(
            _find_tiles_within_capacity(pending_df, levels, per_tile), ["_y", "_x"]
        )
        joined_df = materialize(tile_lookup.join(pending_df, "left").drop("_y", "_x"))
        assigned_dfs.append(joined_df.filter("tile_level IS NOT NULL"))
        pending_df = joined_df.filter("tile_level IS NULL").drop(
            *_TILE_KEY, "tile_places"
        )
        if pending_df.isEmpty():
            break
    return union_points(*assigned_dfs)


def run_tile_store(
    restaurants: DataFrame, hotels: DataFrame, per_tile: int, output: str
) -> DataFrame:
    """Overwrite ``output/places`` and its tile index ``output/tiles``; return the stored places.

    Places are range-partitioned into ``part`` by the Z-order of their tiles. The index lists each
    tile's bounds, place count and ``parts``: one partition, unless the tile spans a boundary.
    """
    places_df = union_points(
        *(
            tag_source(
                df.selectExpr(f"{source}_id AS place_id", "name", "lat", "lon"), source
            )
            for source, df in (("restaurant", restaurants), ("hotel", hotels))
        )
    )
    sliced_df = assign_range_slices(
        assign_tiles(places_df, per_tile),
        [_tile_z_order(), "place_id"],
        estimate_shuffle_partitions(places_df),
    )
    writer = sliced_df.withColumnRenamed(SLICE, "part").write.mode("overwrite")
    writer.partitionBy("part").parquet(f"{output}/places")

    stored_df = read_files(places_df.sparkSession, f"{output}/places", _PLACES_SCHEMA)
    tiles_df = stored_df.groupBy(*_TILE_KEY, "tile_places").agg(
        collect_set("part").alias("parts")
    )
    bound_exprs = {
        "min_lat": "tile_y * 180 / pow(2, tile_level) - 90",
        "max_lat": "(tile_y + 1) * 180 / pow(2, tile_level) - 90",
        "min_lon": "tile_x * 360 / pow(2, tile_level) - 180",
        "max_lon": "(tile_x + 1) * 360 / pow(2, tile_level) - 180",
    }
    index_df = tiles_df.withColumns(
        {name: F.expr(expr) for name, expr in bound_exprs.items()}
    )
    write_files(index_df, f"{output}/tiles")
    return stored_df.drop("part")


def read_bounding_box(
    spark: SparkSession,
    store_path: str,
    south: float,
    north: float,
    west: float,
    east: float,
) -> DataFrame:
    """Read the places in a bounding box, scanning only the partitions whose tiles intersect it.

    The box crosses the antimeridian if ``west`` is greater than ``east``.
    """

    def intersects_box(
        min_lat: str, max_lat: str, min_lon: str, max_lon: str
    ) -> Column:
        lon_checks = col(max_lon) >= west, col(min_lon) <= east
        overlaps_lon = (
            lon_checks[0] & lon_checks[1]
            if west <= east
            else lon_checks[0] | lon_checks[1]
        )
        # Longitude 180 is stored with the westernmost tiles.
        wraps_around = (col(min_lon) == -180) & lit(east >= 180)
        return (
            (col(max_lat) >= south)
            & (col(min_lat) <= north)
            & (overlaps_lon | wraps_around)
        )

    index_df = spark.read.parquet(f"{store_path}/tiles")
    tiles_df = index_df.filter(
        intersects_box("min_lat", "max_lat", "min_lon", "max_lon")
    )
    partition_ids = (
        tiles_df.select(explode("parts").alias("part"))
        .agg(collect_set("part"))
        .first()[0]
    )
    places_df = read_files(spark, f"{store_path}/places", _PLACES_SCHEMA).filter(
        col("part").isin(partition_ids)
    )
    return places_df.filter(intersects_box("lat", "lat", "lon", "lon")).drop("part")


def store_places_by_tile(
    spark: SparkSession, data_dir: str, per_tile: int = 500, output: str | None = None
) -> DataFrame:
    """Store all restaurants and hotels in map tiles of bounded size and return the stored rows."""
    tables = (read_table(spark, data_dir, name) for name in ("restaurants", "hotels"))
    return run_tile_store(
        *tables, per_tile, output or new_checkpoint_path(spark, "tiles")
    )


def _find_tiles_within_capacity(
    points: DataFrame, levels: range, per_tile: int
) -> DataFrame:
    """Map each last-level tile ``_y``, ``_x`` to its coarsest enclosing tile within capacity."""
    ancestors_df = (
        materialize(points.groupBy("_y", "_x").count())
        .withColumn("tile_level", explode(lit(list(levels))))
        .selectExpr("*", f"shiftright(_y, {levels[-1]} - tile_level) AS tile_y")
        .selectExpr("*", f"shiftright(_x, {levels[-1]} - tile_level) AS tile_x")
    )
    counts_df = ancestors_df.groupBy(_TILE_KEY).agg(F.sum("count").alias("tile_places"))
    eligible_df = counts_df.filter(
        f"tile_places <= {per_tile} OR tile_level = {MAX_TILE_LEVEL}"
    )
    coarsest_df = top_per_group(
        ancestors_df.join(eligible_df.hint("merge"), _TILE_KEY),
        ["_y", "_x"],
        _TILE_KEY,
        1,
    )
    return coarsest_df.select("_y", "_x", *_TILE_KEY, "tile_places")


def _tile_z_order() -> Column:
    """Return the Z-order (Morton) code of a tile's southwest corner at the finest level."""
    # Parsing binary digits as base 4 interleaves them with zero bits.
    spread_bits = "bigint(conv(bin(shiftleft({}, {} - tile_level)), 4, 10))".format
    return F.expr(
        f"{spread_bits('tile_x', MAX_TILE_LEVEL)} * 2 + {spread_bits('tile_y', MAX_TILE_LEVEL)}"
    )
