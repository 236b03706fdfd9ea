"""Partition a point table into regions of similar row count, for searches of widely varying radii.

A grid suits one radius, so varying radii need many grids, each with its own copies of the table.
Regions adapt to the table's density instead. Each target belongs to exactly one region and is
shuffled with only its own columns, while a probe searches the few regions whose bounding box
intersects its search radius.

As in range partitioning, the splits come from a sample and only affect how balanced the regions
are. Bounding boxes are computed from all targets, so results never depend on the sample.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    expr,
    least,
    lit,
    pmod,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from arcmatch.functions.names import quoted_columns
from arcmatch.functions.sphere import CHORD_TOLERANCE, double_sql, unit_vector
from arcmatch.kernels.regions import BoundingBoxes, compute_median_splits
from arcmatch.plans.balance import SALT, row_hash
from arcmatch.plans.limits import TASK_ROWS, partitions_for_rows

REGION = "_region"

_REGIONS_PER_TASK = 16
_MIN_REGION_ROWS = 16
_SAMPLED_ROWS_PER_REGION = 32

# Positions are jittered by millimetres when splitting, so that co-located points can be separated.
_JITTER = 1e-9

_JITTERED_AXES = ("_blurred_x", "_blurred_y", "_blurred_z")
_LOW, _HIGH = (
    [f"_{corner}_{axis}" for axis in "xyz"] for corner in BoundingBoxes._fields
)


class Regions:
    """A spatial partitioning of ``targets``, whose ``position`` is a valid latitude and longitude."""

    def __init__(self, targets: DataFrame, position: Sequence[str]):
        self._spark = targets.sparkSession
        self._position = position
        self._rows = targets.count()
        self.region_rows = max(
            TASK_ROWS.of(self._spark) // _REGIONS_PER_TASK, _MIN_REGION_ROWS
        )
        depth = math.ceil(math.log2(max(self._rows / self.region_rows, 1)))
        self.count, self._planes = 2**depth, []
        if depth:
            fraction = min(self.count * _SAMPLED_ROWS_PER_REGION / self._rows, 1.0)
            sample = (
                _with_jitter(targets.sample(fraction, 0), position)
                .select(*_JITTERED_AXES)
                .toArrow()
            )
            self._planes = list(
                compute_median_splits(
                    np.array([sample[axis] for axis in _JITTERED_AXES]), depth
                )
            )
        self._members = self.at_home(targets, position)
        self.boxes = (
            self._boxes(position)
            if depth
            else BoundingBoxes(-np.ones((3, 1)), np.ones((3, 1)))
        )

    def at_home(self, df: DataFrame, position: Sequence[str]) -> DataFrame:
        """Add the `REGION` that contains each row."""
        assigned = _with_jitter(df, position).withColumn(REGION, lit(0))
        for axes, values in self._planes:
            split_axis = f"get(array({', '.join(map(str, axes))}), {REGION})"
            split_value = f"get(array({', '.join(map(double_sql, values))}), {REGION})"
            coordinate = "CASE {} WHEN 0 THEN {} WHEN 1 THEN {} ELSE {} END".format(
                split_axis, *_JITTERED_AXES
            )
            child_region = f"2 * {REGION} + if({coordinate} > {split_value}, 1, 0)"
            assigned = assigned.withColumn(REGION, expr(child_region))
        return assigned.select(*quoted_columns(df), REGION)

    def visiting(
        self,
        df: DataFrame,
        select_regions: Callable[[pa.RecordBatch, BoundingBoxes], Iterator[list]],
    ) -> DataFrame:
        """Replicate each row to every `REGION` that ``select_regions`` yields with its index."""
        boxes, names = self.boxes, df.columns

        def replicate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_indices, region_ids in select_regions(
                    batch.rename_columns(names), boxes
                ):
                    yield batch.take(row_indices).append_column(
                        REGION, pa.array(region_ids, pa.int32())
                    )

        renamed = df.toDF(*(f"_{index}" for index in range(len(names))))
        return renamed.mapInArrow(
            replicate_rows, renamed.withColumn(REGION, lit(0)).schema
        ).toDF(*names, REGION)

    def reached_by(
        self, probes: DataFrame, position: Sequence[str], radius_col: str
    ) -> Regions:
        """Return the same regions, without the targets too far inside for any probe to reach.

        A probe searches up to the chord length in ``radius_col``, and the depths of two points in
        a bounding box differ by at most their distance. Probes outside a `REGION` therefore only
        need the targets along its border.
        """

        def depth_in_box(position: Sequence[str]) -> Column:
            axes = zip(
                unit_vector(*position), map(col, _LOW), map(col, _HIGH), strict=True
            )
            return least(
                *(least(coord - low, high - coord) for coord, low, high in axes)
            )

        columns = [
            np.arange(self.count, dtype=np.int32),
            *self.boxes.low,
            *self.boxes.high,
        ]
        boxes = self._spark.createDataFrame(
            pa.table(columns, names=[REGION, *_LOW, *_HIGH])
        )
        border_width = F.max(
            depth_in_box(position) + col(radius_col) + 2 * CHORD_TOLERANCE
        ).alias("_border")
        borders = (
            probes.join(broadcast(boxes), REGION)
            .groupBy(boxes.columns)
            .agg(border_width)
        )
        pruned = copy.copy(self)
        pruned._members = (
            self._members.join(broadcast(borders), REGION)
            .where(depth_in_box(self._position) <= col("_border"))
            .select(quoted_columns(self._members))
        )
        return pruned

    def search(
        self,
        probes: DataFrame,
        kernel: Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[list]],
        tile_rows: int,
        salt_hash: Column,
        derived_cols: Mapping[str, Column],
        extra_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        """Match probes to the targets in their `REGION` using ``kernel``.

        Args:
            probes: Rows that share no column name with the targets, other than `REGION`.
            kernel: Receives a batch of probes and all targets of a region. Yields probe indices
                and target indices, which may be null, followed by the ``extra_fields`` columns.
            tile_rows: Approximate maximum number of probes per ``kernel`` call.
            salt_hash: Hash used to salt the probes of a larger region across several tiles.
            derived_cols: Additional columns for ``kernel``, computed after the shuffle.
            extra_fields: Columns added by ``kernel``. They replace probe columns of the same name.
        """
        probe_counts = dict(probes.groupBy(REGION).count().collect())
        tile_counts = [
            math.ceil(probe_counts.get(region, 0) / tile_rows)
            for region in range(self.count)
        ]
        num_tiles = expr(f"get(array({', '.join(map(str, tile_counts))}), {REGION})")
        replicas = posexplode(array_repeat(lit(False), num_tiles))
        replicated_targets = self._members.select("*", replicas.alias(SALT, "_guest"))
        salted_probes = probes.withColumns(
            {SALT: pmod(salt_hash, num_tiles), "_guest": lit(True)}
        )
        num_partitions = partitions_for_rows(
            self._spark, self._rows + sum(probe_counts.values())
        )
        tiles = (
            salted_probes.unionByName(replicated_targets, allowMissingColumns=True)
            .repartition(2 * num_partitions, REGION, SALT)
            .withColumns(dict(derived_cols))
        )

        probe_schema = probes.drop(
            REGION, *(field.name for field in extra_fields)
        ).schema
        target_schema = self._members.drop(REGION).schema
        schema = StructType([*probe_schema, *target_schema, *extra_fields]).toNullable()
        names = tiles.columns
        arrow_schema = to_arrow_schema(schema)

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(list(batches)).rename_columns(names)
            is_probe = rows["_guest"].to_numpy(zero_copy_only=False)
            probe_batch = rows.filter(is_probe)
            target_batch = rows.filter(~is_probe)
            for probe_indices, target_indices, *extra_columns in kernel(
                probe_batch, target_batch
            ):
                if len(probe_indices):
                    columns = (
                        probe_batch.select(probe_schema.names)
                        .take(probe_indices)
                        .columns
                    )
                    columns += (
                        target_batch.select(target_schema.names)
                        .take(target_indices)
                        .columns
                    )
                    yield pa.record_batch(
                        [*columns, *extra_columns], schema=arrow_schema
                    )

        # Grouped map functions do not support column names that contain a dot.
        safe_names = (
            name if name in (REGION, SALT) else f"_{index}"
            for index, name in enumerate(names)
        )
        return (
            tiles.toDF(*safe_names)
            .groupBy(REGION, SALT)
            .applyInArrow(search_tile, schema)
        )

    def _boxes(self, position: Sequence[str]) -> BoundingBoxes:
        corners = (
            array(*map(agg_fn, unit_vector(*position))) for agg_fn in (F.min, F.max)
        )
        boxes = BoundingBoxes(
            np.full((3, self.count), np.inf), np.full((3, self.count), -np.inf)
        )
        for region, low, high in self._members.groupBy(REGION).agg(*corners).collect():
            boxes.low[:, region], boxes.high[:, region] = low, high
        return boxes


def _with_jitter(df: DataFrame, position: Sequence[str]) -> DataFrame:
    jitter = row_hash(df) * (_JITTER / 2.0**63)
    axes = zip(_JITTERED_AXES, unit_vector(*position), strict=True)
    return df.withColumns({name: axis + jitter for name, axis in axes})
