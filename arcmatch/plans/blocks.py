"""Subdivide hotspots into task-sized blocks, without replicating every probe to every block.

Counts, sums and nearest neighbours do not need every pair. A hotspot that is too large for one task
is split into blocks with known bounding boxes. A probe prunes the blocks that cannot affect its
result, uses precomputed aggregates for those it fully covers, and descends only into the rest,
which may be split again. This is the tree pruning of Gray and Moore ("N-Body Problems in
Statistical Learning", 2000), with one join per tree level. A block that fits a task forms a tile
with its probes, and the same pruning continues inside that task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcmatch.functions.sphere import CHORD_TOLERANCE
from arcmatch.kernels.tiles import Tile
from arcmatch.plans.balance import BalancedJoin, LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import SITE
from arcmatch.plans.limits import TASK_PAIRS, TASK_ROWS, partitions_for_rows
from arcmatch.plans.zones import (
    PROBE,
    SEARCH_RADIUS_CHORD,
    SEARCH_RADIUS_KM,
    TARGET,
    length_sql,
)

BLOCK_ROWS = "_block_rows"

_BOX_MIN_COLUMNS = ("_low_x", "_low_y", "_low_z")
_BOX_MAX_COLUMNS = ("_high_x", "_high_y", "_high_z")
_BOX_AXES = tuple(zip(PROBE.vector, _BOX_MIN_COLUMNS, _BOX_MAX_COLUMNS, strict=True))

# Lower and upper bounds on the chord distance from a probe to any target in a block.
MIN_CHORD_SQL = (
    f"({length_sql([f'greatest({low} - {coord}, {coord} - {high}, 0)' for coord, low, high in _BOX_AXES])}"
    f" - {2 * CHORD_TOLERANCE})"
)
MAX_CHORD_SQL = (
    f"({length_sql([f'greatest({high} - {coord}, {coord} - {low})' for coord, low, high in _BOX_AXES])}"
    f" + {2 * CHORD_TOLERANCE})"
)

# Enough bisections to shrink a bounding box from the size of the globe to micrometres.
_MAX_BISECTIONS = 44


class BlockLevel(NamedTuple):
    """One level of blocks: probes join ``blocks`` on ``keys``, and members on ``block_keys``."""

    probes: DataFrame
    blocks: DataFrame
    members: DataFrame
    keys: list[str]
    block_keys: list[str]

    def visits(self) -> DataFrame:
        """Join each probe to every block whose bounding box is within its search radius."""
        is_within_radius = expr(f"{MIN_CHORD_SQL} <= {SEARCH_RADIUS_CHORD}")
        return BalancedJoin(self.probes, self.blocks, self.keys).pairs(is_within_radius)


def subdivide_blocks(
    join: BalancedJoin,
    select_blocks: Callable[[BlockLevel], DataFrame],
    block_aggregates: Sequence[Column] = (),
    max_block_rows: int | None = None,
    splits_per_axis: int = 16,
) -> BalancedJoin:
    """Split the targets until all blocks fit a task, and return the join of probes to their blocks.

    ``select_blocks`` returns the probe-block pairs in which the probe must descend into the block.
    It decides from the block's bounding box and ``block_aggregates``, which are extra aggregates
    over the block's members. Set ``max_block_rows`` for blocks that are smaller than a task.
    """
    task_rows = max_block_rows or TASK_ROWS.of(join.left.sparkSession)
    for depth in range(math.ceil(_MAX_BISECTIONS / math.log2(splits_per_axis))):
        oversized_keys = (
            key
            for key, rows in join.right_profile.commonest.items()
            if rows > task_rows
        )
        # A small number of probes can simply be replicated to every split of a large hotspot.
        if not any(
            join.left_profile.rows(key) > task_rows / 4 for key in oversized_keys
        ):
            break
        block_column, keys = f"_part_{depth}", join.keys
        boxes = _boxes(join.right, keys).where(col(BLOCK_ROWS) > task_rows)
        members = LookupTable(boxes, keys).join(join.right, "left")
        block_index = _sub_block_index(splits_per_axis).alias(block_column)
        members = materialize(members.select(*join.right.columns, block_index))
        blocks = materialize(_boxes(members, [*keys, block_column], *block_aggregates))
        probe_blocks = select_blocks(
            BlockLevel(join.left, blocks, members, keys, [*keys, block_column])
        )
        probe_blocks = materialize(
            probe_blocks.select(*join.left.columns, block_column)
        )
        join = BalancedJoin(probe_blocks, members, [*keys, block_column])
    return join


def map_tiles(
    join: BalancedJoin,
    kernel: Callable[[Tile, pa.RecordBatch], Iterator[list]],
    result_schema: StructType,
    speedup: int,
    passthrough_columns: Sequence[str] = (SITE,),
) -> DataFrame:
    """Run a kernel on each tile: a bounded number of probes and targets with the same join key.

    ``kernel`` receives the tile and its targets' columns, and is ``speedup`` times faster than a
    pairwise join. It yields probe indexes followed by the columns of ``result_schema``. In the
    output, each index is replaced by the probe's ``passthrough_columns``, position and search
    radius. A site may appear in several tiles.
    """
    spark = join.left.sparkSession
    sides = join.shuffled(cut_right=True, task_pairs=TASK_PAIRS.of(spark) * speedup)
    probe_columns = [*passthrough_columns, PROBE.lat, PROBE.lon, SEARCH_RADIUS_KM]
    schema = StructType(
        [*sides.left.select(probe_columns).schema, *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    probe_axes = PROBE.vector
    target_axes = TARGET.vector

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        probes = rows.filter(rows[SITE].is_valid())
        targets = rows.filter(rows[SITE].is_null())
        if len(probes) and len(targets):
            tile = Tile(
                np.array([probes[axis] for axis in probe_axes]),
                probes[SEARCH_RADIUS_CHORD].to_numpy(),
                np.array([targets[axis] for axis in target_axes]),
            )
            for indexes, *columns in kernel(tile, targets):
                probe_arrays = probes.select(probe_columns).take(indexes).columns
                yield pa.record_batch([*probe_arrays, *columns], schema=arrow_schema)

    return (
        sides.left.select(
            *dict.fromkeys([*sides.keys, SITE, *probe_columns]),
            *probe_axes,
            SEARCH_RADIUS_CHORD,
        )
        .unionByName(sides.right, allowMissingColumns=True)
        .repartition(4 * partitions_for_rows(spark, join.total_rows), *sides.keys)
        .groupBy(sides.keys)
        .applyInArrow(process_tile, schema)
    )


def _boxes(
    targets: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    return targets.groupBy(*keys).agg(
        count("*").alias(BLOCK_ROWS),
        *(
            F.min(axis).alias(name)
            for axis, name in zip(TARGET.vector, _BOX_MIN_COLUMNS, strict=True)
        ),
        *(
            F.max(axis).alias(name)
            for axis, name in zip(TARGET.vector, _BOX_MAX_COLUMNS, strict=True)
        ),
        *extra_aggregates,
    )


def _sub_block_index(splits_per_axis: int) -> Column:
    """Return the index of a target's cube within its hotspot's bounding box, or 0 if not split.

    Splitting the bounding box instead of the cell adapts at once to the hotspot's scale, however
    small it is.
    """
    extents = ", ".join(
        f"{high} - {low}"
        for low, high in zip(_BOX_MIN_COLUMNS, _BOX_MAX_COLUMNS, strict=True)
    )
    edge_length = f"((greatest({extents}) + {CHORD_TOLERANCE}) / {splits_per_axis})"
    axes = zip(TARGET.vector, _BOX_MIN_COLUMNS, strict=True)
    x, y, z = (f"floor(({coord} - {low}) / {edge_length})" for coord, low in axes)
    return expr(
        f"coalesce(({x} * {splits_per_axis} + {y}) * {splits_per_axis} + {z}, 0)"
    )
