"""Arrow adapters for the tile kernels, in the form that `plans.blocks.map_tiles` expects."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arcmatch.functions.sphere import EARTH_RADIUS_KM
from arcmatch.kernels.chunks import concat_into_chunks
from arcmatch.kernels.tiles import (
    NO_TARGET,
    Reduction,
    Tile,
    chords_to_angles,
    top_k_within_radius,
    aggregate_within_radius,
)


class AggregationSpec(NamedTuple):
    """How to aggregate a column: 'sum' it, or take its value at the 'min'/'max' of ``leader``."""

    column: str
    merge: str
    leader: str
    weight: Callable | None


def aggregate_tile(
    tile: Tile,
    table: pa.RecordBatch,
    recipes: Sequence[AggregationSpec],
    position: list[str],
    by: list[str],
    edges: list[float],
) -> Iterator[list]:
    """Yield columns: probe index, ``position``, ``by``, ring, and one result per aggregation.

    The position is null, except in rows for a single boundary target whose ring is unresolved.
    """
    reductions, decoders = zip(
        *(_build_reduction(table, spec) for spec in recipes), strict=True
    )
    codes = [
        table[name].dictionary_encode(null_encoding="encode").indices for name in by
    ]
    codes = np.array([np.zeros(len(table), dtype=np.int32), *codes])
    _, first_rows, group_ids = np.unique(
        codes, axis=1, return_index=True, return_inverse=True
    )
    aggregates = aggregate_within_radius(
        tile, group_ids.ravel(), np.array(edges), reductions
    )
    for probe_idx, target_idx, group_idx, ring, *results in concat_into_chunks(
        aggregates
    ):
        boundary_positions = (
            table.select(position)
            .take(pa.array(target_idx, mask=target_idx == NO_TARGET))
            .columns
        )
        values = (
            decode(result) for decode, result in zip(decoders, results, strict=True)
        )
        yield [
            probe_idx,
            *boundary_positions,
            *(table[name].take(first_rows[group_idx]) for name in by),
            ring,
            *values,
        ]


def nearest_in_tile(
    tile: Tile,
    table: pa.RecordBatch,
    columns: list[str],
    k: int,
    penalty: str | None,
    tie_km: float,
) -> Iterator[list]:
    """Yield each probe's index and the ``columns`` of its top ``k`` targets, including ties."""
    penalties_km = table[penalty].to_numpy() if penalty else np.zeros(len(table))
    matches = top_k_within_radius(
        tile, penalties_km / EARTH_RADIUS_KM, k, tie_km / EARTH_RADIUS_KM
    )
    for probe_idx, target_idx in concat_into_chunks(matches):
        yield [probe_idx, *table.select(columns).take(target_idx).columns]


def _build_reduction(
    table: pa.RecordBatch, spec: AggregationSpec
) -> tuple[Reduction, Callable]:
    """Build a numeric reduction for ``spec`` and a function that decodes its results to Arrow."""
    column, merge_op, order_by, weight_fn = spec
    if merge_op != "sum":
        order = "ascending" if merge_op == "max" else "descending"
        sort_indices = pc.array_sort_indices(
            table[order_by], order, null_placement="at_start"
        )
        return (
            Reduction(np.argsort(sort_indices), np.maximum),
            table[column].take(sort_indices).take,
        )

    def chords_to_weights(chords: np.ndarray) -> np.ndarray:
        return weight_fn(chords_to_angles(chords) * EARTH_RADIUS_KM)

    values = table[column].fill_null(0).to_numpy()
    return Reduction(values, np.add, chords_to_weights if weight_fn else None), pa.array
