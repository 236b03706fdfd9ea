"""K-nearest-neighbour search in one region. Spark computes exact distances and breaks near ties."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arcmatch.functions.sphere import CHORD_TOLERANCE, EARTH_RADIUS_KM
from arcmatch.kernels.chunks import concat_into_chunks
from arcmatch.kernels.regions import BoundingBoxes, min_chords_to_boxes, to_unit_vectors
from arcmatch.kernels.tiles import Tile, chords_to_angles, top_k_within_radius


class RegionKnnSearch(NamedTuple):
    """Find the top ``k`` targets for each probe, including ties. String fields are column names.

    Attributes:
        probe_position: The probes' latitude and longitude.
        identity: The key that distinguishes probes at the same position; duplicates are dropped.
        reach: The probe's search radius, as a chord length.
        region: The ID of the region being searched.
        boxes: If given, probes are forwarded to other regions that could contain a better target.
    """

    probe_position: Sequence[str]
    target_position: Sequence[str]
    identity: Sequence[str]
    reach: str
    region: str
    k: int
    penalty: str | None
    tie_km: float
    boxes: BoundingBoxes | None = None

    def __call__(
        self, probes: pa.RecordBatch, targets: pa.RecordBatch
    ) -> Iterator[list]:
        """Yield columns: probe index, target index, next region, its search radius, and rank.

        Each row has either a target or a region to search next, except for one placeholder row per
        unmatched probe. Ranks are set only if they are final: ``boxes`` shows no other region to
        search, no two targets could tie, and no target lies on the search radius boundary.
        """
        unique_rows = _first_row_indices(probes, [*self.identity, *self.probe_position])
        tile = Tile(
            to_unit_vectors(probes, self.probe_position).take(unique_rows, axis=1),
            probes[self.reach].to_numpy()[unique_rows],
            to_unit_vectors(targets, self.target_position),
        )
        penalties = np.zeros(len(targets))
        if self.penalty:
            penalties = np.asarray(targets[self.penalty], float) / EARTH_RADIUS_KM
        tie_tolerance = self.tie_km / EARTH_RADIUS_KM
        match_counts = np.zeros(len(unique_rows), int)
        max_costs = np.zeros(len(unique_rows))
        radii = tile.reach.copy()
        is_unresolved = np.full(len(unique_rows), self.boxes is None)

        def is_box_within_radius(
            probe_ids: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            return (
                min_chords_to_boxes(tile.probes[:, probe_ids], low, high)
                <= radii[probe_ids]
            )

        def forward_probes(probe_ids: np.ndarray) -> Iterator[list]:
            if self.boxes is None:
                return
            max_angle = np.where(
                match_counts[probe_ids] >= self.k,
                np.minimum(max_costs[probe_ids] + tie_tolerance, np.pi),
                np.pi,
            )
            radii[probe_ids] = np.minimum(
                2 * np.sin(max_angle / 2) + 2 * CHORD_TOLERANCE, radii[probe_ids]
            )
            for probe_idx, region_ids in concat_into_chunks(
                self.boxes.touched(probe_ids, is_box_within_radius)
            ):
                is_other_region = region_ids != probes[self.region][0].as_py()
                probe_idx = probe_idx[is_other_region]
                region_ids = region_ids[is_other_region]
                is_unresolved[probe_idx] = True
                yield [
                    unique_rows[probe_idx],
                    _null_int_array(probe_idx),
                    region_ids,
                    radii[probe_idx],
                    _null_int_array(probe_idx),
                ]

        for probe_idx, target_idx in concat_into_chunks(
            top_k_within_radius(tile, penalties, self.k, tie_tolerance)
        ):
            chords = np.linalg.norm(
                tile.probes[:, probe_idx] - tile.targets[:, target_idx], axis=0
            )
            costs = chords_to_angles(chords) + penalties[target_idx]
            np.add.at(match_counts, probe_idx, 1)
            np.maximum.at(max_costs, probe_idx, costs)
            yield from forward_probes(np.unique(probe_idx))

            order = np.lexsort([costs, probe_idx])
            probe_idx, target_idx, chords = (
                probe_idx[order],
                target_idx[order],
                chords[order],
            )
            is_unresolved[
                probe_idx[chords >= tile.reach[probe_idx] - 2 * CHORD_TOLERANCE]
            ] = True
            is_unresolved[
                _find_tied_probes(
                    probe_idx, chords, penalties[target_idx], tie_tolerance
                )
            ] = True
            rank = np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) + 1
            final_rank = pa.array(rank, pa.int32(), mask=is_unresolved[probe_idx])
            yield [
                unique_rows[probe_idx],
                target_idx,
                _null_int_array(probe_idx),
                _null_int_array(probe_idx),
                final_rank,
            ]
        unmatched_ids = np.flatnonzero(match_counts == 0)
        yield [unique_rows[unmatched_ids], *[_null_int_array(unmatched_ids)] * 4]
        yield from forward_probes(unmatched_ids)


def _find_tied_probes(
    probe_idx: np.ndarray,
    chords: np.ndarray,
    penalties: np.ndarray,
    tie_tolerance: float,
) -> np.ndarray:
    """Return probes with two costs too close to rank. Pairs must be sorted by probe and cost."""
    min_costs, max_costs = (
        chords_to_angles(chords + offset) + penalties
        for offset in (-CHORD_TOLERANCE, CHORD_TOLERANCE)
    )
    return probe_idx[1:][
        (probe_idx[1:] == probe_idx[:-1])
        & (min_costs[1:] <= max_costs[:-1] + tie_tolerance)
    ]


def _null_int_array(rows: np.ndarray) -> pa.Array:
    return pa.nulls(len(rows), pa.int32())


def _first_row_indices(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    indexed = pa.table(batch.select(columns)).append_column(
        "row", [np.arange(len(batch))]
    )
    first_rows = indexed.group_by(columns, use_threads=False).aggregate(
        [("row", "min")]
    )
    return first_rows["row_min"].to_numpy()
