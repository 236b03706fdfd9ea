"""Partition space into k-d tree regions and find the ones that a search must visit.

Positions are unit vectors in arrays of shape ``(3, n)``, and distances are chord lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arcmatch.functions.sphere import CHORD_TOLERANCE

_MAX_PAIRS_PER_CHUNK = 100_000


class BoundingBoxes(NamedTuple):
    """The corners of each region's bounding box. Regions ``2n`` and ``2n + 1`` are siblings.

    An empty region has ``low`` set to infinity and ``high`` to minus infinity.
    """

    low: np.ndarray
    high: np.ndarray

    def touched(
        self, row_ids: np.ndarray, may_intersect: Callable
    ) -> Iterator[list[np.ndarray]]:
        """Yield the row and region pairs whose box satisfies ``may_intersect(ids, low, high)``."""
        levels = [self]
        while levels[-1].low.shape[1] > 1:
            low, high = (corner.reshape(3, -1, 2) for corner in levels[-1])
            levels.append(BoundingBoxes(low.min(axis=2), high.max(axis=2)))
        stack = [(len(levels) - 1, row_ids, np.zeros_like(row_ids))]
        while stack:
            level, row_ids, box_ids = stack.pop()
            if len(row_ids) > _MAX_PAIRS_PER_CHUNK:
                stack += zip(
                    (level, level),
                    np.array_split(row_ids, 2),
                    np.array_split(box_ids, 2),
                )
                continue
            low, high = levels[level]
            is_nonempty = low[0, box_ids] <= high[0, box_ids]
            row_ids = row_ids[is_nonempty]
            box_ids = box_ids[is_nonempty]
            is_candidate = may_intersect(row_ids, low[:, box_ids], high[:, box_ids])
            if level:
                child_ids = (2 * box_ids[is_candidate, None] + [0, 1]).ravel()
                stack.append(
                    (level - 1, np.repeat(row_ids[is_candidate], 2), child_ids)
                )
            else:
                yield [row_ids[is_candidate], box_ids[is_candidate]]


def compute_median_splits(
    sample: np.ndarray, depth: int
) -> Iterator[tuple[list[int], list[float]]]:
    """Yield the split axis and value of every node, for each of ``depth`` k-d tree levels."""
    nodes = [sample]
    for _ in range(depth):
        nodes = [node if node.size else np.zeros((3, 1)) for node in nodes]
        axes = [int(np.ptp(node, axis=1).argmax()) for node in nodes]
        medians = [
            float(np.median(node[axis])) for node, axis in zip(nodes, axes, strict=True)
        ]
        yield axes, medians
        nodes = [
            node[:, (node[axis] > median) == is_above]
            for node, axis, median in zip(nodes, axes, medians, strict=True)
            for is_above in (False, True)
        ]


def to_unit_vectors(batch: pa.RecordBatch, position: Sequence[str]) -> np.ndarray:
    lat, lon = (np.radians(batch[name].to_numpy()) for name in position)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def min_chords_to_boxes(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the chord length from each point to the corresponding box."""
    return (
        np.linalg.norm(points - np.clip(points, low, high), axis=0)
        - 2 * CHORD_TOLERANCE
    )
