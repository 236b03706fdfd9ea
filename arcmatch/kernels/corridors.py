"""Find candidate regions and points near great-circle routes. Spark computes exact distances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arcmatch.functions.sphere import EARTH_RADIUS_KM
from arcmatch.kernels.chunks import concat_into_chunks
from arcmatch.kernels.regions import BoundingBoxes, min_chords_to_boxes, to_unit_vectors

# Compare points and routes by brute force once their pairs fit in the CPU cache.
_MAX_BRUTE_FORCE_PAIRS = 30_000


class RouteCorridors(NamedTuple):
    """Route bounding volumes: a slab around the great circle, clipped to a ball at the midpoint."""

    poles: np.ndarray
    widths: np.ndarray
    middles: np.ndarray
    reach: np.ndarray

    def touch(
        self, route_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether each route's corridor may intersect the corresponding bounding box."""
        poles = self.poles[:, route_ids]
        centres = (high + low) / 2
        extents = (high - low) / 2
        plane_distance = abs((poles * centres).sum(axis=0)) - (
            abs(poles) * extents
        ).sum(axis=0)
        is_near_midpoint = (
            min_chords_to_boxes(self.middles[:, route_ids], low, high)
            <= self.reach[route_ids]
        )
        return is_near_midpoint & (plane_distance <= self.widths[route_ids])

    def holding(self, points: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the route and point indices of pairs where the point is in the route's corridor.

        Points are split recursively, pruning the routes that miss each half's bounding box.
        """
        stack = (
            [(np.arange(len(self.reach)), np.arange(points.shape[1]))]
            if points.size
            else []
        )
        while stack:
            route_ids, point_ids = stack.pop()
            coords = points.take(point_ids, axis=1)
            low = coords.min(axis=1, keepdims=True)
            high = coords.max(axis=1, keepdims=True)
            route_ids = route_ids[self.touch(route_ids, low, high)]
            if (
                len(point_ids) > 1
                and len(point_ids) * len(route_ids) > _MAX_BRUTE_FORCE_PAIRS
            ):
                order = np.argpartition(
                    coords[(high - low).argmax()], len(point_ids) // 2
                )
                stack += [
                    (route_ids, half)
                    for half in np.split(point_ids[order], [len(point_ids) // 2])
                ]
                continue
            cross_track = abs(np.einsum("ar,ap->rp", self.poles[:, route_ids], coords))
            route_idx, point_idx = np.nonzero(
                cross_track <= self.widths[route_ids, None]
            )
            route_idx, point_idx = route_ids[route_idx], point_ids[point_idx]
            chords = np.linalg.norm(
                points[:, point_idx] - self.middles[:, route_idx], axis=0
            )
            yield [
                index[chords <= self.reach[route_idx]]
                for index in (route_idx, point_idx)
            ]


class RouteSearch(NamedTuple):
    """A corridor search, configured by its radius and the route and point column names."""

    radius_km: float
    vectors: Sequence[Sequence[str]]
    angle: str
    position: Sequence[str]

    def regions(
        self, routes: pa.RecordBatch, boxes: BoundingBoxes
    ) -> Iterator[list[np.ndarray]]:
        return concat_into_chunks(
            boxes.touched(np.arange(len(routes)), self._corridors(routes).touch)
        )

    def pairs(
        self, routes: pa.RecordBatch, points: pa.RecordBatch
    ) -> Iterator[list[np.ndarray]]:
        return concat_into_chunks(
            self._corridors(routes).holding(to_unit_vectors(points, self.position))
        )

    def _corridors(self, routes: pa.RecordBatch) -> RouteCorridors:
        starts, headings, poles = (
            np.array(routes.select(names).columns) for names in self.vectors
        )
        half_angle = routes[self.angle].to_numpy() / 2
        radius = self.radius_km * 1.001 / EARTH_RADIUS_KM + 1e-9
        # Rounding can tilt the great circle of a nearly antipodal route away from its endpoints.
        widths = radius + abs((poles * starts).sum(axis=0))
        midpoints = starts * np.cos(half_angle) + headings * np.sin(half_angle)
        max_chords = 2 * np.sin(np.minimum(half_angle + radius, np.pi) / 2) * (1 + 1e-6)
        return RouteCorridors(poles, widths, midpoints, max_chords)
