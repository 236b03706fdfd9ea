"""Proximity queries within one tile of a dense area.

Probes are split recursively into small groups, pruning the candidate targets at each split. A pair
whose chord length is within tolerance of a radius is never resolved here: it is returned to Spark,
which applies the same haversine formula as everywhere else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from arcmatch.functions.sphere import CHORD_TOLERANCE

# Sentinel target index for a row that aggregates targets known to be inside its ring.
NO_TARGET = -1

# Compare probes and targets by brute force once their pairs fit in the CPU cache.
_MAX_BRUTE_FORCE_PAIRS = 60_000

# A split costs as much as comparing this many probes.
_SMALL_PROBE_COUNT = 48

# Split even a small group of probes if its targets span more rings than this on average.
_SMALL_RING_COUNT = 4


class Tile(NamedTuple):
    """Probe and target unit vectors, as ``(3, n)`` arrays, and each probe's search radius.

    All distances are chord lengths. The methods take index arrays that select probes and targets.
    """

    probes: np.ndarray
    reach: np.ndarray
    targets: np.ndarray

    def chords(self, probe_ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
        return _compute_chords(
            self.probes.take(probe_ids, axis=1), self.targets.take(target_ids, axis=1)
        )

    def bounds(
        self, probe_ids: np.ndarray, target_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each target's chord length to any of the probes."""
        probes = self.probes.take(probe_ids, axis=1)
        centre = probes.mean(axis=1, keepdims=True)
        radius = _compute_chords(centre, probes).max() + 2 * CHORD_TOLERANCE
        to_centre = _compute_chords(centre, self.targets.take(target_ids, axis=1))[0]
        return to_centre - radius, to_centre + radius

    def halves(self, probe_ids: np.ndarray, by_reach: bool) -> list[np.ndarray]:
        """Bisect the probes along their widest axis; ``by_reach`` adds the radius as an axis."""
        axes = np.vstack(
            [self.probes.take(probe_ids, axis=1), self.reach[probe_ids] * by_reach]
        )
        middle = len(probe_ids) // 2
        order = np.argpartition(axes[np.ptp(axes, axis=1).argmax()], middle)
        return np.split(probe_ids[order], [middle])


class Reduction(NamedTuple):
    """Per-target values, a combining ufunc with identity 0, and an optional chord-based weight."""

    values: np.ndarray
    combine: np.ufunc
    weight: Callable[[np.ndarray], np.ndarray] | None = None

    def of(self, target_ids: np.ndarray, chords: np.ndarray) -> np.ndarray:
        return (
            self.values[target_ids] * self.weight(chords)
            if self.weight
            else self.values[target_ids]
        )

    def over(
        self,
        is_inside: np.ndarray,
        target_ids: np.ndarray,
        chords: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Reduce the values selected by ``is_inside``, per probe and contiguous target group."""
        values = self.of(target_ids, chords)
        is_finite = np.isfinite(values).all()
        values = is_inside * values if is_finite else np.where(is_inside, values, 0)
        return self.combine.reduceat(values, offsets, axis=1)


def aggregate_within_radius(
    tile: Tile,
    group_ids: np.ndarray,
    edges: np.ndarray,
    reductions: Sequence[Reduction],
) -> Iterator[list[np.ndarray]]:
    """Aggregate the targets in each probe's radius, by group and distance ring between ``edges``.

    Yields columns: probe index, `NO_TARGET`, group, ring, and one result per reduction. A probe can
    have two partial aggregates per group and ring: one shared with nearby probes, and one for the
    remaining targets. A boundary target is excluded from both and gets a row with its own index.
    """
    radii, num_rings = tile.reach, len(edges) + 1
    ring_bounds = np.concatenate([[-1], edges, [np.inf]])
    can_preaggregate = not any(reduction.weight for reduction in reductions)

    def aggregate_brute_force(
        probe_ids: np.ndarray, target_ids: np.ndarray, ring: np.ndarray
    ) -> Iterator[list]:
        """Compare every probe with every target. Targets are listed once per candidate ring."""
        order, labels, offsets = _group_by_label(
            group_ids[target_ids] * num_rings + ring
        )
        target_ids, ring = target_ids[order], ring[order]
        inner = ring_bounds[ring]
        outer = ring_bounds[ring + 1]
        for chunk in _chunk_probes(probe_ids, len(target_ids)):
            chords = tile.chords(chunk, target_ids)
            is_candidate = chords <= radii[chunk, None] + CHORD_TOLERANCE
            is_inside = chords < radii[chunk, None] - CHORD_TOLERANCE
            if num_rings > 1:
                is_candidate &= (inner < chords) & (chords <= outer)
                is_inside &= (inner + CHORD_TOLERANCE < chords) & (
                    chords < outer - CHORD_TOLERANCE
                )
            probe_idx, label_idx = np.nonzero(
                np.logical_or.reduceat(is_inside, offsets, axis=1)
            )
            results = [
                r.over(is_inside, target_ids, chords, offsets)[probe_idx, label_idx]
                for r in reductions
            ]
            sentinels = np.full(len(probe_idx), NO_TARGET)
            yield [
                chunk[probe_idx],
                sentinels,
                *np.divmod(labels[label_idx], num_rings),
                *results,
            ]
            if (on_boundary := is_candidate != is_inside).any():
                probe_idx, target_idx = np.nonzero(on_boundary)
                values = (
                    r.of(target_ids[target_idx], chords[on_boundary])
                    for r in reductions
                )
                yield [
                    chunk[probe_idx],
                    target_ids[target_idx],
                    group_ids[target_ids[target_idx]],
                    ring[target_idx],
                    *values,
                ]

    empty_state = [group_ids[:0], *(reduction.values[:0] for reduction in reductions)]
    stack = [(np.arange(len(radii)), np.argsort(group_ids, kind="stable"), empty_state)]
    while stack:
        probe_ids, target_ids, (labels, *totals) = stack.pop()
        min_chords, max_chords = tile.bounds(probe_ids, target_ids)
        first_ring = np.searchsorted(edges, min_chords)
        last_ring = np.searchsorted(edges, max_chords)
        is_resolved = (
            (max_chords < radii[probe_ids].min())
            & (first_ring == last_ring)
            & can_preaggregate
        )
        resolved_ids = target_ids[is_resolved]
        labels = np.concatenate(
            [labels, group_ids[resolved_ids] * num_rings + first_ring[is_resolved]]
        )
        order, labels, offsets = _group_by_label(labels)
        totals = [
            r.combine.reduceat(
                np.concatenate([total, r.values[resolved_ids]])[order], offsets
            )
            for r, total in zip(reductions, totals, strict=True)
        ]
        unresolved_idx = np.flatnonzero(
            ~is_resolved & (min_chords <= radii[probe_ids].max())
        )
        ring_counts = (last_ring - first_ring + 1)[unresolved_idx]
        leaf_size = (
            1
            if ring_counts.sum() > _SMALL_RING_COUNT * len(ring_counts)
            else _SMALL_PROBE_COUNT
        )
        if (
            len(probe_ids) > leaf_size
            and len(probe_ids) * ring_counts.sum() > _MAX_BRUTE_FORCE_PAIRS
        ):
            halves = tile.halves(probe_ids, by_reach=True)
            stack += [
                (half, target_ids[unresolved_idx], [labels, *totals]) for half in halves
            ]
            continue
        target_idx = np.repeat(unresolved_idx, ring_counts)
        ring = (
            last_ring[target_idx]
            + np.arange(len(target_idx))
            - np.repeat(np.cumsum(ring_counts) - 1, ring_counts)
        )
        for chunk in _chunk_probes(probe_ids, len(labels)):
            shared_columns = (
                np.tile(column, len(chunk))
                for column in (*np.divmod(labels, num_rings), *totals)
            )
            yield [
                np.repeat(chunk, len(labels)),
                np.full(len(chunk) * len(labels), NO_TARGET),
                *shared_columns,
            ]
        yield from aggregate_brute_force(probe_ids, target_ids[target_idx], ring)


def top_k_within_radius(
    tile: Tile, penalties: np.ndarray, k: int, tie_tolerance: float
) -> Iterator[list[np.ndarray]]:
    """Yield the indices of each probe and its ``k`` lowest-cost targets in range, including ties.

    A target's cost is its angle from the probe plus its penalty, in radians. A target on the search
    radius boundary may be returned, but never displaces another.
    """

    def compute_costs(
        chords: np.ndarray, target_ids: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        return np.where(
            chords <= radius, chords_to_angles(chords) + penalties[target_ids], np.inf
        )

    def is_top_k_candidate(
        costs: np.ndarray, guaranteed_costs: np.ndarray
    ) -> np.ndarray:
        has_k_targets = guaranteed_costs.shape[-1] >= k
        kth_cost = (
            np.partition(guaranteed_costs, k - 1)[..., k - 1, None]
            if has_k_targets
            else np.inf
        )
        return np.isfinite(costs) & (costs <= kth_cost + tie_tolerance)

    radii = tile.reach
    stack = [(np.arange(len(radii)), np.arange(len(penalties)))]
    while stack:
        probe_ids, target_ids = stack.pop()
        min_chords, max_chords = tile.bounds(probe_ids, target_ids)
        min_costs = compute_costs(min_chords, target_ids, radii[probe_ids].max())
        max_costs = compute_costs(max_chords, target_ids, radii[probe_ids].min())
        target_ids = target_ids[is_top_k_candidate(min_costs, max_costs)]
        if (
            len(probe_ids) > 1
            and len(probe_ids) * len(target_ids) > _MAX_BRUTE_FORCE_PAIRS // 4
        ):
            stack += [
                (half, target_ids) for half in tile.halves(probe_ids, by_reach=False)
            ]
        else:
            chords = tile.chords(probe_ids, target_ids)
            costs = compute_costs(
                chords, target_ids, radii[probe_ids, None] + CHORD_TOLERANCE
            )
            guaranteed_costs = np.where(
                chords < radii[probe_ids, None] - CHORD_TOLERANCE, costs, np.inf
            )
            probe_idx, target_idx = np.nonzero(
                is_top_k_candidate(costs, guaranteed_costs)
            )
            yield [probe_ids[probe_idx], target_ids[target_idx]]


def find_guaranteed_survivors(
    points: np.ndarray, is_complete: np.ndarray, min_chord: float
) -> np.ndarray:
    """Return a mask of the points that greedy thinning at ``min_chord`` is guaranteed to keep.

    Points must be sorted best first. ``is_complete`` marks those whose higher-ranked neighbours are
    all present. Any other point that is not suppressed is undecided, which makes its neighbours
    undecided too. The same applies to a point on the boundary of a kept point's radius.
    """
    is_kept = np.zeros_like(is_complete)
    is_undecided = ~is_complete
    remaining = np.arange(len(is_kept))
    while len(remaining):
        best, others = remaining[0], remaining[1:]
        chords = _compute_chords(points[:, best, None], points.take(others, axis=1))[0]
        is_undecided[others[chords <= min_chord + CHORD_TOLERANCE]] = True
        is_kept[best] = not is_undecided[best]
        remaining = (
            others[chords >= min_chord - CHORD_TOLERANCE] if is_kept[best] else others
        )
    return is_kept


def chords_to_angles(chords: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(chords / 2, 1))


def _compute_chords(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sum_squares, diff = np.zeros((2, probes.shape[1], targets.shape[1]))
    for probe_coords, target_coords in zip(probes, targets, strict=True):
        sum_squares += np.square(
            np.subtract.outer(probe_coords, target_coords, out=diff), out=diff
        )
    return np.sqrt(np.minimum(sum_squares, 4, out=sum_squares), out=sum_squares)


def _chunk_probes(probe_ids: np.ndarray, pairs_per_probe: int) -> list[np.ndarray]:
    """Split probes into chunks whose pairs fit in the CPU cache, with at least one probe each."""
    chunk_size = _MAX_BRUTE_FORCE_PAIRS // (pairs_per_probe + 1) + 1
    return np.split(probe_ids, range(chunk_size, len(probe_ids), chunk_size))


def _group_by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, the distinct labels, and each label's start offset in that order."""
    order = np.argsort(labels, kind="stable")
    offsets = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return order, labels[order[offsets]], offsets
