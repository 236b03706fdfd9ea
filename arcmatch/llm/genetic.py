"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

Each gene is a whole bin. A packing is an array holding each item's bin id, with ids numbered
consecutively from 0. Items are represented by their lengths, in descending order.
"""

from __future__ import annotations

import bisect

import numpy as np

POPULATION_SIZE = 4

_UNPLACED = -1

# A mutation empties at most this many underfilled bins, plus the same number of random bins.
_EMPTIED_BINS = 12


class Island:
    """A population of packings of the same items. Evolution is deterministic given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._ranked: dict[tuple[int, int], np.ndarray] = {}

    @property
    def population(self) -> list[np.ndarray]:
        """The packings, in ascending order of cost."""
        return [self._ranked[cost] for cost in sorted(self._ranked)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing, replacing any of equal cost, and evict the worst if over the size limit."""
        self._ranked[self.cost(packing)] = packing
        if len(self._ranked) > POPULATION_SIZE:
            del self._ranked[max(self._ranked)]

    def found(self) -> None:
        """Initialise the population using best-fit decreasing on exact and on noisy lengths."""
        for i in range(POPULATION_SIZE):
            self.admit(
                self._best_fit(np.full(len(self.lengths), _UNPLACED), blur=0.1 * i)
            )

    def evolve(self, generations: int) -> None:
        """Run one crossover and one mutation per generation.

        Stops early once the best packing has at most one bin with free space.
        """
        for _ in range(generations):
            packings = self.population
            if (self._fills(packings[0]) < self.capacity).sum() <= 1:
                return
            host, donor = sorted(
                self._random.choice(len(packings), 2, replace=len(packings) < 2)
            )
            child = self.crossover(packings[host], packings[donor])
            self.admit(child)
            self.admit(self.mutation(min(child, packings[host], key=self.cost)))

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole, well-filled ``donor`` bins for items that are in emptier bins in ``host``.

        Host bins that share an item with an injected bin are removed, and their remaining items
        are reinserted using best fit.
        """
        host_loads = self._fills(host)
        donor_loads = self._fills(donor)
        candidates = np.unique(donor[donor_loads[donor] > host_loads[host]])
        ranked_bins = candidates[
            np.argsort(self._random.random(len(candidates)) - donor_loads[candidates])
        ]
        is_injected = np.isin(donor, ranked_bins[: self._random.geometric(0.25)])
        is_displaced = np.isin(host, host[is_injected])
        child = np.where(
            is_injected,
            len(host_loads) + donor,
            np.where(is_displaced, _UNPLACED, host),
        )
        return self._best_fit(child, blur=0)

    def mutation(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, favouring those with more free space, and reinsert their items."""
        free_space = self.capacity - self._fills(packing)
        count = self._random.integers(2, _EMPTIED_BINS + 1)
        underfilled = np.argsort(
            -free_space * self._random.random(len(free_space)) ** 4
        )[:count]
        emptied = np.concatenate(
            [underfilled, self._random.integers(len(free_space), size=count)]
        )
        child = np.where(np.isin(packing, emptied), _UNPLACED, packing)
        return self._best_fit(child, blur=0.3 * self._random.random())

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, blur: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin that fits it."""
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self.lengths[items] * (
            1 + blur * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self._fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        residuals = (self.capacity - loads[open_bins]).tolist()
        residuals = sorted(zip(residuals, open_bins.tolist(), strict=True))
        num_bins = len(loads)
        assignments = []
        for length in self.lengths[items].tolist():
            idx = bisect.bisect_left(residuals, (length,))
            residual, bin_id = (
                residuals.pop(idx)
                if idx < len(residuals)
                else (self.capacity, num_bins)
            )
            num_bins += bin_id == num_bins
            if residual > length:
                bisect.insort(residuals, (residual - length, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
