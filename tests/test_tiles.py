import numpy as np
import pytest

from arcmatch.functions.sphere import chord_of
from arcmatch.kernels.tiles import Reduction, Tile, aggregate_within_radius


def generate_unit_vectors(rng, size, spread_km):
    vectors = rng.normal([[1], [0], [0]], spread_km / 6371, (3, size))
    return vectors / np.linalg.norm(vectors, axis=0)


@pytest.mark.parametrize("spread_km", [0.3, 15])
def test_block_size_is_bounded_for_few_probes_and_many_targets(spread_km):
    block_sizes = []

    class SpyTile(Tile):
        def chords(self, probe_indices, target_indices):
            block_sizes.append(len(probe_indices) * len(target_indices))
            return super().chords(probe_indices, target_indices)

    rng = np.random.default_rng(1)
    probes = generate_unit_vectors(rng, 40, spread_km)
    targets = generate_unit_vectors(rng, 8000, 3)
    ring_edges = np.array([chord_of(km) for km in range(1, 50)])
    tile = SpyTile(probes, np.full(40, chord_of(50)), targets)
    counts = np.zeros(50, int)
    reductions = [Reduction(np.ones(8000, int), np.add)]
    for *_, ring, pair_counts in aggregate_within_radius(
        tile, np.zeros(8000, int), ring_edges, reductions
    ):
        np.add.at(counts, ring, pair_counts)

    chords = np.linalg.norm(probes[:, :, None] - targets[:, None], axis=0)
    expected_rings = np.searchsorted(ring_edges, chords[chords <= chord_of(50)])
    assert counts.tolist() == np.bincount(expected_rings, minlength=50).tolist()
    assert max(block_sizes) < 100_000
