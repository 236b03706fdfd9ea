"""Geometric medians of pre-aggregated groups of points."""

from __future__ import annotations

import numpy as np

# A generous cap. The bounds are valid after every iteration, so stopping early only loosens them.
_MAX_ITERATIONS = 10_000


def compute_spherical_medians(
    points: np.ndarray,
    weights: np.ndarray,
    group_sizes: np.ndarray,
    tolerance: float,
    smoothing: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the weighted sum of angles for each contiguous group of unit vectors.

    Runs Weiszfeld's algorithm on all groups at once, doubling the step while that lowers the cost.
    Angles are smoothed to ``hypot(angle, smoothing)`` so that it cannot stall on a data point.
    Returns the medians, and lower bounds that are within ``tolerance`` of the minimum sums.
    """
    medians = np.empty((len(group_sizes), 3))
    lower_bounds = np.empty(len(group_sizes))
    group_ids, step_scales = np.arange(len(group_sizes)), np.full(len(group_sizes), 2.0)

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(group_sizes) - group_sizes)

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def evaluate(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cost, descent direction and Weiszfeld step size at each centre."""
        centre = np.repeat(centres, group_sizes, axis=0)
        chord = np.linalg.norm(points - centre, axis=1)
        angle = 2 * np.arcsin(np.minimum(chord / 2, 1.0))
        tangent = (points - centre * (1 - chord**2 / 2)[:, None]) / np.sinc(
            angle / np.pi
        )[:, None]
        smoothed_angle = np.hypot(angle, smoothing)
        scaled_weights = weights / smoothed_angle
        return (
            sum_by_group(weights * smoothed_angle),
            sum_by_group(scaled_weights[:, None] * tangent),
            1 / sum_by_group(scaled_weights),
        )

    centres = normalize(sum_by_group(weights[:, None] * points))
    for _ in range(_MAX_ITERATIONS):
        cost, descent, step_size = evaluate(centres)
        # The median is at most 2 * cost / total_weight away, which bounds the optimality gap.
        total_weight = sum_by_group(weights)
        relative_gap = 2 * np.linalg.norm(descent, axis=1) / total_weight
        medians[group_ids], lower_bounds[group_ids] = (
            centres,
            cost * (1 - relative_gap) - total_weight * smoothing,
        )

        standard = normalize(centres + descent * step_size[:, None])
        accelerated = normalize(centres + descent * (step_size * step_scales)[:, None])
        is_better = evaluate(accelerated)[0] < evaluate(standard)[0]
        centres, step_scales = np.where(
            is_better[:, None], accelerated, standard
        ), np.where(is_better, step_scales * 2, 2.0)

        is_active = relative_gap > tolerance
        point_mask = np.repeat(is_active, group_sizes)
        points, weights = points[point_mask], weights[point_mask]
        group_ids, group_sizes, centres, step_scales = (
            a[is_active] for a in (group_ids, group_sizes, centres, step_scales)
        )
        if not len(group_ids):
            break
    return medians, lower_bounds
