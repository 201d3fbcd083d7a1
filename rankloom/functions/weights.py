"""Validation and arithmetic for weight vectors, which hold one weight per edge type."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

import numpy as np

Weights = Mapping[str, float]


def find_invalid_weights(weights: Weights) -> dict[str, float]:
    """Return the entries whose weight is ``None``, negative or non-finite."""
    return {
        t: w for t, w in weights.items() if w is None or not math.isfinite(w) or w < 0
    }


def validate_weights(weights: Weights) -> None:
    """Raise ``ValueError`` unless ``weights`` is non-empty and all values are finite and non-negative."""
    if not weights:
        raise ValueError("at least one edge type needs a weight")
    if invalid := find_invalid_weights(weights):
        raise ValueError(f"weights must be finite and not negative, got {invalid}")


def relative_weights(weights: Weights, edge_types: Sequence[str]) -> list[float]:
    """Normalize the weights of ``edge_types`` so that the maximum is 1. Rankings depend only on these ratios."""
    if missing := [t for t in edge_types if t not in weights]:
        raise ValueError(f"no weight for edge types {missing}")
    max_weight = max(weights[t] for t in edge_types) or 1.0
    return [float(weights[t] / max_weight) for t in edge_types]


def equal_weights(edge_types: Sequence[str]) -> dict[str, float]:
    """Return uniform weights that sum to 1."""
    return dict.fromkeys(edge_types, 1 / len(edge_types))


def weight_grid(edge_types: Sequence[str], steps: int) -> list[dict[str, float]]:
    """Return all weight vectors whose entries are positive multiples of ``1 / steps`` and sum to 1."""
    return [
        {
            t: (high - low) / steps
            for t, (low, high) in zip(edge_types, pairwise((0, *boundaries, steps)))
        }
        for boundaries in combinations(range(1, steps), len(edge_types) - 1)
    ]


def project_to_simplex(weights: Weights, floor: float) -> dict[str, float]:
    """Return the nearest vector that sums to 1 and has no weight below ``floor``.

    Uses the sorting method of Duchi et al., "Efficient Projections onto the l1-Ball", ICML 2008.
    """
    remaining_mass = 1 - floor * len(weights)
    if floor < 0 or remaining_mass <= 0:
        raise ValueError(
            f"a floor of {floor} leaves no room for {len(weights)} weights that sum to 1"
        )
    excess = np.array(list(weights.values())) - floor
    sorted_excess = np.sort(excess)[::-1]
    thresholds = (np.cumsum(sorted_excess) - remaining_mass) / np.arange(
        1, len(excess) + 1
    )
    threshold = thresholds[sorted_excess > thresholds][-1]
    return dict(zip(weights, (np.maximum(excess - threshold, 0) + floor).tolist()))
