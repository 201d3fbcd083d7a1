"""Tests for weight vector arithmetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankloom.functions.weights import project_to_simplex, weight_grid
from rankloom.operators.pagerank import Scenario

vectors = st.dictionaries(
    st.text(max_size=2), st.floats(-50, 50), min_size=1, max_size=8
)


@given(vectors)
def test_projection_returns_nearest_valid_vector(weights):
    projected = project_to_simplex(weights, 0.01)
    assert (
        sum(projected.values()) == pytest.approx(1) and min(projected.values()) >= 0.01
    )
    # At the nearest point, all weights above the lower bound are reduced equally, and no weight is reduced by more.
    reductions = {t: weights[t] - projected[t] for t in weights}
    assert all(
        reductions[t] == pytest.approx(max(reductions.values()), abs=1e-9)
        for t in weights
        if projected[t] > 0.01
    )


def test_infeasible_lower_bound_is_rejected():
    with pytest.raises(ValueError, match="no room"):
        project_to_simplex({"1": 1, "2": 1}, 0.5)


@given(
    st.lists(st.integers(0, 100), min_size=1, max_size=5),
    st.sampled_from([0.01, 0.1, 7, 1e300]),
)
def test_proportional_weights_have_same_scenario_signature(values, factor):
    weights = {str(i): value for i, value in enumerate(values)}
    scaled = {t: value * factor for t, value in weights.items()}
    assert Scenario(weights).signature(list(weights)) == Scenario(scaled).signature(
        list(weights)
    )


def test_weight_grid_is_complete_and_sorted():
    grid = [tuple(point.values()) for point in weight_grid("abcd", 8)]
    assert len(set(grid)) == 35 and grid == sorted(grid)
    assert all(sum(point) == 1 and min(point) >= 0.125 for point in grid)
