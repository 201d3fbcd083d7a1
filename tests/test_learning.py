"""Tests for loss estimation, model persistence and subgraph sampling on small graphs."""

import logging
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from rankloom.errors import NotEnoughLabelsError
from rankloom.learning import screening
from rankloom.learning.model import Step, WeightModel
from rankloom.learning.screening import estimate_rank_losses
from rankloom.learning.subgraph import sample_subgraph
from rankloom.operators.pagerank import Scenario, link_transitions
from tests.brute_force import DenseGraph
from tests.helpers import EQUAL_WEIGHTS, make_graph, collect_sorted, make_skewed_edges


@pytest.mark.parametrize("noise", [0, 2])
def test_loss_below_sketch_resolution_is_computed_exactly(spark, monkeypatch, noise):
    monkeypatch.setattr(screening, "SKETCH_BITS", (2, 4))
    edges = make_skewed_edges()
    dense_graph = DenseGraph.of(edges)
    dense_graph = dense_graph.with_labels(
        dense_graph.positions(EQUAL_WEIGHTS) + noise * (dense_graph.ids % 2)
    )
    graph = make_graph(spark, edges, dense_graph.keyed(dense_graph.labels).items())
    assert estimate_rank_losses(graph, [Scenario(EQUAL_WEIGHTS)]) == [
        dense_graph.rank_loss(EQUAL_WEIGHTS)
    ]


def test_loss_estimate_includes_long_path_contributions_without_sorting(
    spark, monkeypatch
):
    """Two hubs each link to half of the labelled vertices; the top hub receives its score via a 12-vertex chain."""
    edges = [(2000 + target // 1000, target, "1") for target in range(2000)]
    edges += [(leaf, 2001 if leaf < 3020 else 4000, "1") for leaf in range(3000, 3320)]
    edges += [(src, dst, "1") for src, dst in pairwise([*range(4000, 4012), 2000])]
    noisy_ids = np.arange(2000) + np.random.default_rng(0).normal(0, 300, 2000)
    labels = list(enumerate(noisy_ids.argsort().argsort() + 1.0))
    monkeypatch.delattr(screening, "collect_losses")
    monkeypatch.setattr(screening, "SKETCH_BITS", (9,))
    (estimate,) = estimate_rank_losses(
        make_graph(spark, edges, labels), [Scenario(EQUAL_WEIGHTS)]
    )
    assert estimate == pytest.approx(
        DenseGraph.of(edges, labels).rank_loss(EQUAL_WEIGHTS), rel=0.05
    )


def test_models_are_saved_as_separate_versions(store):
    first_model = WeightModel({"2": 0.3, "1": 0.7})
    second_model = WeightModel(
        EQUAL_WEIGHTS,
        0.1,
        0.3,
        "projected",
        "converged",
        1,
        history=(Step(1, EQUAL_WEIGHTS, loss=4.0),),
    )
    with pytest.raises(FileNotFoundError):
        WeightModel.load(store)
    versions = [model.save(store).version for model in (first_model, second_model)]
    assert [WeightModel.load(store, version) for version in versions] == [
        first_model,
        second_model,
    ]
    assert WeightModel.load(store) == second_model


def test_sample_subgraph_raises_with_too_few_labels(six):
    with pytest.raises(NotEnoughLabelsError, match="larger fraction"):
        sample_subgraph(six, 0.1)


def test_subgraph_preserves_in_edges_and_probabilities_of_sampled_vertices(spark):
    graph = make_graph(
        spark, make_skewed_edges(), [(vertex, float(vertex)) for vertex in range(160)]
    )
    subgraph = sample_subgraph(graph, 0.3)
    sampled_ids = [row.id for row in subgraph.labelled().collect()]
    weights = {"1": 1.0, "2": 0.25}
    full_df, subgraph_df = (
        link_transitions(g, weights).where(f"dst IN {tuple(sampled_ids)}")
        for g in (graph, subgraph)
    )
    assert 30 <= len(sampled_ids) <= 70 and subgraph.link_count < graph.link_count
    assert collect_sorted(subgraph_df) == collect_sorted(full_df)
