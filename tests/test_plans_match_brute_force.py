"""Tests for analyses that cannot be expressed in SQL, checked against NumPy or their error bounds."""

import numpy as np
import pytest

from rankloom.functions.weights import equal_weights
from rankloom.plans import commerce, files, rankings, structure
from rankloom.plans.commerce_sql import PURCHASE_EDGES
from rankloom.plans.files_sql import LISTED_FILE_VERTICES, PARSED_EDGES
from rankloom.plans.inputs import CURRENT_WEIGHTS, EDGE_TYPES
from rankloom.plans.inputs_sql import CHANGED_EDGES, LISTED_VERTICES, USABLE_EDGES
from rankloom.plans.structure_sql import EXACT_TYPE_REACH
from tests.brute_force import DenseGraph
from tests.helpers import EQUAL_WEIGHTS, collect_by_id, connect_duckdb, collect_sorted

UNIFORM_WEIGHTS = equal_weights(EDGE_TYPES)


@pytest.fixture(scope="module")
def stored(duck):
    return DenseGraph.from_sql(duck, USABLE_EDGES, LISTED_VERTICES, EDGE_TYPES)


@pytest.fixture(scope="module")
def changed(duck):
    return DenseGraph.from_sql(duck, CHANGED_EDGES, LISTED_VERTICES, EDGE_TYPES)


@pytest.fixture(scope="module")
def filed(duck):
    return DenseGraph.from_sql(duck, PARSED_EDGES, LISTED_FILE_VERTICES, EQUAL_WEIGHTS)


@pytest.fixture(scope="module")
def larger_tables(data_folder):
    """Return the path to a larger dataset, for fits that need more labels than the smallest one has."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="module")
def larger_duck(larger_tables):
    with connect_duckdb(larger_tables) as connection:
        yield connection


def extract_weights(rows):
    return {row.edge_type: row.weight for row in rows}


def collect_groups(df, key):
    groups = {}
    for row in df.collect():
        groups.setdefault(row[key], []).append(row)
    return groups


def assert_locally_best(graph, initial_weights, weights):
    assert sum(weights.values()) == pytest.approx(1) and min(weights.values()) >= 0.01
    assert graph.spearman(weights) >= graph.spearman(initial_weights) - 1e-12
    assert graph.best_shift_gain(weights) <= 0.001


def assert_valid_fit(graph, initial_weights, rows):
    assert_locally_best(graph, initial_weights, extract_weights(rows))
    assert rows[0].start_spearman == pytest.approx(graph.spearman(initial_weights))
    assert rows[0].final_spearman == pytest.approx(
        graph.spearman(extract_weights(rows))
    )


def compute_loss_and_gradient(graph, weights, dependent_type, epsilon, min_weight):
    dependent_update = {
        dependent_type: max(weights[dependent_type] - epsilon, min_weight)
    }
    loss = graph.rank_loss(weights)
    free_types = [t for t in weights if t != dependent_type]
    return loss, {
        t: (
            graph.rank_loss({**weights, t: weights[t] + epsilon, **dependent_update})
            - loss
        )
        / epsilon
        for t in free_types
    }


def unit_step(graph, weights):
    loss, gradient = compute_loss_and_gradient(graph, weights, max(weights), 0.001, 0)
    raw_weights = {t: weights[t] - derivative for t, derivative in gradient.items()}
    total = sum(raw_weights.values())
    return loss, {
        t: w / max(1, total)
        for t, w in {**raw_weights, max(weights): max(1 - total, 0)}.items()
    }


def delta_step(graph, weights):
    loss, gradient = compute_loss_and_gradient(graph, weights, "2", 0.01, 0.01)
    first_weight = weights["1"] - 0.01 * gradient["1"]
    return loss, {"1": first_weight, "2": 1 - first_weight}


def descent_trace(graph, weights, step_fn):
    trace, previous_loss = [], 0
    for iteration in range(1, 21):
        loss, weights = step_fn(graph, weights)
        stop_conditions = {
            "invalid_weights": min(weights.values()) < 0,
            "converged": abs(loss - previous_loss) <= 0.001,
            "max_iter": iteration == 20,
        }
        stop_reason = next(
            (name for name, is_met in stop_conditions.items() if is_met), None
        )
        trace += [
            (iteration, t, weights[t], loss, abs(loss - previous_loss), stop_reason)
            for t in sorted(weights)
        ]
        previous_loss = loss
        if stop_reason:
            break
    return trace


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_fit_graph_files_delta_rate(spark, tables, filed):
    trace = descent_trace(filed, EQUAL_WEIGHTS, delta_step)
    assert collect_sorted(
        files.fit_graph_files_delta_rate(spark, tables)
    ) == approx_rows(trace)


def test_fit_graph_files_unit_rate(spark, tables, filed):
    trace = descent_trace(filed, EQUAL_WEIGHTS, unit_step)
    iterations, _, _, loss, _, stop_reason = trace[-1]
    last_valid_iteration = iterations - (stop_reason == "invalid_weights")
    weights = {
        t: weight for i, t, weight, *_ in trace if i == last_valid_iteration
    } or EQUAL_WEIGHTS
    expected = [
        (t, weight, iterations, loss, stop_reason) for t, weight in weights.items()
    ]
    assert collect_sorted(
        files.fit_graph_files_unit_rate(spark, tables)
    ) == approx_rows(expected)


def test_learn_and_publish_ranking(spark, tables, filed):
    ranking = files.learn_and_publish_ranking(spark, tables)
    (weight_pair,) = collect_sorted(ranking.select("weight_1", "weight_2").distinct())
    weights = dict(zip(EQUAL_WEIGHTS, weight_pair))
    assert_locally_best(filed, EQUAL_WEIGHTS, weights)
    assert (
        filed.spearman(weights)
        >= max(filed.spearman({"1": n, "2": 20 - n}) for n in range(1, 20)) - 0.001
    )
    assert collect_by_id(ranking, "position") == filed.keyed(filed.positions(weights))
    assert collect_by_id(ranking, "score") == pytest.approx(
        filed.keyed(filed.scores(weights))
    )


def test_learn_many_type_weights(spark, tables, duck):
    rows = commerce.learn_many_type_weights(spark, tables).collect()
    graph = DenseGraph.of(duck.sql(PURCHASE_EDGES).fetchall())
    assert {
        row.edge_type: row.edges for row in rows
    } == graph.types.value_counts().to_dict()
    true_weights = {
        edge_type: index for index, edge_type in enumerate(sorted(set(graph.types)), 1)
    }
    assert [
        row.planted_weight * sum(true_weights.values()) for row in rows
    ] == pytest.approx(list(true_weights.values()))
    graph = graph.with_labels(graph.positions(true_weights))
    assert (
        sum(extract_weights(rows).values()) == pytest.approx(1)
        and min(extract_weights(rows).values()) > 0
    )
    assert rows[0].start_spearman == pytest.approx(
        graph.spearman(dict.fromkeys(true_weights, 1))
    )
    assert (
        0.998
        <= rows[0].final_spearman
        == pytest.approx(graph.spearman(extract_weights(rows)))
    )


def test_fixed_point_scores(spark, tables, stored):
    exact = stored.scores(CURRENT_WEIGHTS, tol=0)
    result = rankings.fixed_point_scores(spark, tables)
    assert collect_by_id(result, "score") == pytest.approx(
        stored.keyed(exact), rel=0.001
    )
    assert collect_by_id(result, "score_share") == pytest.approx(
        stored.keyed(exact / exact.sum()), rel=0.001
    )


def test_approx_rank_positions(spark, tables, stored):
    ids, scores, estimates = map(
        np.array, zip(*collect_sorted(rankings.approx_rank_positions(spark, tables)))
    )
    assert ids.tolist() == stored.ids.tolist()
    np.testing.assert_allclose(scores, stored.scores(CURRENT_WEIGHTS))
    sort_keys = -scores.round(9)
    max_error = np.ceil(len(ids) / 200)
    num_higher, num_higher_or_tied = (
        np.searchsorted(np.sort(sort_keys), sort_keys, side)
        for side in ("left", "right")
    )
    assert (np.maximum(num_higher + 1 - max_error, 1) <= estimates).all()
    assert (estimates <= np.minimum(num_higher_or_tied + max_error, len(ids))).all()
    assert (np.diff(estimates[np.lexsort((-estimates, sort_keys))]) >= 0).all()


def test_approx_edge_type_reach(spark, tables, duck):
    estimates = collect_sorted(structure.approx_edge_type_reach(spark, tables))
    exact = duck.sql(EXACT_TYPE_REACH).fetchall()
    assert [row[:2] for row in estimates] == sorted(row[:2] for row in exact)
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in sorted(exact)
    ]
