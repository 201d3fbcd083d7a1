"""Batch jobs that load a graph, rank it, evaluate the ranking or learn edge type weights."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.columns import literal_at
from rankloom.functions.weights import Weights, validate_weights, weight_grid
from rankloom.jobs.inputs import GraphSource
from rankloom.learning.agreement import RankAgreement
from rankloom.learning.descent import Descent, ProjectedDescent
from rankloom.learning.loss import SquaredError
from rankloom.learning.model import WeightModel, build_history_table
from rankloom.learning.prediction import predict_ranks
from rankloom.learning.search import Fit, SearchOptions, learn_many, learn_weights
from rankloom.operators.graph import collapse_edges, vertices_with_degree_stats
from rankloom.operators.layout import LinkGraph
from rankloom.operators.lineage import materialize, temporary_checkpoints
from rankloom.operators.metrics import squared_errors
from rankloom.operators.pagerank import Scenario, rank_many, ranked_graph
from rankloom.sources.store import Snapshot, TableStore


def load_graph(
    source: GraphSource, output: TableStore, edge_types: Collection[str] | None = None
) -> Snapshot:
    """Publish the weight-independent tables needed for ranking, optionally filtered to ``edge_types``.

    ``edges`` retains duplicates, ``links`` has each distinct edge with its count, ``vertices`` has true ranks, degrees
    and out-degree profiles, and ``edge_types`` has the edge count per type.
    """
    with temporary_checkpoints():
        edges, vertices = source.read(output, edge_types)
        links = materialize(collapse_edges(edges))
        type_counts = links.groupBy("edge_type").agg(F.sum("copies").alias("edges"))
        vertex_stats = vertices_with_degree_stats(links, vertices)
        return output.publish(
            {
                "edges": edges,
                "links": links,
                "vertices": vertex_stats,
                "edge_types": type_counts,
            }
        )


def rank_graph(source: GraphSource, output: TableStore, scenario: Scenario) -> Snapshot:
    """Publish each vertex's score as ``scores`` and each edge's probability as ``transitions``."""
    with temporary_checkpoints():
        return output.publish(
            ranked_graph(source.prepare(output, scenario.weights), scenario)._asdict()
        )


def evaluate_graph(
    source: GraphSource, output: TableStore, scenario: Scenario
) -> Snapshot:
    """Publish the ranking's squared errors as the one-row table ``errors``."""
    graph = source.prepare(output, scenario.weights)
    return output.publish({"errors": squared_errors(rank_many(graph, [scenario]))})


def fit_graph(
    source: GraphSource,
    output: TableStore,
    initial_weights: Weights,
    optimizer: Descent | ProjectedDescent,
) -> WeightModel:
    """Fit weights by gradient descent, then publish the model and its training ``history`` table."""
    validate_weights(initial_weights)
    model = optimizer.fit(
        SquaredError(source.prepare(output, initial_weights)), initial_weights
    )
    model.save(output, {"history": build_history_table(output.spark, model.history)})
    return model


def learn_and_publish(
    source: GraphSource,
    output: TableStore,
    initial_weights: Weights,
    options: SearchOptions = SearchOptions(),
    grid_steps: int | None = None,
) -> WeightModel:
    """Learn weights, then publish the model and the ``ranking`` table in a single commit.

    If ``grid_steps`` is set, first run a grid search over all weights in multiples of ``1 / grid_steps`` to avoid
    converging to a local optimum. The grid search uses as many passes as needed.
    """
    validate_weights(initial_weights)
    graph = source.prepare(output, initial_weights)
    grid = weight_grid(graph.edge_types, grid_steps) if grid_steps else []
    (model,) = learn_many(
        RankAgreement(graph), [Fit(initial_weights, also_try=grid)], options
    )
    model.save(output, {"ranking": model.rank(graph)})
    return model


def refit_model(
    graph: LinkGraph, model_store: TableStore, options: SearchOptions = SearchOptions()
) -> WeightModel:
    """Warm-start training from the latest saved model and save the result as a new version in the same store."""
    previous = WeightModel.load(model_store)
    model = learn_weights(
        RankAgreement(graph, tol=previous.tol, reset_prob=previous.reset_prob),
        previous.weights,
        options,
    )
    model.save(model_store)
    return model


def publish_predictions(
    graph: LinkGraph, model_store: TableStore, output: TableStore
) -> Snapshot:
    """Predict true ranks for unlabelled vertices with the latest saved model and publish them as ``predictions``."""
    return output.publish(
        {"predictions": predict_ranks(WeightModel.load(model_store).rank(graph))}
    )


def publish_set_rankings(
    graph: LinkGraph, weight_sets: Mapping[str, Weights], output: TableStore
) -> DataFrame:
    """Publish one table per named weight set, leaving other sets' tables unchanged. Return all stored rankings."""
    rankings = rank_many(
        graph, [Scenario(weights) for weights in weight_sets.values()], keep=[]
    )
    named_rankings = rankings.select(
        literal_at(weight_sets, "scenario").cast("string").alias("set_name"), "*"
    )
    return output.publish_split(named_rankings, "scenario", list(weight_sets)).read_all(
        named_rankings.drop("scenario").schema
    )
