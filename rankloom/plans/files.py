"""Jobs on the text-file graph, whose raw lines are archived in ``vertex_lines`` and ``edge_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rankloom.jobs import batch
from rankloom.jobs.inputs import TextFiles, quarantine_lines
from rankloom.learning.descent import DeltaRate, Descent, UnitRate
from rankloom.operators.graph import format_profile
from rankloom.operators.pagerank import Scenario
from rankloom.plans.inputs import create_scratch_store
from rankloom.session import scratch_folder
from rankloom.sources.landing import write_line_files
from rankloom.sources.tables import read_table, create_small_df
from rankloom.sources.text_files import (
    parse_edge_lines,
    parse_vertex_lines,
    read_edges,
    read_vertices,
)

START_WEIGHTS = {"1": 0.5, "2": 0.5}
GRID_STEPS = 20


def read_vertex_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the id and true rank from each valid vertex line, and quarantine invalid lines."""
    parsed = read_vertices(spark, _restore_text_files(spark, folder, "vertex_lines"))
    quarantine_lines(parsed.rejected, create_scratch_store(spark, "vertex-files"))
    return parsed.rows


def read_edge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a typed edge from each valid edge line, keeping duplicates, and quarantine invalid lines."""
    parsed = read_edges(spark, _restore_text_files(spark, folder, "edge_lines"))
    quarantine_lines(parsed.rejected, create_scratch_store(spark, "edge-files"))
    return parsed.rows


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line that would fail a strict ranking run, with its file and rejection reason."""
    vertices = parse_vertex_lines(read_table(spark, folder, "vertex_lines"))
    edges = parse_edge_lines(read_table(spark, folder, "edge_lines"), START_WEIGHTS)
    return quarantine_lines(
        vertices.rejected.unionByName(edges.rejected),
        create_scratch_store(spark, "rejected-lines"),
    )


def load_graph_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the files as a reusable graph, and return its vertices with true rank and out-degree profile."""
    graph = batch.load_graph(
        _restore_graph_files(spark, folder), create_scratch_store(spark, "graph")
    )
    return graph.read("vertices").select(
        "id", "true_rank", "out_degree", format_profile().alias("profile")
    )


def rank_graph_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score every vertex in the files using the initial weights, and store scores and transition probabilities."""
    return batch.rank_graph(
        _restore_graph_files(spark, folder),
        create_scratch_store(spark, "ranked"),
        Scenario(START_WEIGHTS),
    ).read("scores")


def evaluate_graph_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the text-file graph using the initial weights and return the squared errors."""
    output = create_scratch_store(spark, "evaluated")
    return batch.evaluate_graph(
        _restore_graph_files(spark, folder), output, Scenario(START_WEIGHTS)
    ).read("errors")


def fit_graph_files_unit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Run gradient descent with a learning rate of 1, and return the final weights, last loss and stop reason."""
    model = batch.fit_graph(
        _restore_graph_files(spark, folder),
        create_scratch_store(spark, "fit"),
        START_WEIGHTS,
        Descent(UnitRate()),
    )
    fit_summary = (model.iterations, model.history[-1].loss, model.stop_reason)
    schema = "edge_type string, weight double, iterations int, loss double, stop_reason string"
    return create_small_df(
        spark, [(*entry, *fit_summary) for entry in model.weights.items()], schema
    )


def fit_graph_files_delta_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Run unclamped gradient descent and return its training history, including the terminating step."""
    output = create_scratch_store(spark, "fit")
    batch.fit_graph(
        _restore_graph_files(spark, folder), output, START_WEIGHTS, Descent(DeltaRate())
    )
    return output.read("history").drop("spearman")


def learn_and_publish_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Learn weights from the files, publish them with their ranking, and return that ranking."""
    output = create_scratch_store(spark, "published")
    model = batch.learn_and_publish(
        _restore_graph_files(spark, folder),
        output,
        START_WEIGHTS,
        grid_steps=GRID_STEPS,
    )
    weight_cols = [
        lit(weight).alias(f"weight_{edge_type}")
        for edge_type, weight in model.weights.items()
    ]
    return output.read("ranking").select(
        "id", "true_rank", "score", "position", *weight_cols
    )


def _restore_text_files(spark: SparkSession, folder: str, table: str) -> str:
    return write_line_files(
        read_table(spark, folder, table), scratch_folder(spark, table)
    )


def _restore_graph_files(spark: SparkSession, folder: str) -> TextFiles:
    return TextFiles(
        _restore_text_files(spark, folder, "vertex_lines"),
        _restore_text_files(spark, folder, "edge_lines"),
    )
