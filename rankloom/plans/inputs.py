"""Edge types, weights and graph loaders shared by the analyses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rankloom.jobs.inputs import ParquetTables
from rankloom.operators.changes import edge_ledger
from rankloom.operators.graph import usable_edges
from rankloom.operators.layout import LinkGraph, prepare_graph
from rankloom.operators.pagerank import Scenario, pagerank
from rankloom.operators.weight_sets import collect_usable_weight_sets
from rankloom.session import scratch_folder
from rankloom.sources.store import TableStore
from rankloom.sources.tables import read_table

CURRENT_WEIGHTS = {"1": 0.45, "2": 0.3, "3": 0.15, "10": 0.1}
TRIAL_WEIGHTS = {"1": 0.6, "2": 0.3, "3": 0.1, "10": 0.0}
CURRENT_SCENARIO = Scenario(CURRENT_WEIGHTS)
EDGE_TYPES = tuple(CURRENT_WEIGHTS)


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_folder(spark, label))


def read_edges(
    spark: SparkSession, folder: str, edge_types: Collection[str] | None = None
) -> DataFrame:
    return usable_edges(read_table(spark, folder, "typed_edges"), edge_types)


def read_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_vertices")


def get_graph_tables(folder: str) -> ParquetTables:
    return ParquetTables(
        f"{folder}/graph_vertices.parquet", f"{folder}/typed_edges.parquet"
    )


def load_stored_graph(spark: SparkSession, folder: str) -> LinkGraph:
    """Load the graph from ``typed_edges`` and ``graph_vertices``, filtered to ``EDGE_TYPES``."""
    return prepare_graph(
        read_edges(spark, folder, EDGE_TYPES), read_vertices(spark, folder), EDGE_TYPES
    )


def load_updated_graph(spark: SparkSession, folder: str) -> LinkGraph:
    """Load the stored graph with all ``edge_changes`` applied."""
    merged_edges = edge_ledger(
        read_edges(spark, folder), read_table(spark, folder, "edge_changes")
    )
    return prepare_graph(
        usable_edges(merged_edges, EDGE_TYPES), read_vertices(spark, folder), EDGE_TYPES
    )


def compute_current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``(id, score, true_rank)`` for the stored graph using the current weights."""
    return pagerank(load_stored_graph(spark, folder), CURRENT_WEIGHTS)


def load_candidate_weight_sets(
    spark: SparkSession, folder: str
) -> dict[str, dict[str, float]]:
    """Load the usable sets from ``weight_sets``. Log and skip the others."""
    return collect_usable_weight_sets(
        read_table(spark, folder, "weight_sets"), EDGE_TYPES
    )
