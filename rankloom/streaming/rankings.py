"""Streaming jobs that evaluate or refresh a published ranking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from rankloom.functions.columns import score_sort_order
from rankloom.jobs.merges import EDGE_MERGE_RULE
from rankloom.operators.changes import latest_labels, signed_copies
from rankloom.operators.graph import (
    EDGE_KEY,
    collapse_edges,
    select_edge_counts,
    usable_edges,
)
from rankloom.operators.layout import prepare_graph
from rankloom.operators.lineage import materialize
from rankloom.operators.ordering import top_n_rows, with_positions
from rankloom.operators.pagerank import Scenario, pagerank_many
from rankloom.sources.keyed import MergeRule
from rankloom.sources.store import Snapshot
from rankloom.sources.tables import SCHEMAS, create_small_df
from rankloom.streaming.base import StreamJob, distinct_edge_changes

RESIDUAL_SCHEMA = "id bigint, changed_at timestamp, update_id bigint, true_rank double, position bigint, rank_residual double"


def _compute_scores(
    edges: DataFrame, vertices: DataFrame, scenario: Scenario
) -> DataFrame:
    graph = prepare_graph(
        usable_edges(edges, scenario.weights), vertices, scenario.weights
    )
    return pagerank_many(graph, [scenario]).select("id", "score")


@dataclass(frozen=True)
class ResidualStream(StreamJob):
    """Stores a graph's ``ranking`` and maintains ``residuals``, the squared error against each latest vertex label."""

    edges: DataFrame
    vertices: DataFrame
    scenario: Scenario

    rules = dict.fromkeys(["ranking", "residuals"], MergeRule(["id"], latest=True))

    def source(self, reader: DataStreamReader) -> DataFrame:
        return reader.schema(SCHEMAS["rank_changes"]).parquet(self.inbox)

    def initial_tables(self) -> dict[str, DataFrame]:
        ranking = with_positions(
            _compute_scores(self.edges, self.vertices, self.scenario)
        )
        return {
            "ranking": ranking,
            "residuals": create_small_df(self.store.spark, [], RESIDUAL_SCHEMA),
        }

    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        labels = materialize(latest_labels(batch_df))
        joined_df = labels.join(
            snapshot.look_up("ranking", labels).select("id", "position"), "id", "left"
        )
        return {
            "residuals": joined_df.withColumn(
                "rank_residual", (col("true_rank") - col("position")) ** 2
            )
        }

    def result(self) -> DataFrame:
        return self.store.read("residuals").drop("changed_at")


@dataclass(frozen=True)
class TopRankingStream(StreamJob):
    """Applies edge changes to the stored ``balances`` and publishes the ``size`` highest-scoring vertices as ``top``.

    The propagation threshold makes scores depend on the whole run, so each batch recomputes PageRank from scratch.
    """

    edges: DataFrame
    vertices: DataFrame
    scenario: Scenario
    size: int = 100

    rules = {"balances": EDGE_MERGE_RULE}

    def source(self, reader: DataStreamReader) -> DataFrame:
        return distinct_edge_changes(reader, self.inbox)

    def initial_tables(self) -> dict[str, DataFrame]:
        return {"balances": select_edge_counts(usable_edges(self.edges))}

    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        net_changes = materialize(
            collapse_edges(batch_df.select(*EDGE_KEY, signed_copies()))
        )
        return {
            "balances": net_changes,
            "top": self._top(
                snapshot.read_unmerged("balances").unionByName(net_changes)
            ),
        }

    def result(self) -> DataFrame:
        snapshot = self.store.snapshot()
        return (
            snapshot.read("top")
            if "top" in snapshot.tables
            else self._top(snapshot.read_unmerged("balances"))
        )

    def _top(self, balances: DataFrame) -> DataFrame:
        """Return the top vertices. ``balances`` may be unmerged, since graph preparation sums the rows per edge."""
        return top_n_rows(
            _compute_scores(balances, self.vertices, self.scenario),
            score_sort_order(),
            self.size,
        )
