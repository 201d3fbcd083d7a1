"""Streaming jobs over edge files and edge changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import DataStreamReader

from rankloom.jobs.merges import EDGE_MERGE_RULE
from rankloom.operators.changes import hourly_activity, signed_copies
from rankloom.operators.graph import (
    EDGE_KEY,
    collapse_edges,
    select_edge_counts,
    edge_type_counts,
    usable_edges,
)
from rankloom.operators.lineage import materialize
from rankloom.sources.keyed import MergeRule
from rankloom.sources.store import Snapshot
from rankloom.sources.tables import SCHEMAS, create_small_df
from rankloom.sources.text_files import parse_edge_lines, read_lines
from rankloom.streaming.base import StreamJob, distinct_edge_changes


@dataclass(frozen=True)
class EdgeFileIngest(StreamJob):
    """Aggregates tab-separated edge files into ``edges``. Malformed lines go to ``quarantine``."""

    rules = {"edges": EDGE_MERGE_RULE}
    logs = ("quarantine",)

    def source(self, reader: DataStreamReader) -> DataFrame:
        return read_lines(reader, self.inbox)

    def initial_tables(self) -> dict[str, DataFrame]:
        empty_df = create_small_df(
            self.store.spark, [], "file_name string, line string"
        )
        return self.process(empty_df, self.store.snapshot())

    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        parsed = parse_edge_lines(batch_df, once=True)
        return {"edges": collapse_edges(parsed.rows), "quarantine": parsed.rejected}

    def result(self) -> DataFrame:
        return self.store.read("edges")


@dataclass(frozen=True)
class TypeCountStream(StreamJob):
    """Maintains ``counts``, the out-degree per source and edge type, from ``edges`` and a change feed.

    Removing a missing edge must not lower a count, so ``balances`` tracks each edge's net count, even if negative.
    """

    edges: DataFrame

    rules = {
        "balances": EDGE_MERGE_RULE,
        "counts": MergeRule(["src", "edge_type"], shown_by="n"),
    }

    def source(self, reader: DataStreamReader) -> DataFrame:
        return distinct_edge_changes(reader, self.inbox)

    def initial_tables(self) -> dict[str, DataFrame]:
        edges = select_edge_counts(usable_edges(self.edges))
        return {
            "balances": edges,
            "counts": edges.selectExpr("src", "edge_type", "copies AS n"),
        }

    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        net_changes = materialize(
            collapse_edges(batch_df.select(*EDGE_KEY, signed_copies()))
        )
        previous_balances = snapshot.look_up("balances", net_changes).withColumnRenamed(
            "copies", "before"
        )
        previous_count = coalesce("before", lit(0))
        zero = lit(0)
        count_delta = greatest(previous_count + col("copies"), zero) - greatest(
            previous_count, zero
        )
        edge_deltas = net_changes.join(previous_balances, EDGE_KEY, "left").withColumn(
            "copies", count_delta
        )
        return {"balances": net_changes, "counts": edge_type_counts(edge_deltas)}

    def result(self) -> DataFrame:
        return self.store.read("counts")


@dataclass(frozen=True)
class HourlyChangeStream(StreamJob):
    """Counts adds, removes and late arrivals per hour and type in ``hours``. Late changes update their event hour."""

    rules = {"hours": MergeRule(["hour_start", "edge_type"])}

    def source(self, reader: DataStreamReader) -> DataFrame:
        return distinct_edge_changes(reader, self.inbox)

    def initial_tables(self) -> dict[str, DataFrame]:
        return {
            "hours": hourly_activity(
                create_small_df(self.store.spark, [], SCHEMAS["edge_changes"])
            )
        }

    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        return {"hours": materialize(hourly_activity(batch_df))}

    def result(self) -> DataFrame:
        return self.store.read("hours")
