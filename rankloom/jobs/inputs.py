"""Graph input sources for jobs."""

from __future__ import annotations

import logging
import reprlib
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rankloom.operators.graph import has_both_ends, unweighted_types, usable_edges
from rankloom.operators.layout import LinkGraph, prepare_graph, restore_graph
from rankloom.operators.lineage import delete_checkpoint, materialize
from rankloom.sources.store import Snapshot, TableStore
from rankloom.sources.tables import read_parquet
from rankloom.sources.text_files import read_edges, read_vertices

logger = logging.getLogger(__name__)


class GraphSource(ABC):
    @abstractmethod
    def read(
        self, output: TableStore, edge_types: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the edges, optionally filtered to ``edge_types``, and the vertices. Report exclusions in ``output``."""

    def prepare(self, output: TableStore, edge_types: Collection[str]) -> LinkGraph:
        return prepare_graph(*self.read(output, edge_types), edge_types)


@dataclass(frozen=True)
class TextFiles(GraphSource):
    """Tab-separated files. Invalid lines are written to the ``quarantine`` table, or fail the job if ``strict``."""

    vertex_path: str
    edge_path: str
    strict: bool = False

    def read(
        self, output: TableStore, edge_types: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        vertices = read_vertices(output.spark, self.vertex_path, strict=self.strict)
        edges = read_edges(output.spark, self.edge_path, edge_types, strict=self.strict)
        quarantine_lines(vertices.rejected.unionByName(edges.rejected), output)
        return edges.rows, vertices.rows


@dataclass(frozen=True)
class ParquetTables(GraphSource):
    """Parquet vertex and edge tables. Edge types without a weight are counted in the ``unweighted_types`` table."""

    vertex_path: str
    edge_path: str

    def read(
        self, output: TableStore, edge_types: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        return filter_weighted_edges(
            self._edges(output), edge_types, output
        ), self._vertices(output)

    def prepare(self, output: TableStore, edge_types: Collection[str]) -> LinkGraph:
        """Prepare the graph, checkpointing the edges so that the graph and the edge type report share one scan."""
        edges = materialize(self._edges(output).filter(has_both_ends()))
        try:
            return prepare_graph(
                filter_weighted_edges(edges, edge_types, output),
                self._vertices(output),
                edge_types,
            )
        finally:
            delete_checkpoint(edges)

    def _edges(self, output: TableStore) -> DataFrame:
        return read_parquet(output.spark, self.edge_path, "typed_edges")

    def _vertices(self, output: TableStore) -> DataFrame:
        return read_parquet(output.spark, self.vertex_path, "graph_vertices")


@dataclass(frozen=True)
class StoredGraph(GraphSource):
    """A graph published by ``load_graph``, which can be ranked without recomputing edge counts or degrees.

    A stored edge type without a weight raises an error if ``strict``. Otherwise it is counted in
    ``unweighted_types``, and the graph is rebuilt without it.
    """

    root: str
    strict: bool = False

    def read(
        self, output: TableStore, edge_types: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        snapshot = self._snapshot(output)
        return filter_weighted_edges(
            snapshot.read("links"), edge_types, output
        ), snapshot.read("vertices")

    def prepare(self, output: TableStore, edge_types: Collection[str]) -> LinkGraph:
        snapshot = self._snapshot(output)
        unweighted = snapshot.read("edge_types").filter(
            ~col("edge_type").isin(list(edge_types))
        )
        if not (
            type_names := [
                row.edge_type for row in unweighted.orderBy("edge_type").take(20)
            ]
        ):
            return restore_graph(
                snapshot.read("links"), snapshot.read("vertices"), edge_types
            )
        if self.strict:
            raise ValueError(
                f"no weight for {unweighted.count()} edge types of {self.root}, starting with {type_names}"
            )
        return super().prepare(output, edge_types)

    def _snapshot(self, output: TableStore) -> Snapshot:
        return TableStore(output.spark, self.root).snapshot()


def quarantine_lines(rejected: DataFrame, output: TableStore) -> DataFrame:
    """Publish rejected lines as the ``quarantine`` table, warn if there are any, and return the stored table."""
    quarantined = output.publish({"quarantine": rejected}).read("quarantine")
    if line_count := quarantined.count():
        logger.warning(
            "%d unusable lines are in the table 'quarantine' of %s",
            line_count,
            output.root,
        )
    return quarantined


def filter_weighted_edges(
    edges: DataFrame, edge_types: Collection[str] | None, output: TableStore
) -> DataFrame:
    """Return the valid edges. Warn about types excluded by ``edge_types`` and publish them as ``unweighted_types``."""
    if edge_types is not None:
        report = output.publish(
            {"unweighted_types": unweighted_types(edges, edge_types)}
        ).read("unweighted_types")
        if top_types := report.orderBy(desc("edges"), "edge_type").take(5):
            message = "left out edge types without a weight, such as %s; see the table 'unweighted_types' of %s"
            logger.warning(
                message, reprlib.repr([row.edge_type for row in top_types]), output.root
            )
    return usable_edges(edges, edge_types)
