"""Rank graphs with typed edges on Spark and learn a weight for each edge type."""

from rankloom.learning.model import WeightModel
from rankloom.operators.graph import usable_edges
from rankloom.operators.layout import LinkGraph, prepare_graph
from rankloom.operators.metrics import spearman, squared_errors
from rankloom.operators.ordering import with_positions
from rankloom.operators.pagerank import (
    RankedGraph,
    Scenario,
    link_transitions,
    pagerank,
    pagerank_many,
    ranked_graph,
)
from rankloom.session import build_session
from rankloom.sources.store import TableStore
from rankloom.sources.text_files import read_edges, read_vertices

__all__ = [
    "LinkGraph",
    "RankedGraph",
    "Scenario",
    "TableStore",
    "WeightModel",
    "build_session",
    "link_transitions",
    "pagerank",
    "pagerank_many",
    "prepare_graph",
    "ranked_graph",
    "read_edges",
    "read_vertices",
    "spearman",
    "squared_errors",
    "usable_edges",
    "with_positions",
]
