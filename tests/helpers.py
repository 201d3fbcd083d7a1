"""Builders and assertions shared by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from rankloom.operators.layout import LinkGraph, prepare_graph
from rankloom.sources.tables import SCHEMAS, create_small_df

# Six vertices and two edge types, with a parallel edge, a self-loop, a dangling vertex (4), a vertex with no in-edges
# (5) and an isolated vertex (6). The true ranks match the ranking for weights 0.2 and 0.8.
SAMPLE_EDGES = [
    (1, 2, "1"),
    (1, 2, "1"),
    (1, 3, "2"),
    (2, 3, "1"),
    (2, 4, "2"),
    (3, 1, "1"),
    (3, 3, "2"),
    (5, 1, "2"),
]
SAMPLE_VERTICES = [(1, 2.0), (2, 4.0), (3, 1.0), (4, 3.0), (5, 5.0), (6, 6.0)]
EQUAL_WEIGHTS = {"1": 0.5, "2": 0.5}


def table(spark, name, rows):
    return create_small_df(spark, rows, SCHEMAS[name])


def march_timestamp(day: int) -> datetime:
    """Return 12:10 UTC on the given day of March 2025. March 3 is a Monday."""
    return datetime(2025, 3, day, 12, 10, tzinfo=timezone.utc)


def edge_changes(spark, changes, day=3, minutes_late=0):
    """Build a change feed from ``(change_id, op, src, dst, edge_type)`` rows, all with the same event time."""
    timestamps = march_timestamp(day), march_timestamp(day) + timedelta(
        minutes=minutes_late
    )
    return table(
        spark,
        "edge_changes",
        [(change_id, *timestamps, *rest) for change_id, *rest in changes],
    )


def rank_changes(spark, updates):
    """Build a change feed from ``(update_id, day, id, true_rank)`` rows."""
    rows = [
        (update_id, march_timestamp(day), march_timestamp(day), *rest)
        for update_id, day, *rest in updates
    ]
    return table(spark, "rank_changes", rows)


def make_graph(spark, edges, vertices=(), edge_types=("1", "2")) -> LinkGraph:
    return prepare_graph(
        table(spark, "typed_edges", edges),
        table(spark, "graph_vertices", vertices),
        edge_types,
    )


def make_skewed_edges(vertex_count=150, edge_count=1500, edge_types=("1", "2"), seed=0):
    """Generate random edges, about a third of which start at vertex 0 and about a third of which end at vertex 1."""
    rng = np.random.default_rng(seed)
    endpoints = rng.integers(0, vertex_count, (2, edge_count))
    endpoints = np.where(rng.random((2, edge_count)) < 1 / 3, [[0], [1]], endpoints)
    return list(zip(*endpoints.tolist(), rng.choice(edge_types, edge_count).tolist()))


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_id(df, column) -> dict:
    return dict(df.select("id", column).collect())


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-7,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
