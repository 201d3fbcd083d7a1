"""Input table schemas, and conversions between small DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "typed_edges": "src bigint, dst bigint, edge_type string",
    "graph_vertices": "id bigint, true_rank double",
    "weight_sets": "set_name string, edge_type string, weight double",
    "edge_changes": (
        "change_id bigint, changed_at timestamp, logged_at timestamp, op string, "
        "src bigint, dst bigint, edge_type string"
    ),
    "rank_changes": "update_id bigint, changed_at timestamp, logged_at timestamp, id bigint, true_rank double",
    "edge_lines": "line_id bigint, file_name string, line string",
    "vertex_lines": "line_id bigint, file_name string, line string",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path``, using the predefined schema for ``table_name`` if there is one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``."""
    return read_parquet(spark, f"{folder}/{table_name}.parquet", table_name)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that downstream plans avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
