"""Read and parse headerless, unquoted, tab-separated vertex and edge files.

Vertex lines are ``id<TAB>true rank`` and edge lines are ``src<TAB>dst<TAB>type``; extra fields are ignored.
The files are read as plain text because Spark's CSV reader skips blank lines, pads short ones and cannot
report which field is invalid. A byte order mark is stripped at the start of a file and preserved elsewhere.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from rankloom.errors import MalformedLineError
from rankloom.functions.columns import finite_or_null
from rankloom.operators.lineage import materialize
from rankloom.operators.skew import lookup_join
from rankloom.sources.filesystem import HadoopPath

# An id is ASCII digits with an optional sign. A rank also allows a decimal point, an exponent and surrounding spaces.
ID_PATTERN = r"\A[+-]?[0-9]++\z"
RANK_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"

# Lookup table that maps the ``file_key`` partition of each restored file to its original name.
NAMES_TABLE = "_restored/names"


@dataclass(frozen=True)
class ParsedLines:
    """Parsed rows and rejected lines. Every input line appears in exactly one of the two DataFrames.

    ``rejected`` has the input columns plus ``file_kind`` and ``reason``.
    """

    rows: DataFrame
    rejected: DataFrame

    def require_clean(self) -> ParsedLines:
        """Raise ``MalformedLineError`` with an example line if any line was rejected."""
        if rejected_row := self.rejected.first():
            raise MalformedLineError(
                f"{rejected_row.reason} in {rejected_row.file_kind} file {rejected_row.file_name}: {rejected_row.line!r}"
            )
        return self


def read_vertices(
    spark: SparkSession, path: str, *, strict: bool = False
) -> ParsedLines:
    """Read vertex files into ``(id, true_rank)``. With ``strict``, fail on any invalid line."""
    parsed = _with_original_names(
        parse_vertex_lines(read_lines(spark.read, path), once=True), path
    )
    return parsed.require_clean() if strict else parsed


def read_edges(
    spark: SparkSession,
    path: str,
    edge_types: Collection[str] | None = None,
    *,
    strict: bool = False,
) -> ParsedLines:
    """Read edge files into ``(src, dst, edge_type)``. With ``strict``, fail on any invalid line.

    If ``edge_types`` is given, lines of any other type are also rejected.
    """
    parsed = _with_original_names(
        parse_edge_lines(read_lines(spark.read, path), edge_types, once=True), path
    )
    return parsed.require_clean() if strict else parsed


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all text files under ``path`` into a batch or streaming DataFrame of ``(file_name, line)``."""
    text = reader.schema("line string").text(path, recursiveFileLookup=True)
    return text.select(col("_metadata.file_path").alias("file_name"), "line")


def parse_vertex_lines(lines: DataFrame, *, once: bool = False) -> ParsedLines:
    """Parse vertices from the ``line`` column. With ``once``, materialize the result to avoid reparsing on each read."""
    parsed = _parse(lines, id=_id(_field(0)), true_rank=_rank(_field(1)))
    reason = (
        when(col("too_short"), "too_few_fields")
        .when(col("id").isNull(), "bad_id")
        .when(col("true_rank").isNull(), "bad_rank")
    )
    return _split_valid_and_rejected(
        lines, parsed.withColumn("reason", reason), "vertex", ["id", "true_rank"], once
    )


def parse_edge_lines(
    lines: DataFrame, edge_types: Collection[str] | None = None, *, once: bool = False
) -> ParsedLines:
    """Parse edges from the ``line`` column, keeping edge types verbatim. With ``once``, materialize the result."""
    parsed = _parse(lines, src=_id(_field(0)), dst=_id(_field(1)), edge_type=_field(2))
    reason = (
        when(col("too_short"), "too_few_fields")
        .when(col("src").isNull() | col("dst").isNull(), "bad_id")
        .when(col("edge_type") == "", "empty_type")
    )
    if edge_types is not None:
        reason = reason.when(
            ~col("edge_type").isin(list(edge_types)), "unweighted_type"
        )
    return _split_valid_and_rejected(
        lines,
        parsed.withColumn("reason", reason),
        "edge",
        ["src", "dst", "edge_type"],
        once,
    )


def _with_original_names(parsed: ParsedLines, path: str) -> ParsedLines:
    spark = parsed.rows.sparkSession
    names_path = f"{path}/{NAMES_TABLE}"
    if not HadoopPath(spark, names_path).exists():
        return parsed
    file_key = regexp_extract("file_name", ".*/file_key=([0-9a-f]+)/", 1)
    rejected_with_keys = parsed.rejected.withColumn("file_key", file_key).drop(
        "file_name"
    )
    rejected_with_names = lookup_join(
        rejected_with_keys, spark.read.parquet(names_path), ["file_key"], "left"
    )
    return replace(parsed, rejected=rejected_with_names.select(parsed.rejected.columns))


def _field(index: int) -> Column:
    return get("fields", index)


def _id(text: Column) -> Column:
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def _rank(text: Column) -> Column:
    return when(text.rlike(RANK_PATTERN), finite_or_null(text.try_cast("double")))


def _parse(lines: DataFrame, **field_exprs: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so each line is split and matched once rather than once per predicate.
    too_short = (size("fields") < len(field_exprs)).alias("too_short")
    record = struct(
        too_short, *[expr.alias(name) for name, expr in field_exprs.items()]
    )
    split_lines = lines.withColumn("fields", split("line", "\t", len(field_exprs) + 1))
    return split_lines.select(*lines.columns, inline(array(record)))


def _split_valid_and_rejected(
    lines: DataFrame, parsed: DataFrame, file_kind: str, columns: list[str], once: bool
) -> ParsedLines:
    is_valid = col("reason").isNull()
    if once:
        rejected_cols = [
            when(~is_valid, col(name)).alias(name) for name in lines.columns
        ]
        parsed = materialize(parsed.select(*columns, "reason", *rejected_cols))
    return ParsedLines(
        rows=parsed.filter(is_valid).select(columns),
        rejected=parsed.filter(~is_valid).select(
            lit(file_kind).alias("file_kind"), *lines.columns, "reason"
        ),
    )
