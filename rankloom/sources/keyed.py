"""Merge-on-read tables with one row per key and an update cost proportional to the size of the changes.

A keyed table consists of a base, bucketed by key, followed by increments. Writing an increment leaves the base
unchanged. Reads and lookups shuffle only the increments or lookup keys, to match the bucketing of the base.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

BUCKET_ID_PATTERN = r"_(\d+)\.c\d+\."


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same non-null key are merged.

    With ``latest``, rows are compared column by column and the greatest is kept, so the first non-key columns should
    indicate recency. Otherwise the values are counts and are summed. A negative sum offsets later increments but is
    read as 0. If ``shown_by`` is set, a key is visible only when that count is positive.
    """

    keys: Sequence[str]
    latest: bool = False
    shown_by: str | None = None

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, preserving column order."""
        value_cols = self._values(df)
        grouped = df.groupBy(*self.keys)
        if self.latest:
            return (
                grouped.agg(F.max(struct(value_cols)).alias("row"))
                .select(*self.keys, "row.*")
                .select(df.columns)
            )
        return grouped.agg(*[F.sum(name).alias(name) for name in value_cols]).select(
            df.columns
        )

    def overlay(
        self, base: DataFrame, increments: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Merge increments into a base that has ``num_buckets`` buckets, without shuffling the base."""
        value_cols = self._values(base)
        changes = self.combine(increments).repartition(num_buckets, *self.keys)
        new_values = changes.select(*self.keys, struct(value_cols).alias("new")).hint(
            "merge"
        )
        joined = base.select(*self.keys, struct(value_cols).alias("old")).join(
            new_values, list(self.keys), "full"
        )
        return joined.select(
            [
                self._merged(name).alias(name) if name in value_cols else name
                for name in base.columns
            ]
        )

    def shown(self, df: DataFrame) -> DataFrame:
        """Return the merged rows visible to readers. For counts, filter on ``shown_by`` and clamp negatives to 0."""
        if self.latest:
            return df
        visible = df.filter(col(self.shown_by) > 0) if self.shown_by else df
        return visible.withColumns(
            {name: greatest(name, lit(0)) for name in self._values(df)}
        )

    def _values(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]

    def _merged(self, value_col: str) -> Column:
        if self.latest:
            return greatest("old", "new")[value_col]
        return coalesce(col("old")[value_col], lit(0)) + coalesce(
            col("new")[value_col], lit(0)
        )


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write Parquet files with the bucket id in each file name. ``df`` should already be partitioned to match."""
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, *keys).saveAsTable(
            name, format="parquet", path=path
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
    lookup_keys: DataFrame | None,
) -> DataFrame:
    """Read ``write_buckets`` output with its bucketing intact, pruning to the buckets of ``lookup_keys`` if given."""
    bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        columns = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_clause} LOCATION :path",
            {"path": path},
        )
        table = spark.table(name)
    if lookup_keys is None:
        return table
    bucket_ids = [
        bucket
        for (bucket,) in lookup_keys.select(pmod(F.hash(*keys), lit(num_buckets)))
        .distinct()
        .collect()
    ]
    return table.filter(
        regexp_extract("_metadata.file_name", BUCKET_ID_PATTERN, 1)
        .cast("int")
        .isin(bucket_ids)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark only tracks bucketing for catalog tables."""
    name = f"rankloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
