"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from rankloom.operators.lineage import materialize

# Rows have only a few numeric columns, so these limits amount to a few tens of megabytes at most.
MAX_BROADCAST_ROWS = 500_000
MAX_HASHED_ROWS = 500_000
HOT_KEY_ROWS = 50_000


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add ``group_rows`` and other numeric group aggregates to each row, without using a window."""
    group_totals = materialize(_aggregate_groups(rows, keys, *aggregates))
    return lookup_join(rows, group_totals, keys, sizes=group_totals)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized lookup ``table`` with unique keys and a few numeric columns.

    A small table is broadcast. For a larger one, only the hottest keys are broadcast, so their rows are not
    shuffled; the rest use a shuffle join, in which each key has only a small fraction of the rows. ``sizes``
    optionally provides precomputed ``group_rows`` per key. If ``hashed`` is set, the table is repartitioned to fit
    in task memory and a shuffle hash join is used to avoid sorting the rows.
    """
    keys = list(keys)
    if (table_count := table.count()) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        if not hashed:
            return df.join(table, keys, how)
        num_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(table_count / MAX_HASHED_ROWS),
        )
        return df.repartition(num_partitions, *keys).join(
            table.repartition(num_partitions, *keys).hint("shuffle_hash"), keys, how
        )

    large_groups = (_aggregate_groups(rows, keys) if sizes is None else sizes).filter(
        col("group_rows") >= HOT_KEY_ROWS
    )
    hot_keys = materialize(
        large_groups.orderBy(desc("group_rows")).limit(MAX_BROADCAST_ROWS).select(keys)
    )
    if hot_keys.isEmpty():
        return shuffle_join(rows)
    hot_rows, hot_table = (
        side.join(broadcast(hot_keys), keys, "left_semi") for side in (rows, table)
    )
    other_rows = rows.join(broadcast(hot_keys), keys, "left_anti")
    return hot_rows.join(broadcast(hot_table), keys, how).unionByName(
        shuffle_join(other_rows)
    )


def _aggregate_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("group_rows"), *aggregates)
