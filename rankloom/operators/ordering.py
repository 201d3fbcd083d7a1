"""Global row numbers without a single-partition window."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    nanvl,
    signum,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import DateType, IntegerType, LongType

from rankloom.functions.columns import label_sort_order, score_sort_order, score_key
from rankloom.operators.layout import partition_count
from rankloom.operators.lineage import materialize
from rankloom.operators.skew import lookup_join
from rankloom.sources.tables import create_small_df


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    group_cols: Sequence[str] = (),
    rows: int | None = None,
    rising: Column | None = None,
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order``, restarting for each group defined by ``group_cols``.

    Rows are range-partitioned and numbered within each partition; only a summary per partition and group is
    collected and broadcast. That is at most one row per partition plus one per group, so ``group_cols`` is meant for
    a few large groups with non-null keys, such as scenarios. The partition count is derived from the row count
    ``rows`` if given, and otherwise from the session. ``rising`` is a numeric column that must be non-null and
    non-decreasing in ``order``; it only speeds up the sort.
    """
    sort_keys = [*group_cols, *order]
    offset_keys = ["_partition", *group_cols]
    partition_args = [] if rows is None else [partition_count(df.sparkSession, rows)]
    leading_key = {} if rising is None else _leading_sort_key(df, group_cols, rising)
    indexed = materialize(
        df.repartitionByRange(*partition_args, *sort_keys)
        .withColumns(leading_key)
        .sortWithinPartitions(*leading_key, *sort_keys)
        .drop(*leading_key)
        .withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        ),
        free_shuffles=True,
    )
    partition_stats = (
        indexed.groupBy(offset_keys).agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets, rows_before = [], Counter()
    for partition_id, *group, first_serial, row_count in sorted(
        partition_stats, key=lambda row: row[0]
    ):
        offsets.append(
            (partition_id, *group, rows_before[tuple(group)] + 1 - first_serial)
        )
        rows_before[tuple(group)] += row_count
    offsets_df = create_small_df(
        df.sparkSession,
        offsets,
        indexed.select(offset_keys).schema.add("_shift", LongType()),
    )
    row_number = (col("_serial") + col("_shift")).alias(name)
    return indexed.join(broadcast(offsets_df), offset_keys).select(
        *df.columns, row_number
    )


def with_positions(
    scores: DataFrame, group_cols: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Add ``position``, starting at 1 for the highest ``score`` and breaking ties by ``id``."""
    monotonic_key = coalesce(nanvl(-score_key(), lit(-math.inf)), lit(math.inf))
    return with_row_numbers(
        scores, score_sort_order(), "position", group_cols, rows, monotonic_key
    )


def with_true_positions(
    labelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert ``true_rank``, which may have gaps and ties, to 1-based positions.

    Adds ``true_position`` (ties broken by ``id``), ``tie_size`` and ``mean_position`` (ties averaged).
    The lookup table holds only tied labels, to avoid broadcasting a row for every label.
    """
    monotonic_key = coalesce(col("true_rank").cast("double"), lit(-math.inf))
    numbered = with_row_numbers(
        labelled, label_sort_order(), "true_position", group_cols, rising=monotonic_key
    )
    join_keys = [*group_cols, "true_rank"]
    tie_aggs = [
        F.count("*").alias("group_rows"),
        F.min("true_position").alias("tie_start"),
    ]
    ties = materialize(
        numbered.groupBy(join_keys).agg(*tie_aggs).filter(col("group_rows") > 1)
    )
    tie_size = coalesce("group_rows", lit(1))
    tie_start = coalesce("tie_start", "true_position")
    joined = lookup_join(
        numbered.filter(col("true_rank").isNotNull()),
        ties,
        join_keys,
        "left",
        sizes=ties,
    )
    return joined.select(
        *numbered.columns,
        tie_size.alias("tie_size"),
        (tie_start + (tie_size - 1) / 2).alias("mean_position"),
    )


def top_n_rows(
    df: DataFrame, order: Sequence[Column], count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered from 1, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(count).select(row_number.alias(name), *df.columns)


def with_approximate_positions(scores: DataFrame, buckets: int = 500) -> DataFrame:
    """Add ``approx_position`` from a single quantile sketch of the scores, without a sort or shuffle.

    The error is at most slightly above ``1 / buckets`` of the row count. Equal scores get equal positions, and a
    higher score never gets a worse position.
    """
    row_count = scores.count()
    if row_count == 0:
        return scores.withColumn("approx_position", lit(None).cast("bigint"))
    keyed = scores.withColumn("_key", -score_key())
    quantiles = keyed.approxQuantile(
        "_key", [i / buckets for i in range(1, buckets)], 0.05 / buckets
    )
    boundaries, boundary_counts = np.unique(quantiles, return_counts=True)
    rows_before = np.ceil(
        np.cumsum([0, *boundary_counts]) * row_count / buckets
    ).astype(np.int64)
    # Keys are integers, so adding 0.5 keeps rows equal to a boundary in the lower bucket.
    splits = [-np.inf, *(boundaries + 0.5).tolist(), np.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_bucket"
    ).transform(keyed)
    position = get(
        lit(np.minimum(rows_before + 1, row_count)), col("_bucket").cast("int")
    )
    return bucketed.select(*scores.columns, position.alias("approx_position"))


def _leading_sort_key(
    df: DataFrame, group_cols: Sequence[str], rising: Column
) -> dict[str, Column]:
    """Combine a single integer or date group column with ``rising`` into one non-decreasing key; else return ``{}``.

    Sorting is fast when the first key has high cardinality, which the group column alone rarely does.
    """
    group_types = [df.schema[name].dataType for name in group_cols]
    if group_types not in ([IntegerType()], [DateType()]):
        return {}
    group_key = (
        unix_date(group_cols[0]) if group_types == [DateType()] else col(group_cols[0])
    )
    clamped_log = least(
        greatest(signum(rising) * log1p(F.abs(rising)), lit(-1000.0)), lit(1000.0)
    )
    return {"_leading": group_key * 2048.0 + clamped_log}
