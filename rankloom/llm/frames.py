"""Input normalization and checkpointing helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64

from rankloom.operators.lineage import materialize, planned_in
from rankloom.session import child_session

# Spark's default batch sizes assume narrow rows. A batch of documents would take tens of megabytes in each of three
# places: on-heap, off-heap and in the Python worker.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    with planned_in(child_session(df.sparkSession, SMALL_BATCH_CONF)):
        return materialize(df, free_shuffles=True)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and filling null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(col("doc_id").cast("bigint"), text, *extra_cols).filter(
        col("doc_id").isNotNull()
    )


def normalize_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Normalize a corpus to one row per document.

    Null text becomes an empty string and rows with a null id are dropped. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Unselected columns are never read, so they cannot cause name collisions.
    """
    return deduplicate_by_key(select_texts(docs, *extra_cols), "doc_id")


def deduplicate_by_key(
    df: DataFrame, key: str, priority: Column | None = None
) -> DataFrame:
    """Keep the row with the highest ``priority`` for each ``key``, comparing whole rows by default.

    If there are no duplicates, only the key column is shuffled.
    """
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    priority = struct("*") if priority is None else priority
    keyed = df.select(key, struct("*").alias("row"), priority.alias("by"))
    return checkpoint_and_free_shuffles(
        keyed.groupBy(key).agg(max_by("row", "by").alias("row")).select("row.*")
    )


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of their unique ``key``."""
    return materialize(df.orderBy(xxhash64(key, lit("sample")), key).limit(max_rows))
