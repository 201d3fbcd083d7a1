"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` table. All
stages except the last preserve the input columns, regardless of their names. Rows with a null id are dropped, and
every stage up to and including mixing deduplicates its input by id. All stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    inline,
    length,
    lit,
    size,
    struct,
    to_json,
    when,
)

from rankloom.llm.frames import deduplicate_by_key
from rankloom.llm.near_duplicates import ChosenPathJoin, near_duplicates
from rankloom.llm.quality import classify_quality
from rankloom.llm.queries import packing_manifest, training_mix, trusted_documents
from rankloom.llm.repeats import remove_repeats
from rankloom.session import build_session, scratch_folder
from rankloom.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that have no words or whose perplexity is too high for their language."""
    return _join_decisions(
        docs, classify_quality(docs, trusted_documents(spark, sf_dir)).filter("kept")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using 80% similarity on five-word shingles."""
    clusters = near_duplicates(docs, ChosenPathJoin(shingle_words=5, threshold=0.8))
    return _join_decisions(docs, clusters.filter("kept")).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 100 or more bytes that duplicate earlier text, and drop documents that become empty."""
    edits = (
        remove_repeats(docs, min_bytes=100)
        .filter(size("spans") > 0)
        .select("doc_id", "kept_text")
    )
    edited_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        edited_row = edited_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("kept_text").isNull(), col("row")).otherwise(edited_row).alias("row")
    return (
        _join_decisions(docs, edits, "left")
        .filter(~col("kept_text").eqNullSafe(""))
        .select(row)
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting zero, one or two rows for each."""
    sampled = training_mix(docs, read_table(spark, sf_dir, "labels")).filter(
        col("copies") > 0
    )
    return _join_decisions(docs, sampled).select(
        inline(array_repeat("row", col("copies").cast("int")))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a 2048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_fluent),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated documents to their decisions, nesting document columns in ``row`` to avoid name collisions."""
    tie_breaker = struct(coalesce("text", lit("")), to_json(struct("*")))
    unique_docs = deduplicate_by_key(
        docs.filter(col("doc_id").isNotNull()), "doc_id", tie_breaker
    )
    return unique_docs.select("doc_id", struct("*").alias("row")).join(
        decisions, "doc_id", how
    )


if __name__ == "__main__":
    main()
