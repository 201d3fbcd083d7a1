"""Predefined reports over a folder of corpus tables. Each report is a function of ``(spark, folder)``.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size, when

from rankloom.llm.embedding_duplicates import find_embedding_duplicates
from rankloom.llm.language_model import fit_language_model
from rankloom.llm.mixing import round_robin_weights, mix_sources
from rankloom.llm.near_duplicates import ChosenPathJoin, near_duplicates
from rankloom.llm.neighbours import build_index
from rankloom.llm.packing import pack_sequences
from rankloom.llm.quality import classify_quality
from rankloom.llm.repeats import remove_repeats
from rankloom.llm.tokenization import tokenize_and_chunk
from rankloom.llm.toxicity import fit_toxicity
from rankloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# Sampling weights for documents labelled good and poor, relative to unlabelled documents.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.25


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return near_duplicates(
        read_table(spark, folder, "documents"),
        ChosenPathJoin(shingle_words=4, threshold=0.8),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 100+ bytes, and a hash of the deduplicated text."""
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model trained on the documents labelled good."""
    return classify_quality(
        read_table(spark, folder, "documents"), trusted_documents(spark, folder)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out the labels of a fifth of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, folder, "documents"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and duplicate cluster at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus, with a seventh held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(7) == 2
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = training_mix(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of the documents labelled good."""
    return (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )


def training_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample a mix with a budget of 1.5x the corpus and at most two epochs, upweighting documents labelled good."""
    quality_weight = (
        when(col("quality") == 1, GOOD_WEIGHT)
        .when(col("quality") == 0, POOR_WEIGHT)
        .alias("quality")
    )
    source_weights = round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mix_sources(
        docs,
        source_weights,
        budget_ratio=1.5,
        max_epochs=2,
        qualities=labels.select("doc_id", quality_weight),
    )


def packing_manifest(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, end_id=0)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
