"""Mix sources to target weights: full epochs first, then a quality-weighted sample without replacement.

Each document draws an exponential key with its quality as the rate. Selecting a source's documents in key order is
weighted sampling without replacement (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006),
and a prefix sum of their sizes determines the budget cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    log2,
    regexp_count,
    try_divide,
    when,
)

from rankloom.functions.columns import (
    finite_or_null,
    literal_at,
    sum_or_zero,
    unit_hash,
)
from rankloom.llm.frames import normalize_documents, checkpoint_and_free_shuffles
from rankloom.operators.ordering import with_row_numbers

WORD = r"[^\x20\x09-\x0D]+"

# Keys are bucketed into log-scale bands for the prefix sum. No band is expected to hold more than 1/1000 of its source.
BANDS_PER_DOUBLING = 256


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    qualities: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``budget_ratio`` times the corpus word count, is split across sources by their ``weight`` in
    ``weights``. Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed to
    the others. Null is treated as a regular source, and a source without a positive finite weight contributes nothing.
    ``qualities`` has columns ``(doc_id, quality)``; a document without a positive finite quality defaults to 1.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's ``target`` and ``copies``.
    Each source is within half a document of its target. Documents with no words, including null texts, get zero
    copies. Ties on the sampling key are broken by id. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored.
    """
    if not (0 <= budget_ratio < math.inf and max_epochs >= 1):
        raise ValueError(
            f"unusable budget ratio {budget_ratio} or number of epochs {max_epochs}"
        )
    word_count = regexp_count("text", lit(WORD)).cast("bigint").alias("size")
    doc_sizes = normalize_documents(docs, col("source").cast("string")).select(
        "doc_id", "source", word_count
    )
    rate = lit(1.0)
    if qualities is not None:
        doc_sizes = doc_sizes.join(
            _max_positive_by_key(qualities, "doc_id", "quality"), "doc_id", "left"
        )
        rate = coalesce("quality", rate)
    sampling_key = log2(-log1p(-unit_hash("doc_id", lit(seed))) + 1e-300) - log2(rate)
    # Wrap the source in an array for a null-safe join key: arrays containing null compare equal.
    keyed_docs = checkpoint_and_free_shuffles(
        doc_sizes.select(
            "doc_id", array("source").alias("pool"), "size", sampling_key.alias("key")
        )
    )
    keyed_docs = keyed_docs.withColumn("band", floor(col("key") * BANDS_PER_DOUBLING))

    band_sizes = checkpoint_and_free_shuffles(
        keyed_docs.groupBy("pool", "band").agg(F.sum("size").alias("band_size"))
    )
    source_weights = _max_positive_by_key(weights, "source", "weight").select(
        array("source").alias("pool"), "weight"
    )
    sources = (
        band_sizes.groupBy("pool")
        .agg(F.sum("band_size").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    targets = _allocate_word_budget(
        checkpoint_and_free_shuffles(sources.fillna(0.0, "weight")),
        budget_ratio,
        max_epochs,
    )
    band_offset = F.sum("band_size").over(
        Window.partitionBy("pool").orderBy("band")
    ) - col("band_size")
    docs_with_targets = keyed_docs.join(
        band_sizes.withColumn("before", band_offset).join(targets, "pool"),
        ["pool", "band"],
    )

    full_epochs = floor(col("target") / col("source_size"))
    cumulative_size = col("before") + F.sum("size").over(
        Window.partitionBy("pool", "band").orderBy("key", "doc_id")
    )
    is_sampled = cumulative_size - col("size") / 2 < col("target") - full_epochs * col(
        "source_size"
    )
    copies = (
        when(col("size") > 0, full_epochs + is_sampled.cast("int"))
        .otherwise(0)
        .alias("copies")
    )
    return docs_with_targets.select(
        "doc_id",
        col("pool")[0].alias("source"),
        "size",
        "source_size",
        "target",
        copies,
    )


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = checkpoint_and_free_shuffles(
        normalize_documents(docs, col("source").cast("string"))
        .select("source")
        .distinct()
    )
    numbered_sources = with_row_numbers(
        sources, [col("source").asc_nulls_last()], "number"
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source", literal_at(map(float, weights), weight_idx).alias("weight")
    )


def _max_positive_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    valid_rows = df.select(
        key_col, finite_or_null(col(value_col).cast("double")).alias(value_col)
    ).filter(col(value_col) > 0)
    return valid_rows.groupBy(key_col).agg(F.max(value_col).alias(value_col))


def _allocate_word_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until the budget is spent or all sources are capped."""
    cap = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = budget_ratio * sum_or_zero("source_size") - sum_or_zero(
            when(is_capped, cap)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "pool", "source_size", least(cap, col("weight") * level).alias("target")
            )
        level = next_level
