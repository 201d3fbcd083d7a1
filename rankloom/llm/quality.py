"""Filter documents by perplexity under a Kneser-Ney language model trained on trusted text.

Smoothing is interpolated modified Kneser-Ney (Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling", 1998). Consecutive repeats of a word are treated as unknown words, since repetitive text would
otherwise score as fluent.

Each n-gram is encoded by packing its word ids into one integer key. A bigram has its last word in the high bits, and a
stored trigram is the key of its first two words followed by its last word. Ids are never 0, so the magnitude of a key
determines its n-gram order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, pmod, xxhash64

from rankloom.llm.arrays import group_indices_by_key, run_start_mask
from rankloom.llm.frames import normalize_documents, checkpoint_and_free_shuffles
from rankloom.llm.ngrams import (
    BOUNDARY,
    ID_BITS,
    ID_MASK,
    MAX_ORDER,
    MIN_SHARDS,
    NOTHING,
    RARE,
    SLICE_BYTES,
    Arrays,
    ShardedModel,
    Vocabulary,
    choose_vocabulary,
    count_words,
    pack,
    assign_shard,
    unpack,
)
from rankloom.llm.text import group_slices, slice_text_batches
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.operators.skew import lookup_join
from rankloom.session import scratch_folder
from rankloom.sources.filesystem import HadoopPath

TOKENS_PER_SHARD = 1 << 19
MIN_TRIGRAM_KEY = 1 << 2 * ID_BITS
PACKET_SCHEMA = "shard bigint, packet binary"

# Discounts only need the count-of-counts for 1 to 4, so higher counts are capped at this value.
COUNT_CAP = 5

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Resolution of the histogram used to compute quantiles, in bins per unit of log10 perplexity.
BINS_PER_DECADE = 1000


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.995,
    order: int = 3,
    vocabulary_size: int = 60_000,
) -> DataFrame:
    """Classify documents by comparing their perplexity to a per-``lang`` threshold calibrated on trusted text.

    ``trusted_ids`` lists known good documents, all of which are used for both training and calibration. Perplexity is
    biased low on training data, so documents are split into two folds by text hash, and each fold is scored by a model
    trained on the other fold's trusted documents.

    For each model and language, the threshold is the median perplexity of the trusted documents times a margin. The
    margin is the ``quantile`` of the perplexity-to-median ratio across all trusted documents, so a language needs only
    a few of them to get a threshold. A language with none falls back to the median of its untrusted documents. A null
    ``lang`` is treated as its own language.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``. The threshold is inclusive,
    and texts that are null or have no words are always rejected. If either fold has no trusted documents, the
    threshold is null and all other texts are kept. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"the quantile must lie in (0, 1], got {quantile}")
    docs = normalize_documents(docs, col("lang").cast("string"))
    trusted_ids = checkpoint_and_free_shuffles(
        docs.select("doc_id").join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    )
    fold = pmod(xxhash64("text"), lit(2))
    scored_folds = []
    calibration_ids = trusted_ids.withColumn("trusted", lit(True))
    for fold_index in range(2):
        with temporary_checkpoints():
            train_texts = checkpoint_and_free_shuffles(
                docs.filter(fold != fold_index)
                .join(trusted_ids, "doc_id", "left_semi")
                .select("text")
            )
            model = fit_kneser_ney(train_texts, order, vocabulary_size)
        if not model.vocabulary.counts.any():
            calibration_ids = calibration_ids.limit(0)
        scores = model.score(docs.filter(fold == fold_index)).join(
            docs.select("doc_id", "lang"), "doc_id"
        )
        scored_folds.append(
            checkpoint_and_free_shuffles(
                scores.withColumn("language", xxhash64("lang", lit(fold_index)))
            )
        )
        # Delete the model: only this fold uses its folder, and it is about as large as the training text.
        HadoopPath(docs.sparkSession, model.folder).delete()

    scored = reduce(DataFrame.union, scored_folds).withColumn(
        "cost", -col("log10_prob") / col("n_tokens")
    )
    thresholds = _compute_cost_thresholds(
        scored.filter(col("n_tokens") > 1).join(calibration_ids, "doc_id", "left"),
        quantile,
    )

    cost_threshold = col("limit")
    return lookup_join(scored, thresholds, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        F.pow(10.0, "cost").alias("perplexity"),
        F.pow(10.0, cost_threshold).alias("threshold"),
        (
            (col("n_tokens") > 1) & coalesce(col("cost") <= cost_threshold, lit(True))
        ).alias("kept"),
    )


def fit_kneser_ney(
    texts: DataFrame,
    order: int = 3,
    vocabulary_size: int = 60_000,
    folder: str | None = None,
) -> ShardedModel:
    """Fit a model on a non-null ``text`` column and save it to ``folder`` (default: a new shared scratch folder).

    Words that occur only once are excluded from the vocabulary and used to estimate the out-of-vocabulary probability.
    That probability is spread uniformly over as many unknown words as there are distinct words in the training text.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 2 and {MAX_ORDER}, got {order}")
    with temporary_checkpoints():
        word_counts = checkpoint_and_free_shuffles(count_words(texts))
        vocabulary = choose_vocabulary(
            word_counts,
            texts.count(),
            vocabulary_size,
            min_count=2,
            repeats_are_rare=True,
        )
        shards = max(MIN_SHARDS, math.ceil(vocabulary.counts.sum() / TOKENS_PER_SHARD))
        counts = checkpoint_and_free_shuffles(
            _adjusted_counts(texts, vocabulary, order, shards)
        )
        smoothing = _SmoothingParams.of(
            counts, len(vocabulary), unknown_words=word_counts.count() + 1
        )
        folder = folder or scratch_folder(texts.sparkSession, "kneser-ney")
        return ShardedModel.store(
            counts,
            shards,
            vocabulary,
            order,
            folder,
            smoothing.sorted_table,
            _merge_join,
        )


def modified_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_cost_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the cost ``limit`` per ``language``: its median plus a margin covering ``quantile`` of ``trusted`` rows.

    Uses the upper median, since near duplicates of training texts have a cost close to zero.
    """
    binned = checkpoint_and_free_shuffles(
        scored.select(
            "language",
            "trusted",
            (floor(col("cost") * BINS_PER_DECADE) + 1).alias("bin"),
        )
    )
    median_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY bin DESC)"
    median_bin = expr(
        f"coalesce({median_sql} FILTER (WHERE trusted), {median_sql})"
    ).alias("centre")
    medians = checkpoint_and_free_shuffles(binned.groupBy("language").agg(median_bin))
    trusted_with_median = lookup_join(binned.filter("trusted"), medians, ["language"])
    (margin,) = trusted_with_median.agg(
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY bin - centre)")
    ).first()
    return medians.select(
        "language", ((col("centre") + lit(margin)) / BINS_PER_DECADE).alias("limit")
    )


def _adjusted_counts(
    texts: DataFrame, vocabulary: Vocabulary, order: int, shards: int
) -> DataFrame:
    """Count n-grams and return packets of (key, count, suffix bigram count), keyed by destination shard.

    N-grams are partitioned by their last two words for counting. Lower-order n-grams use continuation counts (the
    number of distinct preceding words), except at the start of a text, where they keep their raw counts.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in group_slices(slice_text_batches(batches), SLICE_BYTES):
            last_ids, prev_ids = vocabulary.histories(slices, 2)[0].astype(np.int64)
            first_ids = np.where(
                (prev_ids == BOUNDARY) | (order == 2), NOTHING, np.roll(prev_ids, 1)
            )
            keys, counts = np.unique(
                (last_ids << ID_BITS | prev_ids) << ID_BITS | first_ids,
                return_counts=True,
            )
            yield pa.RecordBatch.from_pylist(
                _encode_packets(keys >> ID_BITS, shards, keys, counts)
            )

    def merge_and_reshard(packets: pa.Table) -> pa.Table:
        keys, counts = _merge_packets(packets, 2)
        starts = np.flatnonzero(run_start_mask(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        is_run_start = run_start_mask(keys >> ID_BITS)
        is_trigram = keys & ID_MASK != NOTHING
        bigrams = keys[is_run_start] >> ID_BITS
        bigram_counts = np.add.reduceat(
            np.where(is_trigram, 1, counts), np.flatnonzero(is_run_start)
        )
        last_ids, contexts = np.divmod(keys[is_trigram], MIN_TRIGRAM_KEY)
        suffix_counts = bigram_counts[np.cumsum(is_run_start)[is_trigram] - 1]
        trigram_packets = _encode_packets(
            contexts,
            shards,
            contexts << ID_BITS | last_ids,
            counts[is_trigram],
            suffix_counts,
        )
        return pa.Table.from_pylist(
            _encode_packets(bigrams, shards, bigrams, bigram_counts, bigram_counts)
            + trigram_packets
        )

    return (
        texts.select("text")
        .mapInArrow(count_partition, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_and_reshard, PACKET_SCHEMA)
    )


def _aggregate_count_stats(counts: DataFrame, ids: int) -> list[np.ndarray]:
    """Aggregate count statistics across all shards. The result has only a few values per word id.

    Returns four arrays: each word's continuation count; the total count of the bigrams starting with each word; the
    count-of-counts of those bigrams; and the trigram count-of-counts. The last two cap counts at ``COUNT_CAP``.
    """
    *split_points, size = np.cumsum([ids, ids, ids * (COUNT_CAP + 1), COUNT_CAP + 1])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        continuation_counts, context_totals, bigram_hist, trigram_hist = np.split(
            sums, split_points
        )
        for batch in batches:
            for packet in batch["packet"]:
                keys, ngram_counts, _ = _decode_packet(packet, 3)
                is_bigram = keys < MIN_TRIGRAM_KEY
                capped = np.minimum(ngram_counts, COUNT_CAP)
                last_ids = keys[is_bigram] >> ID_BITS
                prev_ids = keys[is_bigram] & ID_MASK
                np.add.at(continuation_counts, last_ids, 1)
                np.add.at(context_totals, prev_ids, ngram_counts[is_bigram])
                np.add.at(
                    bigram_hist, prev_ids * (COUNT_CAP + 1) + capped[is_bigram], 1
                )
                np.add.at(trigram_hist, capped[~is_bigram], 1)
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums > 0]})

    partial_sums = counts.mapInArrow(aggregate_partition, "place bigint, total bigint")
    aggregated = checkpoint_and_free_shuffles(
        partial_sums.groupBy("place").agg(F.sum("total").alias("total"))
    ).toArrow()
    sums = np.zeros(size, int)
    sums[aggregated["place"].to_numpy()] = aggregated["total"].to_numpy()
    return np.split(sums, split_points)


@dataclass(frozen=True, eq=False)
class _SmoothingParams:
    """Global parameters each shard needs to convert its counts to gains (additive log10 probability terms).

    Holds each word's unigram probability and gain. For each word as a context, ``total`` is the sum of its bigram
    counts and ``saved`` is the mass discounted from that sum. Discounts are indexed by count, from 0 to ``COUNT_CAP``.
    """

    word_probs: np.ndarray
    word_gains: np.ndarray
    total: np.ndarray
    saved: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, ids: int, unknown_words: int) -> _SmoothingParams:
        continuation_counts, total, bigram_hist, trigram_hist = _aggregate_count_stats(
            counts, ids
        )
        bigram_hist = bigram_hist.reshape(ids, -1)
        capped = np.minimum(continuation_counts, COUNT_CAP)
        discounts = _discount_table(np.bincount(capped))[capped]
        probs = np.full(ids, 1 / (ids - 1))
        if continuation_counts.any():
            probs = (
                continuation_counts - discounts + discounts.sum() * probs
            ) / continuation_counts.sum()
        bigram_discounts = _discount_table(bigram_hist.sum(axis=0))
        backoff_mass = bigram_hist @ bigram_discounts
        gains = np.log10(probs) + _backoff_weights(backoff_mass, total)
        gains[RARE] -= math.log10(unknown_words)
        return cls(
            probs,
            gains.astype(np.float32),
            total,
            backoff_mass,
            bigram_discounts,
            _discount_table(trigram_hist),
        )

    def sorted_table(self, packets: pa.Table) -> Arrays:
        """Build a shard's sorted table of n-gram gains, redistributing discounted mass by lower-order probability."""
        keys, counts, suffix_counts = _merge_packets(packets, 3)
        is_bigram = keys < MIN_TRIGRAM_KEY
        bigrams = keys[is_bigram]
        trigrams = keys[~is_bigram]
        trigram_counts = counts[~is_bigram]
        context_indices = np.searchsorted(bigrams, trigrams >> ID_BITS)
        discounts = self.trigram_discounts[np.minimum(trigram_counts, COUNT_CAP)]
        backoff_mass, total = (
            np.bincount(context_indices, values, len(bigrams))
            for values in (discounts, trigram_counts)
        )
        lower_order_probs = self._bigram_probs(
            trigrams & ID_MASK, trigrams >> 2 * ID_BITS, suffix_counts[~is_bigram]
        )
        trigram_gains = np.log10(
            1
            + (trigram_counts - discounts)
            / (backoff_mass[context_indices] * lower_order_probs)
        )

        last_ids = bigrams >> ID_BITS
        prev_ids = bigrams & ID_MASK
        ratios = (
            self._bigram_probs(last_ids, prev_ids, counts[is_bigram])
            / self.word_probs[last_ids]
        )
        bigram_gains = (
            np.log10(ratios)
            - _backoff_weights(self.saved[prev_ids], self.total[prev_ids])
            + _backoff_weights(backoff_mass, total)
        )
        gains = np.concatenate([bigram_gains, trigram_gains, [0]])
        sentinel_key = np.iinfo(np.int64).max
        return {
            "words": self.word_gains,
            "keys": np.append(keys, sentinel_key),
            "gains": gains.astype(np.float32),
        }

    def _bigram_probs(
        self, last_ids: np.ndarray, prev_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        discounted_counts = (
            counts - self.bigram_discounts[np.minimum(counts, COUNT_CAP)]
        )
        return (
            discounted_counts + self.saved[prev_ids] * self.word_probs[last_ids]
        ) / self.total[prev_ids]


def _discount_table(count_of_counts: np.ndarray) -> np.ndarray:
    return np.array(
        [0.0, *modified_discounts(dict(enumerate(count_of_counts.tolist())))]
    ).take(range(COUNT_CAP + 1), mode="clip")


def _backoff_weights(backoff_mass: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the log10 backoff weight of each context. Unseen contexts back off entirely (a log weight of 0)."""
    return np.log10(np.where(total > 0, backoff_mass / np.maximum(total, 1), 1))


def _encode_packets(
    bigrams: np.ndarray, shards: int, keys: np.ndarray, *counts: np.ndarray
) -> list[dict]:
    """Serialize keys and counts into one packet per shard, partitioned by ``bigrams``. Keys are delta-encoded."""
    packets = []
    for shard, rows in group_indices_by_key(
        assign_shard(bigrams >> ID_BITS, bigrams & ID_MASK, shards)
    ):
        rows = rows[np.argsort(keys[rows])]
        columns = [np.diff(keys[rows], prepend=0), *(column[rows] for column in counts)]
        packets.append({"shard": shard, "packet": pack(np.stack(columns))})
    return packets


def _decode_packet(packet: pa.Scalar, rows: int) -> np.ndarray:
    matrix = unpack(packet.as_py(), np.int64, rows)
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def _merge_packets(packets: pa.Table, rows: int) -> np.ndarray:
    """Decode zero or more packets into one matrix, with sorted keys in the first row and their counts in the rest."""
    matrix = np.hstack(
        [
            np.zeros((rows, 0), np.int64),
            *(_decode_packet(packet, rows) for packet in packets["packet"]),
        ]
    )
    return matrix.take(np.argsort(matrix[0]), axis=1)


def _merge_join(table: Arrays, histories: np.ndarray) -> np.ndarray:
    """Sum the gains of matching n-grams, one order at a time. An n-gram can only match if its context did."""
    totals = table["words"][histories[0]].astype(np.float64)
    rows = np.arange(len(totals))
    keys = histories[0].astype(np.int64)
    for context_ids in histories[1:]:
        keys = keys << ID_BITS | context_ids[rows]
        sort_order = np.argsort(keys)
        rows, keys = rows[sort_order], keys[sort_order]
        indices = np.searchsorted(table["keys"], keys)
        is_match = table["keys"][indices] == keys
        rows, keys = rows[is_match], keys[is_match]
        totals[rows] += table["gains"][indices[is_match]]
    return totals
