"""Find toxic passages as the maximal-scoring segments of a text's word log-odds.

Words that indicate toxicity score above zero and ordinary words slightly below, so a toxic passage is a segment with
a high sum, regardless of document length. One linear scan finds all such segments (Ruzzo and Tompa, "A Linear Time
Algorithm for Finding All Maximal Scoring Subsequences", 1999). In clean text of n words the best segment score follows
the extreme-value distribution ``P(best < s) = exp(-density * n * exp(-decay * s))`` (Karlin and Altschul, 1990), which
determines whether a segment is significant. The normalized scores (``surprise``) of a document's significant passages
are summed and mapped to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    expm1,
    expr,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    sqrt,
    transform,
    xxhash64,
)

from rankloom.functions.columns import sum_or_zero
from rankloom.llm.arrays import lengths_to_offsets, matrix_to_list_column
from rankloom.llm.files import map_arrays, save_arrays
from rankloom.llm.frames import (
    normalize_documents,
    hash_sample,
    checkpoint_and_free_shuffles,
)
from rankloom.llm.text import (
    PUNCTUATION,
    WHITE_SPACE,
    Words,
    minhashes,
    shingle_sets,
    group_slices,
    split_words,
    slice_text_batches,
)
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.sources.filesystem import HadoopPath

SEPARATORS = WHITE_SPACE + PUNCTUATION

# Prefix lengths to fall back on when the full word is not discriminative, e.g. for rare forms of a known insult.
STEM_BYTES = (5, 4)

# Calibration uses cross-validation: each fold of labelled documents is scored with a lexicon fit on the other folds.
FOLDS = 4

# With few labels, the full word-selection threshold misses insults that occur only a few times, so it is scaled by
# each of these factors until the cross-validated log loss increases. Loss changes below LOSS_MARGIN count as noise.
THRESHOLD_SCALES = (1.0, 0.7, 0.5, 0.35)
LOSS_MARGIN = 2.0

# Minimum penalty per ordinary word, so that passages do not extend indefinitely.
MIN_DRIFT = 0.01

# Number of MinHash values per document. Documents that match on any of them are treated as near-duplicates.
NEAR_DUPLICATE_KEYS = 3

SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Log-odds per word or stem (NaN if not discriminative) and a default for ordinary words, one row per variant."""

    hashes: pd.Index
    scores: np.ndarray
    ordinary: np.ndarray

    def segments(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_words`` and its maximal ``segments``, scored with the row's lexicon ``variant``."""
        passthrough_df = docs.drop("text")
        passthrough_columns = passthrough_df.columns

        def find_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                words, hashes_by_form = _hash_words_and_stems(batch["text"])
                variants = np.repeat(batch["variant"].to_numpy(), words.counts)
                scores = self.ordinary[variants]
                for form_hashes in hashes_by_form[::-1]:
                    form_scores = self.scores[
                        variants, self.hashes.get_indexer(form_hashes)
                    ]
                    scores = np.where(np.isnan(form_scores), scores, form_scores)
                doc_segments = [
                    [
                        (
                            words.starts[doc_start + start],
                            words.ends[doc_start + end - 1],
                            total,
                        )
                        for start, end, total in find_maximal_segments(
                            scores[doc_start:doc_end]
                        )
                    ]
                    for doc_start, doc_end in pairwise(
                        lengths_to_offsets(words.counts).tolist()
                    )
                ]
                added_columns = {
                    "n_words": words.counts,
                    "segments": pa.array(doc_segments, pa.list_(SEGMENT_TYPE)),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_columns} | added_columns
                )

        added_schema = "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
        return docs.mapInArrow(
            find_segments,
            f"{passthrough_df.schema.toNullable().toDDL()}, {added_schema}",
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution: clean text has ``density * exp(-decay * s)`` segments per word that score at least ``s``."""

    density: float
    decay: float
    significance: float

    def passages(self) -> Column:
        """Return the ``segments`` that are significant for a text of ``n_words``, with ``surprise`` and ``p_value``."""

        def add_statistics(segment: Column) -> Column:
            surprise = self.decay * segment["score"] - log(
                self.density * col("n_words")
            )
            return segment.withField("surprise", surprise).withField(
                "p_value", -expm1(-exp(-surprise))
            )

        return F.filter(
            transform("segments", add_statistics),
            lambda passage: passage["p_value"] <= self.significance,
        )

    def evidence(self) -> Column:
        """Sum each passage's ``surprise`` in excess of the significance threshold and return it on a log scale."""
        threshold = -math.log(-math.log1p(-self.significance))
        return log1p(
            aggregate(
                "passages.surprise",
                lit(0.0),
                lambda acc, surprise: acc + surprise - threshold,
            )
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic regression from evidence to a score."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` (probability of being toxic) and significant ``passages``.

        Each passage has ``start`` and ``end`` (UTF-8 byte offsets), ``score``, ``surprise`` and ``p_value``. Text
        that is null or has no words scores the same as any text without passages. Rows with a null id are dropped,
        the rest are deduplicated by id, and other columns are ignored.
        """
        segments_df = self.lexicon.segments(
            normalize_documents(docs).withColumn("variant", lit(0))
        )
        score = 1 / (1 + exp(-self.intercept - self.slope * self.law.evidence()))
        passages_df = segments_df.withColumn("passages", self.law.passages())
        return checkpoint_and_free_shuffles(
            passages_df.select("doc_id", score.alias("score"), "passages")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file so that other corpora can be scored without the labels."""
        arrays = {
            "hashes": self.lexicon.hashes.to_numpy(),
            "scores": self.lexicon.scores.ravel(),
            "ordinary": self.lexicon.ordinary,
            "law": np.array(astuple(self.law)),
            "curve": np.array([self.intercept, self.slope]),
        }
        save_arrays(HadoopPath(spark, path).qualified(), arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        arrays = map_arrays(HadoopPath(spark, path).qualified())
        scores = arrays["scores"].reshape(len(arrays["ordinary"]), -1)
        lexicon = Lexicon(pd.Index(arrays["hashes"]), scores, arrays["ordinary"])
        return cls(
            lexicon, ExtremeValueLaw(*arrays["law"].tolist()), *arrays["curve"].tolist()
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_words: int = 100_000,
    prior: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    The lexicon holds up to ``max_words`` words whose frequency differs significantly between the classes. Both
    classes have a Dirichlet prior with the same mean and a combined pseudocount of ``prior`` per word. Null labels
    are ignored, and conflicting labels resolve to toxic. No passages are found unless both classes have labels.
    """
    if not (prior > 0 and 0 < significance < 1):
        raise ValueError(f"unusable prior {prior} or significance {significance}")
    with temporary_checkpoints():
        docs = normalize_documents(docs)
        doc_labels = labels.select("doc_id", col("toxic").cast("int")).where(
            "toxic IN (0, 1)"
        )
        doc_labels = (
            doc_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id"), "doc_id")
        )
        sample = checkpoint_and_free_shuffles(
            docs.join(
                broadcast(hash_sample(doc_labels, "doc_id", max_labelled)), "doc_id"
            )
        )
        fold = pmod(xxhash64("text"), lit(FOLDS)).cast("int").alias("variant")
        sample = sample.join(
            broadcast(_near_duplicate_weights(sample)), "doc_id"
        ).select("text", "toxic", "weight", fold)

        hashes, counts = _select_discriminative_words(sample, max_words)
        totals = counts.sum(axis=0, keepdims=True)
        best_loss = math.inf
        for scale in THRESHOLD_SCALES:
            law, coefs, loss = _calibrate(
                Lexicon(hashes, *_log_odds(totals - counts, prior, scale)),
                sample,
                significance,
            )
            if loss > best_loss + LOSS_MARGIN:
                break
            if loss < best_loss - LOSS_MARGIN:
                # Refitting on all folds raises a true insult's test statistic proportionally, so raise the threshold too.
                lexicon = Lexicon(
                    hashes,
                    *_log_odds(totals, prior, min(1.0, scale * FOLDS / (FOLDS - 1))),
                )
                model, best_loss = ToxicityModel(lexicon, law, *coefs), loss
    return model


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, sum)`` for each segment that outscores its subsegments and is not inside another such one."""
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    prefix_sums = np.append(0, np.cumsum(scores))
    # Each entry holds its span, the prefix sums at both ends, and the index of the nearest earlier entry that starts lower.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        end, lower_idx = start + 1, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            start, _, low, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, end, low, high, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _hash_words_and_stems(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and a hash matrix with one row for the full words and one for each stem length."""
    splits = [split_words(texts, SEPARATORS, length) for length in (None, *STEM_BYTES)]
    return splits[0], np.stack(
        [
            words.hashes.view(np.int64) + form_idx
            for form_idx, words in enumerate(splits)
        ]
    )


def _near_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Weight near-duplicates by inverse group size so rare words in heavily duplicated toxic text don't look toxic."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys = minhashes(
                *shingle_sets(batch["text"], 5), NEAR_DUPLICATE_KEYS
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "keys": matrix_to_list_column(keys),
                }
            )

    signatures = checkpoint_and_free_shuffles(
        sample.mapInArrow(
            compute_signatures, "doc_id bigint, toxic int, keys array<bigint>"
        )
    )
    doc_buckets = signatures.select(
        "doc_id", "toxic", posexplode("keys").alias("draw", "key")
    )
    bucket_keys = ["toxic", "draw", "key"]
    doc_bucket_sizes = doc_buckets.join(
        doc_buckets.groupBy(bucket_keys).count(), bucket_keys
    )
    return checkpoint_and_free_shuffles(
        doc_bucket_sizes.groupBy("doc_id").agg((1 / F.max("count")).alias("weight"))
    )


def _select_discriminative_words(
    sample: DataFrame, max_words: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes of the words that differ most between the classes, and ``counts[fold, class, word]``.

    Each word is counted once per document. An extra final entry on the word axis aggregates all unselected words.
    """

    def explode_distinct_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, hashes_by_form = _hash_words_and_stems(batch["text"])
        distinct = [
            pd.unique(hashes.ravel())
            for hashes in np.split(hashes_by_form, np.cumsum(words.counts)[:-1], axis=1)
        ]
        rows = batch.select(["cell", "weight"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, distinct)))
        )
        return rows.append_column("word", pa.array(np.concatenate(distinct)))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in group_slices(slice_text_batches(batches), 1 << 22):
            occurrences = pa.Table.from_batches(map(explode_distinct_words, slices))
            partial_sums = occurrences.group_by(
                ["word", "cell"], use_threads=False
            ).aggregate([("weight", "sum")])
            yield from partial_sums.select(["word", "cell", "weight_sum"]).to_batches()

    cells = sample.select(
        "text", "weight", (2 * col("variant") + col("toxic")).alias("cell")
    )
    cell_columns = [f"cell_{cell}" for cell in range(2 * FOLDS)]
    sums = [
        expr(f"sum(if(cell = {cell}, weight_sum, 0D)) AS {name}")
        for cell, name in enumerate(cell_columns)
    ]
    word_counts = checkpoint_and_free_shuffles(
        cells.mapInArrow(count_words, "word bigint, cell int, weight_sum double")
        .groupBy("word")
        .agg(*sums)
    )
    totals = np.array(word_counts.agg(*map(sum_or_zero, cell_columns)).first())

    toxic_count = sum(map(col, cell_columns[1::2]))
    total_count = sum(map(col, cell_columns))
    residual = F.abs(
        toxic_count - total_count * float(totals[1::2].sum() / max(totals.sum(), 1))
    ) / sqrt(total_count)
    top_words = (
        checkpoint_and_free_shuffles(
            word_counts.orderBy(residual.desc(), "word").limit(max_words)
        )
        .toArrow()
        .sort_by("word")
    )
    counts = np.stack([top_words[name].to_numpy() for name in cell_columns])
    counts = np.column_stack([counts, np.maximum(totals - counts.sum(axis=1), 0)])
    return pd.Index(top_words["word"].to_numpy()), counts.reshape(FOLDS, 2, -1)


def _log_odds(
    counts: np.ndarray, prior: float, threshold_scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-odds for discriminative words and for ordinary words from ``counts[variant, class, word]``.

    A word is discriminative if it passes a likelihood-ratio test. The threshold grows with the amount of text to
    account for the larger number of words tested.
    """
    class_sizes = counts.sum(axis=2, keepdims=True) + 1
    class_proportions = class_sizes / class_sizes.sum(axis=1, keepdims=True)
    expected = class_proportions * counts.sum(axis=1, keepdims=True)
    log_likelihood_ratio = (counts * np.log((counts + 1e-6) / (expected + 1e-6))).sum(
        axis=1
    )
    is_discriminative = log_likelihood_ratio > threshold_scale * np.log(
        class_sizes.sum(axis=1)
    )
    is_discriminative[:, -1] = False

    log_probs = np.log((counts + prior * class_proportions) / class_sizes)
    ordinary_log_probs = np.log(
        ((counts * ~is_discriminative[:, None]).sum(axis=2) + 1) / class_sizes[:, :, 0]
    )
    return np.where(
        is_discriminative, log_probs[:, 1] - log_probs[:, 0], np.nan
    ), np.minimum(np.diff(ordinary_log_probs)[:, 0], -MIN_DRIFT)


def _calibrate(
    cv_lexicon: Lexicon, sample: DataFrame, significance: float
) -> tuple[ExtremeValueLaw, tuple[float, float], float]:
    """Fit the null distribution and logistic coefficients on out-of-fold scores; return both with the log loss."""
    with temporary_checkpoints():
        held_out = checkpoint_and_free_shuffles(cv_lexicon.segments(sample))
        law = _fit_law(held_out.where("toxic = 0"), significance)
        passages_df = held_out.withColumn("passages", law.passages())
        histogram = sorted(
            passages_df.groupBy(F.round(law.evidence(), 2), "toxic")
            .agg(F.sum("weight"))
            .collect()
        )
    intercept, slope = coefs = _fit_logistic(histogram)
    evidence, labels, weights = np.array(histogram).reshape(-1, 3).T
    return (
        law,
        coefs,
        float(
            weights @ np.logaddexp(0, (1 - 2 * labels) * (intercept + slope * evidence))
        ),
    )


def _fit_law(clean_docs: DataFrame, significance: float) -> ExtremeValueLaw:
    """Fit the null distribution by maximum likelihood, adding a pseudo-segment of score 1 (exact log-odds have decay 1)."""
    doc_score = aggregate("segments.score", lit(0.0), lambda acc, score: acc + score)
    sums = [
        sum_or_zero(col("weight") * value) + 1
        for value in (size("segments"), doc_score, col("n_words"))
    ]
    n_segments, total_score, n_words = clean_docs.agg(*sums).first()
    return ExtremeValueLaw(n_segments / n_words, n_segments / total_score, significance)


def _fit_logistic(
    histogram: list[tuple[float, int, float]], ridge: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic regression to ``(evidence, label, weight)`` rows using Newton's method.

    One clean and one toxic pseudo-observation bias the fit toward a positive slope.
    """
    evidence, labels, weights = np.array([(0.0, 0, 1.0), (3.0, 1, 1.0), *histogram]).T
    features = np.stack([np.ones_like(evidence), evidence])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-coefs @ features))
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (weights * (labels - probs)) - ridge * coefs
        )
        coefs += step / max(1.0, math.hypot(*step))
    return float(coefs[0]), float(coefs[1])
