"""Score texts with a back-off n-gram model trained on the full corpus and stored as Elias-Fano tries.

Unigrams use add-one smoothing. Higher-order n-grams use absolute discounting, and each context's discounted mass is
redistributed to the words not seen after it. Every word has its own id, and every n-gram is stored.

A text's score is a sum of log10 probability gains, as in ``ngrams``. Unigram terms are stored in the lexicon. A trie
path is (word, previous word, next word): the first two levels identify a bigram, and its children are the trigrams
that extend it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankloom.llm.arrays import lengths_to_offsets, group_indices_by_key, run_start_mask
from rankloom.llm.files import map_arrays, save_arrays
from rankloom.llm.frames import normalize_documents, checkpoint_and_free_shuffles
from rankloom.llm.lexicon import Lexicon
from rankloom.llm.ngram_trie import WORD_BITS, build_trie, walk_trie
from rankloom.llm.ngrams import (
    BOUNDARY,
    MAX_ORDER,
    MIN_SHARDS,
    NOTHING,
    SLICE_BYTES,
    Arrays,
    ShardedModel,
    count_words,
    pack,
    shard_file,
    assign_shard,
    unpack,
    write_shards,
)
from rankloom.llm.text import group_slices, slice_text_batches
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.session import scratch_folder
from rankloom.sources.filesystem import HadoopPath

DISCOUNT = 0.75
TOKENS_PER_SHARD = 1 << 20

SETTINGS_FILE = "settings.arrow"
PACKET_SCHEMA = "kind string, shard bigint, ids binary, counts binary"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A back-off model made up of n-gram ``tries`` and a ``lexicon`` of all training words and their counts."""

    tries: ShardedModel
    lexicon: Lexicon

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model saved by ``fit_language_model``. Settings are written last, so a partial model fails to load."""
        folder = HadoopPath(spark, folder).qualified()
        order, shards = map_arrays(f"{folder}/{SETTINGS_FILE}")["settings"].tolist()
        lexicon = Lexicon.load(f"{folder}/words")
        return cls(
            ShardedModel(lexicon, order, f"{folder}/tries", shards, _lookup_in_trie),
            lexicon,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document. Tokens are its whitespace-separated words, with A-Z lowercased, plus an end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
        (unigram log10 probability) and ``score`` (log10 probability under the full model). A text that is null or has
        no words consists of the end token only. Rows with a null id are dropped, rows are deduplicated by id, and
        other columns are ignored.
        """
        docs = normalize_documents(docs)
        base_score = col("log_masses") - col("n_tokens") * math.log10(
            _total_mass(self.lexicon)
        )
        ngram_scores = checkpoint_and_free_shuffles(self.tries.score(docs))
        unigram_stats = checkpoint_and_free_shuffles(self._sum_words(docs))
        return ngram_scores.join(unigram_stats, "doc_id").select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self.lexicon.tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("backoffs") + col("log10_prob")).alias("score"),
        )

    def _sum_words(self, docs: DataFrame) -> DataFrame:
        """Return each document's known-token count, sum of log10(count + 1) and sum of back-off weights."""
        lexicon = self.lexicon

        def compute_unigram_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                ids, lengths = lexicon.token_ids(batch["text"])
                counts = lexicon.counts(ids)
                starts = lengths_to_offsets(lengths)[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                        "log_masses": np.add.reduceat(np.log10(counts + 1), starts),
                        "backoffs": np.add.reduceat(
                            lexicon.values("backoffs", ids), starts
                        ),
                    }
                )

        return docs.mapInArrow(
            compute_unigram_stats,
            "doc_id bigint, n_known bigint, log_masses double, backoffs double",
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    vocabulary_size: int = 250_000,
    folder: str | None = None,
) -> LanguageModel:
    """Train an n-gram model on all documents and save it to a new ``folder`` (a shared scratch folder by default).

    N-grams seen fewer than ``min_count`` times are pruned. ``vocabulary_size`` does not cap the vocabulary: it sets how
    many of the most frequent words get small ids. Documents are preprocessed as in ``LanguageModel.score``. A model
    trained on an empty corpus assigns probability 1 to every text.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 2 and {MAX_ORDER}, got {order}")
    docs, spark = normalize_documents(docs), docs.sparkSession
    folder = HadoopPath(
        spark, folder or scratch_folder(spark, "language-model")
    ).qualified()
    if HadoopPath(spark, f"{folder}/words").children():
        raise FileExistsError(f"{folder} holds a model already")
    with temporary_checkpoints():
        lexicon = Lexicon.store(
            checkpoint_and_free_shuffles(count_words(docs)),
            docs.count(),
            vocabulary_size,
            f"{folder}/words",
        )
    shards = max(MIN_SHARDS, math.ceil(lexicon.tokens / TOKENS_PER_SHARD))

    def write_backoffs(page: int, packets: pa.Table) -> None:
        ((offsets,), follower_stats), counts = _decode_packets(
            packets, 1, 3
        ), lexicon.page_counts(page)
        n_followers, bigram_totals, masses = (
            np.bincount(offsets, row, len(counts)) for row in follower_stats
        )
        backoffs = _backoff_weights(
            (bigram_totals - DISCOUNT * n_followers) / np.maximum(counts, 1),
            masses / _total_mass(lexicon),
        )
        lexicon.save_values("backoffs", page, backoffs.astype(np.float32))

    def write_trie(shard: int, packets: pa.Table) -> None:
        paths, gains = _compute_gains(
            *_sum_counts_by_ids(*_decode_packets(packets, 3, 2)), lexicon, min_count
        )
        roots = np.union1d(np.uint32(NOTHING), paths[0, run_start_mask(paths[0])])
        paths[0] = np.searchsorted(roots, paths[0])
        trie = build_trie(np.zeros(len(roots), np.int8), paths[:order], gains)
        save_arrays(shard_file(f"{folder}/tries", shard), {"roots": roots, **trie})

    with temporary_checkpoints():
        ngram_counts = checkpoint_and_free_shuffles(
            _count_ngrams(docs, lexicon, order, min_count, shards)
        )
        write_shards(
            ngram_counts.filter("kind = 'followers'"), lexicon.pages + 1, write_backoffs
        )
        write_shards(ngram_counts.filter("kind = 'paths'"), shards, write_trie)
    save_arrays(f"{folder}/{SETTINGS_FILE}", {"settings": np.array([order, shards])})
    return LanguageModel.load(spark, folder)


def _count_ngrams(
    docs: DataFrame, lexicon: Lexicon, order: int, min_count: int, shards: int
) -> DataFrame:
    """Count n-grams partitioned by their last two words, then re-key the counts by context.

    ``paths`` packets feed the tries and hold the counts of each trigram and its suffix bigram; a bigram with no
    continuation gets its own entry. ``followers`` packets feed the lexicon pages and hold, per word, the number of
    distinct following words, the total count of those bigrams, and the sum of the following words' add-one counts.
    """

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slices in group_slices(slice_text_batches(batches), SLICE_BYTES):
            (current_ids, prev_ids), _ = lexicon.histories(slices, 2)
            prev2_ids = np.where(
                (prev_ids == BOUNDARY) | (order == 2), NOTHING, np.roll(prev_ids, 1)
            )
            ngrams, counts = _sum_counts_by_ids(
                np.stack([current_ids, prev_ids, prev2_ids]),
                np.ones((1, len(current_ids)), np.int64),
            )
            yield pa.RecordBatch.from_pylist(
                _encode_packets("grams", _assign_shards(ngrams, shards), ngrams, counts)
            )

    def merge_and_rekey_counts(packets: pa.Table) -> pa.Table:
        ngrams, (counts,) = _sum_counts_by_ids(*_decode_packets(packets, 3, 1))
        is_run_start = run_start_mask(*ngrams[:2])
        bigrams = ngrams[:2].compress(is_run_start, axis=1)
        bigram_counts = np.add.reduceat(counts, np.flatnonzero(is_run_start))
        is_trigram = ngrams[2] != NOTHING
        is_terminal = (bigrams[0] == BOUNDARY) | (order == 2)
        paths = np.hstack(
            [
                np.roll(ngrams.compress(is_trigram, axis=1), -1, axis=0),
                _pad_bigrams(bigrams[:, is_terminal]),
            ]
        )
        path_counts = np.hstack(
            [
                [
                    counts[is_trigram],
                    bigram_counts[np.cumsum(is_run_start)[is_trigram] - 1],
                ],
                [bigram_counts[is_terminal]] * 2,
            ]
        )
        trie_packets = _encode_packets(
            "paths", _assign_shards(paths, shards), paths, path_counts
        )

        meets_min_count = bigram_counts >= min_count
        masses = lexicon.counts(bigrams[0, meets_min_count]).astype(np.int64) + 1
        context_ids, follower_stats = _sum_counts_by_ids(
            bigrams[1:, meets_min_count],
            np.stack([np.ones_like(masses), bigram_counts[meets_min_count], masses]),
        )
        pages, offsets = lexicon.locate(context_ids[0])
        return pa.Table.from_pylist(
            trie_packets
            + _encode_packets(
                "followers", pages, offsets[None].astype(np.uint32), follower_stats
            )
        )

    return (
        docs.select("text")
        .mapInArrow(emit_partial_counts, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_and_rekey_counts, PACKET_SCHEMA)
    )


def _compute_gains(
    paths: np.ndarray, counts: np.ndarray, lexicon: Lexicon, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's trie paths (bigrams first, then trigrams) and the gain of each path."""
    is_run_start = run_start_mask(*paths[:2])
    bigrams = paths[:2].compress(is_run_start, axis=1)
    bigram_counts = np.add.reduceat(counts[0], np.flatnonzero(is_run_start))
    word_counts, prev_word_counts = map(lexicon.counts, bigrams)
    trigram_mask = (paths[2] != NOTHING) & (counts[0] >= min_count)
    bigram_idx = np.cumsum(is_run_start)[trigram_mask] - 1

    probs = (counts[0, trigram_mask] - DISCOUNT) / bigram_counts[bigram_idx]
    lower_order_probs = (counts[1, trigram_mask] - DISCOUNT) / word_counts[bigram_idx]
    backoffs = _backoff_weights(
        np.bincount(bigram_idx, probs, len(bigram_counts)),
        np.bincount(bigram_idx, lower_order_probs, len(bigram_counts)),
    )
    ratios = (
        (bigram_counts - DISCOUNT)
        / prev_word_counts
        * _total_mass(lexicon)
        / (word_counts + 1)
    )
    bigram_gains = np.log10(ratios) - lexicon.values("backoffs", bigrams[1]) + backoffs
    bigram_mask = bigram_counts >= min_count
    gains = np.concatenate(
        [
            bigram_gains[bigram_mask],
            np.log10(probs / lower_order_probs) - backoffs[bigram_idx],
        ],
        dtype=np.float32,
    )
    return (
        np.hstack(
            [
                _pad_bigrams(bigrams.compress(bigram_mask, axis=1)),
                paths.compress(trigram_mask, axis=1),
            ]
        ),
        gains,
    )


def _backoff_weights(seen_mass: np.ndarray, lower_order_mass: np.ndarray) -> np.ndarray:
    """Compute log10 back-off weights from the probability mass of seen followers given each context and its suffix."""
    return np.log10(
        np.maximum(1 - seen_mass, 1e-12) / np.maximum(1 - lower_order_mass, 1e-12)
    )


def _total_mass(lexicon: Lexicon) -> int:
    """Return the add-one smoothing denominator. The end token counts as a word if seen; unseen words count as one."""
    return lexicon.tokens + lexicon.words + (lexicon.tokens > 0) + 1


def _lookup_in_trie(trie: Arrays, paths: np.ndarray) -> np.ndarray:
    """Look up paths in a shard's trie. Words missing from the shard's ``roots`` map to root 0, which has no children."""
    word_ids, inverse = np.unique(paths[0], return_inverse=True)
    root_idx = np.searchsorted(trie["roots"][:-1], word_ids)
    return walk_trie(
        trie,
        [
            np.where(trie["roots"][root_idx] == word_ids, root_idx, 0)[inverse],
            *paths[1:],
        ],
    )


def _sum_counts_by_ids(
    ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``ids`` in ascending order, with the summed ``counts`` for each."""
    keys = ids[0].astype(np.uint64)
    for depth, row in enumerate(ids[1:]):
        ranks = (
            np.unique(keys, return_inverse=True)[1].astype(np.uint64) if depth else keys
        )
        keys = ranks << WORD_BITS | row
    sort_idx = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[sort_idx]))
    return ids.take(sort_idx[starts], axis=1), np.add.reduceat(
        counts.take(sort_idx, axis=1), starts, axis=1
    )


def _pad_bigrams(bigrams: np.ndarray) -> np.ndarray:
    return np.vstack([bigrams, np.full_like(bigrams[0], NOTHING)])


def _assign_shards(ids: np.ndarray, shards: int) -> np.ndarray:
    return assign_shard(*ids[:2].astype(np.int64), shards)


def _encode_packets(
    kind: str, shards: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> list[dict]:
    return [
        {
            "kind": kind,
            "shard": shard,
            "ids": pack(ids.take(indices, axis=1)),
            "counts": pack(counts.take(indices, axis=1)),
        }
        for shard, indices in group_indices_by_key(shards)
    ]


def _decode_packets(
    packets: pa.Table, n_id_rows: int, n_count_rows: int
) -> list[np.ndarray]:
    """Deserialize zero or more packets and concatenate their ids and counts column-wise."""
    return [
        np.hstack(
            [
                np.zeros((n_rows, 0), dtype),
                *(unpack(packet.as_py(), dtype, n_rows) for packet in packets[name]),
            ]
        )
        for name, dtype, n_rows in (
            ("ids", np.uint32, n_id_rows),
            ("counts", np.int64, n_count_rows),
        )
    ]
