"""Shared components of the n-gram models: vocabulary, distributed counts, additive scoring and the sharded join.

A text's log10 probability is the sum of its n-grams' *gains*. An n-gram's gain includes its backoff weight up front,
and the gain of a longer n-gram that extends it cancels that weight. Each token can therefore be scored in a single
shard, independently of its neighbours (following Heafield, Koehn and Lavie, "Language Model Rest Costs and
Space-Efficient Storage", 2012).

There is one n-gram per word, too many to shuffle as individual rows. They are shuffled in compressed packets
instead, batched by text slice and destination.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rankloom.functions.columns import sum_or_zero
from rankloom.llm.arrays import group_indices_by_key, run_start_mask
from rankloom.llm.files import map_arrays, save_arrays
from rankloom.llm.frames import checkpoint_and_free_shuffles
from rankloom.llm.text import Words, group_slices, split_words, slice_text_batches
from rankloom.sources.filesystem import HadoopPath

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
MAX_ORDER = 63 // ID_BITS

# Reserved ids below the first word id: padding, the start/end-of-text marker, and out-of-vocabulary words.
NOTHING, BOUNDARY, RARE, FIRST_WORD = range(4)

SLICE_BYTES = 1 << 22
MIN_SHARDS = 4

# Scoring is partitioned by lane, a group of shards that produces one partial score per document. The minimum lane
# count keeps a few cores busy; lanes are added only to cap the number of shards a task has open.
MIN_LANES = 16
MAX_SHARDS_PER_LANE = 64
BLOCK_TOKENS = 1 << 19

# Scores are summed as fixed-point integers with this resolution, so the result does not depend on summation order.
SCORE_UNIT = 1e-7

HEADER_FILE = "vocabulary.arrow"

Arrays = Mapping[str, np.ndarray]
LookUp = Callable[[Arrays, np.ndarray], np.ndarray]


class TokenReader(Protocol):
    """Encodes texts as ``order`` rows of lookup ids: the tokens, their preceding tokens, and any further context."""

    def histories(
        self, slices: Iterable[pa.RecordBatch], order: int
    ) -> tuple[np.ndarray, np.ndarray]: ...


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The most frequent words in a corpus, with occurrence ``counts`` for every id.

    ``rare_words`` is the number of distinct out-of-vocabulary words. If ``repeats_are_rare`` is set, a word that
    repeats the previous word is also treated as out of vocabulary.
    """

    hashes: pd.Index
    counts: np.ndarray
    rare_words: int
    repeats_are_rare: bool = False

    def __len__(self) -> int:
        return len(self.counts)

    def ids(self, words: Words) -> np.ndarray:
        indices = self.hashes.get_indexer(words.hashes.view(np.int64))
        if self.repeats_are_rare:
            indices[
                ~run_start_mask(
                    words.hashes, np.repeat(np.arange(len(words.counts)), words.counts)
                )
            ] = -1
        return np.where(indices < 0, RARE, indices + FIRST_WORD).astype(np.uint32)

    def histories(
        self, slices: Iterable[pa.RecordBatch], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of current, previous and (at order 3) next token ids, plus the token count of each text.

        A text's tokens are its words followed by an end-of-text marker.
        """
        tokenised = [split_words(text_slice["text"]) for text_slice in slices]
        ids = np.concatenate(
            [
                np.insert(self.ids(words), np.cumsum(words.counts), BOUNDARY)
                for words in tokenised
            ]
        )
        rows = [
            ids,
            np.roll(ids, 1),
            np.where(ids == BOUNDARY, NOTHING, np.roll(ids, -1)),
        ]
        return (
            np.stack(rows[:order]),
            np.concatenate([words.counts for words in tokenised]) + 1,
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for each distinct word, where ``word`` is the word's hash."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in group_slices(slice_text_batches(batches), 4 * SLICE_BYTES):
            hashes = np.concatenate(
                [
                    split_words(text_slice["text"]).hashes.view(np.int64)
                    for text_slice in slices
                ]
            )
            hashes.sort()
            starts = np.flatnonzero(run_start_mask(hashes))
            yield pa.record_batch(
                {"word": hashes[starts], "count": np.diff(starts, append=len(hashes))}
            )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def choose_vocabulary(
    word_counts: DataFrame,
    num_texts: int,
    max_size: int,
    min_count: int = 1,
    repeats_are_rare: bool = False,
) -> Vocabulary:
    """Build a vocabulary of up to ``max_size`` of the most frequent words.

    ``word_counts`` is the materialised result of ``count_words`` over ``num_texts`` texts.
    """
    if not 0 < max_size <= ID_MASK - FIRST_WORD:
        raise ValueError(
            f"the vocabulary size must lie between 1 and {ID_MASK - FIRST_WORD}, got {max_size}"
        )
    num_distinct, total_count = word_counts.agg(
        count("*"), sum_or_zero("count")
    ).first()
    top_words = checkpoint_and_free_shuffles(
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(max_size)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    top_counts = top_words["count"].to_numpy()
    counts = np.concatenate(
        [[0, num_texts, total_count - top_counts.sum()], top_counts]
    )
    return Vocabulary(
        pd.Index(top_words["word"].to_numpy()),
        counts,
        num_distinct - len(top_words),
        repeats_are_rare,
    )


@dataclass(frozen=True, eq=False)
class ShardedModel:
    """An n-gram model stored as one file per shard.

    Each bigram is co-located with the trigrams that extend it, so all possible matches for a token are in one shard.
    ``look_up(arrays, histories)`` returns each token's summed gains from a shard's arrays.
    """

    vocabulary: TokenReader
    order: int
    folder: str
    shards: int
    look_up: LookUp

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        shards: int,
        vocabulary: Vocabulary,
        order: int,
        folder: str,
        build_shard: Callable[[pa.Table], Arrays],
        look_up: LookUp,
    ) -> ShardedModel:
        """Write a model with the given number of ``shards``. ``build_shard`` converts one shard's rows to arrays."""
        folder = HadoopPath(rows.sparkSession, folder).qualified()
        write_shards(
            rows,
            shards,
            lambda shard, table: save_arrays(
                shard_file(folder, shard), build_shard(table)
            ),
        )
        settings = np.array(
            [order, shards, vocabulary.rare_words, vocabulary.repeats_are_rare]
        )
        header = {
            "hashes": vocabulary.hashes.to_numpy(),
            "counts": vocabulary.counts,
            "settings": settings,
        }
        save_arrays(f"{folder}/{HEADER_FILE}", header)
        return cls(vocabulary, order, folder, shards, look_up)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, look_up: LookUp) -> ShardedModel:
        """Load a model written by ``store``. The header is written last, so a partial write cannot be loaded."""
        folder = HadoopPath(spark, folder).qualified()
        header = map_arrays(f"{folder}/{HEADER_FILE}")
        order, shards, rare_words, repeats_are_rare = header["settings"].tolist()
        vocabulary = Vocabulary(
            pd.Index(header["hashes"]),
            header["counts"],
            rare_words,
            bool(repeats_are_rare),
        )
        return cls(vocabulary, order, folder, shards, look_up)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, log10_prob)`` by joining each document's n-grams with the model shards.

        Spark rebalances the packets of a skewed lane across multiple tasks, each of which reads that lane's files.
        """
        vocabulary = self.vocabulary
        order = self.order
        folder = self.folder
        shards = self.shards
        look_up = self.look_up
        num_lanes = max(MIN_LANES, math.ceil(shards / MAX_SHARDS_PER_LANE))

        def build_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slices in map(
                list, group_slices(slice_text_batches(batches), SLICE_BYTES)
            ):
                histories, token_counts = vocabulary.histories(slices, order)
                doc_ids = np.repeat(
                    np.concatenate([text_slice["doc_id"] for text_slice in slices]),
                    token_counts,
                )
                packets = []
                for lane, indices in group_indices_by_key(
                    assign_shard(*histories[:2].astype(np.int64), shards) % num_lanes
                ):
                    starts = np.flatnonzero(run_start_mask(doc_ids[indices]))
                    runs = np.stack(
                        [doc_ids[indices[starts]], np.diff(starts, append=len(indices))]
                    )
                    packets.append(
                        {
                            "lane": lane,
                            "runs": pack(runs),
                            "ids": pack(histories.take(indices, axis=1)),
                        }
                    )
                yield pa.RecordBatch.from_pylist(packets)

        def score_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_shard = lru_cache(math.ceil(shards / num_lanes))(map_arrays)
            for (doc_ids, token_counts), histories in _iter_token_blocks(
                batches, order
            ):
                scaled_scores = np.zeros(histories.shape[1], np.int64)
                for shard, indices in group_indices_by_key(
                    assign_shard(*histories[:2].astype(np.int64), shards)
                ):
                    gains = look_up(
                        load_shard(shard_file(folder, shard)),
                        histories.take(indices, axis=1),
                    )
                    scaled_scores[indices] = np.rint(gains / SCORE_UNIT)
                totals = np.add.reduceat(
                    scaled_scores, np.cumsum(token_counts) - token_counts
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "tokens": token_counts, "units": totals}
                )

        packets_df = docs.select("doc_id", "text").mapInArrow(
            build_packets, "lane bigint, runs binary, ids binary"
        )
        rebalanced_df = packets_df.hint("rebalance", "lane").sortWithinPartitions(
            "lane"
        )
        partial_scores_df = rebalanced_df.mapInArrow(
            score_packets, "doc_id bigint, tokens bigint, units bigint"
        )
        return partial_scores_df.groupBy("doc_id").agg(
            F.sum("tokens").alias("n_tokens"),
            (F.sum("units") * SCORE_UNIT).alias("log10_prob"),
        )


def write_shards(
    rows: DataFrame, shards: int, write_shard: Callable[[int, pa.Table], None]
) -> None:
    """Call ``write_shard`` on the executors with the id and rows of each shard, including empty shards."""

    def write_group(
        key: Sequence[pa.Scalar], table: pa.Table, shard_id_table: pa.Table
    ) -> pa.Table:
        write_shard(key[0].as_py(), table)
        return shard_id_table

    shard_ids = rows.sparkSession.range(shards).toDF("shard").groupBy("shard")
    checkpoint_and_free_shuffles(
        rows.groupBy("shard")
        .cogroup(shard_ids)
        .applyInArrow(write_group, "shard bigint")
    )


def assign_shard(
    token_ids: np.ndarray, previous_ids: np.ndarray, shards: int
) -> np.ndarray:
    return (token_ids * 1_000_003 + previous_ids * 7_919) % 2_147_483_647 % shards


def shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of small integers, first grouping bytes by significance to produce long runs of zeros."""
    return zstandard.compress(
        matrix.view(np.uint8).reshape(*matrix.shape, -1).transpose(0, 2, 1).tobytes(), 1
    )


def unpack(packet: bytes, dtype: type, rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
        rows, np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(dtype)[:, :, 0]


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack consecutive packets and yield their concatenated runs and ids in blocks of about ``BLOCK_TOKENS`` tokens."""
    runs, ids, num_tokens = [], [], 0
    for batch in batches:
        for packet in batch.to_pylist():
            runs.append(unpack(packet["runs"], np.int64, 2))
            ids.append(unpack(packet["ids"], np.uint32, order))
            if (num_tokens := num_tokens + ids[-1].shape[1]) >= BLOCK_TOKENS:
                yield np.hstack(runs), np.hstack(ids)
                runs, ids, num_tokens = [], [], 0
    if runs:
        yield np.hstack(runs), np.hstack(ids)
