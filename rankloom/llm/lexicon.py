"""A word-to-id mapping for a full corpus, stored in pages that tasks memory-map from a shared folder.

Page 0 holds the special tokens and the most frequent words, whose small ids compress well. All other words are
hash-partitioned across the remaining pages, whose number scales with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from rankloom.llm.arrays import group_indices_by_key
from rankloom.llm.files import map_arrays, save_arrays
from rankloom.llm.ngrams import (
    BOUNDARY,
    MIN_SHARDS,
    NOTHING,
    RARE,
    Arrays,
    Vocabulary,
    choose_vocabulary,
    write_shards,
)
from rankloom.llm.text import split_words

WORDS_PER_PAGE = 1 << 21


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Word ids for a corpus of ``words`` distinct words and ``tokens`` tokens. Only unseen words map to ``RARE``."""

    folder: str
    common: Vocabulary
    pages: int
    words: int
    tokens: int
    opened: dict[str, Arrays] = field(default_factory=dict, repr=False)

    @classmethod
    def store(
        cls, words: DataFrame, n_docs: int, vocabulary_size: int, folder: str
    ) -> Lexicon:
        """Write the lexicon pages from the materialized output of ``count_words`` over ``n_docs`` documents."""
        common_vocab = choose_vocabulary(words, n_docs, vocabulary_size)
        n_words = words.count()
        n_pages = max(MIN_SHARDS, math.ceil(n_words / WORDS_PER_PAGE))
        first_id = len(common_vocab)

        def write_page(shard: int, page: pa.Table) -> None:
            if first_id + len(page) * n_pages > np.iinfo(np.uint32).max:
                raise OverflowError(
                    f"{n_words} distinct words need ids of more than 32 bits"
                )
            hashes, counts = (
                column.to_numpy()
                for column in page.sort_by("word").select(["word", "count"]).columns
            )
            save_arrays(
                _page_file(folder, "words", shard + 1),
                {"hashes": hashes, "values": counts},
            )

        write_shards(
            words.withColumn("shard", pmod("word", lit(n_pages))), n_pages, write_page
        )
        counts = np.where(np.arange(first_id) == RARE, 0, common_vocab.counts)
        sizes = np.array([n_pages, n_words, common_vocab.counts.sum()])
        header = {
            "hashes": common_vocab.hashes.to_numpy(),
            "values": counts,
            "sizes": sizes,
        }
        save_arrays(_page_file(folder, "words", 0), header)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: str) -> Lexicon:
        header = map_arrays(_page_file(folder, "words", 0))
        n_pages, n_words, n_tokens = header["sizes"].tolist()
        common_vocab = Vocabulary(
            pd.Index(header["hashes"]),
            header["values"],
            n_words - len(header["hashes"]),
        )
        return cls(folder, common_vocab, n_pages, n_words, n_tokens)

    def __reduce__(self) -> tuple:
        """Pickle only the folder path; each task memory-maps the pages itself."""
        return Lexicon.load, (self.folder,)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (words plus an end token per text) and each text's token count."""
        words = split_words(texts)
        ids = self.common.ids(words)
        rare_idx = np.flatnonzero(ids == RARE)
        hashes, inverse = np.unique(
            words.hashes[rare_idx].view(np.int64), return_inverse=True
        )
        resolved_ids = np.full(len(hashes), RARE, np.uint32)
        for shard, indices in group_indices_by_key(hashes % self.pages):
            if len(page_hashes := self._page("words", shard + 1)["hashes"]):
                offsets = np.searchsorted(page_hashes[:-1], hashes[indices])
                candidate_ids = len(self.common) + offsets * self.pages + shard
                resolved_ids[indices] = np.where(
                    page_hashes[offsets] == hashes[indices], candidate_ids, RARE
                )
        ids[rare_idx] = resolved_ids[inverse]
        return np.insert(ids, np.cumsum(words.counts), BOUNDARY), words.counts + 1

    def histories(
        self, slices: Iterable[pa.RecordBatch], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked current, previous and (at order 3) next token ids, and each text's token count."""
        ids, counts = map(
            np.concatenate, zip(*(self.token_ids(batch["text"]) for batch in slices))
        )
        return (
            np.stack(
                [
                    ids,
                    np.roll(ids, 1),
                    np.where(ids == BOUNDARY, NOTHING, np.roll(ids, -1)),
                ][:order]
            ),
            counts,
        )

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's page number and its offset within that page."""
        offsets, shards = np.divmod(ids.astype(np.int64) - len(self.common), self.pages)
        return np.where(offsets < 0, 0, shards + 1), np.where(offsets < 0, ids, offsets)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.values("words", ids)

    def values(self, name: str, ids: np.ndarray) -> np.ndarray:
        """Look up the value stored under ``name`` for each id."""
        (pages, offsets), values = self.locate(ids), np.zeros(len(ids))
        for page, indices in group_indices_by_key(pages):
            values[indices] = self._page(name, page)["values"][offsets[indices]]
        return values

    def page_counts(self, page: int) -> np.ndarray:
        return self._page("words", page)["values"]

    def save_values(self, name: str, page: int, values: np.ndarray) -> None:
        """Save one value per page entry under ``name``."""
        save_arrays(_page_file(self.folder, name, page), {"values": values})

    def _page(self, name: str, page: int) -> Arrays:
        if (path := _page_file(self.folder, name, page)) not in self.opened:
            self.opened[path] = map_arrays(path)
        return self.opened[path]


def _page_file(folder: str, name: str, page: int) -> str:
    return f"{folder}/{name}-{page:06d}.arrow"
