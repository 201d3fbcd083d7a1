"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix
Sorting", 2007).

Suffixes starting at cover positions are ranked first. For any two suffixes, some shift smaller than the period maps
both to cover positions. If their first ``PERIOD`` bytes match, a single rank comparison therefore orders them,
regardless of the length of their common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rankloom.llm.arrays import (
    index_in_run,
    group_indices_by_key,
    run_start_mask,
    sliding_view,
)

PERIOD = 64

# Every residue modulo PERIOD is the difference of two elements of this set.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
COVER_RESIDUE_BY_GAP = np.array(
    [
        next(x for x in DIFFERENCE_COVER if (x + gap) % PERIOD in DIFFERENCE_COVER)
        for gap in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts suffixes of ``text``, materializing the prefixes of only about ``bucket_size`` suffixes at a time."""

    def __init__(self, text: bytes, bucket_size: int = 1 << 13):
        padded = text + bytes(PERIOD)
        self._length = len(text)
        self._bucket_size = bucket_size
        self._heads = sliding_view(padded, f"S{PERIOD}")
        self._bucket_keys = sliding_view(padded, ">u8")
        self._pivots = np.random.default_rng(0)
        self._ranks = self._rank_cover()

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        for bucket, is_run_start in self._sort_by_heads(positions):
            yield self._break_ties(bucket, is_run_start)

    def _sort_by_heads(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-partition suffixes using sampled splitters and sort each bucket by the first ``PERIOD`` bytes.

        Yields each bucket with a mask marking the start of each run of equal prefixes.
        """
        keys = self._bucket_keys[positions].astype(np.uint64)
        oversampling = min(16, self._bucket_size)
        splitters = np.sort(keys[:: self._bucket_size // oversampling])[
            oversampling::oversampling
        ]
        for _, rows in group_indices_by_key(np.searchsorted(splitters, keys)):
            bucket = positions[rows[np.argsort(keys[rows])]]
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], run_start_mask(prefixes[order])

    def _rank_cover(self) -> np.ndarray:
        """Rank the cover suffixes by their first ``PERIOD`` bytes, then apply prefix doubling until no ties remain.

        Positions past the end of the text get decreasing negative ranks, so shorter suffixes sort first.
        """
        sample = (
            np.arange(0, self._length + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = self._length - 1 - sample
        is_tied = np.zeros(len(sample), bool)
        num_ranked = 0
        for bucket, is_run_start in self._sort_by_heads(sample[sample < self._length]):
            ranks[_sample_index(bucket)] = (
                num_ranked + np.arange(len(bucket)) - index_in_run(is_run_start)
            )
            is_tied[_sample_index(bucket)] = _is_tied(is_run_start)
            num_ranked += len(bucket)

        tied, periods = np.flatnonzero(is_tied), 1
        while len(tied):
            past_end_ranks = self._length - 1 - (sample[tied] + periods * PERIOD)
            next_ranks = np.where(
                past_end_ranks < 0,
                past_end_ranks,
                ranks.take(tied + periods * len(DIFFERENCE_COVER), mode="clip"),
            )
            keys = (ranks[tied] << 32) + next_ranks
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            ranks[tied] += index_in_run(run_start_mask(ranks[tied])) - index_in_run(
                is_run_start
            )
            tied = tied[_is_tied(is_run_start)]
            periods = 2 * periods
        return ranks

    def _break_ties(self, bucket: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Sort all runs of suffixes with equal prefixes using a vectorized quicksort that compares cover ranks."""
        indices = np.arange(len(bucket))
        while (is_tied := _is_tied(is_run_start)).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            suffixes = bucket[indices]
            starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            pivot_offsets = self._pivots.random(len(starts)) * np.diff(
                starts, append=len(is_run_start)
            )
            pivots = suffixes[starts + pivot_offsets.astype(np.int64)][run_ids]
            shift = (
                COVER_RESIDUE_BY_GAP[(pivots - suffixes) & (PERIOD - 1)] - suffixes
            ) & (PERIOD - 1)
            rank_diff = (
                self._ranks[_sample_index(suffixes + shift)]
                - self._ranks[_sample_index(pivots + shift)]
            )
            keys = 3 * run_ids + np.sign(rank_diff)
            order = np.argsort(keys, kind="stable")
            bucket[indices], is_run_start = suffixes[order], run_start_mask(keys[order])
        return bucket


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + COVER_INDEX[positions & (PERIOD - 1)]
    )


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))
