"""Compute 64-bit word and shingle hashes for batches of text, directly from the Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankloom.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    run_start_mask,
    sliding_view,
)

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Per-row overhead used when sizing groups, so that rows with empty text still count.
ROW_BYTES = 16

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch. ``counts`` is per text; ``starts`` and ``ends`` are byte offsets within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a column, which must not contain nulls."""
    _, offset_buffer, data = texts.buffers()
    offset_type = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_type, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // max_bytes))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def group_slices(
    slices: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Combine consecutive slices into groups of about ``max_bytes`` of text, to amortize work across slices."""
    total_bytes = 0

    def assign_group(batch: pa.RecordBatch) -> int:
        nonlocal total_bytes
        total_bytes += len(text_bytes(batch["text"])[0]) + ROW_BYTES * len(batch)
        return total_bytes // max_bytes

    return (group for _, group in groupby(slices, assign_group))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, stem_bytes: int | None = None
) -> Words:
    """Lowercase ASCII letters, split on ``separators`` and hash each word. ``separators`` must include the space.

    If ``stem_bytes`` is set, only the first ``stem_bytes`` bytes of each word are hashed.
    """
    data, offsets = text_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = data.tobytes().translate(translation_table) + b" " * 8

    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    prev_in_word = np.roll(in_word, 1)
    is_boundary = in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    counts = np.diff(np.searchsorted(starts, offsets))
    text_starts = np.repeat(offsets[:-1], counts)
    hashes = hash_spans(normalized, starts, (ends - starts).clip(max=stem_bytes))
    return Words(hashes, counts, starts - text_starts, ends - text_starts)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of ``data`` in 8-byte chunks. ``data`` must extend at least 7 bytes past the last span."""
    chunk_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(lengths, chunk_counts) - offsets
    values = (
        sliding_view(data, "<u8")[np.repeat(starts, chunk_counts) + offsets]
        & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        splitmix64(values + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER)
    )
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``size`` words yields a single shingle of all its words; a text with no words yields none.
    """
    hashes, word_counts, _, _ = split_words(texts)
    padding = np.where(word_counts > 0, np.maximum(size - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(word_counts), padding), 0)
    shingle_counts = np.maximum(word_counts + padding - size + 1, 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )

    shingles = np.zeros(len(shingle_starts), np.uint64)
    for step in range(size):
        shingles = shingles * HASH_MULTIPLIER + hashes[step:][shingle_starts]
    shingles = splitmix64(shingles)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def minhashes(shingles: np.ndarray, offsets: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_hashes`` 32-bit values for each set. Empty sets get all zeros."""
    is_nonempty = np.diff(offsets) > 0
    items = shingles.astype(np.uint32) | 1
    starts = offsets[:-1][is_nonempty]
    multipliers = (
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(is_nonempty), num_hashes), np.uint32)
    signatures[is_nonempty] = np.stack(
        [np.minimum.reduceat(items * multiplier, starts) for multiplier in multipliers],
        axis=1,
    )
    return signatures
