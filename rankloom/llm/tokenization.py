"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from rankloom.llm.arrays import to_binary_column, lengths_to_offsets, concat_ranges
from rankloom.llm.frames import select_texts
from rankloom.llm.text import (
    PUNCTUATION,
    WHITE_SPACE,
    group_slices,
    text_bytes,
    slice_text_batches,
)

# Bytes of text that share one word dictionary. Each distinct word is tokenized once per dictionary.
DICTIONARY_BYTES = 1 << 25
WORDS_PER_CALL = 128

# Bit flags for the bytes on either side of a candidate boundary. The boundary is safe if both bytes share a flag.
BEFORE_SPACE, BEFORE_MARK = 1, 2


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row's full text, append ``end_id``, and split it into chunks of at most ``max_tokens``.

    Only the first chunk can be shorter than ``max_tokens``. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset), ``length`` and ``ids`` (unsigned little-endian 32-bit integers). Null or empty text
    yields only ``end_id``. Rows are not deduplicated, since a data mix repeats documents intentionally. Rows with a
    null id are dropped, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _encode_by_words if _is_plain_byte_level_bpe(tokenizer) else _encode_whole
        )
        for slices in map(
            list, group_slices(slice_text_batches(batches), DICTIONARY_BYTES)
        ):
            for batch, (ids, counts) in zip(
                slices, encode(tokenizer, [batch["text"] for batch in slices])
            ):
                yield _chunk_tokens(
                    batch["doc_id"].to_numpy(),
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                    max_tokens,
                )

    return select_texts(docs).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _chunk_tokens(
    doc_ids: np.ndarray, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = (token_counts - 1) // max_tokens + 1
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        np.repeat((token_counts - 1) % max_tokens + 1, chunk_counts)
        + chunk_indices * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, chunk_counts),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_column(ids, lengths_to_offsets(lengths)),
        }
    )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, which never merges across the boundaries from ``_find_safe_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _encode_whole(
    tokenizer: Tokenizer, columns: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and the per-text token counts for each column."""
    for texts in columns:
        encoded = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        yield np.fromiter(chain(*encoded), "<u4"), np.array(list(map(len, encoded)))


def _encode_by_words(
    tokenizer: Tokenizer, columns: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same ids as ``_encode_whole`` several times faster by tokenizing each distinct word once."""
    words, text_offsets_by_column = [], []
    for data, byte_offsets in map(text_bytes, columns):
        boundaries = _find_safe_boundaries(tokenizer, data, byte_offsets)
        words.append(to_binary_column(data, boundaries))
        text_offsets_by_column.append(np.searchsorted(boundaries, byte_offsets))
    # Arrow skips empty chunks, so append an empty word to guarantee that a dictionary exists.
    words = pa.chunked_array([*words, pa.array([b""])]).dictionary_encode()
    ids, token_offsets = _encode_words(tokenizer, words.chunks[-1].dictionary)
    remaining_indices = pa.chunked_array(chunk.indices for chunk in words.chunks)

    for text_offsets in text_offsets_by_column:
        indices = remaining_indices[: text_offsets[-1]].to_numpy()
        remaining_indices = remaining_indices[text_offsets[-1] :]
        lengths = token_offsets[indices + 1] - token_offsets[indices]
        yield ids[concat_ranges(token_offsets[indices], lengths)], np.diff(
            lengths_to_offsets(lengths)[text_offsets]
        )


def _find_safe_boundaries(
    tokenizer: Tokenizer, data: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Return offsets of text boundaries, whitespace after a visible character, and punctuation after alphanumerics."""
    added_token_bytes = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ).encode()
    safe_punctuation = PUNCTUATION.translate(None, added_token_bytes)
    left = bytes(
        BEFORE_SPACE * (0x20 < byte < 0x7F) + BEFORE_MARK * bytes([byte]).isalnum()
        for byte in range(256)
    )
    right = bytes(
        BEFORE_SPACE * (byte in WHITE_SPACE) + BEFORE_MARK * (byte in safe_punctuation)
        for byte in range(256)
    )
    left_flags, right_flags = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (left, right)
    )
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    ends_two_byte_char = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        left_flags[1:-1] | ends_two_byte_char * np.uint8(BEFORE_SPACE)
    ) & right_flags[2:]
    is_boundary[byte_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-word offsets. Relies on byte-level tokens having one character per byte."""
    encoded = [np.zeros(0, "<u4")]
    for start in range(0, len(words), WORDS_PER_CALL):
        word_batch = (
            words.slice(start, WORDS_PER_CALL)
            .view(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [word_batch], is_pretokenized=True, add_special_tokens=False
        )
        encoded.append(np.array(encoding.ids, "<u4"))
    ids = np.concatenate(encoded)
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return ids, np.searchsorted(
        lengths_to_offsets(token_byte_lengths[ids]), text_bytes(words)[1]
    )
