"""Test tokenization against direct tokenizer output, and sequence packing with an exact round trip."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankloom.llm import tokenization
from rankloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_sequences,
    plan_sequences,
)
from rankloom.llm.tokenization import tokenize_and_chunk
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

FRAGMENTS = [*" \n\t \u0085　a'7.é×漢", "  ", "It", "'s", "!?", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def count_sequences(plan):
    return sum(count for _, count in plan)


def test_encoding_by_words_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    texts[2000] = ""
    batches = [
        pa.array(part) for part in (texts[:2000], texts[2000:2001], texts[2001:])
    ]
    ids, counts = map(
        np.concatenate, zip(*tokenization._encode_by_words(tokenizer, batches))
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_assigns_each_chunk_once_within_capacity(lengths):
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=25))
    assert all(
        count > 0 and 0 < sum(pattern.elements()) <= 24 for pattern, count in plan
    )
    assert sorted(
        length for pattern, count in plan for length in [*pattern.elements()] * count
    ) == sorted(lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(24)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    plan = best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=25))
    assert sorted(
        24 - sum(pattern.elements()) for pattern, count in plan for _ in range(count)
    ) == sorted(free_space)


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit():
    counts = np.bincount([4, 3, 3], minlength=11) * 10**12
    assert plan_sequences(counts) == [(Counter([4, 3, 3]), 10**12)]
    assert count_sequences(best_fit_decreasing(counts)) > 1.1 * 10**12


@pytest.mark.parametrize("typical", [60, 700])
def test_lognormal_lengths_pack_near_optimally(typical):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(typical), 1, 20_000).astype(int)
        % 2048
        + 1
    )
    assert (
        count_sequences(plan_sequences(np.bincount(lengths, minlength=2049)))
        <= 1.001 * lengths.sum() / 2048 + 1
    )


def test_packing_round_trip_preserves_all_tokens(spark, tokenizer, tokenizer_file):
    rng = random.Random(1)
    texts = [generate_text(rng, 3000), " a" * 63, " a" * 64, *EDGE_CASE_TEXTS]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(150)]
    packed = pack_sequences(
        tokenize_and_chunk(make_corpus(spark, texts), tokenizer_file, max_tokens=64),
        capacity=64,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    for chunk in chunks:
        packed_ids = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            packed_ids
            == expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.length == 64 or chunk.piece == chunk.start == 0
    doc_ids_with_duplicate = [0, *range(len(texts))]
    assert sorted(chunk[:2] for chunk in chunks) == sorted(
        (i, chunk_index)
        for i in doc_ids_with_duplicate
        for chunk_index in range(math.ceil(len(expected[i]) / 64))
    )
    total_tokens = sum(len(expected[i]) for i in doc_ids_with_duplicate)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.02 * total_tokens / 64


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, tokenizer_file):
    other_file = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    text = "Two  Words."
    chunks = (
        tokenize_and_chunk(make_corpus(spark, [None, text]), other_file, end_id=7)
        .distinct()
        .orderBy("doc_id")
        .collect()
    )
    expected = (
        Tokenizer.from_file(other_file).encode(text, add_special_tokens=False).ids
    )
    assert [np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks] == [
        [7],
        [*expected, 7],
    ]


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, offset string, row string, number string"
    packed = pack_sequences(
        create_small_df(spark, [(3, "old", "a", None)] * 2, schema), capacity=6
    )
    assert collect_sorted(packed) == [(3, "a", None, 0, 0), (3, "a", None, 0, 3)]
    assert collect_sorted(pack_sequences(create_small_df(spark, [], schema))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_small_df(spark, [(None,), (0,), (7,), (1,)], "length int"),
            capacity=6,
        )
