"""Test suffix sorting against Python's sort, and substring deduplication against a brute-force sliding window."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm.repeats import remove_repeats
from rankloom.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
)


def brute_force_repeats(texts, window):
    """Yield the expected ``(n_bytes, spans, kept_bytes)`` for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield len(data), [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, window, **options):
    rows = (
        remove_repeats(make_corpus(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    assert [(row.n_bytes, row.spans, row.kept_bytes) for row in rows] == list(
        brute_force_repeats(texts, window)
    )
    return rows


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"aab\0"]),
            st.integers(1, 150),
        ),
        max_size=6,
    ),
    st.sampled_from([1, 20, 10_000]),
)
def test_buckets_concatenate_to_suffix_array_with_long_common_prefixes(
    runs, bucket_size
):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(text, bucket_size).sorted_buckets(np.arange(len(text)))
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_bucket_sizes_are_bounded():
    text = generate_text(random.Random(0), 20_000).encode()
    assert (
        max(map(len, SuffixSorter(text, 1000).sorted_buckets(np.arange(len(text)))))
        < 4000
    )


def test_remove_repeats_matches_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    digits = "".join(map(str, range(100, 300)))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, rng.randrange(30))}"
            for _ in range(40)
        ),
        *[generate_text(rng, 100)] * 9,
        *(digits[:99], digits[:99], digits[200:300], digits[200:300]),
        *(digits[400:460], digits[460:520], digits[400:520]),
        "ab " * 30_000,
        generate_text(rng, 30) * 5,
        long_text,
        apply_random_edits(rng, long_text, 1500),
        f"è{digits[300:400]}è",
        f"xŨ{digits[300:400]}éy",
    ]
    rows = assert_matches_brute_force(spark, texts, 100)
    assert (rows[-1].kept_bytes, rows[-1].kept_text) == (b"x\xc5\xa9y", "xy")


def test_finds_all_repeats_when_skewed_anchors_exceed_shard_size(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a", "b", "a common phrase!", "é"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 24, shard_bytes=3000)


def test_handles_empty_corpus_and_rejects_small_min_bytes(spark):
    assert collect_sorted(remove_repeats(make_corpus(spark, []))) == []
    with pytest.raises(ValueError, match="minimum length"):
        remove_repeats(make_corpus(spark, []), min_bytes=3)
