"""Test n-gram models against dict-based reference implementations, and tries against their source arrays."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import language_model, quality
from rankloom.llm.elias_fano import EliasFano
from rankloom.llm.frames import normalize_documents
from rankloom.llm.language_model import DISCOUNT, LanguageModel, fit_language_model
from rankloom.llm.ngram_trie import build_trie, quantise, walk_trie
from rankloom.llm.ngrams import ID_BITS, ID_MASK
from rankloom.llm.quality import (
    FALLBACK_DISCOUNTS,
    classify_quality,
    fit_kneser_ney,
    modified_discounts,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text, words_of

MARK, UNKNOWN = "mark", "unknown"


def trigrams(words):
    """Return the longest n-gram (up to a trigram) ending at each token."""
    tokens = [MARK, *words, MARK]
    return [tuple(tokens[max(end - 3, 0) : end]) for end in range(2, len(tokens) + 1)]


def group_by_context(counts):
    counts_by_context = defaultdict(dict)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]][ngram[-1]] = count
    return counts_by_context


def count_ngrams(texts):
    return Counter(
        ngram[start:]
        for words in texts
        for ngram in trigrams(words)
        for start in range(len(ngram))
    )


def kneser_ney(texts):
    raw_counts = count_ngrams(texts)
    counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
    counts.update(
        {
            ngram: n
            for ngram, n in raw_counts.items()
            if len(ngram) == 3 or (len(ngram) == 2 and ngram[0] == MARK)
        }
    )
    counts_of_counts = [
        Counter(n for ngram, n in counts.items() if len(ngram) == order)
        for order in range(4)
    ]
    counts_by_context = group_by_context(counts)
    vocab_size = len({MARK, UNKNOWN}.union(*texts))

    def prob(ngram):
        if not ngram:
            return 1 / vocab_size
        next_counts = counts_by_context[ngram[:-1]]
        discounts = (0, *modified_discounts(counts_of_counts[len(ngram)]))
        if not next_counts:
            return prob(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * prob(ngram[1:])
        ) / sum(next_counts.values())

    return prob


def fit_backoff_model(texts, min_count):
    counts = count_ngrams(texts)
    counts_by_context = group_by_context(
        {ngram: n for ngram, n in counts.items() if len(ngram) == 1 or n >= min_count}
    )

    def prob(ngram):
        next_counts = counts_by_context[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (
                sum(next_counts.values()) + len(next_counts) + 1
            )
        if ngram[-1] in next_counts:
            return (counts[ngram] - DISCOUNT) / counts[ngram[:-1]]
        backoff_mass, lower_order_mass = (
            1 - sum(prob((*ngram[start:-1], word)) for word in next_counts)
            for start in (0, 1)
        )
        return backoff_mass / lower_order_mass * prob(ngram[1:])

    return prob


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 2**33)), min_size=1, max_size=300
    )
)
def test_elias_fano_round_trip_and_successor_lookup(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**60]]
    )
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_trie_matches_only_stored_ngrams_and_is_compact():
    rng = np.random.default_rng(0)
    histories = np.minimum(rng.zipf(1.3, (3, 40_000)), 999).astype(np.uint32)
    bigram_keys = histories[0].astype(np.int64) << ID_BITS | histories[1]
    trigram_keys = bigram_keys << ID_BITS | histories[2]
    keys = np.union1d(bigram_keys[:30_000], trigram_keys[:20_000])
    gains = rng.integers(1, 200, len(keys)).astype(np.float32)
    word_gains = rng.random(1000, np.float32)

    padded = np.where(keys >> 2 * ID_BITS, keys, keys << ID_BITS)
    paths = np.stack([padded >> position * ID_BITS & ID_MASK for position in (2, 1, 0)])
    trie = build_trie(word_gains, paths, gains)
    gain_by_key = dict(zip(keys.tolist(), gains.tolist()))
    expected = word_gains[histories[0]] + [
        gain_by_key.get(a, 0.0) + gain_by_key.get(b, 0.0)
        for a, b in zip(bigram_keys, trigram_keys)
    ]
    np.testing.assert_allclose(walk_trie(trie, histories), expected)
    assert sum(array.nbytes for array in trie.values()) < 3.5 * len(keys)


def test_trie_distinguishes_32_bit_word_ids():
    max_id = 2**32 - 1
    paths = np.array(
        [[1, 5, 0], [1, 5 + 2**21, 0], [1, max_id, 0], [1, max_id, max_id]], np.uint32
    ).T
    trie = build_trie(np.zeros(2), paths, np.array([1.0, 2.0, 4.0, 8.0]))
    assert walk_trie(trie, paths).tolist() == [1, 2, 4, 12]


def test_quantise_preserves_mean_with_bounded_error():
    values = np.random.default_rng(0).standard_exponential(50_000)
    codes, codebook = quantise(values)
    assert np.abs(codebook[codes] - values).max() < np.ptp(values) / 128
    assert codebook[codes].mean() == pytest.approx(values.mean(), rel=1e-5)


def test_scores_match_reference_backoff_model(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *[generate_text(rng, 20)] * 4,
        *(generate_text(rng, rng.randrange(60)) for _ in range(80)),
    ]
    docs = make_corpus(spark, texts)
    words = list(map(words_of, texts))
    prob = fit_backoff_model(words[:90], min_count=2)
    vocabulary = {MARK}.union(*words[:90])
    rows = collect_sorted(
        fit_language_model(docs.filter("doc_id < 90"), min_count=2).score(docs)
    )

    train_tokens = sum(len(text) + 1 for text in words[:90])
    expected_counts = [
        (i, len(text) + 1, sum(word in vocabulary for word in text) + 1, train_tokens)
        for i, text in enumerate(words)
    ]
    assert [row[:4] for row in rows] == expected_counts
    for (*_, base_score, score), text in zip(rows, words):
        assert base_score == pytest.approx(
            sum(math.log10(prob(ngram[-1:])) for ngram in trigrams(text)), rel=1e-12
        )
        assert score == pytest.approx(
            sum(math.log10(prob(ngram)) for ngram in trigrams(text)), rel=1e-4
        )


@pytest.mark.parametrize("options", [{}, {"vocabulary_size": 5}, {"order": 2}])
def test_model_stores_all_ngrams(spark, options):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 30) for _ in range(30))]
    docs = make_corpus(spark, texts)
    words = list(map(words_of, texts))
    order = options.get("order", 3)
    prob = fit_backoff_model(words[:30], min_count=1)
    expected = [
        sum(math.log10(prob(ngram[-order:])) for ngram in trigrams(text))
        for text in words
    ]
    rows = collect_sorted(
        fit_language_model(docs.filter("doc_id < 30"), **options).score(docs),
        "doc_id",
        "score",
    )
    assert [score for _, score in rows] == pytest.approx(expected, rel=1e-5)


def test_saved_model_keeps_probabilities_of_words_beyond_vocabulary_size(
    spark, tmp_path
):
    docs = make_corpus(
        spark, [generate_text(random.Random(2), 200_000), "kaka lolo never-seen", None]
    )
    fit_language_model(
        docs.filter("doc_id = 0"),
        order=2,
        min_count=10**9,
        vocabulary_size=5,
        folder=str(tmp_path),
    )
    rows = (
        LanguageModel.load(spark, str(tmp_path)).score(docs).orderBy("doc_id").collect()
    )
    assert [(row.n_tokens, row.n_known) for row in rows] == [
        (200_001, 200_001),
        (4, 3),
        (1, 1),
    ]
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-6
    )


def test_partial_score_count_does_not_grow_with_shard_count(spark, monkeypatch):
    docs = normalize_documents(
        make_corpus(spark, [generate_text(random.Random(7), 1999)])
    )
    captured_dfs = []
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    def score_with_shards(num_shards):
        monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 2000 // num_shards)
        return (
            collect_sorted(fit_language_model(docs).tries.score(docs)),
            captured_dfs[-1].count(),
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    assert score_with_shards(num_shards=100) == score_with_shards(num_shards=20)


def test_model_fitted_on_empty_corpus_assigns_probability_one(spark):
    model = fit_language_model(make_corpus(spark, []))
    assert collect_sorted(model.score(make_corpus(spark, ["two words"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert collect_sorted(model.score(make_corpus(spark, []))) == []


def test_modified_discounts_are_derived_from_counts_of_counts():
    assert modified_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        modified_discounts({1: 5})
        == modified_discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_scores_match_reference_kneser_ney(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo echo echo",
        *(generate_text(rng, rng.randrange(80)) for _ in range(150)),
    ]
    word_counts = Counter(word for text in texts[:140] for word in words_of(text))
    words = [
        [
            b if a != b and word_counts[b] > 1 else UNKNOWN
            for a, b in pairwise([None, *words_of(text)])
        ]
        for text in texts
    ]
    docs = normalize_documents(make_corpus(spark, texts))
    prob = kneser_ney(words[:140])
    rows = collect_sorted(fit_kneser_ney(docs.filter("doc_id < 140")).score(docs))
    for doc_id in [*range(20), *range(140, len(texts))]:
        expected = sum(math.log10(prob(ngram)) for ngram in trigrams(words[doc_id]))
        expected -= words[doc_id].count(UNKNOWN) * math.log10(len(word_counts) + 1)
        assert rows[doc_id] == (
            doc_id,
            len(words[doc_id]) + 1,
            pytest.approx(expected, rel=1e-5),
        )


def test_quality_uses_per_language_thresholds_and_rejects_junk(spark):
    rng = random.Random(4)
    small_vocab = ["oui", "non", "peu", "bien", "mal", "ici"]
    clean_texts = [
        " ".join(rng.sample(small_vocab, 6) * 20) if i % 2 else generate_text(rng, 120)
        for i in range(600)
    ]
    junk_texts = [
        generate_text(rng, 80).replace(" ", "$$ "),
        generate_text(rng, 120),
        "kaka " * 50,
        None,
        "",
        " ",
    ]
    docs = make_corpus(spark, clean_texts + junk_texts, langs=["en", None])
    trusted_ids = spark.range(-5, 500).toDF("doc_id")
    quality_df = classify_quality(docs, trusted_ids.union(trusted_ids), quantile=0.98)
    rows = quality_df.orderBy("doc_id").collect()

    assert [row.doc_id for row in rows] == list(range(606))
    assert sum(row.kept for row in rows[500:600]) >= 92 and not any(
        row.kept for row in rows[600:]
    )
    assert rows[1].threshold < rows[601].perplexity < 1.5 * rows[0].threshold


def test_keeps_clean_documents_in_languages_with_little_or_no_trusted_text(spark):
    # Synthetic data: two extra languages that add a one-letter suffix to each word, plus out-of-vocabulary junk.
    rng = random.Random(5)
    langs = ["en"] * 1980 + ["x"] * 120 + ["y"] * 20 + ["en", "x"] * 5
    suffixes = ["" if lang == "en" else lang for lang in langs[:2120]] + ["$$"] * 10
    texts = [
        " ".join(word + suffix for word in generate_text(rng, 150).split())
        for suffix in suffixes
    ]
    quality_df = classify_quality(
        make_corpus(spark, texts, langs), spark.range(2000).toDF("doc_id")
    )
    kept = [is_kept for _, is_kept in collect_sorted(quality_df, "doc_id", "kept")]
    assert sum(kept[2000:2100]) >= 95 and all(kept[2100:2120]) and not any(kept[2120:])


def test_all_trusted_documents_are_used_for_training_and_scored_out_of_fold(
    spark, monkeypatch
):
    rng, models = random.Random(8), []
    texts = [generate_text(rng, 12) for _ in range(13_000)]

    def fit_spy(*args):
        models.append(fit_kneser_ney(*args))
        return models[-1]

    monkeypatch.setattr(quality, "fit_kneser_ney", fit_spy)
    quality_df = classify_quality(
        make_corpus(spark, texts + texts[:50]), spark.range(12_000).toDF("doc_id")
    )
    perplexities = [
        perplexity
        for _, perplexity in collect_sorted(quality_df, "doc_id", "perplexity")
    ]
    assert sum(model.vocabulary.counts.sum() for model in models) == 12_000 * 13
    assert np.median(perplexities[:12_000]) == pytest.approx(
        np.median(perplexities[12_000:13_000]), rel=0.1
    )
    assert perplexities[13_000:] == perplexities[:50]


def test_fold_model_is_deleted_before_fitting_next_fold(spark, monkeypatch):
    rng, model_dirs = random.Random(9), []

    def fit_spy(*args):
        assert not any(model_dir.exists() for model_dir in model_dirs)
        model = fit_kneser_ney(*args)
        model_dirs.append(Path(urlparse(model.folder).path))
        assert model_dirs[-1].exists()
        return model

    monkeypatch.setattr(quality, "fit_kneser_ney", fit_spy)
    quality_df = classify_quality(
        make_corpus(spark, [generate_text(rng, 12) for _ in range(40)]),
        spark.range(30).toDF("doc_id"),
    )
    assert [model_dir.exists() for model_dir in model_dirs] == [False, False]
    assert quality_df.filter("perplexity > 1").count() == 40


def test_single_trusted_document_sets_no_threshold(spark):
    docs = make_corpus(
        spark, [generate_text(random.Random(seed), 30) for seed in range(8)]
    )
    assert (
        collect_sorted(
            classify_quality(docs, spark.range(1).toDF("doc_id")), "threshold", "kept"
        )
        == [(None, True)] * 8
    )


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_keeps_all_non_empty_documents_without_trusted_text(spark, texts):
    quality_df = classify_quality(
        make_corpus(spark, texts), spark.range(0).toDF("doc_id")
    )
    assert collect_sorted(quality_df, "doc_id", "threshold", "kept") == [
        (i, None, bool(text)) for i, text in enumerate(texts)
    ]
