"""Test maximal segments against a recursive reference, and the classifier on held-out documents with synthetic insults."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm.toxicity import ToxicityModel, fit_toxicity, find_maximal_segments
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
)

INSULTS = ["Blorf", "snarg,", "grubnik!", "zwat"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def best_segments(scores, start, end):
    """Return maximal segments by picking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *best_segments(scores, start, a),
            (a, b, total),
            *best_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


def generate_toxic_text(rng, num_words):
    words = generate_text(rng, num_words).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    duplicated_text = generate_toxic_text(rng, 100) + " bystander"
    texts = [
        generate_toxic_text(rng, 80) if i % 8 == 0 else generate_text(rng, 80)
        for i in range(600)
    ]
    labels = [(i, int(i % 8 == 0 or i >= 600)) for i in range(640)] + [
        (1, None),
        (0, 0),
        (None, 1),
        (9999, 1),
    ]
    docs = make_corpus(
        spark,
        [*texts, *(apply_random_edits(rng, duplicated_text, i % 2) for i in range(40))],
    )
    return fit_toxicity(docs, create_small_df(spark, labels, LABEL_SCHEMA))


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(1)
    toxic = [generate_toxic_text(rng, rng.randrange(5, 300)) for _ in range(30)]
    clean = [
        *(generate_text(rng, rng.randrange(300)) for _ in range(100)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20) + " bystander",
    ]
    scores = [
        score
        for _, score in collect_sorted(
            model.score(make_corpus(spark, toxic + clean)), "doc_id", "score"
        )
    ]
    assert len(scores) == len(toxic + clean)
    assert 1 >= min(scores[:30]) > 0.8 and 0 <= max(scores[30:]) < 0.1


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passage = "blorf kaka zwat zwat"
    text = f"{generate_text(rng, 100_000)} {passage} {generate_text(rng, 50_000)} {passage}."
    (row,) = model.score(make_corpus(spark, [text])).collect()
    assert [text.encode()[span.start : span.end].decode() for span in row.passages] == [
        passage
    ] * 2
    assert row.score > 0.8 and all(span.p_value < 0.001 for span in row.passages)


def test_learns_rare_insults_from_few_labels(spark):
    rng = random.Random(4)
    rare_insults = [f"{letter}xq{letter}" for letter in "abcdefghijkl"]
    toxic = [
        " ".join([generate_text(rng, 30), *rare_insults[start : start + 3]])
        for start in [0, 3, 6, 9] * 4
    ]
    labels = create_small_df(
        spark, [(i, int(i < len(toxic))) for i in range(120)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_corpus(spark, [*toxic, *(generate_text(rng, 33) for _ in range(104))]),
        labels,
    )
    held_out = [
        f"{generate_text(rng, 30)} {rare_insults[0]} {rare_insults[5]} {rare_insults[10]}",
        *(generate_text(rng, 33) for _ in range(50)),
    ]
    scores = [
        score
        for _, score in collect_sorted(
            model.score(make_corpus(spark, held_out)), "doc_id", "score"
        )
    ]
    assert scores[0] > 0.5 > max(scores[1:])


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = make_corpus(
        spark, [generate_toxic_text(random.Random(3), 50), *EDGE_CASE_TEXTS]
    )
    model.save(spark, f"{tmp_path}/toxicity.arrow")
    assert collect_sorted(
        ToxicityModel.load(spark, f"{tmp_path}/toxicity.arrow").score(docs)
    ) == collect_sorted(model.score(docs))


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained = fit_toxicity(
        make_corpus(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    ((_, score, passages),) = untrained.score(
        make_corpus(spark, ["blorf zwat"])
    ).collect()
    assert score < 0.5 and passages == []
    assert collect_sorted(untrained.score(make_corpus(spark, []))) == []
