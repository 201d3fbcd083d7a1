"""Test word splitting, shingling, connected components and the chosen-path join against brute-force references."""

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import near_duplicates as join_module
from rankloom.llm.components import connected_components
from rankloom.llm.near_duplicates import ChosenPathJoin, near_duplicates
from rankloom.llm.text import minhashes, shingle_sets, split_words
from rankloom.operators import layout
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components_of,
    make_corpus,
    apply_random_edits,
    generate_text,
    words_of,
)


def get_shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_clusters(texts, shingle_size):
    shingles = [get_shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return [
        (i, len(shingles[i]), label, i == label)
        for i, label in enumerate(components_of(len(texts), edges))
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \n\t\x1c ", max_size=40), min_size=1, max_size=6))
def test_hashes_uniquely_identify_words_and_shingles(texts):
    column = pa.array(["skipped", *texts]).slice(1)
    words = split_words(column)
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (words.ends - words.starts).tolist() == list(map(len, expected))
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(words.hashes, expected)))
    )
    assert np.diff(shingle_sets(column, 3)[1]).tolist() == [
        len(get_shingles(text, 3)) for text in texts
    ]


def test_minhash_estimates_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    )
    signature_a, signature_b = minhashes(*shingle_sets(texts, 1), 4000)
    assert np.mean(signature_a == signature_b) == pytest.approx(0.8, abs=0.02)


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 100)
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(200, 300)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    components = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(4)
    )
    assert collect_sorted(components) == [
        (i, label) for i, label in enumerate(components_of(400, edges)) if i != label
    ]


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join_module, "BLOCK_SHINGLES", 5000)
    rng = random.Random(1)
    template = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Threshold boundary: the first pair shares 80 of 100 shingles, the second only 79.
    boundary_texts = [
        " ".join(map(str, range(*bounds)))
        for bounds in [(0, 103), (0, 83), (1000, 1103), (1000, 1082)]
    ]
    texts = [
        *(apply_random_edits(rng, template, rng.randrange(5)) for _ in range(120)),
        *rng.sample(chain, len(chain)),
        *(generate_text(rng, 30) for _ in range(40)),
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(rng, long_text, 600),
    ]
    clusters = near_duplicates(
        make_corpus(spark, texts), ChosenPathJoin(shingle_words=4, leaf_size=20)
    )
    assert collect_sorted(clusters) == brute_force_clusters(texts, 4)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    compare_spy = Mock(wraps=join_module._compare)
    template = generate_text(rng, 200)
    monkeypatch.setattr(join_module, "_compare", compare_spy)
    clusters = near_duplicates(
        make_corpus(
            spark, [apply_random_edits(rng, template, i % 2) for i in range(3000)]
        )
    )
    assert collect_sorted(clusters.groupBy("component_id").count()) == [(0, 3000)]
    for call in compare_spy.call_args_list:
        members = call.args[0].select("leader", "id", "probe").distinct()
        assert members.filter("probe").join(members, "leader").count() < 10 * 1500


def test_oversized_nodes_from_shared_passage_split_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    branch_spy = Mock(wraps=join_module._branch)
    passage = generate_text(rng, 40)
    texts = [f"{passage} {generate_text(rng, 60)}" for _ in range(300)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[::5]]
    monkeypatch.setattr(join_module, "_branch", branch_spy)
    clusters = near_duplicates(make_corpus(spark, texts), ChosenPathJoin(leaf_size=5))
    assert (
        collect_sorted(clusters) == brute_force_clusters(texts, 5)
        and branch_spy.call_count > 1
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert collect_sorted(near_duplicates(make_corpus(spark, []))) == []


def test_trees_sharing_minhash_tokens_meet_target_recall_at_max_depth():
    join, leaf_prob = ChosenPathJoin(), 1.0
    match_rates = (
        np.random.default_rng(0).binomial(
            join_module.MINHASH_TOKENS, join.threshold, 4_000_000
        )
        / join_module.MINHASH_TOKENS
    )
    for _ in range(join_module.MAX_STEPS):
        leaf_prob = (
            1
            - (1 - leaf_prob * match_rates**join_module.TOKENS_PER_STEP) ** join.fan_out
        )
    assert np.mean((1 - leaf_prob) ** join.trees) <= 1 - join.recall
    with pytest.raises(ValueError, match="share none"):
        ChosenPathJoin(threshold=0.05)


def test_higher_recall_requires_more_trees():
    low_recall = ChosenPathJoin(recall=0.9)
    high_recall = ChosenPathJoin(recall=0.9999)
    assert low_recall.trees < high_recall.trees
    assert ChosenPathJoin(threshold=1).trees == 1
    with pytest.raises(ValueError):
        ChosenPathJoin(threshold=0)
