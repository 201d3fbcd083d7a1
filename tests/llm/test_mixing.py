"""Test source mixing against hand-computed targets, the sampling budget and the weights."""

import math
import random

import pytest

from rankloom.llm.mixing import round_robin_weights, mix_sources
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, words_of

WEIGHT_SCHEMA = "source string, weight double"


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, ["a"] * 6, sources=["b", None, "B", "\U0001f600", "～", ""]
    )
    assert dict(round_robin_weights(docs, [5, 2, 1]).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "～": 5,
        "\U0001f600": 2,
        None: 1,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = ["tiny"] + ["small"] * 3 + ["large"] * 8 + [None] * 7 + ["unweighted"]
    weights = [
        ("tiny", 5.0),
        ("small", 1.0),
        ("large", 2.0),
        (None, 1.0),
        ("unweighted", math.nan),
        ("absent", 9.0),
    ]
    docs = make_corpus(spark, ["w " * 10] * 200, sources=sources)
    mixed_df = mix_sources(docs, create_small_df(spark, weights, WEIGHT_SCHEMA))
    totals = mixed_df.groupBy("source", "source_size", "target").agg({"copies": "sum"})
    expected = [
        (None, 700, 2200 / 3, 73),
        ("large", 800, 4400 / 3, 147),
        ("small", 300, 600, 60),
        ("tiny", 100, 200, 20),
        ("unweighted", 100, 0, 0),
    ]
    assert collect_sorted(totals) == [pytest.approx(row) for row in expected]
    assert collect_sorted(
        mixed_df.filter("source = 'large'").select("copies").distinct()
    ) == [(1,), (2,)]


def test_sampling_is_quality_weighted_and_deterministic(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(1, 20) for _ in range(3000))]
    docs = make_corpus(spark, texts)
    weights = create_small_df(spark, [("web", 1.0)], WEIGHT_SCHEMA)
    quality_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 4, NULL) AS quality"
    )
    runs = [
        mix_sources(df, weights, 0.1, qualities=quality_df)
        for df in (docs, docs.repartition(5))
    ]
    rows, repartitioned_rows = (
        collect_sorted(run, "doc_id", "size", "copies") for run in runs
    )

    sizes = [len(words_of(text)) for text in texts]
    assert rows == repartitioned_rows and [size for _, size, _ in rows] == sizes
    assert (
        abs(sum(size * copies for _, size, copies in rows) - 0.1 * sum(sizes))
        <= max(sizes) / 2
    )
    high_quality_copies, other_copies = (
        sum(copies for _, _, copies in rows[parity::2]) for parity in (0, 1)
    )
    assert 2.7 < high_quality_copies / other_copies < 5.2


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_yields_empty_sample(spark, texts):
    docs = make_corpus(spark, texts)
    expected = [(i, "web", 0, 0, 0.0, 0) for i in range(len(texts))]
    assert collect_sorted(mix_sources(docs, round_robin_weights(docs, [1]))) == expected
