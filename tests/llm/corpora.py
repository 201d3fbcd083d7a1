"""Small test corpora built from synthetic words and vectors."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankloom.sources.tables import create_small_df

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "té", "ri", "zo", "ßa", "pu"]
WORDS = [a + b + c for c in ("", *SYLLABLES) for b in SYLLABLES for a in SYLLABLES]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\x00b c d e",
    "É é",
    "漢字" * 3,
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row key size count score start length kept spans copies weight shard".split()
)


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(
        rng.choices(
            WORDS, [1 / rank for rank in range(3, len(WORDS) + 3)], k=word_count
        )
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def add_dirty_data(df: DataFrame, id_col: str) -> DataFrame:
    """Add a duplicate row, a row with a null id and columns with conflicting names, then repartition."""
    first_row_df = df.limit(1)
    dirty_df = df.union(first_row_df).union(
        first_row_df.withColumn(id_col, lit(None).cast("bigint"))
    )
    return dirty_df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    ).repartition(3, id_col)


def make_corpus(
    spark, texts: Iterable[str | None], langs=("en",), sources=("web",)
) -> DataFrame:
    """Build a document table with ids from 0, cycling through the languages and sources, and add dirty data."""
    documents = enumerate(zip(texts, cycle(langs), cycle(sources)))
    rows = [
        (i, text, lang, source, len(text or ""))
        for i, (text, lang, source) in documents
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return add_dirty_data(create_small_df(spark, rows, schema), "doc_id")


def make_vector_table(
    spark, vectors: Iterable, element_type: str = "double"
) -> DataFrame:
    rows = [
        (i, None if vector is None else list(vector))
        for i, vector in enumerate(vectors)
    ]
    return add_dirty_data(
        create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>"),
        "vec_id",
    )


def components_of(vertex_count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each vertex with the smallest id in its connected component."""
    labels = list(range(vertex_count))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted([labels[src], labels[dst]])
            labels = [low if label == high else label for label in labels]
    return labels
