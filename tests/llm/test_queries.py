"""Test the report queries and the corpus pipeline on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rankloom.llm import queries, queries_sql
from rankloom.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_sorted
from tests.llm.corpora import make_corpus, add_dirty_data, words_of
from tests.llm.test_embeddings import cosine_similarity_matrix
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_repeats import brute_force_repeats


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.fixture(scope="module")
def labels(duck):
    return {
        column: dict(duck.sql(f"SELECT doc_id, {column} FROM labels").fetchall())
        for column in ("quality", "toxic")
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_packed(manifest, rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert collect_sorted(
        manifest, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)

    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted(
        manifest, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= math.ceil(1.02 * sequence_lengths.total() / 2048)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.embedding_classes, queries_sql.EMBEDDING_CLASSES),
    ],
    ids=["near_duplicate_classes", "embedding_classes"],
)
def test_report_matches_sql(spark, tables, duck, report, sql):
    assert_same_rows(report(spark, tables).toArrow(), duck.sql(sql).to_arrow_table())


def test_repeated_bytes(spark, tables, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in zip(
            texts, brute_force_repeats(texts.values(), 100)
        )
    ]
    assert collect_sorted(queries.repeated_bytes(spark, tables)) == expected


def test_toxicity_scores(spark, tables, texts, labels):
    rows = collect_sorted(
        queries.toxicity_scores(spark, tables), "doc_id", "held_out", "predicted"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in texts
    ]
    held_out_predictions = {
        doc_id: predicted for doc_id, held_out, predicted in rows if held_out
    }
    is_correct = [
        held_out_predictions[doc_id] == label
        for doc_id, label in labels["toxic"].items()
        if doc_id in held_out_predictions
    ]
    assert np.mean(is_correct) >= 0.8


def test_quality_verdicts(spark, tables, texts, labels):
    is_kept = dict(
        collect_sorted(queries.quality_verdicts(spark, tables), "doc_id", "kept")
    )
    assert list(is_kept) == list(texts)
    assert (
        np.mean(
            [is_kept[doc_id] == label for doc_id, label in labels["quality"].items()]
        )
        >= 0.95
    )


def test_quality_verdicts_are_accurate_for_low_resource_languages(spark, data_folder):
    data_dir = f"{data_folder}/sf0.01"
    labelled = (
        queries.quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    retention_rate = labelled.groupby(["quality", "lang"]).kept.mean()
    assert retention_rate[1].min() >= 0.95 and retention_rate[0]["en"] <= 0.05
    assert labelled[labelled.quality == 0].kept.mean() <= 0.05


def test_packed_pieces(spark, tables, texts, tokenizer_file):
    assert_packed(queries.packed_pieces(spark, tables), texts.items(), tokenizer_file)


def test_nearest_neighbours(spark, tables, duck):
    rows = duck.sql(
        "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id"
    ).fetchall()
    ids, vectors = map(np.array, zip(*rows))
    nearest = zip(ids, ids[np.argsort(-cosine_similarity_matrix(vectors))[:, :5]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in nearest
        for vec_id in neighbour_ids
        if query_id % 50 == 0
    }
    actual = collect_sorted(
        queries.nearest_neighbours(spark, tables), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_language_model_scores(spark, tables, texts):
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    rows = queries.language_model_scores(spark, tables).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        token_counts = np.array([counts[token] for token in [*words_of(text), None]])
        assert row[:5] == (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / smoothed_total).sum(), rel=1e-12
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_mixed_words(spark, tables, texts):
    mix = queries.mixed_words(spark, tables).toPandas().set_index("doc_id").sort_index()
    assert mix["size"].to_dict() == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    aggregations = {
        "target": "max",
        "taken": "sum",
        "size": "max",
        "source_size": "max",
    }
    source_stats = mix.groupby("source", dropna=False).agg(aggregations)
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (source_stats.target <= 2 * source_stats.source_size).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tables, texts, labels, tokenizer_file, tmp_path, monkeypatch
):
    add_dirty_data(read_table(spark, tables, "documents"), "doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, tables, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: f"{tmp_path}/stages"
    )
    manifest = corpus_pipeline.run(spark, str(tmp_path))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, str(tmp_path), "documents").dtypes
        for df in stage_dfs
    )
    filtered, deduplicated, trimmed, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs
    )

    assert set(filtered) < set(texts.items()) and len(dict(filtered)) == len(filtered)
    ids_by_label = [
        [doc_id for doc_id, label in labels["quality"].items() if label == value]
        for value in (0, 1)
    ]
    retention_rate = [
        np.isin(doc_ids, list(dict(filtered))).mean() for doc_ids in ids_by_label
    ]
    assert retention_rate[0] <= 0.1 and retention_rate[1] >= 0.95
    clusters = brute_force_clusters([text for _, text in filtered], 5)
    assert deduplicated == [
        row for row, (*_, is_kept) in zip(filtered, clusters) if is_kept
    ]
    remaining_texts = [
        kept_bytes.decode(errors="ignore")
        for *_, kept_bytes in brute_force_repeats(
            [text for _, text in deduplicated], 100
        )
    ]
    assert (
        trimmed
        == [
            (doc_id, text)
            for (doc_id, _), text in zip(deduplicated, remaining_texts)
            if text
        ]
        != deduplicated
    )
    assert stage_dfs[2].where("n_chars != length(text)").isEmpty()
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(words_of(text)) for _, text in rows) for rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)
    assert_packed(manifest, mixed, tokenizer_file)


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, tables, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
