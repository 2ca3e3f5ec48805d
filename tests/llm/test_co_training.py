"""Tests for the co-trained classifier, based on its accuracy on held-out documents."""

from __future__ import annotations

import pickle
from random import Random

import pytest
from pyspark.sql import functions as F

from earshot.llm.co_training import CoTrainedClassifier, score_quality
from earshot.llm.tables import read_table
from tests.helpers import measure_peak_memory, get_physical_plan
from tests.llm.corpora import (
    make_df,
    generate_text,
    count_row_occurrences,
    with_edge_case_rows,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy_and_calibration_on_sample_documents(spark, samples):
    documents_df, labels_df = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    scored_df = score_quality(documents_df, labels_df.filter("doc_id % 5 != 0"))
    assert "Exchange" not in get_physical_plan(scored_df)
    metrics_df = scored_df.join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    ).selectExpr(
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0) AS clean_kept",
        "avg(int(keep)) FILTER (WHERE quality = 0) AS junk_kept",
        "avg(int(keep)) FILTER (WHERE toxic = 1) AS toxic_kept",
        "avg(pow(quality_score - quality, 2) + pow(toxic_score - toxic, 2)) AS squared_error",
    )
    clean_keep_rate, junk_keep_rate, toxic_keep_rate, squared_error = metrics_df.first()
    assert (
        clean_keep_rate > 0.99
        and junk_keep_rate < 0.05
        and toxic_keep_rate < 0.15
        and squared_error < 0.03
    )


def test_content_view_learns_new_vocabulary_from_metadata_pseudo_labels(spark):
    # Each class has two vocabularies. The second is never labelled, but comes from the same source.
    rng = Random(1)

    def make_text(label, vocabulary_index):
        stem = [["junk", "spam"], ["fine", "neat"]][label][vocabulary_index]
        return " ".join(stem + rng.choice("abcdefgh") for _ in range(12))

    rows = [
        (doc_id, make_text(doc_id % 2, doc_id >= 400), f"site{doc_id % 2}", "en")
        for doc_id in range(1200)
    ]
    documents_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2, None) for doc_id in range(400)], LABELS_SCHEMA
    )
    test_df = make_df(
        spark,
        [(doc_id, make_text(doc_id % 2, 1), "new", "en") for doc_id in range(200)],
        DOCUMENTS_SCHEMA,
    )

    def compute_accuracy(exchanges):
        model = CoTrainedClassifier.fit(
            documents_df, labels_df, ["quality"], ["source"], exchanges=exchanges
        )
        is_correct = F.round(model.scores()[0]) == F.col("doc_id") % 2
        return test_df.select(is_correct.alias("right")).filter("right").count() / 200

    assert compute_accuracy(exchanges=0) < 0.7
    assert compute_accuracy(exchanges=2) > 0.95


def test_edge_case_scores_are_independent_of_partitioning_and_row_order(spark, cramped):
    rng = Random(2)
    texts = [generate_text(rng, 30) if i % 3 else "BUY!! " * 20 for i in range(1, 150)]
    rows = [
        (*row, None, "en")
        for row in with_edge_case_rows([*texts, generate_text(rng, 90_000)])
    ]
    labels = [
        (doc_id, int("BUY" not in text), None)
        for doc_id, text in enumerate(texts[:100])
    ]
    labels += [labels[1], (0, 0, 7), (None, 1, 0), (999, 1, 0)]

    def collect_scores(session, rows):
        input_dfs = make_df(session, rows, DOCUMENTS_SCHEMA), make_df(
            session, labels, LABELS_SCHEMA
        )
        scored_df = score_quality(*input_dfs, exchanges=1, most_labelled=80)
        return scored_df.orderBy("doc_id", "text").collect()

    baseline = collect_scores(spark, rows)
    reordered = collect_scores(cramped, rows[::-1])
    assert len(baseline) == len(rows) and {row.scores for row in baseline} == {"clash"}
    assert [row.quality_score for row in baseline] == pytest.approx(
        [row.quality_score for row in reordered]
    )
    assert all(
        row.keep == ("BUY" not in row.text) for row in baseline if row.text in texts
    )
    assert not any(row.keep for row in baseline if not (row.text or "").strip())


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    scored_df = score_quality(
        make_df(spark, [(1, "Text.", "a", None)], DOCUMENTS_SCHEMA), empty_labels_df
    )
    assert list(count_row_occurrences(scored_df, "quality_score", "keep")) == [
        (0.5, True)
    ]
    assert (
        score_quality(
            make_df(spark, [], DOCUMENTS_SCHEMA), empty_labels_df, exchanges=1
        ).count()
        == 0
    )


def test_fit_keeps_driver_memory_and_model_size_bounded(spark):
    rng, models = Random(3), []
    rows = [(doc_id, generate_text(rng, 200), "site", "en") for doc_id in range(100)]
    documents_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2, None) for doc_id in range(100)], LABELS_SCHEMA
    )

    def fit():
        model = CoTrainedClassifier.fit(
            documents_df, labels_df, ["quality"], ["lang"], exchanges=0
        )
        models.append(model)

    assert measure_peak_memory(fit) < 8_000_000
    assert len(pickle.dumps(models[0])) < 1_000_000
