"""Tests for the quality and toxicity classifiers. The insults are made-up placeholder words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import linear, quality, toxicity
from tallyhouse.storage import stored
from tests.llm.support import (
    make_corpus,
    collect_doc_ids,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key

INSULTS = ("grobnik", "snarvel", "plonkish")


def labels(spark, label_column, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"doc_id long, {label_column} int")
    )


def make_graded_text(grade, seed):
    words = random_text(
        random.Random(seed).randrange(20, 200), seed, vocabulary=500
    ).split()
    num_uppercase = len(words) * (2 - grade) // 2
    return " ".join(
        [f"{word.upper()}!!" for word in words[:num_uppercase]] + words[num_uppercase:]
    )


def test_sharded_quality_model_predicts_grades_of_unseen_texts(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(linear, "SHARD_BYTES", 100_000)
    texts = [make_graded_text(doc_id % 3, doc_id) for doc_id in range(360)]
    edge_case_rows = [
        (400, None),
        (401, ""),
        (402, random_text(200_000, 1, vocabulary=500)),
        (403, "x"),
        (403, "x"),
        (None, "x"),
    ]
    documents_df = make_corpus(spark, [*enumerate(texts), *edge_case_rows])
    label_rows = [(doc_id, doc_id % 3) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (999, 0),
        (None, 0),
    ]
    model = quality.fit_quality(
        documents_df, labels(spark, "grade", label_rows), grades=3
    )
    assert model.thresholds[0] < model.thresholds[1]

    rows = quality.score_quality(documents_df, model, min_grade=2).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert [round(rows_by_id[doc_id].expected_grade) for doc_id in range(300, 360)] == [
        0,
        1,
        2,
    ] * 20
    assert (
        rows_by_id[402].selected
        and rows_by_id[400][1:] == rows_by_id[401][1:]
        and len(rows) == 365
    )

    selected_df = quality.filter_by_quality(documents_df, model, min_grade=2)
    assert (selected_df.columns, collect_doc_ids(selected_df)) == (
        documents_df.columns,
        sorted(r.doc_id for r in rows if r.selected),
    )
    assert get_physical_plan(selected_df).count("ArrowEvalPython") == 1


def test_detects_insults_in_unseen_forms_and_at_end_of_long_texts(spark):
    def make_text(doc_id):
        insult = (
            f" {INSULTS[doc_id % 3]}{'aeiou'[doc_id % 5]}" if doc_id % 4 == 0 else ""
        )
        return random_text(40, doc_id, vocabulary=300) + insult

    long_text = random_text(200_000, seed=1)
    unseen_rows = [
        (500, "w1 GROBNIKS"),
        (501, f"{long_text} snarvelled"),
        (502, long_text),
        (503, None),
        (504, ""),
        (504, ""),
    ]
    documents_df = make_corpus(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            *unseen_rows,
            (None, "grobnik"),
        ],
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (2, 5),
        (503, 0),
        (999, 1),
    ]
    model = toxicity.fit_toxicity(documents_df, labels(spark, "toxic", label_rows))
    scores_df = toxicity.score_toxicity(documents_df, model)
    assert collect_doc_ids(scores_df.filter("score >= 0.5")) == [
        *range(0, 400, 4),
        500,
        501,
    ]
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == 406


def test_detects_rare_insult_despite_many_stronger_ngrams(spark):
    words = random_text(4_000, seed=1, vocabulary=10**9).split()
    long_toxic_texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(20)
    ]
    insult_texts = [
        f"{random_text(40, seed, vocabulary=300)} grobnik" for seed in range(12)
    ]
    non_toxic_texts = [
        random_text(4_000, seed) if seed % 2 else random_text(40, seed, vocabulary=300)
        for seed in range(100, 300)
    ]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id < 32)) for doc_id in range(232)]
    )
    string_ids = {"doc_id": F.format_string("text-%d", "doc_id")}
    model = toxicity.fit_toxicity(
        make_corpus(
            spark, long_toxic_texts + insult_texts + non_toxic_texts
        ).withColumns(string_ids),
        labels_df.withColumns(string_ids),
    )
    unseen_text = random_text(40, seed=999, vocabulary=300)
    scores_df = toxicity.score_toxicity(
        make_corpus(spark, [f"{unseen_text} grobnik", unseen_text]), model
    )
    assert collect_doc_ids(scores_df.filter("score >= 0.5")) == [0]
    assert len(model.weights) > 50_000


def test_merges_near_duplicates_with_same_label_preserving_all_words(
    spark, without_broadcasts
):
    text = random_text(200, seed=1)
    rows = [
        (1, f"{text} grobnik", 1),
        (2, f"{text} grobnik", 1),
        (3, f"{text}\nsnarvel", 1),
        (4, text, 0),
    ]
    rows += [(5, "twice", 0), (5, "twice", 0), (6, "alone", 0), (7, "", 0), (7, "", 1)]
    examples_df = stored(
        spark.createDataFrame(rows, "doc_id long, text string, grade int")
    )
    merged_rows = (
        toxicity.deduplicate_examples(examples_df, stored)
        .sort("doc_id", "grade")
        .collect()
    )
    assert [(row.doc_id, row.grade, set(row.text.split())) for row in merged_rows] == [
        (1, 0, set(text.split())),
        (1, 1, {*text.split(), "grobnik", "snarvel"}),
        (5, 0, {"twice"}),
        (6, 0, {"alone"}),
        (7, 0, set()),
        (7, 1, set()),
    ]


def test_ngrams_respect_word_boundaries_and_count_once_per_document(spark, monkeypatch):
    text = "Ab ab abcdefghij é"
    padded_words = [f" {word} " for word in text.lower().split()]
    ngrams = {
        word[start : start + size]
        for word in padded_words
        for size in range(3, 9)
        for start in range(len(word) - size + 1)
    }
    examples_df = spark.createDataFrame(
        [(1, text), (0, text), (0, text), (0, "")], "grade int, text string"
    )
    monkeypatch.setattr(toxicity, "_PIECE_CHARACTERS", 4)
    monkeypatch.setattr(toxicity, "_GRAMS_PER_COUNT", 10)
    assert [
        row[1:] for row in toxicity.count_ngrams(examples_df.coalesce(1)).collect()
    ] == [(2, 1)] * len(ngrams)


@pytest.mark.parametrize("values", [[], [(0, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_toxic_training_examples(spark, values):
    documents_df = make_corpus(spark, ["some text", None])
    model = toxicity.fit_toxicity(documents_df, labels(spark, "toxic", values))
    assert (
        max(
            collect_by_key(
                toxicity.score_toxicity(documents_df, model), "doc_id", "score"
            ).values()
        )
        < 0.5
    )
    assert toxicity.score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "values", [[], [(1, 2)]], ids=["no ratings", "one empty example"]
)
def test_selects_all_documents_without_low_quality_training_examples(spark, values):
    documents_df = make_corpus(spark, ["some text", None])
    model = quality.fit_quality(documents_df, labels(spark, "grade", values), grades=3)
    assert collect_doc_ids(quality.filter_by_quality(documents_df, model)) == [0, 1]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    row_lengths = [3, 0, 2, 4, 1, 0]
    matrix = linear._SparseRowMatrix(
        row_lengths, np.arange(10) % 5, rng.normal(size=10)
    )
    objective = linear._build_objective(
        matrix, np.array([0, 1, 2, 3, 1, 3]), 5, penalty=0.3, prior_threshold=-1.0
    )
    params = rng.normal(size=8)
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)
    assert objective(linear.minimise(objective, params))[1] == pytest.approx(
        np.zeros(8), abs=1e-2
    )
