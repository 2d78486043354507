"""Validate the corpus queries on the test tables against reference SQL, brute force and held-out labels."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, statements
from tallyhouse.sources.tables import read_table
from tests.llm.test_secret_scan import brute_force
from tests.support import assert_same_rows, collect_by_key


@pytest.mark.parametrize("name", statements.names())
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        result = conn.sql(statements.load_sql(name))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)


def test_secret_findings_match_brute_force(spark, medium_dir):
    findings = collect_by_key(queries.secret_findings(spark, medium_dir), "doc_id")
    texts = collect_by_key(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    assert findings.keys() == texts.keys() and any(
        row.spans for row in findings.values()
    )
    for doc_id, row in findings.items():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in brute_force(texts[doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    ("query", "decision", "label", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "toxic", 0.95),
        (queries.quality_ratings, "selected", "quality", 0.98),
    ],
)
def test_classifier_meets_accuracy_target_on_held_out_labels(
    spark, medium_dir, query, decision, label, accuracy
):
    rows = (
        query(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row[decision] == row[label] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= accuracy


@pytest.mark.parametrize(
    "ending", ["", " copy %d"], ids=["exact copies", "near copies"]
)
def test_duplicates_of_long_toxic_text_do_not_degrade_held_out_recall(
    spark, large_dir, tmp_path, ending
):
    documents_df = read_table(spark, large_dir, "documents").select("doc_id", "text")
    labels_df = read_table(spark, large_dir, "labels").select("doc_id", "toxic")
    toxic_train_df = (
        documents_df.join(labels_df, "doc_id")
        .filter("toxic = 1")
        .filter(~queries.held_out())
    )
    longest_text = (
        toxic_train_df.orderBy(F.length("text").desc(), "doc_id").first().text
    )
    # The duplicates are synthetic test data.
    text = F.concat(F.lit(longest_text), F.format_string(ending, "doc_id"))
    duplicates_df = spark.range(10**9, 10**9 + 500).toDF("doc_id")
    documents_df.union(duplicates_df.withColumn("text", text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.union(duplicates_df.withColumn("toxic", F.lit(1))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    is_detected = [row.predicted for row in rows if row.toxic]
    assert sum(is_detected) / len(is_detected) >= 0.85
    assert not any(row.predicted for row in rows if not row.toxic)


def test_mixture_quotas_sum_to_corpus_word_count(spark, small_dir):
    word_count = sum(
        len(row.text.encode().split())
        for row in read_table(spark, small_dir, "documents").collect()
    )
    quotas = collect_by_key(queries.source_mixture(spark, small_dir), "source", "quota")
    assert sum(quotas.values()) == pytest.approx(word_count, abs=len(quotas))


def test_one_loss_span_per_non_system_turn(spark, small_dir):
    turn_count = (
        read_table(spark, small_dir, "conversations").filter("role != 'system'").count()
    )
    assert (
        sum(
            len(row.loss_spans)
            for row in queries.chat_perspectives(spark, small_dir).collect()
        )
        == turn_count
    )
