import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup
from tests.llm.support import (
    make_corpus,
    collect_doc_ids,
    get_physical_plan,
    random_text,
)

LONG_TEXT = random_text(200_000, seed=1)
EDGE_CASE_ROWS = [
    (9, "a b"),
    (-4, "a \t\r\n\x0b\x0c b"),
    (5, "a\tb"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\N{NO-BREAK SPACE}b"),
    (10, None),
    (11, ""),
    (12, " "),
    (13, "\n\n"),
    (14, "twice"),
    (14, "twice"),
    (20, LONG_TEXT),
    (21, LONG_TEXT.replace(" ", "\n")),
    (22, LONG_TEXT + "x"),
    (None, "a b"),
    *((100 + i, "the same") for i in range(300)),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("fan_in", [2, 5])
def test_edge_case_duplicate_groups_match_brute_force(
    spark, without_broadcasts, fan_in
):
    result_df = exact_dedup.find_exact_duplicates(
        make_corpus(spark, EDGE_CASE_ROWS), fan_in
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(EDGE_CASE_ROWS)


def test_dedup_preserves_columns_and_keeps_one_copy_of_identical_rows(spark):
    documents_df = make_corpus(
        spark, [(3, "x"), (2, "x"), (7, "y"), (7, "y"), (8, None)]
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert (deduplicated_df.columns, collect_doc_ids(deduplicated_df)) == (
        documents_df.columns,
        [2, 7, 8],
    )


def test_dedup_does_not_shuffle_text_when_rows_are_unique(spark):
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        make_corpus(spark, [(3, "x"), (2, "x"), (7, "y"), (None, "z")])
    )
    assert "hashpartitioning" not in get_physical_plan(
        deduplicated_df
    ) and collect_doc_ids(deduplicated_df) == [2, 7]


def test_id_shared_by_different_texts_is_not_a_digest_collision(spark):
    rows = [(1, "x"), (2, "y"), (7, "x"), (7, "y")]
    assert sorted(
        map(
            tuple, exact_dedup.find_exact_duplicates(make_corpus(spark, rows)).collect()
        )
    ) == brute_force(rows)


def leaves(spark, *rows):
    schema = "doc_id long, run int, digest binary, witness struct<length: int, checksum: long>"
    return spark.createDataFrame(rows, schema)


def test_each_merge_level_uses_one_exchange_and_one_sort(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "task_count", lambda session: 8)
    plan = get_physical_plan(exact_dedup.merge_runs(leaves(spark), fan_in=2))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (3, 3)
    assert "HashAggregate" not in plan


def test_merge_raises_on_equal_digests_with_different_text_lengths(spark):
    with pytest.raises(Exception, match="Different texts have the digest"):
        exact_dedup.merge_runs(
            leaves(spark, (1, 0, b"d", (3, 7)), (2, 5, b"d", (4, 7))), fan_in=2
        ).collect()


def test_text_comparison_detects_collision_missed_by_merges(spark, monkeypatch):
    original_digests = exact_dedup._digests
    monkeypatch.setattr(
        exact_dedup,
        "_digests",
        lambda df: original_digests(df.withColumn("text", F.lit("alike"))),
    )
    with pytest.raises(exact_dedup.DigestCollisionError, match="Document 1"):
        exact_dedup.find_exact_duplicates(make_corpus(spark, ["one", "other"]))
