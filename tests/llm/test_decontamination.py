import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import ContaminationRule, find_contamination
from tests.llm.support import (
    make_corpus,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = random_text(20, seed=1)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(rows, items, rule):
    results = set()
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            size = min(len(item_words), rule.window_words)
            for window in (
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
                if item_words
            ):
                max_substitutions = min(
                    rule.substitutions, size // min(size, rule.shingle_words) - 1
                )
                starts = (
                    start
                    for start in range(len(words) - size + 1)
                    if max_substitutions or words[start] == window[0]
                )
                for start in starts:
                    if (
                        sum(a != b for a, b in zip(words[start : start + size], window))
                        <= max_substitutions
                    ):
                        matched_positions.update(range(start, start + size))
                        matched_item_ids.add(item_id)
        contaminated = bool(matched_positions) and 100 * len(
            matched_positions
        ) >= rule.percent * len(words)
        results.add(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_item_ids - {None})),
                contaminated,
            )
        )
    return sorted(results)


def found(spark, rows, items, rule):
    report = find_contamination(
        make_corpus(spark, rows), benchmark(spark, items), rule
    ).collect()
    return sorted(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in report
    )


def test_edge_case_rows_and_short_items_match_brute_force(spark):
    first_13_words = " ".join(PASSAGE.split()[:13])
    items = [
        (10, PASSAGE),
        (10, PASSAGE),
        (9, first_13_words),
        (2, "Lone"),
        (3, "Été chaud"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "no id here"), (6, "la " * 15)]
    texts = [
        None,
        "",
        "...",
        PASSAGE.upper().replace(" ", "\x00_\n"),
        " ".join(PASSAGE.split()[:12]),
        " ".join(reversed(PASSAGE.split())),
        f"{first_13_words} {random_text(247, seed=2)}",
        f"{random_text(248, seed=2)} {first_13_words}",
        "lone",
        "alone, été chaud",
        "Été: CHAUD",
        "No id here",
        "la " * 500,
        f"{random_text(100_000, seed=3)} {PASSAGE}",
    ]
    rows = [*enumerate(texts), (8, "lone")]
    report = found(spark, [*rows, (None, PASSAGE)], items, ContaminationRule())
    assert report == brute_force(rows, items, ContaminationRule())
    assert (report[6], report[7]) == (
        (6, 260, 13, (9, 10), True),
        (7, 261, 13, (9, 10), False),
    )


@pytest.mark.parametrize("substitutions", [0, 2])
def test_multi_pass_search_with_small_vocabulary_matches_brute_force(
    spark, without_broadcasts, monkeypatch, substitutions
):
    monkeypatch.setattr(decontamination, "INDEX_ROWS_PER_PASS", 20 + 40 * substitutions)
    rng = random.Random(5)
    rule = ContaminationRule(
        window_words=6, substitutions=substitutions, shingle_words=2
    )
    items = [
        (seed, random_text(rng.randrange(3, 15), seed, vocabulary=5))
        for seed in range(12)
    ]
    rows = [
        (seed, random_text(rng.randrange(80), 100 + seed, vocabulary=4))
        for seed in range(60)
    ]
    assert found(spark, rows, items, rule) == brute_force(rows, items, rule)


def test_detects_passage_shared_by_multiple_items_and_most_documents(
    spark, without_broadcasts
):
    items = [(item_id, f"{PASSAGE} {random_text(5, item_id)}") for item_id in (2, 3, 4)]
    rows = [
        (
            doc_id,
            f"{random_text(10 * doc_id, 50 + doc_id)} {PASSAGE * bool(doc_id % 4)}",
        )
        for doc_id in range(60)
    ]
    assert found(spark, rows, items, ContaminationRule()) == brute_force(
        rows, items, ContaminationRule()
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert found(spark, [(1, "two words")], [], ContaminationRule()) == [
        (1, 2, 0, (), False)
    ]


def test_index_probe_avoids_corpus_shuffle_and_tokenizes_once(spark):
    index_df = spark.createDataFrame(
        [(1, 1, 0, 13)], "prefix long, window_id long, offset int, length int"
    )
    shingles_df = decontamination.explode_corpus_shingles(
        make_corpus(spark, [PASSAGE]).select("doc_id", "text"), [3]
    )
    plan = get_physical_plan(
        decontamination.probe_prefix_index(shingles_df, F.broadcast(index_df))
    )
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("translate(") == 1
