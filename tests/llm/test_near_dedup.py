import math
import random
import re
import string
from itertools import combinations

import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.near_dedup import SimilarityRule, find_near_duplicates
from tallyhouse.llm.sketches import max_sketch_mismatches
from tests.llm.support import make_corpus, random_text

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, shingle_words, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def found(spark, rows, rule):
    return sorted(
        map(tuple, find_near_duplicates(make_corpus(spark, rows), rule).collect())
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(40)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate clusters near the threshold, a transitive chain, pairs exactly at the threshold, and partial overlaps."""
    rng, texts = random.Random(3), []
    for seed, words in enumerate([12, 40, 110, 150, 600, 3_000]):
        texts += [
            apply_random_edits(
                random_text(words, seed), rng.randrange(words // 12 + 1), rng
            )
            for _ in range(14)
        ]
    chain_words = random_text(700, seed=20).split()
    texts += [" ".join(chain_words[start : start + 300]) for start in range(0, 400, 25)]
    for seed, size in enumerate([5, 100, 1_000], start=30):
        words = random_text(size + 1, seed, vocabulary=10**9).split()
        texts += [
            " ".join(words),
            " ".join(words[: size * 4 // 5 + 1]),
            " ".join(words[size // 5 + 1 :]),
        ]
    texts += [
        f"{random_text(60, seed=40)} {random_text(rng.randrange(3, 30), seed)}"
        for seed in range(100, 140)
    ]
    texts += [
        random_text(rng.randrange(2, 9), seed, vocabulary=3) for seed in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_with_small_block_size(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 4)
    rows = make_near_duplicate_texts()
    assert found(spark, rows, SimilarityRule(shingle_words=2)) == brute_force(rows, 2)


def test_edge_cases_match_brute_force_with_default_rule(spark):
    long_text = random_text(100_000, seed=1)
    suffix = random_text(40_000, seed=2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "Été",
        "été",
        "a b c",
        "a\tb\x0bc",
        "a b c",
        long_text,
        f"{long_text} tail",
    ]
    rows = [
        *enumerate([*texts, f"{long_text} {suffix}"]),
        (50, "twice"),
        (50, "twice"),
        (-1, "a b c"),
    ]
    assert found(spark, [*rows, (None, "one")], SimilarityRule()) == brute_force(
        rows, 5
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_exact_overlaps = near_dedup.exact_overlaps

    def spy_exact_overlaps(pairs_df, shingle_words):
        pair_counts.append(pairs_df.count())
        return original_exact_overlaps(pairs_df, shingle_words)

    monkeypatch.setattr(near_dedup, "exact_overlaps", spy_exact_overlaps)
    rows = [
        (doc_id, f"{random_text(300, seed=1)} edition{doc_id}") for doc_id in range(600)
    ]
    assert {
        component for _, _, component, _ in found(spark, rows, SimilarityRule())
    } == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_mismatch_limit_is_smallest_that_meets_false_negative_rate():
    def binomial_tail(mismatches):
        return sum(
            math.comb(128, n) * 0.2**n * 0.8 ** (128 - n)
            for n in range(mismatches + 1, 129)
        )

    max_mismatches = max_sketch_mismatches(128, 0.8, 1e-6)
    assert binomial_tail(max_mismatches) <= 1e-6 < binomial_tail(max_mismatches - 1)


@pytest.mark.parametrize(
    "settings", [{"percent": 0}, {"shingle_words": 0}, {"sketch_size": 4}]
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError):
        SimilarityRule(**settings)
