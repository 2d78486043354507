import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    solve_exponent,
)
from tests.llm.support import make_corpus

SIZES = np.array([9_000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_matches_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, ONE_EACH, MixtureConfig(entropy=0.8, max_epochs=100))
    )
    assert -(source_weights @ np.log(source_weights)) == pytest.approx(
        0.8 * math.log(3)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, ONE_EACH, MixtureConfig(entropy=1, max_epochs=3))
    )
    assert max(source_weights * SIZES.sum() / SIZES) == pytest.approx(3)


def test_keeps_natural_weights_when_targets_are_met_and_rejects_infeasible_budget():
    assert solve_exponent(SIZES, ONE_EACH, MixtureConfig(entropy=0.1)) == 1
    assert solve_exponent(SIZES[:1], ONE_EACH[:1], MixtureConfig(entropy=1)) == 1
    with pytest.raises(ValueError, match="cannot be drawn"):
        solve_exponent(SIZES, ONE_EACH, MixtureConfig(budget=40_001))


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(
    spark, without_broadcasts
):
    sources = ["web"] * 900 + ["books"] * 150 + ["code"] * 30
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig(entropy=0.8, block_tokens=40)
    samples = (
        plan_mixture(make_corpus(spark, rows), config)
        .orderBy("step", "source_offset")
        .collect()
    )
    repartitioned_plan_df = plan_mixture(
        make_corpus(spark, rows[::-1]).repartition(5), config
    )
    assert samples == repartitioned_plan_df.orderBy("step", "source_offset").collect()
    assert sum({row.source: row.quota for row in samples}.values()) == pytest.approx(
        5 * len(rows), abs=2
    )

    for source in set(sources):
        source_samples = [row for row in samples if row.source == source]
        offsets = [0, *accumulate(row.n_tokens for row in source_samples)]
        assert [row.source_offset for row in source_samples] == offsets[:-1]
        assert offsets[-2] < source_samples[0].quota <= offsets[-1]
        counts_by_id = Counter(row.doc_id for row in source_samples)
        sample_counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert (
            max(sample_counts) - min(sample_counts) <= 1
            and max(sample_counts) <= config.max_epochs
        )
        first_half_count = sum(
            row.source == source for row in samples[: len(samples) // 2]
        )
        assert first_half_count / len(source_samples) == pytest.approx(0.5, abs=0.1)
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in samples if (row.source, row.epoch) == ("books", epoch)]
        for epoch in (0, 1)
    )
    assert (
        second_epoch_ids
        and first_epoch_ids[: len(second_epoch_ids)] != second_epoch_ids
    )


def test_samples_edge_case_rows_by_token_count(spark):
    rows = [
        (1, "a b", None),
        (2, None, "x"),
        (3, " ", "x"),
        (4, "c", "x"),
        (4, "c", "x"),
        (None, "d", "x"),
    ]
    documents_df = make_corpus(spark, [*rows, (5, "e " * 200_000, "y")])
    samples = (
        plan_mixture(documents_df, MixtureConfig(entropy=0))
        .select("doc_id", "source", "n_tokens")
        .collect()
    )
    assert sorted(map(tuple, samples)) == [(1, "", 2), (4, "x", 1), (5, "y", 200_000)]


def test_mixing_preserves_columns_and_accepts_custom_token_count(spark):
    documents_df = make_corpus(spark, ["one", "three"])
    mixed_df = mix_documents(
        documents_df, MixtureConfig(budget=16), tokens=F.length("text")
    )
    assert sorted(mixed_df.columns) == sorted([*documents_df.columns, "source_offset"])
    assert sorted(mixed_df.select("text", "epoch").collect()) == [
        ("one", 0),
        ("one", 1),
        ("three", 0),
        ("three", 1),
    ]
