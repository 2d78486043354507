"""Test the generic operators against brute-force results, using low thresholds to exercise multi-task code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import itemsets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.key_ranges import build_key_range_filter
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.reshape import concat_columns
from tallyhouse.operators.selection import build_bottom_k_filters
from tallyhouse.operators.skew import salted_lookup, task_count
from tallyhouse.storage import checkpoint_to_shared_folder


def tied_values(count):
    """Generate (name, value) rows where a third of the rows share the same value."""
    rng = random.Random(count)
    return [
        (f"n{rng.random()}", 5 if i % 3 == 0 else rng.randrange(-20, 200))
        for i in range(count)
    ]


def test_keep_first_deduplicates_null_keys(spark):
    df = spark.createDataFrame(
        [(4, "a"), (2, "a"), (3, None), (1, None), (5, "")], "row_no int, key string"
    )
    assert {tuple(row) for row in keep_first(df, ["key"]).collect()} == {
        (2, "a"),
        (1, None),
        (5, ""),
    }


@pytest.mark.parametrize("rows_per_slice", [40, 1_000])
def test_ranks_and_running_sums_match_full_sort(spark, rows_per_slice):
    rows = tied_values(500)
    df = spark.createDataFrame(rows, "name string, value long")
    ranked_df = with_global_rank(
        df, [F.desc("value"), "name"], "rank", ["value"], rows_per_slice
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_sums = accumulate(value for _, value in sorted_rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, running_sums), 1)
    ]
    assert [tuple(row) for row in ranked_df.orderBy("rank").collect()] == expected


@pytest.mark.parametrize("sample_rows", [400, 10_000])
def test_bottom_k_filters_select_exactly_k_lowest_rows(spark, sample_rows):
    rows = tied_values(3_000)
    df = checkpoint_to_shared_folder(
        spark.createDataFrame(rows, "name string, value long")
    )
    ranks = [1, 700, 2_000, 3_000]
    conditions = build_bottom_k_filters(
        df, len(rows), [(F.col("value"), rank) for rank in ranks], "name", sample_rows
    )
    sorted_names = [name for name, _ in sorted(rows, key=lambda row: row[::-1])]
    for rank, condition in zip(ranks, conditions):
        assert {row.name for row in df.filter(condition).collect()} == set(
            sorted_names[:rank]
        )


@pytest.mark.parametrize("count", [1, 2, 401])
def test_quantiles_match_linear_interpolation(spark, count):
    values = [value for _, value in tied_values(count)]
    histogram_df = spark.createDataFrame(
        list(Counter(values).items()), "value long, times long"
    )
    probabilities = {"lowest": 0.0, "median": 0.5, "high": 0.937, "highest": 1.0}
    actual = exact_quantiles(
        histogram_df, "value", "times", probabilities, rows_per_slice=30
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_salted_lookup_splits_hot_keys_and_matches_each_row_once(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.skew.HOT_ROWS", 50)
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = shuffle_session.range(3_000).selectExpr(
        "id", "if(id < 2000, NULL, string(id % 500)) AS key"
    )
    lookup_df = (
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("uses"), F.min("id").alias("first"))
        .filter("first != 2007")
    )
    joined_df = salted_lookup(skewed_df, lookup_df, "key", "uses", "id").withColumn(
        "task", F.spark_partition_id()
    )
    actual = joined_df.collect()
    expected = [(i, 0 if i < 2000 else 2000 + i % 500) for i in range(3_000)]
    assert sorted((row.id, row.first) for row in actual) == [
        pair for pair in expected if pair[1] != 2007
    ]
    assert max(Counter(row.task for row in actual).values()) < 750


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    star = [("hub", f"s{i}") for i in range(300)]
    edges = spark.createDataFrame(
        [*chain, *star, ("x", "y"), ("y", "x"), ("alone", "alone")],
        "a string, b string",
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    expected = [
        {node for edge in edges for node in edge}
        for edges in (chain, star, [("x", "y")])
    ]
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in components)


@pytest.mark.parametrize("broadcast_sets", [0, 1_000_000])
def test_frequent_itemsets_match_brute_force_counts(spark, broadcast_sets):
    rng = random.Random(3)
    baskets = [
        set(rng.choices("abcdefghij", weights=range(10, 0, -1), k=rng.randrange(1, 7)))
        for _ in range(150)
    ]
    baskets += [{*"abcdefghijklmnopqr", f"rare {i}"} for i in range(4)]
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(sorted(basket), size)
    )
    basket_items_df = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item string",
    )
    itemsets_df = find_frequent_itemsets(
        basket_items_df, min_baskets=4, max_size=4, broadcast_sets=broadcast_sets
    )
    actual = {tuple(row["items"]): row.baskets for row in itemsets_df.collect()}
    assert actual == {
        items: count for items, count in support_counts.items() if count >= 4
    }


def test_concat_columns_preserves_nulls(spark):
    left_df = spark.sql("SELECT 1 AS a, double(NULL) AS b")
    right_df = spark.sql("SELECT 'x' AS c")
    assert concat_columns(left_df, right_df).first().asDict() == {
        "a": 1,
        "b": None,
        "c": "x",
    }


def test_large_basket_is_replicated_at_most_once_per_task(spark):
    basket_items_df = spark.range(1_000).selectExpr("0 AS basket", "id AS item")
    shards_df = itemsets._shard_baskets(
        basket_items_df, basket_items_df.selectExpr("item", "item AS code")
    )
    assert 1 < shards_df.count() <= task_count(spark)


def test_ranks_and_running_sums_reset_per_group_across_partitions(spark):
    rows = [
        (None if value == 5 else value % 4, name, value)
        for name, value in tied_values(300)
    ]
    df = spark.createDataFrame(rows, "team int, name string, value int")
    actual = (
        with_global_rank(
            df, ["name"], "place", ["value"], rows_per_slice=40, within=["team"]
        )
        .orderBy("name")
        .collect()
    )
    assert len(actual) == len(rows)
    for team in (None, 0, 1, 2, 3):
        team_rows = [row for row in actual if row.team == team]
        assert [row[3:] for row in team_rows] == list(
            enumerate(accumulate(row.value for row in team_rows), start=1)
        )


def test_key_range_filter_covers_target_keys_and_excludes_gaps(spark):
    target_keys = [
        None,
        "",
        *(f"{prefix}{i:04}" for prefix in ("A24", "Z25") for i in range(500)),
    ]
    keys_df = spark.createDataFrame(
        zip([*target_keys, "A230000", "M240000", "Z260000"]), "key string"
    )
    condition = build_key_range_filter(
        spark.createDataFrame(zip(target_keys), "key string"), "key", max_ranges=5
    )
    assert {row.key for row in keys_df.filter(condition).collect()} == set(target_keys)
