"""Frequent itemset mining by pattern growth, up to a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, similar baskets make it enumerate exponentially
many subsets. Here itemsets grow by one item per level, and only along frequent extensions.
Counts are aggregated map-side, so an itemset is not shuffled once per basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.skew import (
    BROADCAST_ROWS,
    salted_lookup,
    repartition_for_compute,
    task_count,
)
from tallyhouse.storage import stored

# Larger baskets are replicated across tasks, each of which grows itemsets from a subset of the starting items.
_FIRST_ITEMS_PER_TASK = 16


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    broadcast_sets: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the sorted ``items`` and support count (``baskets``) of each itemset in at least ``min_baskets`` baskets.

    ``basket_items`` has one row per distinct ``basket`` and ``item``. It is read twice and should be
    checkpointed. Infrequent items are dropped before baskets are assembled, so basket size is bounded by
    the number of frequent items. Baskets that are then identical are stored once, with a weight.

    Levels with at most ``broadcast_sets`` frequent itemsets use a broadcast join. Larger levels use a
    salted shuffle join, which spreads the branches of a hot prefix across many tasks.
    """
    singletons = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    singletons = stored(with_global_rank(singletons, ["item"], "code"))
    shards = stored(_shard_baskets(basket_items, singletons))
    first_items = shards.select(
        "*", F.posexplode("rest").alias("place", "code")
    ).filter("place % shares = share")
    branches = _extend_prefixes(first_items.withColumn("prefix", F.slice("rest", 1, 0)))

    levels = [singletons.select(F.array("code").alias("codes"), "baskets")]
    for _ in range(2, max_size + 1):
        candidates = branches.select(
            "prefix", F.explode("rest").alias("code"), "weight"
        ).groupBy("prefix", "code")
        frequent = stored(
            candidates.agg(F.sum("weight").alias("baskets")).filter(
                F.col("baskets") >= min_baskets
            )
        )
        levels.append(
            frequent.select(
                F.array_append("prefix", F.col("code")).alias("codes"), "baskets"
            )
        )
        by_prefix = frequent.groupBy("prefix")
        extensions = by_prefix.agg(
            F.collect_list("code").alias("extensions"),
            F.sum("baskets").alias("occurrences"),
        )
        if frequent.count() <= broadcast_sets:
            extended = branches.join(F.broadcast(extensions), "prefix")
        else:
            extended = salted_lookup(
                branches, stored(extensions), "prefix", "occurrences", spread_by="rest"
            )
        pruned = extended.select(
            "prefix", F.array_intersect("rest", "extensions").alias("rest"), "weight"
        )
        branches = _extend_prefixes(
            pruned.select("*", F.posexplode("rest").alias("place", "code"))
        )

    members = (
        union_by_name(levels)
        .withColumn("code", F.explode("codes"))
        .join(singletons.select("code", "item"), "code")
    )
    decoded = members.groupBy("codes", "baskets").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return decoded.select("items", "baskets")


def _shard_baskets(basket_items: DataFrame, singletons: DataFrame) -> DataFrame:
    """Encode the distinct baskets as sorted item codes and replicate each once per shard (``share``)."""
    baskets = (
        basket_items.join(singletons, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
    )
    num_shards = F.least(
        F.ceil(F.size("rest") / _FIRST_ITEMS_PER_TASK),
        F.lit(task_count(basket_items.sparkSession)),
    )
    shards = baskets.select(
        "*",
        num_shards.alias("shares"),
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("share"),
    )
    return repartition_for_compute(shards, "rest", "share")


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Append ``code`` to ``prefix`` and trim ``rest`` to the items after ``place``, dropping rows with none left."""
    return candidates.filter(F.col("place") + 1 < F.size("rest")).select(
        F.array_append("prefix", F.col("code")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
