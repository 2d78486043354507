"""Market basket analysis of products that are frequently bought together."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import ratio
from tallyhouse.functions.text import is_known
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.storage import checkpoint_to_shared_folder


def frequent_product_sets(
    lines: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 1_000,
    max_size: int = 4,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` products.

    An itemset must occur in at least ``min_baskets`` baskets and have a support of at least ``1 / support_divisor``.
    A basket is the set of known products on an order's valid lines. ``lift`` is the ratio of an itemset's
    support to the support expected if its products were bought independently.
    """
    purchases = lines.filter(F.col("is_valid") & is_known("product_id"))
    basket_items = checkpoint_to_shared_folder(
        purchases.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_baskets, math.ceil(basket_count / support_divisor)),
        max_size,
    )
    itemsets = itemsets.withColumn("support", ratio("baskets", F.lit(basket_count)))

    item_support = itemsets.filter(F.size("items") == 1).selectExpr(
        "items[0] AS item", "support AS own_support"
    )
    exploded = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(item_support, "item")
    )
    expected_support = exploded.groupBy("items", "baskets", "support").agg(
        F.product("own_support").alias("by_chance")
    )
    return expected_support.select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        "support",
        ratio("support", "by_chance").alias("lift"),
    )
