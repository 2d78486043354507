"""Entity resolution for products that appear under multiple ids and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import is_valid_sale
from tallyhouse.functions.measures import total
from tallyhouse.functions.text import is_known, product_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.storage import checkpoint_to_shared_folder


def product_identity_groups(orders: DataFrame) -> DataFrame:
    """Assign each known product id to a group of ids transitively linked by shared names.

    Each row includes the group's id (its smallest product id), size and total GMV.
    """
    listings = orders.filter(is_known("product_id")).groupBy(
        "product_id", "product_name"
    )
    listings = listings.agg(
        total(F.when(is_valid_sale(), F.col("amount"))).alias("gmv")
    )
    name_key = F.when(is_known("product_name"), product_key("product_name")).alias(
        "name_key"
    )
    listings = checkpoint_to_shared_folder(
        listings.select("product_id", name_key, "gmv")
    )

    # Link each id to the smallest id with the same name, which needs one edge per id instead of one per pair.
    named_listings = listings.filter(F.col("name_key") != "")
    hubs = checkpoint_to_shared_folder(
        named_listings.groupBy("name_key").agg(
            F.min("product_id").alias("hub"), F.count("*").alias("uses")
        )
    )
    edges = salted_lookup(named_listings, hubs, "name_key", "uses", "product_id")
    components = connected_components(edges.selectExpr("product_id AS a", "hub AS b"))

    products = listings.groupBy("product_id").agg(F.sum("gmv").alias("gmv"))
    members = products.join(
        components.toDF("product_id", "component"), "product_id", "left"
    )
    members = checkpoint_to_shared_folder(
        members.withColumn("component", F.coalesce("component", "product_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("gmv").alias("group_gmv"),
    )
    members_with_stats = salted_lookup(
        members,
        checkpoint_to_shared_folder(group_stats),
        "component",
        "group_size",
        "product_id",
    )
    return members_with_stats.select(
        "product_id", "group_id", "group_size", "group_gmv"
    )
