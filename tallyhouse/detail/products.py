"""Product and brand sales rankings, and catalog sell-through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import valid_orders
from tallyhouse.detail.sales import ORDER_COUNT_COLUMN, sales_measures
from tallyhouse.functions.measures import ratio, round_to_cents
from tallyhouse.functions.numbers import plain_number
from tallyhouse.functions.text import is_known, product_key
from tallyhouse.operators.ranking import grand_total, with_global_rank, top
from tallyhouse.schema import CATALOG_FIELDS, ON_SALE, require_columns
from tallyhouse.storage import checkpoint_to_shared_folder

TOP_PRODUCTS = 15
TOP_BRANDS = 10


def load_catalog(listings: DataFrame) -> DataFrame:
    """Validate the catalog's columns and parse its list prices. Relisted products are not deduplicated."""
    require_columns(listings, ("row_no", *CATALOG_FIELDS), "The product list")
    return listings.withColumn("unit_price", plain_number(F.col("unit_price")))


def product_cells(orders: DataFrame) -> DataFrame:
    """Pre-aggregate valid orders by product id, using order column names, for the brand and sell-through reports."""
    product_totals = (
        valid_orders(orders).groupBy("product_id").agg(*sales_measures(orders))
    )
    return product_totals.withColumnsRenamed(
        {"gmv": "amount", "orders": ORDER_COUNT_COLUMN}
    ).withColumn("is_valid", F.lit(True))


def product_pareto(orders: DataFrame) -> DataFrame:
    """Rank all products by GMV and compute their cumulative GMV share.

    Products are grouped by normalised name and displayed with the spelling used in the most orders.
    """
    products = with_global_rank(
        _aggregate_product_sales(orders), _gmv_sort_order(), "gmv_rank", running=["gmv"]
    )
    return _with_shares(products, grand_total(products, "gmv"))


def top_products(orders: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``limit`` rows of :func:`product_pareto` without ranking every product."""
    products = checkpoint_to_shared_folder(_aggregate_product_sales(orders))
    return _with_shares(
        top(products, limit, _gmv_sort_order(), "gmv_rank", running=["gmv"]),
        grand_total(products, "gmv"),
    )


def top_products_by_sheet(
    orders: DataFrame, sheet_id_col: str, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Compute :func:`top_products` independently for each sheet identified by ``sheet_id_col``."""
    products = with_global_rank(
        _aggregate_product_sales(orders, sheet_id_col),
        _gmv_sort_order(),
        "gmv_rank",
        ["gmv"],
        within=[sheet_id_col],
    )
    sheet_totals = products.groupBy(sheet_id_col).agg(F.sum("gmv").alias("sheet_gmv"))
    return _with_shares(
        products.filter(F.col("gmv_rank") <= limit).join(sheet_totals, sheet_id_col),
        F.col("sheet_gmv"),
        sheet_id_col,
    )


def top_brands(
    orders: DataFrame, catalog: DataFrame, limit: int = TOP_BRANDS
) -> DataFrame:
    """Return the top brands by GMV, taking each product's brand from its last listing.

    Shares are relative to all valid orders, with or without a brand. Orders are aggregated by product before
    the join to avoid skew from best sellers; the output of :func:`product_cells` is joined directly.
    """
    brand_lookup = catalog.groupBy("product_id").agg(
        F.max_by("brand", "row_no").alias("brand")
    )
    product_totals = (
        orders if ORDER_COUNT_COLUMN in orders.columns else product_cells(orders)
    )
    brand_totals = product_totals.join(brand_lookup, "product_id", "left").groupBy(
        "brand"
    )
    brand_totals = checkpoint_to_shared_folder(
        brand_totals.agg(
            F.sum("amount").alias("gmv"), F.sum(ORDER_COUNT_COLUMN).alias("orders")
        )
    )
    ranked_brands = top(
        brand_totals.filter(F.isnotnull("brand")),
        limit,
        [round_to_cents("gmv").desc(), "brand"],
        "gmv_rank",
    )
    return ranked_brands.select(
        "brand",
        "gmv_rank",
        "gmv",
        "orders",
        ratio("gmv", grand_total(brand_totals, "gmv")).alias("gmv_share"),
    )


def sell_through(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with SKU counts and the share of on-sale products that sold at least once.

    The denominator comes from the catalog; deriving it from the orders would always give a rate of 1.
    """
    on_sale = F.col("on_sale")
    ordered = F.col("ordered")
    counts = _sku_presence_flags(orders, catalog).agg(
        F.count_if(on_sale).alias("on_sale_skus"),
        F.count_if(ordered).alias("skus_in_orders"),
        F.count_if(on_sale & ordered).alias("sold_skus"),
        F.count_if(~ordered).alias("unsold_skus"),
        F.count_if(~on_sale).alias("unregistered_skus"),
    )
    return counts.withColumn("sell_through_rate", ratio("sold_skus", "on_sale_skus"))


def sku_exceptions(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products that are on sale but never sold (``unsold``) or sold but not listed as on sale (``unregistered``)."""
    finding = (
        F.when(F.col("on_sale"), "unsold").otherwise("unregistered").alias("finding")
    )
    return (
        _sku_presence_flags(orders, catalog)
        .filter("on_sale != ordered")
        .select("product_id", finding)
    )


def _aggregate_product_sales(orders: DataFrame, *within: str) -> DataFrame:
    name_variants = valid_orders(orders).groupBy(*within, "product_name")
    name_variants = name_variants.agg(
        *sales_measures(orders), F.count("*").alias("uses")
    )
    return name_variants.groupBy(
        *within, product_key("product_name").alias("product_key")
    ).agg(
        F.min_by("product_name", F.struct(-F.col("uses"), "product_name")).alias(
            "product_name"
        ),
        *[F.sum(name).alias(name) for name in ("gmv", "orders", "quantity")],
    )


def _gmv_sort_order() -> list[Column]:
    return [round_to_cents("gmv").desc(), F.col("product_key")]


def _with_shares(products: DataFrame, total_gmv: Column, *within: str) -> DataFrame:
    return products.withColumn("all_gmv", total_gmv).select(
        *within,
        "product_key",
        "product_name",
        "gmv_rank",
        "gmv",
        "orders",
        "quantity",
        ratio("gmv", "all_gmv").alias("gmv_share"),
        ratio("running_gmv", "all_gmv").alias("cumulative_share"),
    )


def _sku_presence_flags(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``on_sale`` and ``ordered`` flags for each product id that was ever on sale or is in a valid order."""
    listed = catalog.filter(
        (F.col("sale_status") == ON_SALE) & F.isnotnull("product_id")
    )
    sold = valid_orders(orders).filter(is_known("product_id"))
    occurrences = listed.select("product_id", F.lit(True).alias("listed")).union(
        sold.select("product_id", F.lit(False))
    )
    return occurrences.groupBy("product_id").agg(
        F.max("listed").alias("on_sale"), (~F.min("listed")).alias("ordered")
    )
