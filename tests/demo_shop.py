"""Synthetic shop data for tests: mutually consistent tables with the data quality issues of real exports.

Every value is derived from the seed and the row ID, so a given seed produces the same data on any cluster.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import clean_orders, is_attributable
from tallyhouse.functions.measures import alias_columns
from tallyhouse.functions.times import day_of
from tallyhouse.schema import (
    CANCELLED,
    COMPLETED,
    DETAIL_FIELDS,
    ON_SALE,
    REFUNDED,
    TRAFFIC_FIELDS,
)
from tallyhouse.sinks.publication import Record, write_json
from tallyhouse.storage import checkpoint_to_shared_folder, stored
from tests.sampling import uniform_float, uniform_int, pick

YEAR = 2024
SHIPPED = "已发货"

# Relative sampling weights. June, November and December are promotion months.
STATUSES = {COMPLETED: 62, SHIPPED: 14, "待发货": 6, CANCELLED: 9, REFUNDED: 9}
MONTHS = {month: {6: 16, 11: 22, 12: 17}.get(month, 10) for month in range(1, 13)}
CHANNELS = {"Web Shop": 8, "Marketplace": 6, "App": 4, "Live Stream": 2, "Group Buy": 1}
CATEGORIES = {
    "Kitchen": 5,
    "Clothing": 5,
    "Food": 4,
    "Beauty": 3,
    "Office": 2,
    "Electronics": 1,
}
REFUND_REASONS = {"changed mind": 5, "defective": 2, "too slow": 2, "wrong item": 1}
QUANTITIES = {1: 60, 2: 24, 3: 9, 5: 5, 0: 2}
# Weights for carriers (keyed by promised days to ship) and delays (keyed by actual minus promised days).
CARRIER_PROMISES = {1: 4, 2: 5, 3: 2}
DELAYS = {-1: 40, 0: 54, 1: 4, 3: 2}

DUPLICATE_RATE = 0.03


@dataclass(frozen=True)
class DemoShop:
    """Generator for ``orders`` orders, half as many buyers and ``products`` products, the last 10% of which never sell."""

    orders: int = 3_000
    products: int = 50
    seed: int = 1

    def product_master(self, spark: SparkSession) -> DataFrame:
        """Generate the raw product master table."""
        product_columns = {
            name: column.cast("string")
            for name, column in self._product(F.col("id")).items()
        }
        columns = {
            "row_no": F.col("id") + 1,
            **product_columns,
            "sale_status": F.lit(ON_SALE),
        }
        return spark.range(self.products).select(
            *alias_columns(columns), _received_at(F.lit(f"{YEAR - 1}-12-30"))
        )

    def order_sheet(self, spark: SparkSession) -> DataFrame:
        """Generate the raw order sheet, with a few duplicate rows offset by half the sheet's length."""
        key = F.col("key")
        orders_df = spark.range(self.orders).withColumn(
            "key", F.xxhash64(F.lit(self.seed), "id")
        )
        raw_columns = _raw_export_columns(key)
        duplicate_row_no = F.when(
            uniform_float(key, "repeat") < DUPLICATE_RATE,
            (F.col("id") + self.orders // 2) % self.orders * 2 + 2,
        )
        row_no = F.explode(
            F.array_compact(F.array(F.col("id") * 2 + 1, duplicate_row_no))
        ).alias("row_no")
        string_columns = [
            raw_columns[name].cast("string").alias(name) for name in DETAIL_FIELDS
        ]
        return orders_df.withColumns(self._facts(key)).select(
            row_no, *string_columns, _received_at(F.col("day"))
        )

    def write(self, spark: SparkSession, output_dir: str) -> Record:
        """Write the three raw tables and a manifest to ``output_dir``, which must not already contain them."""
        orders_df = stored(self.order_sheet(spark), f"{output_dir}/order_sheet.parquet")
        traffic_df = stored(
            generate_matching_traffic(clean_orders(orders_df), self.seed),
            f"{output_dir}/traffic_counts.parquet",
        )
        products_df = stored(
            self.product_master(spark), f"{output_dir}/product_master.parquet"
        )
        row_counts = {
            "order_sheet": orders_df.count(),
            "traffic_counts": traffic_df.count(),
            "product_master": products_df.count(),
        }
        duplicate_count = row_counts["order_sheet"] - self.orders
        manifest = {
            "notice": "Invented data.",
            **asdict(self),
            "rows": row_counts,
            "repeats": duplicate_count,
        }
        write_json(spark, f"{output_dir}/manifest.json", manifest)
        return manifest

    def _product(self, product_index: Column) -> dict[str, Column]:
        """Derive product attributes from the product index, so orders need no join to the product master."""
        key = F.xxhash64(F.lit(self.seed), product_index)
        brand = F.format_string(
            "Brand %d", uniform_int(self.products // 4 + 1, key, "brand") + 1
        )
        return {
            "product_id": F.format_string("P%06d", product_index + 1),
            "product_name": F.format_string("%s Model %d", brand, product_index + 1),
            "category": pick(CATEGORIES, key, "category"),
            "brand": brand,
            "unit_price": F.pow(10.0, 1 + 2.5 * uniform_float(key, "price")).cast(
                "decimal(8, 1)"
            ),
        }

    def _facts(self, key: Column) -> dict[str, Column]:
        """Return the ground-truth order columns, before data quality issues are injected."""
        num_selling_products = self.products - self.products // 10
        month_start = F.make_date(F.lit(YEAR), pick(MONTHS, key, "month"), F.lit(1))
        status = pick(STATUSES, key, "status")
        return {
            **self._product(
                F.floor(F.pow(uniform_float(key, "product"), 2) * num_selling_products)
            ),
            "day": F.date_add(
                month_start,
                (uniform_float(key, "day") * F.day(F.last_day(month_start))).cast(
                    "int"
                ),
            ),
            "user_id": F.format_string(
                "U%d", uniform_int(self.orders // 2 + 1, key, "buyer")
            ),
            "status": status,
            "quantity": pick(QUANTITIES, key, "quantity")
            * F.when(status == REFUNDED, -1).otherwise(1),
            "promise": F.when(
                status.isin(COMPLETED, SHIPPED), pick(CARRIER_PROMISES, key, "carrier")
            ),
        }


def generate_matching_traffic(orders_df: DataFrame, seed: int = 1) -> DataFrame:
    """Generate raw traffic that reconciles with the cleaned ``orders_df``, covering every channel on every order date.

    Order counts come from the input. Carts, visitors and exposure are synthetic, each at least the next funnel stage.
    """
    counts_df = orders_df.filter(is_attributable()).groupBy(
        day_of("order_ts").alias("day"), "channel"
    )
    counts_df = checkpoint_to_shared_folder(counts_df.agg(F.count("*").alias("orders")))
    days = counts_df.agg(F.collect_set("day")).scalar()
    date_spine_df = counts_df.select("channel").distinct().withColumn("days", days)
    date_spine_df = date_spine_df.select(F.explode("days").alias("day"), "channel")
    traffic_df = date_spine_df.join(counts_df, ["day", "channel"], "left").fillna(
        {"orders": 0}
    )
    key = F.xxhash64(F.lit(seed), "day", "channel")
    for stage, next_stage, factor in (
        ("carts", "orders", 3),
        ("visitors", "carts", 5),
        ("exposure", "visitors", 6),
    ):
        traffic_df = traffic_df.withColumn(
            stage,
            F.ceil(
                (F.col(next_stage) + 1)
                * factor
                * (0.7 + 0.6 * uniform_float(key, stage))
            ),
        )
    return traffic_df.select(
        *[F.col(name).cast("string") for name in TRAFFIC_FIELDS],
        _received_at(F.col("day")),
    )


def _raw_export_columns(key: Column) -> dict[str, Column]:
    """Build raw export columns from the ground truth, injecting mixed formats, nulls and some incorrect totals."""

    def inject_nulls(null_rate: float, name: str, column: Column) -> Column:
        return F.when(uniform_float(key, f"lose {name}") >= null_rate, column)

    def pick_format(name: str, default: Column, *variants: Column) -> Column:
        formatted = F.array(*[column.cast("string") for column in (default, *variants)])
        return formatted[
            pick(
                {0: 6, **dict.fromkeys(range(1, len(variants) + 1), 1)},
                key,
                f"spell {name}",
            )
        ]

    def pick_date_format(name: str, day: Column) -> Column:
        return pick_format(
            name, day, F.date_format(day, "yyyy/M/d"), F.date_format(day, "yyyyMMdd")
        )

    product_name, price, promised_days, status = map(
        F.col, ("product_name", "unit_price", "promise", "status")
    )
    ship_date = F.date_add("day", promised_days + pick(DELAYS, key, "shipping"))
    delivery_date = F.when(
        status == COMPLETED,
        F.date_add(ship_date, promised_days + 2 + pick(DELAYS, key, "delivery")),
    )
    return {
        "order_id": F.format_string(f"{YEAR}%012d", F.col("id") + 1),
        "order_ts": inject_nulls(0.02, "day", pick_date_format("day", F.col("day"))),
        "channel": inject_nulls(0.01, "channel", pick(CHANNELS, key, "channel")),
        "product_id": inject_nulls(0.02, "product", F.col("product_id")),
        "product_name": pick_format(
            "name",
            product_name,
            F.upper(product_name),
            F.replace(product_name, F.lit(" ")),
        ),
        "unit_price": inject_nulls(
            0.04,
            "price",
            pick_format(
                "price", price, F.concat(F.lit("¥"), F.format_number(price, 2))
            ),
        ),
        "quantity": inject_nulls(0.02, "quantity", F.col("quantity")),
        "amount": inject_nulls(
            0.03,
            "amount",
            price * F.col("quantity") * pick({1: 39, 2: 1}, key, "wrong total"),
        ),
        "user_id": inject_nulls(0.02, "buyer", F.col("user_id")),
        "province": inject_nulls(
            0.01,
            "region",
            F.format_string(
                "Region %02d", F.ceil(F.pow(30.0, uniform_float(key, "region")))
            ),
        ),
        "status": status,
        "category": F.col("category"),
        "ship_promise_days": promised_days,
        "carrier": F.concat(F.lit("Carrier "), promised_days),
        "delivery_promise_days": promised_days + 2,
        "ship_ts": pick_date_format("shipping", ship_date),
        "delivered_ts": pick_date_format("delivery", delivery_date),
        "refund_reason": F.when(
            status == REFUNDED, pick(REFUND_REASONS, key, "reason")
        ),
    }


def _received_at(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz").alias("received_at")
