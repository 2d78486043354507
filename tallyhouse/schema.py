"""Field names, value labels and schema helpers for the supported exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels as they appear in the source systems.
UNKNOWN = "未知"
COMPLETED = "已完成"
REFUNDED = "已退款"
CANCELLED = "已取消"
UNPAID = "待付款"
ON_SALE = "在售"

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "*"

DETAIL_REQUIRED = (
    "order_id",
    "order_ts",
    "channel",
    "product_id",
    "product_name",
    "unit_price",
    "quantity",
    "amount",
    "user_id",
    "province",
    "status",
)
DETAIL_OPTIONAL = (
    "category",
    "ship_promise_days",
    "carrier",
    "delivery_promise_days",
    "ship_ts",
    "delivered_ts",
    "refund_reason",
)
DETAIL_FIELDS = DETAIL_REQUIRED + DETAIL_OPTIONAL
TIME_FIELDS = ("order_ts", "ship_ts", "delivered_ts")
PROMISE_FIELDS = ("ship_promise_days", "delivery_promise_days")

ORDER_LEVEL_REQUIRED = ("order_id", "order_amount", "paid_amount", "order_ts")
ORDER_LEVEL_OPTIONAL = ("province", "pay_ts", "refund_amount")
ORDER_LEVEL_FIELDS = ORDER_LEVEL_REQUIRED + ORDER_LEVEL_OPTIONAL

FUNNEL_STEPS = ("exposure", "visitors", "carts", "orders")
TRAFFIC_FIELDS = ("day", "channel", *FUNNEL_STEPS)
CATALOG_FIELDS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "unit_price",
    "sale_status",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(df: DataFrame, fields: Sequence[str], source: str) -> None:
    """Check that ``df`` has all ``fields``, raising one ``MissingColumnsError`` that lists any missing."""
    existing_columns = set(df.columns)
    missing_columns = [field for field in fields if field not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(source, missing_columns)


def with_missing_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add missing ``fields`` to ``df`` as null string columns so downstream steps get a consistent schema."""
    existing_columns = set(df.columns)
    null_columns = {
        field: F.lit(None).cast("string")
        for field in fields
        if field not in existing_columns
    }
    return df.withColumns(null_columns) if null_columns else df


def string_columns_ddl(fields: Sequence[str]) -> str:
    """Return a DDL schema that declares ``fields`` as string columns."""
    return ", ".join(f"{field} string" for field in fields)
