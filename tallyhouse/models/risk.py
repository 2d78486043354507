"""Risk scores for new orders, using only features available at order time.

Models are trained on orders before a cut-off date. Orders from that date onwards are scored and returned
with their actual outcome, so the scores can be evaluated on held-out data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import has_order_timestamp, is_refund
from tallyhouse.detail.fulfilment import shipped_orders
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    date_literal,
    day_of,
    epoch_seconds,
)
from tallyhouse.models.training import with_probability
from tallyhouse.storage import checkpoint_to_shared_folder


def late_shipment_risk(orders: DataFrame, score_from: date) -> DataFrame:
    """Predict the delay probability of shipped orders with a shipping promise, placed on or after ``score_from``."""
    promised_orders = shipped_orders(orders).filter(F.isnotnull("ship_promise_days"))
    features = (
        "carrier",
        "promise",
        "category",
        "price_level",
        "unpriced",
        "on_weekend",
        "day_only",
    )
    scores = _score_orders(
        promised_orders, score_from, features, "is_late", "late_probability"
    )
    return scores.select("row_no", "carrier", "is_late", "late_probability")


def refund_risk(orders: DataFrame, score_from: date) -> DataFrame:
    """Predict the refund probability of each order placed on or after ``score_from``.

    Quantity, amount and the shipping columns are excluded to avoid target leakage: a refund overwrites them.
    """
    dated_orders = orders.filter(has_order_timestamp()).withColumn(
        "is_refund", is_refund()
    )
    features = ("channel", "category", "price_level", "unpriced", "on_weekend")
    scores = _score_orders(
        dated_orders, score_from, features, "is_refund", "refund_probability"
    )
    return scores.select("row_no", "channel", "is_refund", "refund_probability")


def _score_orders(
    orders: DataFrame,
    score_from: date,
    features: tuple[str, ...],
    label_col: str,
    output_col: str,
) -> DataFrame:
    derived_cols = {
        "is_past": day_of("order_ts") < date_literal(score_from),
        "promise": F.col("ship_promise_days").cast("string"),
        "price_level": F.round(F.log("unit_price"), 1),
        "unpriced": F.isnull(F.log("unit_price")),
        "on_weekend": F.weekday(day_of("order_ts")) >= 5,
        # Date-only timestamps default to midnight, which inflates the shipping lag.
        "day_only": epoch_seconds("order_ts") % SECONDS_PER_DAY == 0,
    }
    df = checkpoint_to_shared_folder(
        orders.withColumns(derived_cols).select(
            "row_no", "is_past", label_col, *features
        )
    )
    return with_probability(
        df.filter("is_past"), df.filter("NOT is_past"), features, label_col, output_col
    )
