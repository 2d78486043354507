"""Recency, frequency and monetary (RFM) scoring of customers.

Customers are split into tertiles on each measure. Only the customers at the two cutoffs have to be
found; all others are scored by comparison with them, which avoids a global sort.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import filter_customer_purchases
from tallyhouse.functions.measures import alias_columns, round_to_cents
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    date_literal,
    day_of,
    days_between,
    epoch_seconds,
)
from tallyhouse.operators.ranking import with_global_rank, report_share
from tallyhouse.operators.reshape import unpivot_to_rows
from tallyhouse.operators.selection import build_bottom_k_filters
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.storage import checkpoint_to_shared_folder, stored

# Segment labels: high value, win-back, promising and ordinary (the default).
HIGH_VALUE = "重要价值客户"
WIN_BACK = "重要挽留客户"
PROMISING = "潜力客户"
ORDINARY = "一般客户"
SEGMENTS = (HIGH_VALUE, WIN_BACK, PROMISING, ORDINARY)

NEW_CUSTOMER = "new"

Rounding = Callable[[Column], Column]


def aggregate_purchase_histories(orders: DataFrame) -> DataFrame:
    """Compute ``last_order``, ``frequency`` and ``monetary`` for each customer with a dated valid order."""
    return (
        filter_customer_purchases(orders)
        .groupBy("user_id")
        .agg(*_rfm_aggregates(F.lit(True)))
    )


def with_recency(
    histories: DataFrame, whole_days: Rounding = F.floor
) -> tuple[DataFrame, int]:
    """Add ``recency_days`` to already checkpointed ``histories`` and return the result with the customer count.

    Recency is relative to the latest order across all customers, so it does not depend on the current time.
    """
    customer_count, latest_epoch = histories.agg(
        F.count("last_order"), F.max(epoch_seconds("last_order"))
    ).first()
    elapsed_days = (
        F.lit(latest_epoch).cast("long") - epoch_seconds("last_order")
    ) / SECONDS_PER_DAY
    return (
        histories.withColumn("recency_days", whole_days(elapsed_days)),
        customer_count,
    )


def score_rfm(histories: DataFrame, whole_days: Rounding = F.floor) -> DataFrame:
    """Add recency, tiers from 1 (worst) to 3, and the segment to already checkpointed ``histories``.

    Ties are broken by ``user_id``. Rows with a null ``last_order`` are excluded from the ranking.
    """
    customers, customer_count = with_recency(histories, whole_days)
    sort_keys = _tier_sort_keys()
    if customer_count < 3:
        tiers = dict.fromkeys(sort_keys, F.lit(1))
    else:
        cutoff_ranks = [1 + (customer_count - 1) * tertile // 3 for tertile in (1, 2)]
        cutoffs = [
            (sort_key, rank) for sort_key in sort_keys.values() for rank in cutoff_ranks
        ]
        cutoff_filters = build_bottom_k_filters(
            customers.filter(F.isnotnull("last_order")),
            customer_count,
            cutoffs,
            "user_id",
        )
        tiers = {
            name: F.when(within_lower_cutoff, 1)
            .when(within_upper_cutoff, 2)
            .otherwise(3)
            for name, within_lower_cutoff, within_upper_cutoff in zip(
                sort_keys, cutoff_filters[::2], cutoff_filters[1::2]
            )
        }
    return customers.select("*", *alias_columns(tiers)).withColumn(
        "segment", _assign_segment()
    )


def rfm_customers(orders: DataFrame) -> DataFrame:
    """Score and segment every customer with a dated valid order."""
    return score_rfm(checkpoint_to_shared_folder(aggregate_purchase_histories(orders)))


def rfm_customers_by_sheet(orders: DataFrame, sheet_id_col: str) -> DataFrame:
    """Compute :func:`rfm_customers` independently for each sheet identified by ``sheet_id_col``.

    There are too many cutoffs to search for individually, so this uses a distributed ranking instead.
    """
    histories = stored(
        filter_customer_purchases(orders)
        .groupBy(sheet_id_col, "user_id")
        .agg(*_rfm_aggregates(F.lit(True)))
    )
    sheet_stats = histories.groupBy(sheet_id_col).agg(
        F.count("*").alias("peers"), F.max("last_order").alias("latest")
    )
    with_sheet_stats = salted_lookup(
        histories, stored(sheet_stats), sheet_id_col, "peers", spread_by="user_id"
    )
    customers = with_sheet_stats.withColumn(
        "recency_days", days_between("last_order", "latest")
    )
    sort_keys = {
        tier: [sort_key.cast("double")] for tier, sort_key in _tier_sort_keys().items()
    }
    unpivoted = customers.select("*", unpivot_to_rows(("tier", "merit"), sort_keys))
    ranked = with_global_rank(
        unpivoted, ["merit", "user_id"], "place", within=[sheet_id_col, "tier"]
    )
    tertile = F.expr(
        "if(peers < 3, 1, greatest(1, int(ceil(3 * (place - 1) / (peers - 1)))))"
    )
    tiers = [
        F.max(F.when(F.col("tier") == tier, tertile)).alias(tier) for tier in sort_keys
    ]
    measures = ("last_order", "frequency", "monetary", "recency_days")
    return (
        ranked.groupBy(sheet_id_col, "user_id", *measures)
        .agg(*tiers)
        .withColumn("segment", _assign_segment())
    )


def rfm_segments(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute size, GMV and mean recency, frequency and spend for each segment present in ``customers``."""
    segments = customers.groupBy(*within, "segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").alias("gmv"),
        *[
            F.avg(name).alias(f"mean_{name}")
            for name in ("recency_days", "frequency", "monetary")
        ],
    )
    return segments.select(
        *within,
        "segment",
        "customers",
        "gmv",
        report_share("customers", within).alias("customer_share"),
        report_share("gmv", within).alias("gmv_share"),
        "mean_recency_days",
        "mean_frequency",
        "mean_monetary",
    )


def in_segment(segment: str | None) -> Column:
    """Return a predicate for scored customers in ``segment``; None matches all segments."""
    if segment is not None and segment not in SEGMENTS:
        raise ValueError(
            f"Unknown segment {segment!r}; choose one of {', '.join(SEGMENTS)}."
        )
    return F.lit(True) if segment is None else F.col("segment") == segment


def rank_segment_customers(customers: DataFrame, segment: str | None) -> DataFrame:
    """Filter scored customers to ``segment`` (all segments if None), then add their ``spend_rank``."""
    columns = ("last_order_day", "recency_days", "frequency", "monetary", "segment")
    members = customers.filter(in_segment(segment)).withColumn(
        "last_order_day", day_of("last_order")
    )
    members = with_global_rank(
        members.select("user_id", *columns),
        [round_to_cents("monetary").desc(), "user_id"],
        "spend_rank",
    )
    return members.select("user_id", "spend_rank", *columns)


def segment_migration(orders: DataFrame, since: date) -> DataFrame:
    """Count customer transitions from the segment based on orders before ``since`` to the current segment.

    Both purchase histories are stored in one row per customer to avoid joining the two sets of scores.
    """
    histories = filter_customer_purchases(orders).groupBy("user_id")
    histories = histories.agg(
        F.struct(*_rfm_aggregates(day_of("order_ts") < date_literal(since))).alias(
            "earlier"
        ),
        F.struct(*_rfm_aggregates(F.lit(True))).alias("present"),
    )
    previous_scores = score_rfm(
        checkpoint_to_shared_folder(histories).select("user_id", "earlier.*", "present")
    )
    from_segment = F.when(F.isnull("last_order"), NEW_CUSTOMER).otherwise(
        F.col("segment")
    )
    current_scores = score_rfm(
        previous_scores.select(
            "user_id", from_segment.alias("from_segment"), "present.*"
        )
    )
    transitions = current_scores.groupBy(
        "from_segment", F.col("segment").alias("to_segment")
    ).agg(F.count("*").alias("customers"))
    return transitions.withColumn(
        "share_of_from", report_share("customers", within=["from_segment"])
    )


def _rfm_aggregates(condition: Column) -> list[Column]:
    """Return the three RFM aggregate expressions over the orders matching ``condition``."""
    return [
        F.max(F.when(condition, F.col("order_ts"))).alias("last_order"),
        F.count(F.when(condition, F.col("order_id"))).alias("frequency"),
        F.sum(F.when(condition, F.col("amount"))).alias("monetary"),
    ]


def _tier_sort_keys() -> dict[str, Column]:
    """Return the ascending sort key for each tier column."""
    return {
        "r_tier": -F.col("recency_days"),
        "f_tier": F.col("frequency"),
        "m_tier": round_to_cents("monetary"),
    }


def _assign_segment() -> Column:
    return (
        F.when(F.expr("r_tier = 3 AND least(f_tier, m_tier) >= 2"), HIGH_VALUE)
        .when(F.expr("r_tier = 1 AND greatest(f_tier, m_tier) >= 2"), WIN_BACK)
        .when(F.expr("r_tier >= 2 AND f_tier = 1"), PROMISING)
        .otherwise(ORDINARY)
    )
