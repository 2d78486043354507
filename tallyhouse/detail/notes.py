"""Metric definitions and caveats published with the reports to make them self-contained."""

from typing import NamedTuple


class Metric(NamedTuple):
    """A summary metric's definition and the reason reported when its input is missing."""

    definition: str
    unavailable_because: str


_NO_VALID_ORDER_REASON = "The sheet has no valid order with an order id."

SUMMARY_METRICS = {
    "gmv": Metric(
        "Unit price times quantity, summed over valid orders.", _NO_VALID_ORDER_REASON
    ),
    "orders": Metric("Valid orders that have an order id.", _NO_VALID_ORDER_REASON),
    "aov": Metric("Average order value: GMV per valid order.", _NO_VALID_ORDER_REASON),
    "customers": Metric(
        "Distinct known buyers of valid orders.", _NO_VALID_ORDER_REASON
    ),
    "items_per_order": Metric("Units per valid order.", _NO_VALID_ORDER_REASON),
    "order_rate": Metric(
        "Orders per visitor, both as the channels report them in the traffic table.",
        "No traffic table with visitors was supplied.",
    ),
    "late_rate": Metric(
        "Share of shipped orders, of any status, that took more whole days to ship than promised.",
        "No dated order has a shipping time (column ship_ts).",
    ),
    "overdue_rate": Metric(
        "Share of delivered orders, of any status, that were more whole days in transit than promised.",
        "No order has both a shipping and a delivery time (columns ship_ts and delivered_ts).",
    ),
    "sell_through_rate": Metric(
        "Share of the products on sale in the product list that occur in a valid order.",
        "No product list with products on sale was supplied.",
    ),
    "repeat_rate": Metric(
        "Share of known buyers with two or more valid orders.",
        "No valid order has a known buyer (column user_id).",
    ),
}

DEFINITIONS = {
    "valid_order": "An order that is neither refunded nor cancelled and has both a price and a quantity.",
    **{name: metric.definition for name, metric in SUMMARY_METRICS.items()},
    "refund_rate": "Refunded orders as a share of all orders, valid or not.",
    "visit_rate": "Visitors per exposure.",
    "cart_rate": "Carts per visitor.",
    "share_gap": "A channel's share of GMV minus its share of exposure.",
    "rfm": "Known buyers of dated valid orders, ranked into thirds by recency, frequency and spend.",
    "top_gmv_share": "Spend of the top tenth of customers as a share of all GMV, unknown buyers included.",
    "new_customers": "Customers whose first dated valid order falls in the month.",
}

CLEANING_RULES = (
    "Each order id keeps its first row; rows without an id count as one order.",
    "Times are read in ISO, slash, compact and spreadsheet-day form; any other becomes null.",
    "Unit prices lose their yuan signs and thousands separators; other numbers must be plain.",
    "The amount is unit price times quantity; the stated amount is kept as amount_raw.",
    "Refunded and cancelled orders stay in the table, marked as not valid.",
    "A missing dimension becomes 未知, but an optional column that the sheet lacks stays null.",
)

GENERAL_LIMITATIONS = (
    "Orders without a readable price or quantity have no amount and are missing from every GMV figure.",
    "Refund and fulfilment figures count all orders and sales figures only valid ones; they do not add up.",
    "Undated orders count in the totals, but not in monthly figures or in RFM.",
    "RFM tiers are relative to the customers in this data and cannot be compared between data sets.",
    "There are no costs in the data, so nothing here measures margin, return on spend or cause and effect.",
)

TRAFFIC_NOTE = (
    "Funnel counts are as the channels report them, and need not equal the order sheet."
)
MISSING_TRAFFIC_NOTE = (
    "No traffic table was supplied, so there is no funnel and no conversion rate."
)
MISSING_CATALOG_NOTE = (
    "No product list was supplied, so there are no brands and no sell-through rate."
)

# How the reports are affected when an optional column is missing from the sheet.
MISSING_COLUMN_NOTES = {
    "category": "sales are not broken down by category",
    "ship_promise_days": "no shipment counts as late",
    "carrier": "carriers are not compared",
    "delivery_promise_days": "no delivery counts as overdue",
    "ship_ts": "there are no shipping or delivery figures",
    "delivered_ts": "there are no delivery figures",
    "refund_reason": "refunds are not broken down by reason",
}
