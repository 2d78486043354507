"""CSV exports of customer segments and uploaded line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.rfm import rfm_customers, rank_segment_customers
from tallyhouse.plans.outcome import RunResult
from tallyhouse.schema import DETAIL_FIELDS, PROMISE_FIELDS, TIME_FIELDS, UNKNOWN
from tallyhouse.sinks.publication import Publication
from tallyhouse.upload.cleaning import deduplicate_lines
from tallyhouse.views import View


def export_segment(orders: DataFrame, segment: str, output_dir: str) -> RunResult:
    """Export an RFM segment's customers by descending spend. The output files sort in the same order."""
    customers_df = rank_segment_customers(rfm_customers(orders), segment)
    with Publication(orders.sparkSession, output_dir) as publication:
        publication.csv("customers_csv", customers_df.orderBy("spend_rank"))
    return RunResult(publication.folder, customers_df)


def export_upload_view(upload_df: DataFrame, view: View, output_dir: str) -> RunResult:
    """Export the deduplicated line items matching the view's date range and channels, and read them back.

    Undated lines pass any date filter, and an empty channel selection exports no rows. Time and promise fields
    keep the merchant's original text and blanks are preserved, so the export can be re-uploaded.
    """
    lines_df = (
        deduplicate_lines(upload_df)
        .withColumn("shown_channel", F.col("channel"))
        .fillna(UNKNOWN, "shown_channel")
    )
    source_cols = {
        "amount": "stated_amount",
        **{name: f"{name}_text" for name in (*TIME_FIELDS, *PROMISE_FIELDS)},
    }
    output_cols = [
        F.col(source_cols.get(name, name)).alias(name) for name in DETAIL_FIELDS
    ]
    filtered_df = lines_df.filter(view.keeps("shown_channel", undated=True)).select(
        "row_no", *output_cols
    )
    with Publication(upload_df.sparkSession, output_dir) as publication:
        exported_df = publication.csv("lines_csv", filtered_df, quote_all=True)
    return RunResult(publication.folder, exported_df)
