"""Test routing and parsing of input files against a reference implementation that handles one file at a time."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.entry_points import analyse_files
from tallyhouse.queries import files, statements, updates
from tests.file_rules import HandedInFile
from tests.support import assert_same_rows, collect_by_key, run_sql, write_table

REFERENCE_IMPLEMENTATIONS = {
    files.route_order_files: lambda file: [file.routing()],
    files.read_detail_files: lambda file: file.records("detail"),
    files.read_order_level_files: lambda file: file.records("order_level"),
    files.upload_file_headers: HandedInFile.upload_headers,
    files.upload_file_acceptance: lambda file: [file.upload_acceptance()],
    files.read_upload_files: HandedInFile.upload_records,
}

METRIC_QUERIES = {
    "detail": (
        "order_sheet",
        """-- uses: cleaning_log, headline_kpis
        SELECT raw_rows, clean_rows, orders, gmv AS total_amount, NULL AS paid_amount
        FROM cleaning_log POSITIONAL JOIN headline_kpis""",
    ),
    "order_level": (
        "platform_orders",
        """-- uses: order_level_cleaning_log
        SELECT raw_rows, clean_rows, clean_rows - missing_order_ids AS orders,
               total_order_amount AS total_amount, total_paid_amount AS paid_amount
        FROM order_level_cleaning_log""",
    ),
}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_reference_files(data_dir):
    aliases = pq.read_table(f"{data_dir}/header_aliases.parquet").to_pylist()
    return [
        HandedInFile(file, aliases)
        for file in pq.read_table(f"{data_dir}/order_files.parquet").to_pylist()
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_file_queries_match_reference_csv_parser(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir),
        [
            row
            for file in load_reference_files(data_dir)
            for row in REFERENCE_IMPLEMENTATIONS[query](file)
        ],
    )


def test_upload_totals_are_computed_independently_per_file(spark, data_dir, tmp_path):
    sql = """-- uses: upload_analysis_run
        SELECT orders, refund_orders, refund_rate, refund_amount, gmv FROM upload_analysis_run"""
    expected = []
    for file in load_reference_files(data_dir):
        if lines := file.upload_records():
            write_table(tmp_path / str(file.file_id), "upload_lines", lines)
            (metrics,) = run_sql(
                tmp_path / str(file.file_id), statements.with_dependencies(sql)
            )
            expected.append({"file_id": file.file_id, **metrics})
    assert_same_rows(files.upload_file_totals(spark, data_dir), expected)


def test_analyse_files_publishes_clean_rows_logs_and_rejections(
    spark, awkward_dir, tmp_path
):
    output_dir = analyse_files(spark, awkward_dir, str(tmp_path)).folder
    routings = [file.routing() for file in load_reference_files(awkward_dir)]
    accepted_ids = {
        routing["file_id"]
        for routing in routings
        if routing["outcome"] in METRIC_QUERIES
    }
    assert (
        set(collect_by_key(spark.read.parquet(f"{output_dir}/cleaning_log"), "file_id"))
        == accepted_ids
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_files").select(
        *routings[0]
    )
    assert_same_rows(
        rejected_df,
        [routing for routing in routings if routing["file_id"] not in accepted_ids],
    )
    carriers_df = (
        spark.read.parquet(f"{output_dir}/detail_orders").select("carrier").distinct()
    )
    assert [row.carrier for row in carriers_df.collect()] == [None]


def test_stream_ingests_all_records_from_accepted_files(spark, data_dir):
    totals = {}
    for file in load_reference_files(data_dir):
        outcome = file.routing()["outcome"]
        record_count = len(file.records(outcome)) if outcome in METRIC_QUERIES else 0
        totals.setdefault(outcome, Counter()).update(
            files=1, total_bytes=len(file.content), records=record_count
        )
    assert_same_rows(
        updates.stream_file_intake(spark, data_dir),
        [{"outcome": key, **sums} for key, sums in totals.items()],
    )
