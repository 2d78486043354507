"""Stored tables end up the same whatever the order of arrival, the batches, and the interruptions."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.plans.loads import ChangedDeliveryError, order_table, product_table
from tallyhouse.queries import statements
from tallyhouse.schema import MissingColumnsError
from tallyhouse.sinks.batch_tables import BatchTable
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.customers import CustomerTotals
from tallyhouse.streaming.intake import FileIntake
from tallyhouse.streaming.ledger import OrderLedger
from tallyhouse.streaming.orders import CleanOrders, QualityMonitor
from tallyhouse.streaming.totals import (
    ChannelDailyGmv,
    LateShipmentAlerts,
    TrafficConservation,
)
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    make_dataframe,
    order_rows,
    run_sql,
    sheet,
    write_table,
)

JOBS = {
    CleanOrders: "clean_orders",
    QualityMonitor: "stream_quality_monitor",
    ChannelDailyGmv: "stream_channel_daily_gmv",
    CustomerTotals: "stream_customer_totals",
    LateShipmentAlerts: "stream_late_shipment_alerts",
    TrafficConservation: "stream_traffic_conservation",
}


def catch_up(spark, job, folder):
    """Start a new instance of the job, as after a restart, and feed it one file per batch."""
    tables = (
        ["traffic_counts", "order_sheet"]
        if job is TrafficConservation
        else ["order_sheet"]
    )
    streams = [
        stream_table(spark, str(folder / "in"), table, files_per_batch=1)
        for table in tables
    ]
    return job(spark, str(folder / "job")).catch_up(*streams)


def run_with_crash_after_each_write(patch, run):
    """Run a job that stops each time a table has taken a batch, starting it again until it gets through."""
    apply = BatchTable.apply

    def apply_and_stop(table, batch, rows):
        if apply(table, batch, rows):
            raise RuntimeError("stopped for the test")
        return False

    patch.setattr(BatchTable, "apply", apply_and_stop)
    for stops in range(10):
        try:
            result = run()
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
        else:
            assert stops > 0
            return result
    pytest.fail("The job keeps writing the same batches.")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_with_shuffled_batches_and_stops_equals_the_batch_result(
    spark, tmp_path, monkeypatch, job
):
    tables = awkward_data.tables()

    def deliver(part):
        for name in ("order_sheet", "traffic_counts"):
            write_table(tmp_path / "in", name, tables[name][part::3])

    deliver(0)
    deliver(1)
    catch_up(spark, job, tmp_path)
    deliver(2)
    result = run_with_crash_after_each_write(
        monkeypatch, lambda: catch_up(spark, job, tmp_path)
    )
    assert_same_rows(
        result, run_sql(tmp_path / "in", statements.load_statement(JOBS[job]))
    )


@pytest.mark.parametrize(
    "job", [ChannelDailyGmv, CustomerTotals, LateShipmentAlerts, TrafficConservation]
)
def test_results_are_withdrawn_when_earlier_rows_displace_all_their_orders(
    spark, tmp_path, job
):
    late = {"carrier": "Snail", "ship_promise_days": "1", "ship_ts": "2024-01-09"}
    write_table(tmp_path / "in", "traffic_counts", [])
    write_table(
        tmp_path / "in",
        "order_sheet",
        order_rows(*[{**late, "row_no": 100 + n} for n in range(5)]),
    )
    assert catch_up(spark, job, tmp_path).count() == 1
    write_table(
        tmp_path / "in",
        "order_sheet",
        order_rows(*[{"order_ts": None, "user_id": None}] * 5),
    )
    assert catch_up(spark, job, tmp_path).count() == 0


def test_a_stream_over_a_sheet_without_required_columns_does_not_start(spark, tmp_path):
    sheet(spark, {}).drop("status").write.parquet(f"{tmp_path}/order_sheet.parquet")
    with pytest.raises(MissingColumnsError, match="status"):
        stream_table(spark, str(tmp_path), "order_sheet")


def test_a_stream_may_start_before_any_file_has_arrived(spark, tmp_path):
    (tmp_path / "in" / "order_sheet.parquet").mkdir(parents=True)
    assert catch_up(spark, ChannelDailyGmv, tmp_path).isEmpty()
    write_table(tmp_path / "in", "order_sheet", order_rows({}))
    assert collect_by_key(
        catch_up(spark, ChannelDailyGmv, tmp_path), "channel", "gmv"
    ) == {"shop": 100}


def test_file_intake_stores_each_file_once_across_a_stop(spark, tmp_path, monkeypatch):
    files = awkward_data.file_tables()["order_files"]
    aliases = HeaderAliases.built_in(spark)
    for part in range(2):
        write_table(tmp_path, "order_files", files[part::2])

    def take_in(folder, files_per_batch):
        stream = stream_table(spark, str(tmp_path), "order_files", files_per_batch)
        return FileIntake(spark, str(tmp_path / folder), aliases).catch_up(stream)

    at_once = collect_dicts(take_in("at once", 2))
    assert_same_rows(
        run_with_crash_after_each_write(monkeypatch, lambda: take_in("interrupted", 1)),
        at_once,
    )


def test_a_delivery_counts_once_and_a_lower_row_number_replaces(spark, tmp_path):
    first = sheet(
        spark, {"row_no": 5, "status": "已退款", "received_at": datetime(2024, 1, 9)}
    )
    second = sheet(spark, {"row_no": 2, "received_at": datetime(2024, 5, 1)})
    for name, delivery in [("january", first), ("may", second), ("january", first)]:
        order_table(spark, str(tmp_path)).load(name, delivery)
    (order,) = order_table(spark, str(tmp_path)).table.read().collect()
    assert (order.row_no, order.is_valid) == (2, True)
    assert (order.times_seen, order.first_received_at) == (2, datetime(2024, 1, 9))


def test_the_last_listing_wins_as_a_whole_even_if_it_arrived_first(spark, tmp_path):
    listings = [
        {
            "row_no": 8,
            "product_id": "P1",
            "unit_price": "¥5",
            "received_at": datetime(2024, 3, 31, 23, 59),
        },
        {
            "row_no": 3,
            "product_id": "P1",
            "unit_price": "4",
            "brand": "Old",
            "received_at": datetime(2024, 4, 1),
        },
    ]
    for _ in range(2):
        products = product_table(spark, str(tmp_path))
        (product,) = products.load_by_quarter(
            make_dataframe(spark, "product_master", listings)
        ).collect()
        assert (
            product.row_no,
            product.brand,
            product.unit_price,
            product.listings,
        ) == (8, None, None, 2)
    assert [batch[:6] for batch in products.table.applied_batches()] == [
        "2024Q1",
        "2024Q2",
    ]


def make_counts(spark, *keys):
    return spark.createDataFrame([(key, 1) for key in keys], "key string, seen long")


def make_counts_table(spark, folder, **options):
    def add_up(rows):
        return rows.groupBy("key").agg(F.sum("seen").alias("seen"))

    return BatchTable(spark, str(folder), make_counts(spark).schema, add_up, **options)


def test_an_interrupted_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.apply("one", make_counts(spark, "a"))
    with pytest.raises(Exception, match="stopped for the test"):
        table.apply(
            "two",
            make_counts(spark, "a", "b").withColumn(
                "seen", F.raise_error("stopped for the test").cast("long")
            ),
        )
    assert collect_by_key(table.read(), "key", "seen") == {"a": 1}
    table.apply("two", make_counts(spark, "a", "b"))
    assert collect_by_key(table.read(), "key", "seen") == {"a": 2, "b": 1}


def test_compaction_shortens_reads_without_forgetting_batches(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, fan_in=3)
    for batch in [0, 1, 2, 3, 0, 2]:
        table.apply(batch, make_counts(spark, "a", None))
    assert collect_by_key(table.read(), "key", "seen") == {"a": 4, None: 4}
    assert collect_by_key(
        table.read(matching=make_counts(spark, None).select("key")), "key", "seen"
    ) == {None: 4}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_leaves_older_and_larger_folders_alone(spark, tmp_path):
    for batch in range(7):
        make_counts_table(spark, tmp_path, fan_in=2).apply(
            batch, make_counts(spark, "a")
        )
    rows = make_counts_table(spark, tmp_path).read()
    assert collect_by_key(rows, "key", "seen") == {"a": 7}
    assert {Path(file).parent.name[7:] for file in rows.inputFiles()} == {
        "last-4",
        "last-2",
        "batch-6",
    }


def test_the_millionth_folder_is_read(spark, tmp_path):
    make_counts(spark, "a").write.parquet(f"{tmp_path}/999999-batch-0")
    assert make_counts_table(spark, tmp_path).apply(1, make_counts(spark, "a"))
    table = make_counts_table(spark, tmp_path)
    assert (table.applied_batches(), collect_by_key(table.read(), "key", "seen")) == (
        ["0", "1"],
        {"a": 2},
    )


def test_a_quarter_that_has_grown_is_topped_up_and_one_that_has_changed_is_refused(
    spark, tmp_path
):
    def load(*changes):
        orders = order_table(spark, str(tmp_path)).load_by_quarter(
            sheet(spark, *changes)
        )
        return collect_by_key(orders, "order_id", "times_seen")

    assert load({}) == {"O1": 1}
    assert load({}, {}) == load({}, {}) == {"O1": 1, "O2": 1}
    with pytest.raises(ChangedDeliveryError, match="2024Q2"):
        load({"quantity": "2"}, {}, {})
    with pytest.raises(ValueError, match="no quarter"):
        load({}, {}, {"received_at": None})


@pytest.mark.parametrize("price", ["20240101000000000041", "9e17", "1e308"])
def test_a_huge_amount_that_is_displaced_leaves_no_trace(spark, tmp_path, price):
    job = ChannelDailyGmv(spark, str(tmp_path))
    mistyped = sheet(
        spark,
        {"row_no": 9, "unit_price": price, "quantity": "1.1"},
        {"unit_price": "10"},
    )
    for batch, rows in enumerate([mistyped, sheet(spark, {"unit_price": "19.9"})]):
        job.apply_batch(job.transform(rows), batch)
    assert collect_by_key(job.result(), "valid_orders", "gmv") == {2: 29.9}


def test_a_lookup_reads_as_little_of_a_history_ten_times_as_long(spark, tmp_path):
    def orders(first, last):
        numbers = spark.range(first, last).selectExpr(
            "id AS row_no", "format_string('%09d', id) AS order_id"
        )
        return numbers.withColumn(
            "order_id", F.expr("if(row_no % 10 = 0, 'X' || order_id, order_id)")
        )

    def rows_read(history):
        ledger = OrderLedger(spark, str(tmp_path / str(history)), fields=())
        ledger.record(orders(0, history), batch=0)
        found = ledger._table.read(
            orders(history - 500, history + 500).select("order_id")
        )
        assert len(found.collect()) == 500
        return count_scanned_rows(found)

    assert rows_read(400_000) <= 2 * rows_read(40_000) < 40_000


def count_scanned_rows(result):
    """How many rows the Parquet scans of a collected result have read."""

    def below(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        return sum(
            below(node.children().apply(place))
            for place in range(node.children().size())
        )

    return below(result._jdf.queryExecution().executedPlan().executedPlan())
