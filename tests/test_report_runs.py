"""Test the jobs that rerun the full analysis: per filtered view, per submitted sheet, and for workbook export."""

import codecs
import zipfile
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.detail.rfm import HIGH_VALUE, WIN_BACK
from tallyhouse.plans.detail_run import PUBLISHED_TABLES
from tallyhouse.queries import statements
from tallyhouse.sinks.publication import latest_output_folder
from tests.support import order_rows, run_sql, write_table
from tests.test_runs import read_csv_output, read_json_output


def run_statement(folder, name):
    return run_sql(folder, statements.load_statement(name))


def test_view_without_orders_is_reported_as_empty(spark, tmp_path):
    write_table(tmp_path, "order_sheet", order_rows({}))
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "filtered",
                "--input",
                str(tmp_path),
                "--output",
                output_dir,
                "--channel",
                "nowhere",
            ]
        )
        == cli.DONE
    )
    folder = latest_output_folder(spark, output_dir)
    assert (
        read_json_output(folder, "view.json")["empty"]
        and read_csv_output(folder, "customers_csv") == []
    )
