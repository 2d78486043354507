"""Export the cleaned orders and detail analysis as workbooks, and audit the export by reading it back."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.detail.analysis import DetailAnalysis
from tallyhouse.detail.cleaning import CLEAN_COLUMNS
from tallyhouse.detail.notes import DEFINITIONS
from tallyhouse.functions.measures import total
from tallyhouse.operators.ranking import report_aggregate, report_rank
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.detail_run import PUBLISHED_TABLES, build_cleaning_document
from tallyhouse.plans.document import LAYOUT
from tallyhouse.plans.inputs import DetailInputs
from tallyhouse.plans.outcome import RunResult, publish_validation
from tallyhouse.schema import CANCELLED, REFUNDED
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import workbooks
from tallyhouse.sinks.publication import Publication, Record, as_record
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.order_files import load_files
from tallyhouse.sources.spellings import DETAIL
from tallyhouse.sources.workbooks import sheet_rows
from tallyhouse.storage import stored

ORDERS_PER_WORKBOOK = 20_000

# Workbook labels for the order sheet, null metrics and empty tables.
ORDER_SHEET = "清洗明细"
UNAVAILABLE = "不可用"
NO_DATA = "暂无数据"

# Formulas recalculate amount and validity when a price, quantity or status is edited. "#" is the row number.
FORMULAS = {
    "amount": '=IF(OR(F#="",G#=""),"",F#*G#)',
    "is_valid": f'=IF(OR(L#="{REFUNDED}",L#="{CANCELLED}"),"否","是")',
}

_COLUMNS = (
    *(name for name in CLEAN_COLUMNS if name not in ("row_no", "order_ts_raw")),
    "row_no",
)
_HEADER_OVERRIDES = {
    "amount_raw": "原金额",
    "amount": "金额_公式",
    "is_valid": "是否有效_公式",
}
_READ_BACK_ALIASES = {"amount": "amount_formula", "is_valid": "valid_formula"}
_SORT_KEYS = {"summary": "metric"} | {
    name: sort_key for tables in LAYOUT.values() for name, sort_key in tables.items()
}


def export_workbooks(
    inputs: DetailInputs,
    aliases: HeaderAliases,
    output_dir: str,
    orders_per_workbook: int = ORDERS_PER_WORKBOOK,
) -> RunResult:
    """Publish the cleaned orders to ``orders/``, the result tables and notes to ``report/``, and the audit results.

    Each workbook covers ``orders_per_workbook`` row numbers. The summary holds the orders read back from the export.
    """
    spark = inputs.sheet.sparkSession
    headers = {**aliases.usual_headers(DETAIL), **_HEADER_OVERRIDES}
    with Publication(spark, output_dir) as publication:
        analysis = inputs.cleaned_into(publication).with_subtotals()
        log = as_record(analysis.table("cleaning_log"))

        def export_orders() -> DataFrame:
            orders_dir = publication.path("orders")
            workbooks.write_files(
                _build_order_workbooks(analysis.orders, headers, orders_per_workbook),
                orders_dir,
            )
            return stored(
                _read_exported_orders(load_files(spark, orders_dir), analysis.orders)
            )

        def export_report() -> None:
            rows = _report_rows(analysis, log, inputs.limitations())
            workbooks.write_files(workbooks.packed(rows), publication.path("report"))

        exported_orders = run_concurrently(
            spark, {"orders": export_orders, "report": export_report}
        )["orders"]
        passed = _audit_export(exported_orders, log["clean_rows"], publication)
    return RunResult(publication.folder, exported_orders, passed)


def _formula(name: str) -> Column:
    return F.call_function(
        "concat_ws",
        F.col("sheet_row").cast("string"),
        *map(F.lit, FORMULAS[name].split("#")),
    )


def _build_order_workbooks(
    orders: DataFrame, headers: Mapping[str, str], orders_per_workbook: int
) -> DataFrame:
    file_name = F.format_string(
        "orders-%06d.xlsx", F.floor(F.col("row_no") / orders_per_workbook)
    )

    def build_cell(name: str) -> Column:
        if name in FORMULAS:
            return workbooks.formula_cell(_formula(name))
        return workbooks.typed_cell(F.col(name), orders.schema[name].dataType)

    column_headers = [headers.get(name, name) for name in _COLUMNS]
    cells = [build_cell(name) for name in _COLUMNS]
    return workbooks.packed_table(
        orders.withColumn("file_name", file_name),
        ORDER_SHEET,
        "row_no",
        column_headers,
        cells,
    )


def _report_rows(
    analysis: DetailAnalysis, log: Record, limitations: list[str]
) -> DataFrame:
    spark = analysis.orders.sparkSession

    def build_table_rows(name: str) -> DataFrame:
        table = analysis.table(name)
        cells = {
            field.name: workbooks.typed_cell(F.col(field.name), field.dataType)
            for field in table.schema
        }
        if name == "summary":
            cells["metric_value"] = F.coalesce(
                cells["metric_value"], workbooks.text_cell(F.lit(UNAVAILABLE))
            )
        row_number = report_rank([F.expr(_SORT_KEYS[name])]).alias("sheet_row")
        rows = stored(
            table.select(
                row_number, workbooks.row_of(F.array(*cells.values())).alias("cells")
            )
        )
        return rows.union(
            spark.range(1, numPartitions=1).select(
                "id", workbooks.title_row(table.columns)
            )
        )

    jobs = {name: partial(build_table_rows, name) for name in PUBLISHED_TABLES}
    sheets = run_concurrently(
        spark, {**jobs, "notes": partial(_note_rows, analysis, log, limitations)}
    )
    report = union_by_name(
        rows.withColumns(
            {
                "file_name": F.lit("analysis.xlsx"),
                "sheet_no": F.lit(sheet_index),
                "sheet": F.lit(name),
            }
        )
        for sheet_index, (name, rows) in enumerate(sheets.items())
    )
    is_header_only = report_aggregate(F.count("*"), within=["sheet_no"]) == 1
    return report.withColumn(
        "cells",
        F.when(is_header_only, workbooks.title_row([NO_DATA])).otherwise(
            F.col("cells")
        ),
    )


def _note_rows(
    analysis: DetailAnalysis, log: Record, limitations: list[str]
) -> DataFrame:
    cleaning_document = build_cleaning_document(analysis.sheet, log)
    notes = [
        [topic, str(line)]
        for topic, content in {
            **DEFINITIONS,
            **cleaning_document,
            "limitations": limitations,
        }.items()
        for line in (content if isinstance(content, list | tuple) else [content])
    ]
    lines = F.posexplode(
        F.from_json(F.lit(json.dumps(notes)), "array<array<string>>")
    ).alias("sheet_row", "texts")
    cells = workbooks.row_of(F.transform("texts", workbooks.text_cell)).alias("cells")
    return (
        analysis.orders.sparkSession.range(1).select(lines).select("sheet_row", cells)
    )


def _read_exported_orders(files: DataFrame, orders: DataFrame) -> DataFrame:
    def parse_cell(name: str) -> Column:
        text = F.get("cells", _COLUMNS.index(name))
        value = text if name in FORMULAS else text.cast(orders.schema[name].dataType)
        return value.alias(_READ_BACK_ALIASES.get(name, name))

    workbook_files = files.select(
        F.substring_index("file_name", "/", -1).alias("file_id"), "content"
    )
    rows = sheet_rows(workbook_files, ORDER_SHEET, formulas=True).withColumnRenamed(
        "file_id", "workbook"
    )
    return rows.select(
        parse_cell("row_no"), "workbook", "sheet_row", *map(parse_cell, _COLUMNS[:-1])
    )


def _audit_export(
    exported_orders: DataFrame, expected_rows: int, publication: Publication
) -> bool:
    matching_formulas = sum(
        F.col(column).eqNullSafe(_formula(name)).cast("int")
        for name, column in _READ_BACK_ALIASES.items()
    )
    has_mismatch = matching_formulas < len(FORMULAS)
    row_count, formula_count, bad_row_count = exported_orders.agg(
        F.count("*"), total(matching_formulas), F.count_if(has_mismatch)
    ).first()
    publication.table(
        "bad_formula_rows",
        (
            exported_orders.filter(has_mismatch)
            if bad_row_count
            else exported_orders.limit(0)
        ),
    )
    counts = {
        "rows": (row_count, expected_rows),
        "formulas": (formula_count, len(FORMULAS) * expected_rows),
        "bad_rows": (bad_row_count, 0),
    }
    checks = [
        {
            "check_name": name,
            "actual": actual,
            "expected": expected,
            "passed": actual == expected,
        }
        for name, (actual, expected) in counts.items()
    ]
    return publish_validation(publication, checks)
