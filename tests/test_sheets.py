"""Tests for reading CSV exports and workbooks from paths. All files, including the corrupt ones, are synthetic."""

import csv
import io
import re
import zipfile
from pathlib import Path

import pytest

from tallyhouse.plans.entry_points import analyse_workbooks
from tallyhouse.schema import DETAIL_REQUIRED
from tallyhouse.sources.headers import HeaderAliases
from tallyhouse.sources.order_files import ROUTING_COLUMNS, route_files
from tallyhouse.sources.sheets import CsvExport, read_orders
from tallyhouse.sources.upload_files import upload_headers
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    make_dataframe,
)

HEADER = "订单号,日期,渠道,商品ID,商品名称,单价,数量,金额,用户ID,收货省份,订单状态"
ROW_SUFFIX = "2024-01-05,shop,P1,Kettle,10,2,20,U1,North,已完成"
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


@pytest.fixture(scope="module")
def aliases(spark):
    return HeaderAliases.built_in(spark)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits input files into partitions of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    return session


def workbook(rows, shared_strings=(), settings=""):
    """Build XLSX bytes with a cover sheet followed by an order sheet. Each item in `rows` is one row's cell XML."""
    rows_xml = "".join(f"<row>{row}</row>" for row in rows)
    parts = {
        "xl/workbook.xml": f"""<workbook {SPREADSHEET_XMLNS} xmlns:r="urn:links">{settings}<sheets>
            <sheet name="Cover" r:id="a"/><sheet name="订单明细" r:id="b"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": '<L><R Id="a" Target="cover.xml"/><R Id="b" Target="/xl/orders.xml"/></L>',
        "xl/cover.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/orders.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/styles.xml": f"""<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy/m/d h:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def text_cells(line):
    return "".join(
        f'<c t="inlineStr"><is><t>{cell}</t></is></c>' for cell in line.split(",")
    )


def test_detail_sheet_preserves_raw_text_and_drops_unmapped_columns(
    spark, aliases, tmp_path
):
    path = tmp_path / "orders.csv"
    path.write_text(
        f'{HEADER},备注,退款原因\n007,{ROW_SUFFIX},x,"too ""slow"",\nreally"\n008,{ROW_SUFFIX},y,\n',
        encoding="utf-8-sig",
    )
    profile, orders_df = read_orders(spark, str(path), aliases)
    assert (profile, orders_df.columns) == (
        "detail",
        ["row_no", *DETAIL_REQUIRED, "refund_reason"],
    )
    actual = orders_df.orderBy("row_no").select("order_id", "refund_reason").collect()
    assert actual == [("007", 'too "slow",\nreally'), ("008", None)]


@pytest.mark.parametrize("encoding", ["utf-8", "gb18030"])
def test_non_detail_export_falls_back_to_order_level_profile(
    spark, aliases, tmp_path, encoding
):
    path = tmp_path / "export.CSV"
    path.write_text(
        "订单编号,总金额,买家实际支付金额,收货地址 ,订单创建时间\r\nA1,100,90,浙江,2020/02/01\r\n",
        encoding=encoding,
    )
    profile, orders_df = read_orders(spark, str(path), aliases)
    assert profile == "order_level"
    assert orders_df.select(
        "order_id", "paid_amount", "province", "order_ts"
    ).collect() == [("A1", "90", "浙江", "2020/02/01")]


def test_row_numbers_follow_file_order_across_parts_and_splits(
    splitting, aliases, tmp_path
):
    input_dir = tmp_path / "orders.csv"
    input_dir.mkdir()
    for part, order_ids in enumerate([range(10), range(10, 900), range(900, 1_000)]):
        (input_dir / f"part-{part}.csv").write_text(
            "\n".join([HEADER, *[f"{n},{ROW_SUFFIX}" for n in order_ids]]),
            encoding="utf-8",
        )
    _, orders_df = read_orders(splitting, str(input_dir), aliases)
    assert collect_by_key(orders_df, "row_no", "order_id") == {
        i + 1: str(i) for i in range(1_000)
    }


@pytest.mark.parametrize("encoding", ["utf-8-sig", "gb18030"])
def test_large_multiline_csv_files_are_read_in_splits(
    splitting, aliases, tmp_path, monkeypatch, encoding
):
    reasons = [None, 'a, "b"', "一\n二", 'x\r\n\n"y"\n', "long\n" * 1_500, None, "z"]
    expected = [(str(i), reasons[i % 7], reasons[i % 4]) for i in range(60)]
    (tmp_path / "orders.csv").mkdir()
    for part, records in enumerate([expected[:25], expected[25:]]):
        with (tmp_path / "orders.csv" / f"{part}.csv").open(
            "w", encoding=encoding, newline=""
        ) as file:
            rows = [
                [order_id, *ROW_SUFFIX.split(","), *values]
                for order_id, *values in records
            ]
            csv.writer(file).writerows(
                [[*HEADER.split(","), "退款原因", "物流商"], *rows, []]
            )
    monkeypatch.delattr(CsvExport, "_read_as_csv")
    _, orders_df = read_orders(splitting, str(tmp_path / "orders.csv"), aliases)
    assert (
        orders_df.orderBy("row_no")
        .select("order_id", "refund_reason", "carrier")
        .collect()
        == expected
    )


@pytest.mark.parametrize("strays", [1, 2])
def test_stray_quotes_do_not_merge_records(splitting, aliases, tmp_path, strays):
    reasons = ['5" pan'] * strays + ['"two\nlines"'] + ["plain"] * 200
    records = [
        f"{order_id},{ROW_SUFFIX},{reason}" for order_id, reason in enumerate(reasons)
    ]
    (tmp_path / "orders.csv").write_text(
        "\n".join([f"{HEADER},退款原因", *records]), encoding="utf-8"
    )
    _, orders_df = read_orders(splitting, str(tmp_path / "orders.csv"), aliases)
    assert [row.refund_reason for row in orders_df.orderBy("row_no").collect()] == [
        text.strip('"') for text in reasons
    ]


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("orders.pdf", HEADER, "neither delimited text nor"),
        ("orders.csv", "", "is empty"),
        (
            "orders.csv",
            HEADER.replace("渠道,", "").replace("数量,", ""),
            "lacks channel,quantity as a detail sheet",
        ),
        (
            "orders.csv",
            "订单号,订单编号,总金额,实付金额,下单时间",
            "several columns for one field: 订单号, 订单编号",
        ),
        ("orders.xlsx", "not a zip archive", "bad_workbook"),
    ],
)
def test_invalid_exports_raise_descriptive_errors(
    spark, aliases, tmp_path, name, text, message
):
    (tmp_path / name).write_text(text, encoding="utf-8")
    with pytest.raises(ValueError, match=message):
        read_orders(spark, str(tmp_path / name), aliases)


def test_upload_supports_semicolon_delimiter_and_english_headers(
    spark, aliases, tmp_path
):
    (tmp_path / "lines.txt").write_text(
        "Order_No;Unit Price;QTY;note\n1;€ 2,000;3;x\n", encoding="utf-8"
    )
    upload_df = CsvExport.inspect(spark, str(tmp_path / "lines.txt")).read(
        aliases, "upload"
    )
    assert collect_dicts(upload_df.drop("row_no")) == [
        {"order_id": "1", "unit_price": "€ 2,000", "quantity": "3"}
    ]


def test_workbook_and_equivalent_csv_produce_same_rows(spark, aliases, tmp_path):
    lines = [HEADER, f"007,{ROW_SUFFIX}", f"008,{ROW_SUFFIX}"]
    (tmp_path / "orders.xlsx").write_bytes(workbook(map(text_cells, lines)))
    (tmp_path / "orders.csv").write_text("\n".join(lines), encoding="utf-8")
    xlsx_df, csv_df = (
        read_orders(spark, str(tmp_path / name), aliases)[1]
        for name in ("orders.xlsx", "orders.csv")
    )
    assert collect_dicts(xlsx_df.orderBy("row_no").drop("row_no")) == collect_dicts(
        csv_df.orderBy("row_no").drop("row_no")
    )


def test_values_and_row_numbers_are_independent_of_split_size(
    spark, splitting, aliases, tmp_path
):
    raw_fields = [
        '"a\r\nb",x',
        '5" pan,"c\nd"',
        '"e""\n","\nf"',
        f'"{chr(10) * 10_001}",',
    ]
    raw_fields += ["plain,y"] * 100 + [',"open\nend']
    records = [
        f"{order_id},{ROW_SUFFIX},{fields}"
        for order_id, fields in enumerate(raw_fields)
    ]
    text = "\r\n".join([f"{HEADER},退款原因,物流商", *records])
    (tmp_path / "orders.csv").write_bytes(text.encode())
    expected = [
        (n, *(cell or None for cell in row[-2:]))
        for n, row in enumerate(csv.reader(io.StringIO(text, "")))
    ]
    for session in (spark, splitting):
        _, orders_df = read_orders(session, str(tmp_path / "orders.csv"), aliases)
        assert (
            orders_df.orderBy("row_no")
            .select("row_no", "refund_reason", "carrier")
            .collect()
            == expected[1:]
        )


def test_join_lookup_for_large_alias_list_matches_inline_lookup(spark):
    tables = awkward_data.file_tables()
    unused = [
        {"header": f"spare {i}", "profile": "detail", "field": "carrier"}
        for i in range(10_001)
    ]
    known = tables["header_aliases"]
    small_aliases, large_aliases = (
        HeaderAliases(make_dataframe(spark, "header_aliases", rows))
        for rows in (known, unused + known)
    )
    files_df = make_dataframe(spark, "order_files", tables["order_files"])
    assert_same_rows(
        upload_headers(files_df, large_aliases),
        collect_dicts(upload_headers(files_df, small_aliases)),
    )
    joined_df, inline_df = (
        route_files(files_df, aliases).select(*ROUTING_COLUMNS)
        for aliases in (large_aliases, small_aliases)
    )
    assert_same_rows(joined_df, collect_dicts(inline_df))


def test_analyse_workbooks_reports_each_corrupt_file(spark, tmp_path):
    rows = [
        text_cells(HEADER),
        *[text_cells(f"{i % 3},{ROW_SUFFIX}") for i in range(1_500)],
    ]
    valid_xlsx = workbook(rows)

    def patch_central_directory(offset, value):
        return re.sub(
            rb"(?s)(PK\x01\x02.{%d})." % offset,
            lambda match: match[1] + bytes([value]),
            valid_xlsx,
        )

    contents = {
        "一月 100%": valid_xlsx,
        "empty": b"",
        "encrypted": patch_central_directory(4, 1),
        "unknown compression": patch_central_directory(6, 99),
        "broken at the end": workbook([*rows, "<c>"]),
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.xlsx").write_bytes(content)
    run = analyse_workbooks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    actual = {Path(row.file_name).stem: row[2:7] for row in run.summary.collect()}
    assert actual == {
        **dict.fromkeys(contents, ("bad_workbook", *[None] * 4)),
        "一月 100%": ("detail", 1_500, 3, 3, 60),
    }
