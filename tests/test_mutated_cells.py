"""Fuzz the parsers against Python reference implementations using randomly mutated cells and records."""

import csv
import io
import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money
from tallyhouse.functions.text import WHITESPACE_CHARS
from tallyhouse.functions.times import sheet_time
from tallyhouse.sources import delimited


def generate_mutations(seed_values, tokens, count=8_000):
    """Generate distinct synthetic cells by inserting, replacing or deleting up to three tokens in a seed value."""
    rng = random.Random(1)
    cells = set()
    for _ in range(count):
        chars = list(rng.choice(seed_values))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = [rng.choice(["", *tokens])]
        cells.add("".join(chars))
    return sorted(cells)


def assert_spark_matches_python(spark, cells, spark_parser, python_parser):
    parsed_df = (
        spark.createDataFrame(pa.table({"cell": cells}))
        .repartition(2)
        .select("cell", spark_parser(F.col("cell")))
    )
    assert [
        (cell, value)
        for cell, value in parsed_df.collect()
        if value != python_parser(cell)
    ] == []


def test_money_parser_matches_python(spark):
    def parse_with_python(cell):
        text = cell.translate(dict.fromkeys(map(ord, "¥,元"))).strip(WHITESPACE_CHARS)
        try:
            return (
                float(text) if text.isascii() and math.isfinite(float(text)) else None
            )
        except ValueError:
            return None

    cells = generate_mutations(
        ["¥ 1,299.50", "-12", "3e2", "8元", "1e307"],
        [*"0123456789..eE+-,¥元fd٣", *WHITESPACE_CHARS],
    )
    assert_spark_matches_python(spark, cells, money, parse_with_python)


def test_timestamp_parser_matches_python(spark):
    def parse_with_python(cell):
        text = cell.strip(WHITESPACE_CHARS)
        if re.fullmatch(r"\d{5}(\.\d+)?", text) and 40_000 < Decimal(text) < 60_000:
            return datetime(1899, 12, 30) + timedelta(days=int(text[:5]))
        time_pattern = r"(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?"
        patterns = [
            r"(\d{4})(\d\d)(\d\d)",
            rf"(\d{{4}})-(\d\d?)-(\d\d?){time_pattern}",
            rf"(\d{{4}})/(\d\d?)/(\d\d?){time_pattern}",
        ]
        match = re.fullmatch("|".join(patterns), text)
        try:
            return match and datetime(*[int(part) for part in match.groups() if part])
        except ValueError:
            return None

    seed_values = [
        "2024-02-29 23:59:59",
        "2024/6/1 9:05",
        "2023-10-31",
        "20240131",
        "45444.38",
        "40000.0",
    ]
    assert_spark_matches_python(
        spark,
        generate_mutations(seed_values, "00112233456789-/:T. \tZ"),
        sheet_time,
        parse_with_python,
    )


def test_csv_parser_matches_python(spark):
    def parse_with_spark(text):
        return F.transform(
            delimited.records(text, F.lit(",")),
            lambda record: delimited.cells(record, F.lit(",")),
        )

    def parse_with_python(text):
        return [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]

    texts = generate_mutations(
        ['a,"b, ""c""",\n"d\ne",f\n', ',""\n\nx'],
        ['"', '"', ",", "\n", "\r\n", " ", "\\", "z"],
    )
    assert_spark_matches_python(spark, texts, parse_with_spark, parse_with_python)
