"""Test cell parsers and scalar helpers on synthetic values."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import measures, numbers, text, times
from tallyhouse.upload.cleaning import status_label
from tests import sampling
from tests.awkward_data import NO_BREAK_SPACE, IDEOGRAPHIC_SPACE

JUNE_1 = datetime(2024, 6, 1)
JUNE_1_MORNING = datetime(2024, 6, 1, 9, 5)

CASES = {
    numbers.plain_number: {
        **{
            "1299": 1299.0,
            "-100": -100.0,
            "+3": 3.0,
            "2.": 2.0,
            ".5": 0.5,
            "1e3": 1000.0,
            f"{IDEOGRAPHIC_SPACE}4\t": 4.0,
        },
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "19.9f",
                "NaN",
                "inf",
                "1e999",
                "9" * 400,
                "0x10",
                "1,299",
                "2天",
                "１２",
                "1 2",
            ]
        ),
    },
    numbers.money: {
        **{
            "¥5,999": 5999.0,
            "5999元": 5999.0,
            "¥ 1,299.50": 1299.5,
            "¥-2": -2.0,
            "0": 0.0,
        },
        **dict.fromkeys([None, "", "¥", "abc", "一三九", "$5", "￥5"]),
    },
    numbers.lenient_number: {
        **{
            "$5": 5.0,
            "￥5": 5.0,
            "€ 1,200.5": 1200.5,
            "3天": 3.0,
            f"1{NO_BREAK_SPACE}200": 1200.0,
        },
        **dict.fromkeys([None, "£", "3件", "--"]),
    },
    numbers.whole_count: {
        **{
            "12": 12,
            "12.0": 12,
            "14.6": 14,
            "-2.5": -2,
            "1e3": 1000,
            " 7 ": 7,
            "9007199254740993": 9007199254740993,
        },
        **dict.fromkeys(
            [None, "n/a", "1,204", "1e30", "1e999", "9223372036854775808"], 0
        ),
    },
    times.sheet_time: {
        **dict.fromkeys(
            [
                "20240601",
                "2024/6/1",
                "2024-06-01",
                "45444",
                "45444.38",
                f" 2024-6-1{IDEOGRAPHIC_SPACE}",
            ],
            JUNE_1,
        ),
        **dict.fromkeys(
            ["2024-06-01 09:05:00", "2024-06-01T09:05:00", "2024/6/1 9:05"],
            JUNE_1_MORNING,
        ),
        **{
            "40001": datetime(2009, 7, 7),
            "40000.5": datetime(2009, 7, 6),
            "59999": datetime(2064, 4, 7),
        },
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                None,
                "",
                "不是日期",
                "2024-13-45",
                "2023-02-29",
                "20240230",
                "2024-06-01 24:00",
                "2024-06/01",
            ]
        ),
        **dict.fromkeys(
            [
                "40000",
                "40000.00",
                "60000",
                "39999",
                "1234567",
                "-5",
                "2024",
                "2024-06-01T09:05:00Z",
            ]
        ),
    },
    times.lenient_time: {
        **dict.fromkeys(
            ["20240601", "2024-06/1", "2024-06-01 noon", "2024-06-01 9"], JUNE_1
        ),
        **dict.fromkeys(
            ["2024-06-01T09:05:00.000Z", "2024/6/1 9:5", "2024-06-01 09:05:00+08:00"],
            JUNE_1_MORNING,
        ),
        **dict.fromkeys(
            [
                None,
                "45444",
                "202406011",
                "2024-02-30",
                "2024-06-01 25:10",
                "on 2024-06-01",
            ]
        ),
    },
    text.trimmed_or_null: {
        f"{IDEOGRAPHIC_SPACE}a b\t{NO_BREAK_SPACE}": "a b",
        "已": "已",
        " \n": None,
        "": None,
        None: None,
    },
    text.product_key: {
        f"CAFÉ{IDEOGRAPHIC_SPACE}Mug 2 ": "cafémug2",
        " ": "",
        "未知": "未知",
    },
    text.header_key: {
        " Order_ID ": "orderid",
        "金额（元）：": "金额元",
        "ship-date(UTC)": "shipdateutc",
    },
    status_label: {
        **{
            "退款成功": "已退款",
            "已取消并退款": "已退款",
            "Unpaid": "待付款",
            "未支付已关闭": "待付款",
        },
        **{
            "canceled after being paid": "已取消",
            "PAID": "已完成",
            None: "已完成",
            "on hold": None,
        },
    },
}


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_cell_parsers_return_expected_values(spark, read):
    cells_df = spark.createDataFrame(pa.table({"cell": list(CASES[read])}))
    assert dict(cells_df.select("cell", read(F.col("cell"))).collect()) == CASES[read]


def test_days_between_rounds_elapsed_days_down(spark):
    start = datetime(2024, 3, 9, 23)
    # Daylight saving time starts this night in the session time zone, which must not affect the day count.
    expected_days = {
        start + timedelta(hours=hours): days
        for hours, days in {2: 0, 23: 0, 24: 1, -1: -1}.items()
    }
    intervals_df = spark.createDataFrame(
        [(start, end) for end in expected_days],
        "start timestamp_ntz, end timestamp_ntz",
    )
    assert (
        dict(intervals_df.select("end", times.days_between("start", "end")).collect())
        == expected_days
    )


def test_difference_of_exactly_one_cent_is_within_tolerance(spark):
    mismatch_flags = [
        measures.exceeds_cent_tolerance(F.lit(amount), F.lit(100.0))
        for amount in (100.01, 100.02)
    ]
    assert tuple(spark.range(1).select(*mismatch_flags).first()) == (False, True)


def test_exact_and_overflow_parts_sum_to_original_amount(spark):
    amounts = [1e300, float("-inf"), 2.02e19, 1e18, 0.1, -0.2, None]
    total = measures.exact(F.col("amount")) + measures.outsize(F.col("amount"))
    assert spark.createDataFrame(zip(amounts), "amount double").select(
        total
    ).collect() == list(zip(amounts))


def test_weighted_sampling_matches_weights(spark):
    samples_df = spark.range(20_000).select(
        sampling.pick({"a": 3, "never": 0, "b": 1}, F.col("id"), "test")
    )
    counts = Counter(value for (value,) in samples_df.collect())
    assert set(counts) == {"a", "b"}
    assert counts["a"] == pytest.approx(15_000, rel=0.02)
