"""Tests for large workbooks and high file counts. All cells and files, including the corrupt ones, are synthetic."""

import io
import random
import zipfile

import pytest

from tallyhouse.operators.skew import task_count
from tallyhouse.sources.order_files import load_files

SHARED_STRINGS = ["<t>007</t>", "<t/>"]
# Maps the XML following a cell reference to its expected parsed value.
PLAIN_CELLS = {
    "/>": None,
    ' s="1" />': None,
    "></c>": None,
    "><v></v></c>": None,
    "><f>A1</f><v/></c>": None,
    ' t="s"><v>0</v></c>': "007",
    ' s="3" t="s"><v>1</v></c>': "",
    "><v>1.2345678901E+19</v></c>": "12345678901000000000",
    "><v>12345678901234567890123</v></c>": "12345678901234567890123",
    "><v>-100.0</v></c>": "-100",
    "><v>1.5E-7</v></c>": "0.00000015",
    "><f>A1&lt;2</f><v>19.899999999999999</v></c>": "19.9",
    ' s="2"><v>45444.378472222219</v></c>': "2024-06-01 09:05:00",
    ' s="2"><v>-693593</v></c>': "0001-01-01 00:00:00",
    ' s="1" t="n"><v>45444</v></c>': "2024-06-01 00:00:00",
    ' s="1" t="n"><v>20240601</v></c>': "20240601",
    ' t="d"><v>2024-06-01T09:05:00.5Z</v></c>': "2024-06-01T09:05:00",
    ' t="e"><v>#VALUE!</v></c>': "#VALUE!",
    ' t="str"><f></f><v>a&amp;_x000D_</v></c>': "a&_x000D_",
    ' t="inlineStr"><is><t></t></is></c>': "",
    ' t="inlineStr"><is><t xml:space="preserve"> 壶\n&lt;c&gt;&#13;😀</t></is></c>': " 壶\n<c>\r😀",
    ' t="inlineStr"><is><t>_x005F_x000D__x0001_</t></is></c>': "_x000D_\x01",
}


def make_sequential_rows(count):
    return [f"<c><v>{i}</v></c>" for i in range(count)]


def test_loading_many_small_files_limits_task_count(spark, tmp_path):
    contents = {f"{i} a+b%20.xlsx": b"x" * (i % 5) for i in range(3_000)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    actual = load_files(spark, str(tmp_path)).select("file_name", "content").collect()
    assert sorted(actual) == sorted(
        (f"file:{tmp_path}/{name}", content) for name, content in contents.items()
    )
    stage_ids = {
        stage_id
        for job_id in set(tracker.getJobIdsForGroup()) - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert max(
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    ) <= task_count(spark)
