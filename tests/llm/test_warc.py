"""Tests for reading and writing WARC archives. All pages and corruption are synthetic."""

import gzip
import io
import random

import pytest

from tallyhouse.llm.warc import (
    DAMAGED,
    PAGE_ID_HEADER,
    build_page_index,
    payload_digest,
    read_warc,
    write_warc,
)
from tallyhouse.llm.warc_records import GZIP_MAGIC, WarcArchive, encode_record
from tests.llm.support import random_text, with_conflicting_columns

LONG_TEXT = random_text(300_000, seed=1)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def resource(payload, level=0):
    return encode_record({"WARC-Type": "resource"}, payload, level)


def read_in_splits(content, split_bytes):
    archive = WarcArchive(io.BytesIO(content), len(content))
    ranges = (
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    )
    return [
        member.payload
        for start, end in ranges
        for member in archive.members(start, end)
    ]


def test_edge_case_pages_round_trip_at_any_split_size(
    spark, tmp_path, without_broadcasts
):
    warc_dir = str(tmp_path / "crawl 100%")
    rows = [
        (1, "http://a.test/é x\r\nForged: 1", "same\r\n\r\n😀"),
        (9, None, "same\r\n\r\n😀"),
        (4, "u", None),
    ]
    rows += [
        (3, "u", ""),
        (5, "u", LONG_TEXT),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (2, "u", "twice"),
    ]
    write_warc(pages(spark, [*rows, (None, "u", "lost")]), warc_dir)
    unsplit_rows, split_rows = (
        sorted(read_warc(spark, warc_dir, size).collect()) for size in (1 << 30, 50_000)
    )
    assert unsplit_rows == split_rows and {row.payload for row in unsplit_rows} == {
        (html or "").encode() for _, _, html in rows
    }
    assert {row.url for row in unsplit_rows} == {
        "http://a.test/%C3%A9%20x%0D%0AForged:%201",
        "about:blank",
        "u",
    }

    index_df = build_page_index(read_warc(spark, warc_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (page_id, len(body), payload_digest(body), {1: 9, 3: 4, 2: 6}.get(page_id))
        for page_id, body in payloads
    ]
    assert sorted(map(tuple, index_df.collect())) == sorted(expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), warc_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    revisits = (
        build_page_index(read_warc(spark, str(tmp_path)))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert [(row.page_id, row.refers_to) for row in revisits] == [(3, 4)]


def test_each_revisit_is_indexed_once_with_shared_or_missing_response(
    spark, tmp_path, without_broadcasts
):
    def make_record(page_id, record_type, block=b"", **header_fields):
        headers = {
            f"WARC-{name.replace('_', '-')}": value
            for name, value in header_fields.items()
        }
        return encode_record(
            {"WARC-Type": record_type, PAGE_ID_HEADER: page_id, **headers},
            block,
            level=1,
        )

    responses = [
        make_record(100, "response", b"common", Record_ID="<a>"),
        make_record(101, "response", b"without an id"),
    ]
    orphans = [
        make_record(102, "revisit", Refers_To="<gone>"),
        make_record(103, "revisit"),
    ]
    revisits = [
        make_record(page_id, "revisit", Refers_To="<a>") for page_id in range(60)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join([*responses, *orphans, *revisits])
    )
    index_df = build_page_index(read_warc(spark, str(tmp_path))).select(
        "page_id", "payload_bytes", "refers_to"
    )
    other_rows = [(100, 6, None), (101, 13, None), (102, None, None), (103, None, None)]
    assert sorted(map(tuple, index_df.collect())) == [
        *((page_id, 6, 100) for page_id in range(60)),
        *other_rows,
    ]


def test_empty_input_yields_no_records_and_non_warc_data_is_marked_damaged(
    spark, tmp_path
):
    write_warc(pages(spark, []), str(tmp_path))
    assert build_page_index(read_warc(spark, str(tmp_path))).collect() == []
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"no record"))
    assert [
        row.record_type
        for row in read_warc(spark, str(tmp_path), split_bytes=7).collect()
    ] == [DAMAGED]


def test_each_record_is_read_once_at_every_split_size():
    payloads = [
        b"",
        GZIP_MAGIC * 3,
        gzip.compress(b"WARC/1.1 no header"),
        resource(b"inner") * 2,
        b"end",
    ]
    content = b"".join(map(resource, payloads))
    assert all(
        read_in_splits(content, size) == payloads for size in range(1, len(content) + 1)
    )


@pytest.mark.parametrize("split_bytes", [997, 30_000, 100_000])
def test_large_archive_nested_in_payload_is_not_parsed_as_records(split_bytes):
    rng = random.Random(1)
    payloads = [
        b"first",
        b"".join(resource(rng.randbytes(900)) for _ in range(250)),
        b"last",
    ]
    assert read_in_splits(b"".join(map(resource, payloads)), split_bytes) == payloads


@pytest.mark.parametrize("split_bytes", [2_500, 50_000, 1 << 20])
def test_corrupt_records_are_reported_once_without_affecting_others(split_bytes):
    rng = random.Random(2)
    payloads = [rng.randbytes(3_000) for _ in range(80)]
    members = [resource(payload, level=6) for payload in payloads]
    members[40], members[79] = (
        members[40][:1_000] + b"flipped" + members[40][1_007:],
        members[79][:-9],
    )
    assert read_in_splits(b"".join(members), split_bytes) == [
        *payloads[:40],
        None,
        *payloads[41:79],
        None,
    ]
