"""Tests for secret scanning. All credentials in these tests are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.secret_scan import BASE_RULES, BlobScanCache, Rule
from tests.llm.support import random_text, with_conflicting_columns

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def brute_force(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def make_file_history(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "path string, version int, content string"
        ).coalesce(2)
    )


def collect_findings(scanned_df):
    return {
        (row.path, row.version): [tuple(finding) for finding in row.findings]
        for row in scanned_df.collect()
    }


def count_scanned_pairs(cache):
    return cache.entries().select(F.explode("rule_versions")).count()


def test_spans_match_brute_force_on_edge_cases_and_random_texts(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 11 + [4, 4], k=60)) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        f"😀 secret={'a' * 24}",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
    ]
    texts += [f"{random_text(100_000, seed=1)} {ACCESS_KEY}", "token=abcdef " * 20_000]
    rows = [("file", version, text) for version, text in enumerate(texts)]
    scanned_df = BlobScanCache(spark, str(tmp_path)).scan(
        make_file_history(spark, rows), rules=BASE_RULES
    )
    assert collect_findings(scanned_df) == {
        (path, version): brute_force(text) for path, version, text in rows
    }


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    cache = BlobScanCache(spark, str(tmp_path))
    pin_rule = Rule("pin", r"pin \d{4}")
    rows = [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "clean")]
    cache.scan(make_file_history(spark, rows), rules=[*BASE_RULES, pin_rule])
    assert count_scanned_pairs(cache) == 2 * 4

    rows += [("c", 1, "clean"), ("a", 3, ACCESS_KEY)]
    updated_rules = [*BASE_RULES, Rule("pin", r"pin \d\d")]
    expected = {("a", 2): [], ("c", 1): [], ("a", 3): [("access", 0, 20)]}
    expected |= dict.fromkeys([("a", 1), ("b", 1)], [("pin", 0, 6)])
    for _ in range(2):
        assert (
            collect_findings(
                cache.scan(make_file_history(spark, rows), rules=updated_rules)
            )
            == expected
        )
        assert count_scanned_pairs(cache) == 2 * 4 + 2 * 1 + 1 * 4


def test_failed_scan_caches_nothing_and_null_or_duplicate_keys_get_results(
    spark, tmp_path
):
    cache = BlobScanCache(spark, str(tmp_path))
    history_df = make_file_history(spark, [(None, None, ACCESS_KEY)] * 2)
    with pytest.raises(Exception, match="(?i)regex|pattern|unclosed"):
        cache.scan(history_df, rules=[Rule("broken", "(")])
    assert count_scanned_pairs(cache) == 0
    results = (
        cache.scan(history_df, keys=["path", "blob"])
        .select("path", "findings.end")
        .collect()
    )
    assert list(map(tuple, results)) == [(None, [20])] * 2


def test_detects_known_secret_formats_by_kind(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "service_token": "ghp_" + "X" * 36,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://made:up@",
    }
    rows = [(kind, 1, f"x {text} y") for kind, text in texts.items()]
    expected = {(kind, 1): [(kind, 2, 2 + len(text))] for kind, text in texts.items()}
    assert (
        collect_findings(
            BlobScanCache(spark, str(tmp_path)).scan(make_file_history(spark, rows))
        )
        == expected
    )


def test_empty_history_returns_no_rows(spark, tmp_path):
    scanned_df = BlobScanCache(spark, str(tmp_path)).scan(make_file_history(spark, []))
    assert (scanned_df.columns, scanned_df.count()) == (
        ["path", "version", "blob", "findings"],
        0,
    )
