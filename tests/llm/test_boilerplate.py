from pyspark.sql import functions as F

from tallyhouse.llm.boilerplate import count_sites_per_line, strip_boilerplate
from tests.llm.support import make_corpus


def test_removes_only_lines_meeting_distinct_site_threshold(spark, without_broadcasts):
    long_text = "\n".join(f"line {i}\nMenu" for i in range(30_000))
    rows = [
        (1, "Menu\nown words\n\nPair\nMenu", "a"),
        (2, " Menu\t\r\nPair\n\nmenu", "b"),
        (3, "Menu", "c"),
        (4, "Pair\nMenu\n", None),
        (5, None, "d"),
        (6, "", "e"),
        (7, "\nMenu\ntwice", "c"),
        (7, "\nMenu\ntwice", "c"),
        (8, long_text, "a"),
        (None, "Pair", "f"),
        *((100 + i, "Footer of one site", "a") for i in range(50)),
    ]
    assert sorted(
        map(tuple, strip_boilerplate(make_corpus(spark, rows), min_sites=3).collect())
    ) == [
        (1, "own words\n\nPair", 5, 2),
        (2, "Pair\n\nmenu", 4, 1),
        (3, "", 1, 1),
        (4, "Pair\n", 3, 1),
        (5, "", 0, 0),
        (6, "", 0, 0),
        *[(7, "\ntwice", 3, 1)] * 2,
        (8, long_text.replace("\nMenu", ""), 60_000, 30_000),
        *((100 + i, "Footer of one site", 1, 0) for i in range(50)),
    ]


def test_uses_approximate_counts_only_far_from_threshold(spark):
    site_counts = [5, *range(390, 411), 3_000]
    lines_df = spark.createDataFrame(
        [(num_sites,) for num_sites in site_counts], "line int"
    )
    occurrences_df = lines_df.withColumn(
        "site", F.explode(F.sequence(F.col("line") * 9 + 1, F.col("line") * 10))
    )
    rows_by_line = {
        row.line: row
        for row in count_sites_per_line(
            occurrences_df.union(occurrences_df), 400, sketch_bits=7
        ).collect()
    }
    assert {line: row.sites for line, row in rows_by_line.items() if row.exact} == {
        n: n for n in range(390, 411)
    }
    assert 5 not in rows_by_line and not rows_by_line[3_000].exact


def test_empty_corpus_returns_no_rows(spark):
    assert (
        strip_boilerplate(make_corpus(spark, []), site=F.lower("source")).collect()
        == []
    )
