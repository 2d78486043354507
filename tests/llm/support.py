"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "a b value line site words width position kept digest blob key block step epoch margin score part count _salt "
    "wanted_id unwanted_id times_kept uses n_tokens message"
).split()


def make_corpus(spark, texts, source="web"):
    """Build a documents DataFrame from texts (assigned IDs from 0), or from (id, text) or (id, text, source) tuples."""
    rows = [
        (*row, source)[:3] if isinstance(row, tuple) else (doc_id, row, source)
        for doc_id, row in enumerate(texts)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def random_text(num_words, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.collect())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
