"""Remove boilerplate lines shared across many sites, such as menus, cookie notices and licence footers.

Only the distinct site count matters, so a line repeated on every page of a single site is kept. The count is
estimated with one HyperLogLog sketch per line, whose size is bounded regardless of the line's frequency. An
exact count is computed only for lines whose estimate is too close to the threshold to be conclusive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import working_tables
from tallyhouse.operators.skew import broadcast_if_small, salted_lookup
from tallyhouse.storage import Materialiser, stored

# Estimates within this many standard errors of the threshold fall back to an exact count.
STANDARD_ERRORS = 6


def strip_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_removed`` for each row.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are kept, and the
    remaining lines retain their order and content. Null sites do not count towards the threshold, but their
    documents are still cleaned. An empty text has no lines, and duplicate rows are preserved.
    """
    site = F.col(site) if isinstance(site, str) else site
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), site.alias("site")
    )
    texts = texts.filter(F.isnotnull("doc_id"))
    with working_tables(documents.sparkSession, "boilerplate") as materialise:
        occurrences = materialise(extract_line_occurrences(texts))
        site_counts = count_sites_per_line(
            occurrences, min_sites, sketch_bits, materialise
        )
        boilerplate_lines = materialise(
            site_counts.filter(F.col("sites") >= min_sites).select("line", "uses")
        )
        matches = salted_lookup(
            occurrences, boilerplate_lines, "line", "uses", spread_by="doc_id"
        )
        removals = stored(
            matches.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
        )
    return _remove_lines(texts.join(removals.hint("shuffle_hash"), "doc_id", "left"))


def extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``site``, zero-based ``line_no`` and a 128-bit hash ``line`` for each non-blank line."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    lines = texts.select("doc_id", F.col("site").cast("string"), exploded_lines)
    content = F.btrim("content", F.lit(" \t\v\f\r"))
    return lines.filter(content != "").select(
        "doc_id", "site", "line_no", F.unhex(F.md5(content)).alias("line")
    )


def count_sites_per_line(
    occurrences: DataFrame,
    min_sites: int,
    sketch_bits: int,
    materialise: Materialiser = stored,
) -> DataFrame:
    """Count distinct sites for each ``line`` that may reach ``min_sites``.

    ``uses`` is the occurrence count, ``sites`` is the site count, and ``exact`` is false if that is an estimate.
    """
    if min_sites < 1:
        raise ValueError("A line is found on at least one site.")
    margin = math.ceil(min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("site"), F.xxhash64("site")), sketch_bits
    )
    line_stats = occurrences.groupBy("line").agg(
        F.count("*").alias("uses"), F.hll_sketch_estimate(sketch).alias("sites")
    )
    estimates = materialise(line_stats.filter(F.col("sites") >= min_sites - margin))

    borderline_lines = broadcast_if_small(
        estimates.filter(F.col("sites") <= min_sites + margin).select("line")
    )
    # Spark pushes a broadcast semi join below the distinct. A shuffle join runs after it, when these keys are not hot.
    borderline_sites = (
        occurrences.select("line", "site")
        .distinct()
        .join(borderline_lines, "line", "left_semi")
    )
    counts = estimates.join(
        borderline_sites.groupBy("line").agg(F.count("site").alias("count")),
        "line",
        "left",
    )
    return counts.withColumns(
        {"sites": F.coalesce("count", "sites"), "exact": F.isnotnull("count")}
    ).drop("count")


def _remove_lines(texts: DataFrame) -> DataFrame:
    with_lines = texts.select(
        "doc_id", "text", F.split("text", "\n").alias("lines"), "removed"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return with_lines.select(
        "doc_id",
        F.coalesce(cleaned_text, "text").alias("text"),
        F.when(F.col("text") == "", 0)
        .otherwise(F.size("lines"))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
