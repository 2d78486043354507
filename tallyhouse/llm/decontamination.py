"""Detect benchmark contamination with a prefix-filtered set join (based on Chaudhuri et al., ICDE 2006).

Benchmark items are split into sliding word windows, each represented as a set of short shingles. A document that
contains a window contains all of its shingles, so it is enough to probe for the one that is rarest in the
corpus. The match position determines the window's start; if the window is within bounds, it is verified against
the document's words. The corpus is scanned twice, to count and to probe, and is never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts, exclude_by_ids, working_tables
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.storage import Materialiser, stored

# Benchmark index rows hold only a few numbers. Larger indexes are broadcast in blocks, one per corpus scan.
INDEX_ROWS_PER_PASS = 4_000_000

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A document is contaminated if benchmark windows of ``window_words`` words cover at least ``percent`` percent of
    its words. A match may differ from its window in up to ``substitutions`` words, capped so that at least one
    shingle is guaranteed to stay intact. Without substitutions, ``shingle_words`` only affects performance.
    """

    window_words: int = 13
    percent: int = 5
    substitutions: int = 0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1 or self.substitutions < 0:
            raise ValueError(
                "Windows and shingles have at least one word, and substitutions cannot be negative."
            )


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    normalised = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids``, ``occurrences`` and a ``contaminated`` flag for each ``doc_id``.

    ``benchmark`` must have ``item_id`` and ``text``. An item shorter than the window size forms a single window, and
    an item with no words matches nothing. Items with a null id produce hits but are omitted from ``item_ids``.
    ``occurrences`` holds the matched word ranges, zero-based with an exclusive ``end``; ``n_hit`` counts the words
    they cover. Duplicate rows in either input count once, and a document with no hits is never contaminated.
    """
    with working_tables(documents.sparkSession, "decontamination") as materialise:
        windows = materialise(_build_benchmark_windows(benchmark, rule))
        widths = [
            row.width for row in windows.select("width").distinct().collect()
        ] or [rule.shingle_words]
        corpus_shingles = explode_corpus_shingles(select_texts(documents), widths)
        window_shingles = materialise(_explode_window_shingles(windows))

        def count_shingles(block: DataFrame) -> DataFrame:
            return (
                corpus_shingles.join(block, "shingle", "left_semi")
                .groupBy("shingle")
                .count()
            )

        frequencies = _map_broadcast_blocks(
            materialise(window_shingles.select("shingle").distinct()),
            count_shingles,
            materialise,
        )
        prefixes = materialise(_select_prefix_shingles(window_shingles, frequencies))
        probe_results = _map_broadcast_blocks(
            prefixes,
            lambda block: probe_prefix_index(corpus_shingles, block),
            materialise,
        )
        hits = _verify_candidates(
            probe_results.filter(F.isnotnull("window_id")), windows, materialise
        )
        return stored(
            _flag_contaminated(
                probe_results.filter("first").select("doc_id", "n_words"), hits, rule
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all input columns."""
    contaminated = find_contamination(documents, benchmark, rule).filter("contaminated")
    return exclude_by_ids(documents, contaminated.select("doc_id"))


def explode_corpus_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per ``position`` and shingle width, including position 0 for empty texts.

    Each row references its document's ``words`` array, which adds no cost as long as the rows stay within one stage.
    """
    tokenized = texts.select("doc_id", tokenize_words("text").alias("words"))
    with_widths = tokenized.withColumn("width", F.explode(F.lit(widths)))
    with_positions = with_widths.withColumn(
        "position", _explode_start_positions("words", F.lit(1))
    )
    return with_positions.select(
        "doc_id", "words", "position", _hash_shingle("words", "position")
    )


def probe_prefix_index(corpus_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the candidate words (``found``) for each prefix shingle match whose window fits within the document.

    Each document's ``first`` row is also kept, so the same scan provides its word count.
    """
    n_words = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (F.col("length") <= n_words) & start.between(
        0, n_words - F.col("length")
    )
    is_first = F.col("position") == 0
    joined = corpus_shingles.join(
        prefixes, (F.col("shingle") == F.col("prefix")) & in_bounds, "left"
    )
    return joined.filter(is_first | F.isnotnull("window_id")).select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        is_first.alias("first"),
        "window_id",
        start.alias("start"),
        F.slice("words", start + 1, F.col("length")).alias("found"),
    )


def _explode_start_positions(words_col: str, length: Column) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size(words_col) - length, F.lit(0)))
    )


def _hash_shingle(words_col: str, start: str) -> Column:
    return F.xxhash64(
        "width", F.slice(words_col, F.col(start) + 1, F.col("width"))
    ).alias("shingle")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    with_starts = items.withColumn(
        "start", _explode_start_positions("words", F.lit(rule.window_words))
    )
    windows = with_starts.select(
        "item_id",
        F.slice("words", F.col("start") + 1, rule.window_words).alias("window"),
    )
    width = F.least(F.size("window"), F.lit(rule.shingle_words))
    tolerance = F.least(
        F.floor(F.size("window") / width) - 1, F.lit(rule.substitutions)
    )
    return windows.distinct().withColumns(
        {"window_id": F.xxhash64("window"), "width": width, "tolerance": tolerance}
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each window into shingles and compute its prefix length (``needed``).

    A substitution changes at most ``width`` shingles, so a prefix of ``tolerance * width + 1`` always has one intact.
    """
    with_offsets = (
        windows.drop("item_id")
        .distinct()
        .withColumn("offset", _explode_start_positions("window", F.col("width")))
    )
    prefix_length = (F.col("tolerance") * F.col("width") + 1).alias("needed")
    return with_offsets.select(
        "window_id",
        F.size("window").alias("length"),
        "offset",
        _hash_shingle("window", "offset"),
        prefix_length,
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles. Those absent from the corpus count towards the prefix but are not probed."""
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    prefixes = ranked.filter("rank <= needed AND count > 0")
    return prefixes.select(
        F.col("shingle").alias("prefix"), "window_id", "offset", "length"
    )


def _map_broadcast_blocks(
    index: DataFrame,
    scan_corpus: Callable[[DataFrame], DataFrame],
    materialise: Materialiser,
) -> DataFrame:
    """Apply ``scan_corpus`` to each broadcast block of the materialised ``index`` and union the results."""
    n_blocks = max(math.ceil(index.count() / INDEX_ROWS_PER_PASS), 1)
    block_id = F.pmod(F.xxhash64(*index.columns), F.lit(n_blocks))
    return reduce(
        DataFrame.union,
        [
            materialise(scan_corpus(F.broadcast(index.filter(block_id == n))))
            for n in range(n_blocks)
        ],
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return the candidates that match their window within tolerance, once per benchmark item.

    Frequently matched windows are salted to avoid join skew.
    """
    window_items = F.collect_list(F.struct("item_id", "window", "tolerance")).alias(
        "in_items"
    )
    window_lookup = (
        windows.groupBy("window_id")
        .agg(window_items)
        .join(candidates.groupBy("window_id").count(), "window_id")
    )
    joined = salted_lookup(
        candidates, materialise(window_lookup), "window_id", "count", spread_by="doc_id"
    )
    n_mismatches = F.size(
        F.array_remove(
            F.zip_with("found", "window", lambda actual, expected: actual == expected),
            True,
        )
    )
    return joined.select("doc_id", "start", "found", F.inline("in_items")).filter(
        n_mismatches <= F.col("tolerance")
    )


def _flag_contaminated(
    word_counts: DataFrame, hits: DataFrame, rule: ContaminationRule
) -> DataFrame:
    occurrence = F.struct(
        "start", (F.col("start") + F.size("window")).alias("end")
    ).alias("occurrence")
    combined = word_counts.unionByName(
        hits.select("doc_id", "item_id", occurrence), allowMissingColumns=True
    )
    per_document = combined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set("occurrence")).alias("occurrences"),
    )
    coverage = per_document.select(
        "doc_id",
        "n_words",
        _count_covered_positions("occurrences").alias("n_hit"),
        "item_ids",
        "occurrences",
    )
    n_hit = F.col("n_hit")
    return coverage.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def _count_covered_positions(ranges_col: str) -> Column:
    """Count the positions covered by the union of sorted ranges."""

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial_state = F.struct(
        F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")
    )
    return F.aggregate(ranges_col, initial_state, accumulate_coverage)["total"]
