"""Distributed row numbering for text files and reassembly of multiline CSV records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.sources.delimited import ends_in_quotes
from tallyhouse.storage import stored


def with_row_numbers(scan: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Select ``columns`` from a file scan and add a 1-based ``row_no``, ordered by file path and position in file."""
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    # Materialise the scan: a rescan could split the files into different blocks, e.g. after the cluster scales up.
    indexed = stored(
        scan.select(block, F.monotonically_increasing_id().alias("place"), *columns)
    )
    blocks = indexed.groupBy("block").agg(
        F.count("*").alias("rows"), F.max("place").alias("last_place")
    )
    blocks = stored(with_global_rank(blocks, ["block"], "block_no", running=["rows"]))
    row_no = F.col("running_rows") - (F.col("last_place") - F.col("place"))
    return indexed.join(blocks, "block").select(
        row_no.alias("row_no"), *indexed.columns[2:]
    )


def merge_multiline_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """Merge the numbered ``lines`` of each ``file_path`` into one ``value`` per record.

    A record keeps the row number of its first line. An unclosed quote extends to the end of its file.
    """
    boundaries = with_global_rank(
        _find_multiline_boundaries(lines, delimiter), ["row_no"], "turn"
    )
    boundary_pairs = boundaries.groupBy(F.expr("(turn + 1) div 2").alias("pair"))
    spans = stored(
        boundary_pairs.agg(
            F.min("row_no").alias("first"), F.max("row_no").alias("last")
        )
    )
    span_rows = spans.select(
        "first", F.explode(F.sequence("first", "last")).alias("row_no")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row_no", "value")))["value"], "\n"
    )
    merged = (
        lines.join(span_rows, "row_no")
        .groupBy("first", "file_path")
        .agg(text)
        .toDF("row_no", "file_path", "value")
    )
    return lines.join(span_rows, "row_no", "left_anti").unionByName(merged)


def _find_multiline_boundaries(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return the row numbers of the lines that start or end a multiline record.

    Each line is parsed from both initial states: outside quotes and inside quotes. Most lines leave the state
    unchanged. The rest either toggle it or reset it to a fixed value, so a line's actual state is the value at
    the last reset plus the number of toggles since, modulo 2.
    """
    last_lines = (
        lines.groupBy("file_path")
        .agg(F.max("row_no").alias("row_no"))
        .toDF("ended_file", "row_no")
    )
    has_next = F.isnull("ended_file")
    opens_quote = has_next & ends_in_quotes(F.col("value"), delimiter)
    stays_quoted = has_next & ends_in_quotes(F.concat(F.lit('"'), "value"), delimiter)
    flags = {
        "opens": opens_quote,
        "flips": opens_quote & ~stays_quoted,
        "settles": opens_quote == stays_quoted,
    }
    transitions = lines.join(last_lines, "row_no", "left").filter(
        opens_quote | ~stays_quoted
    )
    transitions = transitions.select(
        "row_no", *[flag.cast("int").alias(name) for name, flag in flags.items()]
    )
    transitions = stored(
        with_global_rank(transitions, ["row_no"], "mark", running=["flips", "settles"])
    )

    resets = transitions.filter("settles = 1").selectExpr(
        "running_settles", "opens + running_flips AS phase"
    )
    in_quotes = F.expr("(coalesce(phase, 0) + running_flips) % 2 AS inside")
    states = transitions.join(resets, "running_settles", "left").select(
        "mark", "row_no", in_quotes
    )
    previous_states = states.selectExpr("mark + 1 AS mark", "inside AS was_inside")
    return (
        states.join(previous_states, "mark", "left")
        .filter("inside != coalesce(was_inside, 0)")
        .select("row_no")
    )
