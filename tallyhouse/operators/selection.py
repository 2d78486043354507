"""Exact rank selection without a full sort or shuffle.

Each pass estimates a bracket around the target rank from a sample and verifies it with a count, until the
bracket is small enough to sort (Floyd and Rivest, "Expected time bounds for selection", 1975). Sampling
affects only the convergence rate (about a 40x reduction per pass), never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 100_000
_MARGIN_IN_STANDARD_DEVIATIONS = 4


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the row at ``rank`` among the ``size`` rows matching the ``bracket`` predicate."""

    value: Column
    rank: int
    size: int
    bracket: Column


def build_bottom_k_filters(
    df: DataFrame,
    row_count: int,
    cutoffs: Sequence[tuple[Column, int]],
    tiebreaker_col: str,
    sample_size: int = SAMPLE_ROWS,
) -> list[Column]:
    """For each ``(value, k)``, build a predicate matching exactly the k rows with the lowest value.

    Ties are broken by the unique column ``tiebreaker_col``, and k must be in 1..``row_count``.
    Scans are shared across all cutoffs; ``df`` is read several times and should be checkpointed.
    """
    searches = [
        _RankSearch(value.cast("double"), rank, row_count, F.lit(True))
        for value, rank in cutoffs
    ]
    seed = 0
    while any(search.size > sample_size for search in searches):
        seed += 1
        searches = _narrow_searches(df, searches, tiebreaker_col, sample_size, seed)
    predicates = _sample_cut_points(
        df,
        searches,
        [[search.rank] for search in searches],
        tiebreaker_col,
        sample_size,
        seed,
    )
    return [predicates[index, search.rank] for index, search in enumerate(searches)]


def _narrow_searches(
    df: DataFrame,
    searches: list[_RankSearch],
    tiebreaker_col: str,
    sample_size: int,
    seed: int,
) -> list[_RankSearch]:
    """Split each bracket in three around the target rank's estimated position and keep the range containing it."""
    margin = min(
        _MARGIN_IN_STANDARD_DEVIATIONS * math.isqrt(sample_size), sample_size // 4
    )
    centres = [
        search.rank * min(sample_size, search.size) // search.size
        for search in searches
    ]
    positions = [[centre - margin, centre + margin] for centre in centres]
    predicates = _sample_cut_points(
        df, searches, positions, tiebreaker_col, sample_size, seed
    )

    candidate_brackets = []
    for index, (search, (low, high)) in enumerate(zip(searches, positions)):
        up_to_low = predicates.get((index, low), F.lit(False))
        up_to_high = predicates.get((index, high), F.lit(True))
        candidate_brackets.append(
            [
                search.bracket & in_range
                for in_range in (up_to_low, ~up_to_low & up_to_high, ~up_to_high)
            ]
        )
    bracket_sizes = df.agg(
        *[F.array(*map(F.count_if, brackets)) for brackets in candidate_brackets]
    ).first()
    return [
        _select_bracket(search, brackets, sizes)
        for search, brackets, sizes in zip(searches, candidate_brackets, bracket_sizes)
    ]


def _select_bracket(
    search: _RankSearch, brackets: list[Column], sizes: list[int]
) -> _RankSearch:
    rank = search.rank
    for bracket, size in zip(brackets, sizes):
        if rank <= size:
            return replace(search, rank=rank, size=size, bracket=bracket)
        rank -= size
    raise ValueError(f"There is no rank {search.rank} among {sum(sizes)} rows.")


def _sample_cut_points(
    df: DataFrame,
    searches: list[_RankSearch],
    positions: list[list[int]],
    tiebreaker_col: str,
    sample_size: int,
    seed: int,
) -> dict[tuple[int, int], Column]:
    """Sort a sample of each bracket and map (search, position) to a predicate for rows at or before that row.

    Brackets with at most ``sample_size`` rows are used in full.
    """
    sampled_values = [
        F.when(s.bracket & (F.col("_draw") < sample_size / s.size), s.value)
        for s in searches
    ]
    cut_points_df = (
        df.withColumn("_draw", F.rand(seed))
        .select(
            F.col(tiebreaker_col).alias("tie"),
            F.posexplode(F.array(*sampled_values)).alias("search", "value"),
        )
        .filter(F.col("value").isNotNull())
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("search").orderBy("value", "tie")),
        )
        .filter(F.array_contains(F.lit(positions)[F.col("search")], F.col("position")))
    )
    predicates = {}
    for row in cut_points_df.collect():
        value = searches[row.search].value
        at_or_before = (value < row.value) | (
            (value == row.value) & (F.col(tiebreaker_col) <= row.tie)
        )
        predicates[row.search, row.position] = at_or_before
    return predicates
