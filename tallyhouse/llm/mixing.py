"""Temperature-based source mixing: compute smoothed source weights and sample a training stream with them.

A source's weight is proportional to its share of the tokens raised to an exponent: 1 keeps the natural
distribution and 0 gives uniform weights. Each source's documents are hashed into blocks, every epoch reads the
blocks in a new permutation, and sampling stops at the source's token quota. Only blocks are sorted across
tasks, so a dominant source does not become a bottleneck.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import working_tables
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.skew import broadcast_if_small, salted_lookup
from tallyhouse.storage import Materialiser, stored

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps how often a source is read and takes precedence over the entropy target; with an entropy
    of 1, this cap alone determines the exponent. ``budget`` is the number of tokens to sample and defaults to
    the corpus size.
    """

    entropy: float = 0.97
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        must_be_positive = (
            self.max_epochs,
            self.block_tokens,
            1 if self.budget is None else self.budget,
        )
        if not 0 <= self.entropy <= 1 or min(must_be_positive) <= 0:
            raise ValueError(
                "The entropy lies between 0 and 1; epochs, budget and block size are positive."
            )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, config: MixtureConfig
) -> float:
    """Return the exponent that meets the targets while staying closest to the natural distribution.

    The input is a histogram: ``counts[n]`` sources have ``sizes[n]`` tokens each.
    Raises ``ValueError`` if the budget exceeds ``max_epochs`` passes over the whole corpus.
    """
    total = sizes @ counts
    budget = config.budget or total
    if budget > config.max_epochs * total:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total:.0f} in {config.max_epochs} epochs."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        raw_weights = (sizes / total) ** exponent
        return raw_weights / (raw_weights @ counts)

    def is_below_min_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            < config.entropy * np.log(counts.sum()) - 1e-12
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return np.max(compute_weights(exponent) * budget / sizes) <= config.max_epochs

    return max(
        _bisect_exponent(is_below_min_entropy), _bisect_exponent(is_within_max_epochs)
    )


def with_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``quota`` to a materialised table of ``source_tokens``.

    Only the distinct source sizes are collected to the driver. A corpus of n tokens has fewer than sqrt(2n) of them.
    """
    histogram = (
        sources.groupBy("source_tokens").count().orderBy("source_tokens").toArrow()
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, counts, config) if len(sizes) else 1.0
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ counts)
    target_tokens = F.round(weight * float(config.budget or sizes @ counts))
    quota = F.least(
        target_tokens, F.floor(F.col("source_tokens") * config.max_epochs)
    ).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def plan_mixture(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per document sample, with its ``epoch``, ``step``, ``source_offset`` and source statistics.

    ``step`` numbers the blocks so that all sources advance at the same pace, and ``source_offset`` counts the
    tokens previously sampled from the source; together they define the read order. A source exceeds its quota by
    less than one document. ``tokens`` gives a row's token count and defaults to its word count. Rows without tokens
    are never sampled, ids are deduplicated, and a null ``source`` is treated as ``""``. The result depends on
    the seed, but not on row order or partitioning.
    """
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    attributes = F.struct(
        F.coalesce("source", F.lit("")).alias("source"),
        tokens.cast("long").alias("n_tokens"),
    )
    deduplicated = (
        documents.select("doc_id", attributes.alias("facts"))
        .groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
    )
    with working_tables(documents.sparkSession, "mixing") as store:
        doc_sizes = store(
            deduplicated.select("doc_id", "facts.*").filter(
                "doc_id IS NOT NULL AND n_tokens > 0"
            )
        )
        totals = doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("documents")
        )
        sources = with_source_weights(store(totals), config)

        doc_hash = F.xxhash64(F.lit(config.seed), "doc_id")
        block = F.pmod(doc_hash, F.ceil(F.col("source_tokens") / config.block_tokens))
        block_docs = salted_lookup(
            doc_sizes, sources, "source", "documents", spread_by="doc_id"
        ).withColumn("block", block)
        running_tokens = F.sum("n_tokens").over(
            Window.partitionBy("source", "block").orderBy(doc_hash, "doc_id")
        )
        with_offsets = block_docs.withColumn(
            "block_offset", running_tokens - F.col("n_tokens")
        )

        samples = with_offsets.join(
            _schedule_blocks(block_docs, config, store), ["source", "block"]
        )
        order_columns = (
            "epoch",
            "block",
            "step",
            (F.col("before") + F.col("block_offset")).alias("source_offset"),
        )
        samples = samples.select(
            "doc_id",
            "source",
            "n_tokens",
            *order_columns,
            "weight",
            "quota",
            "exponent",
        )
        return stored(samples.filter("source_offset < quota"))


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each input row, with all its columns, once for every time :func:`plan_mixture` samples its id.

    Adds ``epoch``, ``step`` and ``source_offset``, replacing any input columns with those names.
    """
    added_columns = ("epoch", "step", "source_offset")
    samples = plan_mixture(documents, config, tokens).select("doc_id", *added_columns)
    return documents.drop(*added_columns).join(broadcast_if_small(samples), "doc_id")


def _schedule_blocks(
    block_docs: DataFrame, config: MixtureConfig, store: Materialiser
) -> DataFrame:
    """Return the block reads that start within the quota, with each read's source token offset in ``before``."""
    blocks = block_docs.groupBy("source", "source_tokens", "quota", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_tokens")) - 1)
    block_reads = blocks.filter("quota > 0").withColumn("epoch", F.explode(epochs))
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(config.seed), "source", "epoch", "block"),
        "block",
    ]
    ranked = with_global_rank(
        block_reads, sort_keys, "place", running=["tokens"], within=["source"]
    )
    with_offsets = ranked.withColumn(
        "before", F.col("running_tokens") - F.col("tokens")
    )
    progress = (
        F.col("before") + F.least(F.col("before") + F.col("tokens"), "quota")
    ) / (2 * F.col("quota"))
    steps = with_global_rank(
        with_offsets.filter("before < quota"), [progress, "source", "place"], "step"
    )
    return store(steps.select("source", "block", "epoch", "step", "before"))


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies the monotonic ``predicate``, or 1 if none does."""
    if predicate(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
