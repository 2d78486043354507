"""A toxicity classifier on character n-grams with naive Bayes feature scaling (Wang and Manning, ACL 2012).

Each n-gram present in a text is scaled by its log-count ratio between toxic and harmless texts, and a logistic
regression is trained on those features. Using presence rather than frequency keeps a few insults from being
diluted in a long text, and within-word n-grams generalise to inflected and misspelt forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import linear
from tallyhouse.llm.corpus import select_texts, exclude_by_ids, working_tables
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.storage import Materialiser

MAX_NGRAM_LENGTH = 8

# Long texts are hashed in overlapping chunks, and each task counts n-grams in batches.
_PIECE_CHARACTERS = 1 << 16
_GRAMS_PER_COUNT = 1 << 23
_FILTER_SHIFT = 12
# Fibonacci hashing multiplier: the odd number nearest to 2 ** 32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of the n-grams (three or more characters) of each lower-cased, space-padded word.

    Hashes are yielded as one array per chunk and may contain duplicates.
    """
    padded_text = f" {' '.join(set(text.lower().split()))} "
    for start in range(0, len(padded_text), _PIECE_CHARACTERS):
        chunk = padded_text[start : start + _PIECE_CHARACTERS + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        non_space = code_points != ord(" ")
        hashes = (code_points[:-1] * _MULTIPLIER ^ code_points[1:]) * _MULTIPLIER
        in_word, ngrams = np.ones(len(hashes), bool), []
        for last in range(2, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[last:]) * _MULTIPLIER
            in_word = in_word[:-1] & non_space[last - 1 : -1]
            ngrams.append(hashes[in_word])
        yield np.concatenate(ngrams)


@dataclass(frozen=True)
class NgramFeatureExtractor:
    """Map a text to sparse features: indices into the sorted ``grams`` and their log-count ``ratios``."""

    grams: np.ndarray
    ratios: np.ndarray

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        matches = []
        for hashes in hash_ngrams(text):
            hashes = _distinct(hashes[self._filter.take(hashes >> _FILTER_SHIFT)])
            positions = self.grams[:-1].searchsorted(hashes)
            matches.append(positions[self.grams[positions] == hashes])
        indices = _distinct(np.concatenate(matches))
        return indices, self.ratios[indices]

    @cached_property
    def _filter(self) -> np.ndarray:
        """A bitmap of the hash prefixes in ``grams``, used to skip the binary search for most hashes."""
        bitmap = np.zeros(1 << (32 - _FILTER_SHIFT), bool)
        bitmap[self.grams >> _FILTER_SHIFT] = True
        return bitmap


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    min_g_statistic: float = 15.0,
    smoothing: float = 1.0,
    penalty: float = 1.0,
) -> linear.LinearModel:
    """Train the classifier on all ``labels``, which have the columns ``doc_id`` and ``toxic`` (0 or 1).

    Every n-gram whose likelihood-ratio statistic reaches ``min_g_statistic`` becomes a feature. Exact and near
    duplicates with the same label count as one example, as do repeated labels. Labels that are null, are neither
    0 nor 1, or have no matching document are ignored. With no examples, no text is classified as toxic.
    """
    with working_tables(documents.sparkSession, "toxicity") as store:
        labelled = linear.join_texts_with_labels(
            documents, labels.select("doc_id", "toxic").distinct(), "toxic", grades=2
        )
        # Near-duplicate detection needs numeric ids that each identify a single text.
        examples = deduplicate_examples(
            store(labelled.withColumn("doc_id", F.xxhash64("doc_id", "text"))), store
        )
        class_sizes = examples.agg(
            *(F.count_if(F.col("grade") == label) for label in (0, 1))
        ).first()
        counts = store(count_ngrams(examples))
        vocab = (
            counts.withColumns(
                {
                    "ratio": _log_count_ratio(counts, smoothing),
                    "evidence": _g_statistic(*class_sizes),
                }
            )
            .filter(F.col("evidence") >= min_g_statistic)
            .select("gram", "ratio")
            .toArrow()
            .sort_by("gram")
        )
        extractor = NgramFeatureExtractor(
            vocab["gram"].to_numpy().astype(np.uint32), vocab["ratio"].to_numpy()
        )
        return linear.fit(
            examples,
            extractor,
            len(vocab),
            grades=2,
            penalty=penalty,
            prior_threshold=2.0,
        )


def score_toxicity(documents: DataFrame, model: linear.LinearModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    Duplicate rows are kept. An empty text scores the same as a text with no n-grams in the vocabulary.
    """
    return select_texts(documents).select(
        "doc_id", model.at_least(1, model.margin("text")).alias("score")
    )


def deduplicate_examples(examples: DataFrame, store: Materialiser) -> DataFrame:
    """Merge exact and near duplicates in the materialised ``examples`` into one row per group and ``grade``.

    Duplicates are not independent samples: counting each one makes their ordinary words look predictive.
    The merged text is the union of the group's words, so an insult found in only one member still counts.
    """
    groups = find_near_duplicates(examples).select("doc_id", "component_id")
    duplicate_groups = store(
        groups.groupBy("component_id")
        .count()
        .filter("count > 1")
        .select("component_id")
    )
    members = store(
        groups.join(
            broadcast_if_small(duplicate_groups), "component_id", "left_semi"
        ).distinct()
    )
    word = F.explode(F.split("text", r"\s+")).alias("word")
    duplicates = examples.join(broadcast_if_small(members), "doc_id")
    words = duplicates.select(
        F.col("component_id").alias("doc_id"), "grade", word
    ).distinct()
    merged = store(
        words.groupBy("doc_id", "grade").agg(
            F.array_join(F.collect_list("word"), " ").alias("text")
        )
    )
    return exclude_by_ids(examples, members.select("doc_id")).unionByName(merged)


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count the ``harmless`` and ``toxic`` examples that contain each ``gram``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, buffer_sizes = ([], []), [0, 0]

        def flush_counts(label: int) -> pa.RecordBatch:
            ngrams, doc_counts = np.unique(
                np.concatenate(buffers[label]), return_counts=True
            )
            buffers[label].clear()
            buffer_sizes[label] = 0
            counts_by_label = {
                "harmless": doc_counts * (1 - label),
                "toxic": doc_counts * label,
            }
            return pa.record_batch({"gram": ngrams.astype(np.int64), **counts_by_label})

        for batch in batches:
            for label, text in zip(batch["grade"].to_pylist(), batch["text"]):
                hashes = np.sort(np.concatenate(list(hash_ngrams(text.as_py()))))
                buffers[label].extend(
                    [hashes[:1].copy(), hashes[1:][hashes[1:] != hashes[:-1]]]
                )
                buffer_sizes[label] += len(hashes)
                if buffer_sizes[label] >= _GRAMS_PER_COUNT:
                    yield flush_counts(label)
        yield from (flush_counts(label) for label in (0, 1) if buffer_sizes[label])

    task_counts = examples.select("grade", "text").mapInArrow(
        count_partition, "gram long, harmless long, toxic long"
    )
    return task_counts.groupBy("gram").agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _log_count_ratio(counts: DataFrame, smoothing: float) -> Column:
    toxic = F.col("toxic") + smoothing
    harmless = F.col("harmless") + smoothing
    total_toxic, total_harmless = counts.agg(F.sum(toxic), F.sum(harmless)).first()
    return F.log(toxic / (total_toxic or 1)) - F.log(harmless / (total_harmless or 1))


def _g_statistic(total_harmless: int, total_toxic: int) -> Column:
    """Compute the G statistic of the 2x2 contingency table of label and n-gram presence (Dunning, 1993)."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        return x_log_x(count_a) + x_log_x(count_b) - x_log_x(count_a + count_b)

    harmless = F.col("harmless")
    toxic = F.col("toxic")
    alternative_ll = log_likelihood(harmless, toxic) + log_likelihood(
        total_harmless - harmless, total_toxic - toxic
    )
    return 2 * (
        alternative_ll
        - log_likelihood(F.lit(float(total_harmless)), F.lit(float(total_toxic)))
    )
