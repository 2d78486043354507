"""Cumulative-link ordinal regression on sparse text features (McCullagh, 1980), fitted on the executors.

All grades share one weight vector. With ordered thresholds, the probability of grade ``g`` or higher is
``sigmoid(weights . features - thresholds[g - 1])``. With two grades this reduces to logistic regression.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.operators.skew import broadcast_if_small

# Target text size per training task. Each example adds a fixed overhead, which bounds the rows per shard.
SHARD_BYTES = 16 << 20
_EXAMPLE_BYTES = 256
_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 8

FeatureExtractor = Callable[[str], tuple[np.ndarray, np.ndarray]]
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights and thresholds. ``features`` maps a text to a sparse vector of unique indices and their values."""

    features: FeatureExtractor
    weights: np.ndarray
    thresholds: np.ndarray

    def margin(self, text: Column | str) -> Column:
        """Return the weighted sum of a text's features, treating null text as empty."""
        extract_features = self.features
        weights = self.weights.astype(np.float32)

        @F.arrow_udf("double")
        def weighted_sum(texts: pa.Array) -> pa.Array:
            sparse_vectors = (extract_features(text.as_py() or "") for text in texts)
            return pa.array(
                [
                    float(weights[indices] @ values)
                    for indices, values in sparse_vectors
                ],
                pa.float64(),
            )

        # Mark the UDF nondeterministic so that filter pushdown does not make Spark score each text twice.
        return weighted_sum.asNondeterministic()(text)

    def at_least(self, grade: int, margin: Column) -> Column:
        """Return the probability of ``grade`` or higher, where ``grade`` is at least 1."""
        return 1 / (1 + F.exp(float(self.thresholds[grade - 1]) - margin))


def join_texts_with_labels(
    documents: DataFrame, labels: DataFrame, grade_col: str, grades: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``grade`` for each label from 0 to ``grades - 1`` with a matching document."""
    valid_labels = labels.filter(F.col(grade_col).cast("double").isin(*range(grades)))
    doc_grades = valid_labels.select(
        "doc_id", F.col(grade_col).cast("int").alias("grade")
    )
    return select_texts(documents).join(broadcast_if_small(doc_grades), "doc_id")


def fit(
    examples: DataFrame,
    extract_features: FeatureExtractor,
    n_features: int,
    grades: int,
    penalty: float,
    prior_threshold: float,
) -> LinearModel:
    """Fit a model on each bounded-size shard of the materialised ``examples``, then average the parameters.

    Parameter averaging takes one pass and collects no examples to the driver (Zhang, Duchi and Wainwright, 2013).
    ``penalty`` is the L2 regularisation strength. The first threshold is weakly regularised towards
    ``prior_threshold``, which sets its value when there are no examples and keeps the fit finite when a grade is absent.
    """
    total_bytes = (
        examples.agg(F.sum(F.octet_length("text") + _EXAMPLE_BYTES)).first()[0] or 0
    )
    n_shards = max(math.ceil(total_bytes / SHARD_BYTES), 1)
    count_index = n_features + grades - 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
        rows = [extract_features(text.as_py()) for text in shard["text"]]
        active_features, columns = np.unique(
            np.concatenate([indices for indices, _ in rows]), return_inverse=True
        )
        matrix = _SparseRowMatrix(
            [len(values) for _, values in rows],
            columns,
            np.concatenate([v for _, v in rows]),
        )
        objective = _build_objective(
            matrix,
            shard["grade"].to_numpy(),
            len(active_features),
            penalty,
            prior_threshold,
        )
        solution = minimise(objective, np.zeros(len(active_features) + grades - 1))
        # Weight each fit by its example count, and emit that count as an extra parameter for the weighted average.
        index = np.concatenate(
            [active_features, np.arange(n_features, count_index + 1)]
        ).astype(np.int64)
        return pa.table(
            {"index": index, "value": np.append(solution, 1.0) * len(shard)}
        )

    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
    )
    shard_params = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "index long, value double")
    )
    sums = shard_params.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    mean = np.zeros(count_index + 1)
    mean[sums["index"].to_numpy()] = sums["value"].to_numpy()
    mean /= max(mean[count_index], 1.0)
    return LinearModel(
        extract_features,
        mean[:n_features],
        _decode_thresholds(mean[n_features:count_index], prior_threshold),
    )


def minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search, starting from ``params``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_ITERATIONS):
        for step in _backtracking_steps(_descent_direction(gradient, history)):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        else:
            return params
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-6 * abs(loss):
            break
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def _backtracking_steps(direction: np.ndarray) -> Iterator[np.ndarray]:
    return (direction / 2**exponent for exponent in range(30))


class _SparseRowMatrix:
    def __init__(self, lengths: list[int], columns: np.ndarray, values: np.ndarray):
        self.lengths = np.array(lengths)
        self.columns = columns
        self.values = values
        self.filled = self.lengths > 0
        self.starts = (np.cumsum(self.lengths) - self.lengths)[self.filled]

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        sums[self.filled] = np.add.reduceat(
            weights[self.columns] * self.values, self.starts
        )
        return sums

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.lengths) * self.values
        )


def _decode_thresholds(
    threshold_params: np.ndarray, prior_threshold: float
) -> np.ndarray:
    """Convert unconstrained parameters to thresholds.

    The first parameter shifts all thresholds. The rest are the logs of the gaps, which keeps the thresholds ordered.
    """
    return prior_threshold + np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _build_objective(
    matrix: _SparseRowMatrix,
    labels: np.ndarray,
    width: int,
    penalty: float,
    prior_threshold: float,
) -> Objective:
    """Build a function that returns the L2-penalised negative log-likelihood and its gradient.

    The parameter vector holds ``width`` weights followed by the threshold parameters.
    """

    @np.errstate(all="ignore")
    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        threshold_params = params[width:]
        bounds = np.concatenate(
            [[-np.inf], _decode_thresholds(threshold_params, prior_threshold), [np.inf]]
        )
        margin = matrix.times(weights)
        low = bounds[labels]
        high = bounds[labels + 1]
        # Compute sigmoid(margin - low) - sigmoid(margin - high) as a product to avoid catastrophic cancellation.
        low_loss = np.logaddexp(0, low - margin)
        high_loss = np.logaddexp(0, margin - high)
        loss = (
            np.sum(low_loss + high_loss - np.log1p(-np.exp(low - high)))
            + penalty * (params @ params) / 2
        )

        low_grad = -np.expm1(-low_loss)
        high_grad = -np.expm1(-high_loss)
        gap_term = 1 / np.expm1(high - low)
        bounds_grad = np.bincount(labels, low_grad + gap_term, len(bounds))
        bounds_grad -= np.bincount(labels + 1, high_grad + gap_term, len(bounds))
        threshold_params_grad = np.cumsum(bounds_grad[-2:0:-1])[::-1] * np.concatenate(
            [[1.0], np.exp(threshold_params[1:])]
        )
        return (
            loss,
            np.concatenate(
                [matrix.transposed_times(high_grad - low_grad), threshold_params_grad]
            )
            + penalty * params,
        )

    return evaluate
