"""Document quality scoring and filtering with ordinal regression on hashed text features."""

import string
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import linear
from tallyhouse.llm.corpus import select_texts, working_tables

HASH_BUCKETS = 1 << 18

# Word shapes preserve ASCII punctuation and map capitals to "A", digits to "0", and lowercase or non-ASCII bytes to "a".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEATED_WORD_HASH = crc32(b"same word again")


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and feature values for words, word shapes and consecutive repeated words.

    Each value is sqrt(bucket count / word count), so it depends on a text's style but not on its length.
    """
    encoded = text.encode()
    word_hashes = _hash_words(encoded.lower())
    char_classes = np.frombuffer(b" " + encoded.translate(_CHAR_SHAPE_TABLE), np.uint8)
    shape_hashes = ~_hash_words(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )
    repeat_hashes = np.full(
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        _REPEATED_WORD_HASH,
        np.uint32,
    )
    buckets, counts = np.unique(
        np.concatenate([word_hashes, shape_hashes, repeat_hashes]) % HASH_BUCKETS,
        return_counts=True,
    )
    return buckets, np.sqrt(counts / max(len(word_hashes), 1))


def fit_quality(
    documents: DataFrame, ratings: DataFrame, grades: int, penalty: float = 0.1
) -> linear.LinearModel:
    """Train a quality model on ``ratings`` with ``doc_id`` and a ``grade`` from 0 (worst) to ``grades - 1``.

    Each rating is a training example, so a document may be rated more than once. Ratings that are null, out of range
    or without a matching document are ignored. With no examples, the model predicts grade 1 or higher for every text.
    """
    if grades < 2:
        raise ValueError("A scale has at least two grades.")
    with working_tables(documents.sparkSession, "quality") as store:
        examples = store(
            linear.join_texts_with_labels(documents, ratings, "grade", grades)
        )
        return linear.fit(
            examples,
            hashed_features,
            HASH_BUCKETS,
            grades,
            penalty,
            prior_threshold=-1.0,
        )


def score_quality(
    documents: DataFrame,
    model: linear.LinearModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``selected`` for each row, including duplicates.

    The tail probability is P(grade >= ``min_grade``), and a row is selected if it is at least
    ``min_probability``. A text without words is scored from the model's thresholds alone.
    """
    _validate_grade(model, min_grade)
    margins = select_texts(documents).select(
        "doc_id", model.margin("text").alias("margin")
    )
    tail_probs = {
        grade: model.at_least(grade, F.col("margin"))
        for grade in range(1, len(model.thresholds) + 1)
    }
    return margins.select(
        "doc_id",
        sum(tail_probs.values()).alias("expected_grade"),
        tail_probs[min_grade].alias("tail_probability"),
        (tail_probs[min_grade] >= min_probability).alias("selected"),
    )


def filter_by_quality(
    documents: DataFrame,
    model: linear.LinearModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` selects, with all their columns and without a shuffle."""
    _validate_grade(model, min_grade)
    valid_docs = documents.filter(F.isnotnull("doc_id"))
    return valid_docs.filter(
        model.at_least(min_grade, model.margin("text")) >= min_probability
    )


def _validate_grade(model: linear.LinearModel, grade: int) -> None:
    if not 1 <= grade <= len(model.thresholds):
        raise ValueError(
            f"The grade to reach must lie between 1 and {len(model.thresholds)}."
        )


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.split()), np.uint32)
