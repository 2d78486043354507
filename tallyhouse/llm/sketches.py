"""Text-level helpers for near-duplicate detection: bottom-k sketches of word shingles, and exact overlap counts."""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BITMAP_WORDS = 4
_SHINGLES_PER_PARITY_WORD = 16

# The odd number nearest to 2 ** 64 divided by the golden ratio, as in Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> Iterator[bytes]:
    """Return each sequence of ``width`` consecutive words.

    A shorter text produces a single shingle, or none if it has no words. Words are split on ASCII whitespace,
    and only A to Z are lowercased.
    """
    words = text.lower().split()
    return map(
        b" ".join, zip(*(words[start:] for start in range(min(width, len(words)))))
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of :func:`shingles`, computed by combining the word hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = max(min(width, len(word_hashes)), 1)
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for start in range(width):
        hashes = (hashes ^ word_hashes[start : start + len(hashes)]) * _MULTIPLIER
        hashes ^= hashes >> 32
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def sketch_texts(texts: DataFrame, width: int, sketch_size: int) -> DataFrame:
    """Compute a sketch of the shingle set of each ``(doc_id, text)`` row.

    ``n_shingles`` is the set size, ``fingerprint`` is a 128-bit hash of the whole set, ``sketch`` holds its smallest
    hash values, and ``bitmap`` has a bit set for each sketch value. ``parity`` is a bitmap in which every hash in
    the full set toggles one bit; its length is a power of two that grows with the set size.
    """
    int64_list = pa.list_(pa.int64())
    field_types = {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "sketch": int64_list,
        "bitmap": int64_list,
        "parity": int64_list,
    }

    def sketch_text(text: bytes) -> tuple:
        hashes = hash_shingles(text, width)
        sketch = hashes[:sketch_size].copy()
        sketch_bits = np.zeros(64 * BITMAP_WORDS, bool)
        sketch_bits[sketch % len(sketch_bits)] = True
        n_parity_bits = 64 << (len(hashes) // _SHINGLES_PER_PARITY_WORD).bit_length()
        parity_bits = (
            np.bincount(hashes & (n_parity_bits - 1), minlength=n_parity_bits).astype(
                np.uint8
            )
            & 1
        )
        bitmaps = (
            np.packbits(sketch_bits).view("i8"),
            np.packbits(parity_bits).view("i8"),
        )
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), sketch, *bitmaps

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(sketch_text(text.as_py()) for text in batch["text"]))
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, columns, field_types.values())],
                ["doc_id", *field_types],
            )

    schema = from_arrow_schema(pa.schema({"doc_id": pa.int64(), **field_types}))
    return texts.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).mapInArrow(sketch_batches, schema)


def exact_overlaps(pairs: DataFrame, width: int) -> DataFrame:
    """Return the shingle intersection size (``both``) and union size (``either``) for each ``(a, b, text_a, text_b)``.

    The counts are exact because they compare the shingles themselves rather than their hashes.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs with the same text_a are adjacent, so a small cache is enough to reuse its shingle set.
        get_shingle_set = lru_cache(maxsize=2)(lambda text: set(shingles(text, width)))

        def count_overlap(text_a: pa.Scalar, text_b: pa.Scalar) -> tuple[int, int]:
            shingles_a = get_shingle_set(text_a.as_py())
            shingles_b = get_shingle_set(text_b.as_py())
            intersection_size = len(shingles_a & shingles_b)
            return (
                intersection_size,
                len(shingles_a) + len(shingles_b) - intersection_size,
            )

        for batch in batches:
            intersection_sizes, union_sizes = zip(
                *map(count_overlap, batch["text_a"], batch["text_b"])
            )
            yield pa.record_batch(
                {
                    "a": batch["a"],
                    "b": batch["b"],
                    "both": intersection_sizes,
                    "either": union_sizes,
                }
            )

    binary_pairs = pairs.select(
        "a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary")
    )
    return binary_pairs.mapInArrow(
        compare_batches, "a bigint, b bigint, both bigint, either bigint"
    )


def max_sketch_mismatches(sketch_size: int, similarity: float, miss_rate: float) -> int:
    """Return the union sketch mismatch count that a similar pair exceeds with probability at most ``miss_rate``."""
    tail_prob = 0.0
    for mismatches in range(sketch_size, 0, -1):
        matches = sketch_size - mismatches
        tail_prob += (
            math.comb(sketch_size, mismatches)
            * (1 - similarity) ** mismatches
            * similarity**matches
        )
        if tail_prob > miss_rate:
            return mismatches
    return 0
