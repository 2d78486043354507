"""Hash-based sampling on a row's key, so results are deterministic across partitionings and retries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 1 << 53


def uniform_int(upper_bound: int, key: Column, salt: str) -> Column:
    """Return a uniform integer in [0, ``upper_bound``). Different salts give independent samples."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(upper_bound))


def uniform_float(key: Column, salt: str) -> Column:
    """Return a uniform float in [0, 1)."""
    return uniform_int(_STEPS, key, salt) / _STEPS


def pick(weights: Mapping[Any, int], key: Column, salt: str) -> Column:
    """Sample a key of ``weights`` with probability proportional to its weight. Weights must be small integers."""
    population = F.concat(
        *[F.array_repeat(F.lit(value), weight) for value, weight in weights.items()]
    )
    return population[uniform_int(sum(weights.values()), key, salt)]
