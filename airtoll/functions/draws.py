"""Deterministic random draws based on a hash of the row key.

``rand``, ``sample`` and ``randomSplit`` depend on partitioning and row order, so a task retry or
table compaction can move a row from the training set to the test set. Hashing avoids this.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53
_TAIL_EPSILON = 1e-17


def key_hash(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of the key columns. Different salts give independent draws."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Return a deterministic uniform draw from [0, 1) for each key."""
    bits = shiftrightunsigned(key_hash(keys, salt, seed), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def poisson_cdf(mean: float) -> list[float]:
    """Return P(X <= k) for k = 0, 1, ... until the tail falls below double precision."""
    if not 0 <= mean < math.inf:
        raise ValueError(
            f"the mean of a Poisson draw must be finite and at least 0, not {mean}"
        )
    if mean == 0:
        return [1.0]
    cdf, total = [], 0.0
    while True:
        k = len(cdf)
        mass = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        total += mass
        cdf.append(total)
        if k > mean and mass < _TAIL_EPSILON:
            return cdf


def poisson(uniform_col: str, mean: float) -> Column:
    """Convert the uniform draws in ``uniform_col`` to Poisson counts with the given mean."""
    cdf = poisson_cdf(mean)
    cases = " ".join(
        f"WHEN `{uniform_col}` < {prob!r}D THEN {k}" for k, prob in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {len(cdf)} END")
