"""Repeatable pseudo-random draws derived from a row key.

``uniform(salt, seed, keys)`` hashes the text ``salt:seed:key1:key2...`` with
MD5 and reads its first 8 hex digits as an integer over 2**32.  The draw
depends only on the key, never on partitioning, order or repeated delivery,
so splits, folds and resamples are the same on every run and after any
executor loss.  Use a different salt per purpose so draws do not correlate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(salt: str, seed: int, *keys: str | Column) -> Column:
    """A draw in [0, 1) that depends only on salt, seed and the key columns."""
    parts = [F.lit(str(salt)), F.lit(str(seed))] + [
        F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def poisson_cdf(mean: float, tail: float = 1e-12) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0.. until the tail is tiny."""
    if mean < 0:
        raise ValueError("a Poisson mean must not be negative")
    cdf, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        cdf.append(min(total, 1.0))
        if 1.0 - total < tail and k >= mean:
            return cdf
        k += 1
        term *= mean / k


def poisson_count(u: Column, mean: float | Column) -> Column:
    """Inverse-CDF Poisson draw: the number of cumulative levels below ``u``.

    ``mean`` may be a float or a column holding one of a few distinct means
    given as ``{value: mean}`` through :func:`poisson_count_by`.
    """
    levels = F.array(*[F.lit(c) for c in poisson_cdf(float(mean))])
    return F.size(F.filter(levels, lambda c: c <= u)).cast("int")


def poisson_count_by(u: Column, key: Column, means: dict) -> Column:
    """Poisson draw whose mean is chosen by the value of ``key``; unknown keys give 0."""
    expr = F.lit(0)
    for value, mean in means.items():
        expr = F.when(key == F.lit(value), poisson_count(u, mean)).otherwise(expr)
    return expr
