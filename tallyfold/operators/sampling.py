"""Splits, folds and resampling that depend only on each row's key.

Every draw comes from :func:`tallyfold.functions.draws.uniform`, so results
are the same whatever the partitioning, order or repeated delivery of the
input, and survive task retries.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.draws import poisson_count_by, uniform

TRAIN, TEST = "train", "test"


def split_column(key: Sequence[str], weights: Sequence[float] = (0.6, 0.4), seed: int = 11,
                 names: Sequence[str] = (TRAIN, TEST), salt: str = "split") -> Column:
    """Split name per row: the draw is compared with the normalised cumulative weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    u = uniform(salt, seed, *key)
    expr = F.lit(names[-1])
    bound = 0.0
    edges = []
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        edges.append((bound, name))
    for bound, name in reversed(edges):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def random_split(df: DataFrame, key: Sequence[str], weights: Sequence[float] = (0.6, 0.4),
                 seed: int = 11, col: str = "split") -> DataFrame:
    """Add a ``split`` column ('train'/'test'): disjoint, exhaustive, repeatable."""
    return df.withColumn(col, split_column(key, weights, seed))


def fold_column(key: Sequence[str], folds: int = 4, seed: int = 11, salt: str = "fold") -> Column:
    """Fold number 0..folds-1 drawn from the key, independent of the split draw."""
    return F.least(F.floor(uniform(salt, seed, *key) * F.lit(folds)).cast("int"), F.lit(folds - 1))


def first_n_boundary(df: DataFrame, n: int, group: str, within: str):
    """The (group, within) key of the n-th smallest row, ordered by group then within.

    Works in two bounded steps instead of a global sort: count rows per group,
    keep the n smallest groups (at most n, as each holds a row) and find the
    group where the running count reaches n; then, in that group only, take
    the needed number of smallest ``within`` values.  Returns None when the
    table has fewer than n rows.
    """
    if n <= 0:
        return ("", None)
    heads = (df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(group).limit(n).collect())
    seen = 0
    for row in heads:
        if seen + row["n"] >= n:
            need = n - seen
            last = (df.where(F.col(group) == row[group]).select(within)
                    .orderBy(within).limit(need).agg(F.max(within)).first()[0])
            return (row[group], last)
        seen += row["n"]
    return None


def ordered_split(df: DataFrame, n_train: int = 2939, group: str = "file_name",
                  within: str = "line_no", col: str = "split") -> DataFrame:
    """First ``n_train`` rows by (group, within) are 'train', the rest 'test'.

    Strings compare as binary.  With ``n_train`` rows or fewer everything is
    'train'.  Keys are assumed unique (deduplicate first).
    """
    boundary = first_n_boundary(df, n_train, group, within)
    if boundary is None:
        return df.withColumn(col, F.lit(TRAIN))
    g, w = boundary
    if w is None:
        return df.withColumn(col, F.lit(TEST))
    is_train = (F.col(group) < F.lit(g)) | ((F.col(group) == F.lit(g)) & (F.col(within) <= F.lit(w)))
    return df.withColumn(col, F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def stratified_resample(df: DataFrame, key: Sequence[str], by: str, means: dict,
                        seed: int = 11, copy_col: str = "copy", salt: str = "resample") -> DataFrame:
    """Sample with replacement per class: each row appears Poisson(mean of its class) times.

    A mean of 1.0 also drops and repeats rows.  Each copy gets a number
    1..k in ``copy_col``; rows with k = 0 disappear.  Narrow: no shuffle.
    """
    k = poisson_count_by(uniform(salt, seed, *key), F.col(by), means)
    copies = F.sequence(F.lit(1), F.greatest(k, F.lit(1)))
    return (df.withColumn("_k", k).where(F.col("_k") > 0)
            .withColumn(copy_col, F.explode(copies)).drop("_k"))
