"""Feature preparation: dictionaries, assembling, scaling, projection, indexing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.parse import at


@dataclass
class Standardizer:
    """Per-position mean and sample standard deviation of an array column."""
    mean: np.ndarray
    sd: np.ndarray

    def transform(self, col: Column) -> Column:
        scale = [0.0 if (not np.isfinite(s) or s == 0) else 1.0 / s for s in self.sd]
        m = F.array(*[F.lit(float(v)) for v in self.mean])
        k = F.array(*[F.lit(float(v)) for v in scale])
        return F.zip_with(F.zip_with(col, m, lambda x, mu: x - mu), k, lambda d, s: d * s)


def fit_standardizer(df: DataFrame, col: str, width: int) -> Standardizer:
    """One pass of means and sample deviations (n - 1); a single row gives deviation 0."""
    aggs = []
    for j in range(width):
        v = at(F.col(col), j)
        aggs += [F.avg(v), F.stddev_samp(v)]
    row = df.agg(*aggs).first()
    mean = np.array([row[2 * j] if row[2 * j] is not None else 0.0 for j in range(width)], dtype=float)
    sd = np.array([row[2 * j + 1] if row[2 * j + 1] is not None else 0.0 for j in range(width)], dtype=float)
    sd = np.where(np.isfinite(sd), sd, 0.0)
    return Standardizer(mean, sd)


@dataclass
class Projection:
    """Principal directions (rows, unit length, sign-fixed) and their variances."""
    components: np.ndarray
    variances: np.ndarray

    def transform(self, col: Column) -> Column:
        """Uncentred projection: dot product of the raw vector with each direction."""
        outs = []
        for comp in self.components:
            lits = F.array(*[F.lit(float(v)) for v in comp])
            outs.append(F.aggregate(F.zip_with(col, lits, lambda a, b: a * b), F.lit(0.0),
                                    lambda acc, v: acc + v))
        return F.array(*outs)


def covariance(df: DataFrame, col: str, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and sample covariance (divisor n - 1) of an array column, in one pass.

    Each task accumulates shifted cross-products of its rows with NumPy over
    Arrow batches and emits one partial row; the partials are summed by a
    grouped aggregation, so only width x width numbers reach the driver.  The
    shift, one of the rows, keeps the sums well conditioned.
    """
    some = df.select(col).first()
    if some is None:
        raise ValueError("no rows")
    centre = np.array(some[0], dtype=float)
    size = width * width + width + 1

    def partial(batches):
        import pyarrow as pa
        acc = np.zeros(size)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            if len(values) == 0:
                continue
            x = values.reshape(-1, width) - centre
            acc[:width * width] += (x.T @ x).reshape(-1)
            acc[width * width:width * width + width] += x.sum(axis=0)
            acc[-1] += x.shape[0]
        yield pa.RecordBatch.from_pydict({"v": [acc.tolist()]})

    parts = df.select(F.col(col)).mapInArrow(partial, "v array<double>")
    sums = (parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
            .collect())
    total = np.zeros(size)
    for r in sums:
        total[r["i"]] = r["x"]
    n = int(round(total[-1]))
    if n < 1:
        raise ValueError("no rows")
    d = total[width * width:width * width + width] / n
    cross = total[:width * width].reshape(width, width)
    cov = (cross - n * np.outer(d, d)) / max(n - 1, 1)
    return n, centre + d, (cov + cov.T) / 2.0


def fit_projection(df: DataFrame, col: str, width: int, k: int = 10) -> Projection:
    """Top-k eigenvectors of the sample covariance, with their eigenvalues.

    The covariance is summed in parallel (:func:`covariance`); the width x
    width eigenproblem is solved on the driver.  Each direction is signed so
    that its largest-magnitude entry is positive.
    """
    if k > width or k < 1:
        raise ValueError(f"k must lie between 1 and the width {width}, got {k}")
    return principal_directions(covariance(df, col, width)[2], k)


def fit_scaled_projection(df: DataFrame, col: str, width: int, k: int = 10) -> tuple[Standardizer, Projection]:
    """Standardizer of an array column and the principal directions of the scaled values, from one pass."""
    _, mean, cov = covariance(df, col, width)
    sd = np.sqrt(np.diag(cov))
    scale = np.divide(1.0, sd, out=np.zeros(width), where=sd > 0)
    return Standardizer(mean, sd), principal_directions(cov * np.outer(scale, scale), k)


def principal_directions(cov: np.ndarray, k: int) -> Projection:
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for j in order:
        comp = vecs[:, j]
        if comp[np.argmax(np.abs(comp))] < 0:
            comp = -comp
        comps.append(comp)
    return Projection(np.array(comps), vals[order])
