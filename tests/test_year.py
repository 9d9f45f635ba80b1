"""Scaling and projection of the year features against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.operators.features import fit_projection, fit_standardizer
from tallyfold.plans import year


def _matrix(df, col):
    return np.array([r[col] for r in df.orderBy("file_name", "line_no").collect()])


def test_standardize_matches_numpy(spark, small_dir):
    raw = _matrix(year.sliced(spark, small_dir), "features")
    scaled = _matrix(year.standardize_year_features(spark, small_dir), "scaled")
    sd = raw.std(0, ddof=1)
    expected = np.where(sd > 0, (raw - raw.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(scaled, expected, atol=1e-9)


def test_single_example_scales_to_zero(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    sc = fit_standardizer(df, "features", 2)
    assert df.select(sc.transform(F.col("features")).alias("s")).first()["s"] == [0.0, 0.0]


def test_components_are_eigenvectors(spark, small_dir):
    ex = year.sliced(spark, small_dir)
    raw = _matrix(ex, "features")
    proj = fit_projection(ex, "features", 88, 10)
    vals, vecs = np.linalg.eigh(np.cov(raw.T))
    order = np.argsort(vals)[::-1][:10]
    assert np.allclose(proj.variances, vals[order], rtol=1e-6)
    for comp, j in zip(proj.components, order):
        v = vecs[:, j] if vecs[np.argmax(np.abs(vecs[:, j])), j] > 0 else -vecs[:, j]
        assert np.allclose(comp, v, atol=1e-6)
        assert comp[np.argmax(np.abs(comp))] > 0
    assert np.allclose(proj.components @ proj.components.T, np.eye(10), atol=1e-9)


def test_projection_is_uncentred(spark, small_dir):
    ex = year.sliced(spark, small_dir)
    proj = fit_projection(ex, "features", 88, 10)
    got = _matrix(year.pca_year_projection(spark, small_dir), "projected")
    assert np.allclose(got, _matrix(ex, "features") @ proj.components.T, rtol=1e-9, atol=1e-6)


def test_too_many_components_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        fit_projection(year.sliced(spark, small_dir), "features", 88, 89)
