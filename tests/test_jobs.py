"""Whole jobs on the small tables: shapes, internal consistency and optimality of fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import linear
from tallyfold.plans import census, quality, wine, year


def test_lbfgs_loss_reaches_the_minimum(spark, small_dir):
    rows = wine.logistic_lbfgs_wine(spark, small_dir).collect()
    d, width = linear.design(wine.wine_examples(spark, small_dir), width=11)
    d = d.persist()
    best = linear.minimise(d, width, d.count(), "logistic", 0.0)
    assert rows[0]["train_loss"] <= best.objective + 1e-4
    w = [r["weight"] for r in sorted(rows, key=lambda r: r["index"])]
    ex = wine.wine_examples(spark, small_dir).withColumn("m", linear.margin_column(w))
    acc = ex.agg(F.avg(((F.col("m") > 0).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert rows[0]["train_accuracy"] == pytest.approx(acc)


def test_gd_classify_reports_both_models(spark, small_dir):
    rows = wine.wine_gd_classify(spark, small_dir).collect()
    assert {(r["model"], r["split"]) for r in rows} == {
        (m, s) for m in ("logistic", "svm") for s in ("train", "test")}
    n = wine.wine_examples(spark, small_dir).count()
    assert sum(r["n"] for r in rows if r["model"] == "svm") == n


def test_ordered_regress_errors_consistent(spark, small_dir):
    for r in quality.quality_ordered_regress(spark, small_dir).collect():
        assert r["rmse"] == pytest.approx(math.sqrt(r["mse"]))


def test_tuned_regressor_chooses_one_setting(spark, small_dir):
    rows = year.year_tuned_regressor(spark, small_dir).collect()
    assert len(rows) == 18 and sum(r["chosen"] for r in rows) == 1
    chosen = next(r for r in rows if r["chosen"])
    assert chosen["mean_rmse"] == min(r["mean_rmse"] for r in rows)
    assert len({r["test_rmse"] for r in rows}) == 1


def test_declared_tree_reports_every_example(spark, small_dir):
    rows = census.census_tree_declared(spark, small_dir).collect()
    assert sum(r["n"] for r in rows) == census.census_examples(spark, small_dir).count()
    for r in rows:
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["error_rate"] == pytest.approx(1.0 - r["accuracy"])


def test_category_detection_codes(spark, small_dir):
    rows = census.census_category_detect(spark, small_dir).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["value"], r["code"]))
    for pairs in by_feature.values():
        assert len(pairs) <= 41
        others = sorted(v for v, _ in pairs if v != 0.0)
        expected = {v: i + 1 for i, v in enumerate(others)}
        if any(v == 0.0 for v, _ in pairs):
            expected[0.0] = 0
        assert dict(pairs) == expected
    assert np.all([f in range(13) for f in by_feature])
