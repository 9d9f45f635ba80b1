"""Jobs that offer a choice of penalty, cut-off or topic, each against a plain calculation."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.operators.metrics import roc_auc, threshold_curve
from tallyfold.operators.sampling import random_split
from tallyfold.plans import quality, wine


def test_regression_objectives_are_minimal_and_agree_with_weights(spark, small_dir):
    rows = quality.quality_penalty_regress(spark, small_dir).collect()
    assert len(rows) == 12
    ex = random_split(quality.quality_examples(spark, small_dir), ["file_name", "line_no"], (0.6, 0.4), quality.SPLIT_SEED)
    train = ex.where("split = 'train'").select("features", "label").collect()
    x, y = np.array([r["features"] for r in train]), np.array([r["label"] for r in train])

    def objective(w, penalty):
        size = {"none": 0.0, "l1": np.abs(w[:-1]).sum(), "l2": (w[:-1] ** 2).sum() / 2}[penalty]
        return np.mean((y - x @ w[:-1] - w[-1]) ** 2) / 2 + 1e-4 * size

    draw = np.random.default_rng(2)
    for r in rows:
        w = np.array(r["weights"])
        assert r["objective"] == pytest.approx(objective(w, r["penalty"]), rel=1e-6)
        assert r["intercept"] or w[-1] == 0
        for _ in range(30):
            moved = w + draw.normal(size=12) * 1e-3 * np.append(np.ones(11), float(r["intercept"]))
            assert objective(moved, r["penalty"]) >= r["objective"] * (1 - 1e-6)


def test_descent_with_penalties_reports_each_models_error(spark, small_dir):
    rows = wine.wine_gd_penalties(spark, small_dir).collect()
    assert len(rows) == 4 * 12 and len({(r["loss"], r["penalty"], r["train_error"], r["test_error"]) for r in rows}) == 4
    ex = random_split(wine.wine_examples(spark, small_dir), ["file_name", "line_no"], (0.6, 0.4), wine.SPLIT_SEED)
    test = ex.where("split = 'test'").select("features", "label").collect()
    w = np.array([r["weight"] for r in sorted(rows, key=lambda r: r["index"]) if (r["loss"], r["penalty"]) == ("hinge", "l1")])
    wrong = np.mean([(np.dot(r["features"], w[:-1]) + w[-1] > 0) != r["label"] for r in test])
    assert wrong == pytest.approx(next(r["test_error"] for r in rows if (r["loss"], r["penalty"]) == ("hinge", "l1")))


def test_threshold_curve_counts_and_area(spark):
    scores = [(float(i * 7 % 23), float(i % 3 == 0)) for i in range(200)]
    frame = spark.createDataFrame(scores, "score double, label double")
    rows = sorted(threshold_curve(frame).collect(), key=lambda r: -r["threshold"])
    for r in rows:
        assert (r["tp"], r["fp"]) == tuple(sum(s >= r["threshold"] and y == k for s, y in scores) for k in (1, 0))
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == 200
    points = [(0.0, 0.0)] + [(r["false_positive_rate"], r["recall"]) for r in rows]
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(roc_auc(frame).first()["auc"])
