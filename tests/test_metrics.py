"""Metric operators against brute force on small invented tables."""

from __future__ import annotations

import itertools
import random

import pytest

from tallyfold.operators import metrics


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(3)
    rows = [(float(rng.random() < 0.4), float(rng.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, score double")
    got = metrics.roc_auc(df, "label", "score", buckets=7).first()
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got["n_pos"] + got["n_neg"] == len(rows)


def test_roc_auc_shift_invariant_and_grouped(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.random() < 0.5), rng.gauss(0, 1)) for g in ("a", "b") for _ in range(150)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    shifted = df.selectExpr("g", "label", "score + 1000.0 AS score")
    a = {r["g"]: r["auc"] for r in metrics.roc_auc(df, by=["g"]).collect()}
    b = {r["g"]: r["auc"] for r in metrics.roc_auc(shifted, by=["g"]).collect()}
    for g in ("a", "b"):
        expected = brute_auc([(y, s) for gg, y, s in rows if gg == g])
        assert a[g] == pytest.approx(expected, abs=1e-12)
        assert b[g] == pytest.approx(expected, abs=1e-12)


def test_roc_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.5)], "label double, score double")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(11)
    rows = [(float(y), rng.gauss(1.0 if y else 0.0, 1.0)) for y in (rng.random() < 0.3 for _ in range(3000))]
    df = spark.createDataFrame(rows, "label double, score double")
    exact = metrics.roc_auc(df).first()["auc"]
    binned = metrics.binned_roc_auc(df, bins=1000).first()["auc_binned"]
    assert abs(exact - binned) <= 0.002


def test_report_per_split_uses_own_counts(spark):
    rows = [("train", 1.0, 1.0), ("train", 0.0, 1.0), ("test", 0.0, 0.0), ("test", 1.0, 0.0), ("test", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "split string, label double, prediction double")
    got = {r["split"]: r for r in metrics.classification_report(df).collect()}
    assert got["train"]["n"] == 2 and got["train"]["accuracy"] == pytest.approx(0.5)
    assert got["train"]["hard_auc"] == pytest.approx(0.5)
    assert got["test"]["precision_1"] == pytest.approx(1.0)
    assert got["test"]["recall_1"] == pytest.approx(0.5)
    assert got["test"]["precision_0"] == pytest.approx(0.5)


def test_empty_denominators(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "label double, prediction double")
    rows = {r["class"]: r for r in metrics.class_precision_recall(df).collect()}
    assert rows[0.0]["precision"] == 0.0 and rows[0.0]["recall"] == 0.0
    assert metrics.hard_label_auc(df).first()["auc"] is None
    empty = spark.createDataFrame([], "label double, prediction double")
    r = metrics.error_rate(empty).first()
    assert r["n"] == 0 and r["error_rate"] is None
    assert metrics.confusion_matrix(empty).count() == 4


def test_cluster_cost_brute_force(spark):
    pts = [[0.0, 0.0], [1.0, 1.0], [5.0, 5.0]]
    df = spark.createDataFrame([(p,) for p in pts], "features array<double>")
    centres = [[0.0, 1.0], [5.0, 4.0]]
    got = metrics.cluster_cost(df, centres).first()
    expected = sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres) for p in pts)
    assert got["cost"] == pytest.approx(expected)
    assert got["k"] == 2 and got["n"] == 3
