"""Converged classifiers with each penalty, and scoring of a stream with a saved model."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import linear
from tallyfold.operators.sampling import random_split
from tallyfold.plans import wine
from tallyfold.session import local_path, new_path, table_path
from tallyfold.sources.lines import LINE_SCHEMA
from tallyfold.streaming.sinks import read_batches, run_to_end
from tallyfold.streaming.sources import file_stream, stage_replay


def test_sparse_step_meets_the_optimality_conditions():
    draw = np.random.default_rng(5)
    for size in (2, 4, 12):
        for _ in range(50):
            root = draw.normal(size=(size + 3, size))
            h, g, w = root.T @ root, draw.normal(size=size) * 3, draw.normal(size=size) * draw.integers(0, 2, size)
            z = w + linear.sparse_step(h, g, w, 1.5)
            slope = g + h @ (z - w)
            assert slope[-1] == pytest.approx(0, abs=1e-7)
            for s, v in zip(slope[:-1], z[:-1]):
                assert abs(s) <= 1.5 + 1e-7
                assert v == 0 or s == pytest.approx(-1.5 * np.sign(v), abs=1e-7)


def _objective(loss, penalty, x, y, w):
    z = (2 * y - 1) * (x @ w[:-1] + w[-1])
    losses = np.logaddexp(0, -z) if loss == "logistic" else np.maximum(0, 1 - z)
    return losses.mean() + 0.01 * {"none": 0.0, "l1": np.abs(w[:-1]).sum(), "l2": (w[:-1] ** 2).sum() / 2}[penalty]


def test_penalty_report_holds_minimal_objectives_and_matching_metrics(spark, small_dir):
    rows = wine.wine_penalty_classify(spark, small_dir).collect()
    assert len(rows) == 12 and len({(r["loss"], r["penalty"], r["split"]) for r in rows}) == 12
    ex = random_split(wine.wine_examples(spark, small_dir), ["file_name", "line_no"], (0.6, 0.4), wine.SPLIT_SEED)
    data = {s: ex.where(F.col("split") == s).select("features", "label").collect() for s in ("train", "test")}
    x, y = {}, {}
    for s, found in data.items():
        x[s], y[s] = np.array([r["features"] for r in found]), np.array([r["label"] for r in found])
    spread = np.append(1 / x["train"].std(axis=0), 1.0)
    draw = np.random.default_rng(3)
    for r in rows:
        w = np.array(r["weights"])
        kind = r["loss"], r["penalty"]
        assert r["objective"] == pytest.approx(_objective(*kind, x["train"], y["train"], w), rel=1e-6)
        assert r["n"] == len(y[r["split"]])
        wrong = (x[r["split"]] @ w[:-1] + w[-1] > 0) != y[r["split"]]
        assert r["error_rate"] == pytest.approx(wrong.mean())
        for size in (1e-3, 1e-2, 1e-1, 1.0):
            for _ in range(50):
                step = draw.normal(size=12) * spread * size
                step[-1] -= step[:-1] @ x["train"].mean(axis=0)
                assert _objective(*kind, x["train"], y["train"], w + step) >= r["objective"] - 1e-4


def test_a_hinge_fit_that_ends_early_can_be_reported(spark, monkeypatch):
    monkeypatch.setattr(linear, "HINGE_GAP", 1.0)
    design = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (0.4, 1.0)], "x0 double, y double").coalesce(1).persist()
    found = linear.minimise(design, 1, 3, "hinge", 0.01, deltas=[0.5, 5e-4])
    assert spark.createDataFrame([(found.objective,)], "objective double").first()["objective"] == found.objective
    design.unpersist()


def test_stream_scores_do_not_depend_on_batches_or_restarts(spark, small_dir):
    once = {r["file_name"]: r for r in wine.stream_score_wine(spark, small_dir).collect()}
    ex = random_split(wine.wine_examples(spark, small_dir), ["file_name", "line_no"], (0.6, 0.4), wine.SPLIT_SEED)
    test = ex.where("split = 'test'")
    assert {f: r["n"] for f, r in once.items()} == {r["file_name"]: r["count"] for r in test.groupBy("file_name").count().collect()}

    weights = np.append(np.linspace(-0.1, 0.2, 11), -1.0)
    lines = spark.read.parquet(table_path(small_dir, "wine_lines"))
    path, sink, checkpoint = (new_path(spark, name) for name in ("wine-replay", "wine-sink", "wine-checkpoint"))
    # Every line is delivered again at the end.
    files = stage_replay(lines, path, 3)
    lines.coalesce(1).write.mode("append").parquet(path)
    for stop in (1, None):
        scores = wine.file_scores(file_stream(spark, path, LINE_SCHEMA, files), weights)
        run_to_end(scores, sink, checkpoint, wine.add_file_errors, stop_after_batches=stop, disk_state=True)
    found = {r["file_name"]: r for r in wine.file_error_report(read_batches(spark, sink, wine.FILE_ERRORS)).collect()}
    expected = {}
    for r in test.collect():
        margin = np.dot(r["features"], weights[:-1]) + weights[-1]
        sums = expected.setdefault(r["file_name"], [0, 0, 0.0])
        sums[0] += 1
        sums[1] += (margin > 0) != r["label"]
        sums[2] += np.logaddexp(0, -(2 * r["label"] - 1) * margin)
    assert found.keys() == expected.keys()
    for name, (n, errors, loss) in expected.items():
        assert (found[name]["n"], found[name]["errors"]) == (n, errors)
        assert found[name]["mean_loss"] == pytest.approx(loss / n)
    assert list(Path(local_path(checkpoint)).rglob("*.changelog"))
