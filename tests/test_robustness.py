"""Whole jobs on empty, odd and changed tables, and sources that share the record columns."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import linear
from tallyfold.operators.metrics import root_mean_square
from tallyfold.plans import quality, wine, year
from tallyfold.session import table_path
from tallyfold.streaming import counts
from tallyfold.streaming.sinks import read_batches, run_to_end
from tallyfold.streaming.sources import MESSAGE_SCHEMA, broker_records, file_stream, stage_replay, text_stream

LINES = "file_name string, line_no long, line string"


def write_lines(spark, folder, table: str, lines: list[str]) -> str:
    rows = [("f", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(table_path(str(folder), table))
    return str(folder)


@pytest.mark.parametrize("job, table", [
    (wine.parse_wine_lines, "wine_lines"), (quality.parse_quality_lines, "wine_quality_lines"),
    (year.parse_year_lines, "year_lines")])
def test_loads_of_empty_tables(spark, tmp_path, job, table):
    assert job(spark, write_lines(spark, tmp_path, table, [])).isEmpty()


def test_training_follows_the_table_and_scoring_loads_its_weights(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(1)
    values = draw.normal(size=(60, 11)).round(2)
    line = lambda label, v: ",".join([str(label), *map(str, v)])
    folder = write_lines(spark, tmp_path, "wine_lines", [line(int(v[0] > 0), v) for v in values])
    first = [r["weight"] for r in wine.logistic_gd_wine(spark, folder).orderBy("index").collect()]
    write_lines(spark, tmp_path, "wine_lines", [line(int(v[0] <= 0), v) for v in values])
    second = [r["weight"] for r in wine.logistic_gd_wine(spark, folder).orderBy("index").collect()]
    assert first[0] > 0 > second[0]
    monkeypatch.setattr(wine, "_fit_and_save", lambda *_: pytest.fail("scoring must load the saved weights"))
    scored = {r["line_no"]: r["margin"] for r in wine.score_wine_examples(spark, folder).collect()}
    assert scored[1] == pytest.approx(float(np.dot(second[:-1], values[0]) + second[-1]))


def test_root_mean_square_of_huge_residuals_is_finite(spark):
    frame = spark.createDataFrame([(3e200,), (-4e200,)], "r double")
    assert frame.agg(root_mean_square(F.col("r"), 1e200)).first()[0] == pytest.approx(12.5 ** 0.5 * 1e200)


def test_hinge_fit_with_many_examples_on_the_margin(spark):
    # Three points, each repeated many times; the best line is known from a fine grid.
    rows = [(x, y) for x, y in ((0.0, 0.0), (1.0, 1.0), (0.4, 1.0)) for _ in range(900)]
    design = spark.createDataFrame(rows, "x0 double, y double").persist()
    found = linear.minimise(design, 1, len(rows), "hinge", 0.01)
    w, b = np.meshgrid(np.linspace(0, 8, 801), np.linspace(-4, 4, 801))
    loss = sum(np.maximum(0, 1 - s * (w * x + b)) for x, s in ((0.0, -1), (1.0, 1), (0.4, 1))) / 3 + 0.005 * w ** 2
    assert found.objective <= loss.min() * (1 + 1e-4)
    design.unpersist()


def test_replay_keeps_the_order_of_rows_and_resumes(spark, tmp_path, small_dir):
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(small_dir, "messages"))
    path, sink, checkpoint = (str(tmp_path / name) for name in ("replay", "sink", "checkpoint"))
    files = stage_replay(records, path, batches=4, rows_per_file=200)
    assert files > 1
    keep = lambda batch, _: batch.select("msg_id")
    run_to_end(file_stream(spark, path, MESSAGE_SCHEMA, files), sink, checkpoint, keep, stop_after_batches=1)
    stopped = {d for d in os.listdir(sink) if d.startswith("batch_id")}
    run_to_end(file_stream(spark, path, MESSAGE_SCHEMA, files), sink, checkpoint, keep)
    batches = read_batches(spark, sink, MESSAGE_SCHEMA).groupBy("batch_id").agg(F.count("*").alias("n")).orderBy("batch_id").collect()
    assert 1 <= len(stopped) <= len(batches) == 4
    assert sum(b["n"] for b in batches) == records.count()


def test_text_folder_feeds_the_word_counts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("to be or\nnot to be\n")
    stream = text_stream(spark, str(tmp_path / "in"))
    assert stream.columns == MESSAGE_SCHEMA.fieldNames()
    run_to_end(stream, str(tmp_path / "sink"), str(tmp_path / "checkpoint"),
               lambda batch, _: counts.words(batch).groupBy("word").count())
    found = {r["word"]: r["count"] for r in spark.read.parquet(str(tmp_path / "sink")).collect()}
    assert found == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_broker_records_have_ids_of_their_own(spark):
    raw = spark.createDataFrame([(t, p, 7, b"hi") for t in "ab" for p in range(3)],
                                "topic string, partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    found = broker_records(raw)
    assert found.columns == MESSAGE_SCHEMA.fieldNames()
    assert found.select("msg_id").distinct().count() == 6
