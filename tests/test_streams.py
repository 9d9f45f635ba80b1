"""Stream jobs equal the same counts computed as batch queries; restarts add nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tallyfold.session import table_path
from tallyfold.streaming import counts
from tallyfold.streaming.sinks import LOCAL_CHECKPOINT_SETTINGS, SMALL_BATCH_SETTINGS, run_to_end
from tallyfold.streaming.sources import LANDED_SCHEMA, MESSAGE_SCHEMA, file_stream, stage_landed_files


def _batch_words(spark, data_dir):
    return counts.words(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "messages")))


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_windows_from_slices_are_listed_after_the_last_shuffle(spark):
    # Slices around the epoch and the borders of hours, some of them with a gap longer than a window.
    slices = {(start + 2 * i, word): i + 1 for start in (-610, 3000, 7196) for i in range(5) for word in ("a", "b")[:1 + i % 2]}
    frame = spark.createDataFrame([(t, w, n) for (t, w), n in slices.items()], "t long, word string, count long")
    windows = counts.slices_to_windows(frame.select(F.timestamp_seconds("t").alias("slice_start"), "word", "count"), 600, 2)
    expected = Counter()
    for (t, word), n in slices.items():
        expected.update({(t - 2 * k, word): n for k in range(300)})
    rows = windows.select(F.col("window_start").cast("long").alias("start"), "word", "count").collect()
    assert len(rows) == len(expected)
    assert {(r["start"], r["word"]): r["count"] for r in rows} == expected
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange")


def test_landed_files_are_staged_in_landing_order(spark, small_dir, tmp_path):
    lines = spark.read.schema(LANDED_SCHEMA).parquet(table_path(small_dir, "landed_lines"))
    stage_landed_files(lines, str(tmp_path / "landed"))
    staged = spark.read.parquet(str(tmp_path / "landed"))
    files = staged.select("file_name", "landed_at", F.col("_metadata.file_path").alias("path"),
                          F.col("_metadata.file_modification_time").alias("time")).distinct().collect()
    assert len(files) == lines.select("file_name", "landed_at").distinct().count() == len({r["time"] for r in files})
    in_order = [r["landed_at"] for r in sorted(files, key=lambda r: r["time"])]
    assert in_order == sorted(in_order)


def test_a_batch_takes_many_files_unless_told_otherwise(spark, tmp_path):
    table = str(tmp_path / "records")
    spark.range(60).selectExpr("id AS msg_id").repartition(6).write.parquet(table)
    schema = "msg_id long"
    for limit, batches in ((None, 1), (2, 3)):
        sink = str(tmp_path / f"sink-{limit}")
        run_to_end(file_stream(spark, table, schema, limit), sink, str(tmp_path / f"checkpoint-{limit}"), lambda batch, _id: batch)
        assert spark.read.parquet(sink).select("batch_id").distinct().count() == batches


def test_small_batches_keep_only_the_log_that_a_restart_needs(spark, tmp_path):
    settings = {"spark.sql.streaming.minBatchesToRetain": "2", "spark.sql.streaming.fileSource.log.compactInterval": "3"}
    table, sink, checkpoint = (str(tmp_path / name) for name in ("records", "sink", "checkpoint"))
    changed = [*SMALL_BATCH_SETTINGS, *LOCAL_CHECKPOINT_SETTINGS]
    before = [spark.conf.get(name, None) for name in changed]

    def run():
        run_to_end(file_stream(spark, table, "id long", 1), sink, checkpoint, lambda batch, _id: batch, small_batches=True)

    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        spark.range(0, 7, 1, 7).write.parquet(table)
        run()
        log = {path.name for path in (tmp_path / "checkpoint" / "sources" / "0").iterdir()}
        assert "2.compact" in log and not log & {"0", "1"}
        spark.range(7, 8).coalesce(1).write.mode("append").parquet(table)
        run()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [spark.conf.get(name, None) for name in changed] == before
    rows = spark.read.parquet(sink).collect()
    assert sorted(r["id"] for r in rows) == list(range(8)) and len({r["batch_id"] for r in rows}) == 8
