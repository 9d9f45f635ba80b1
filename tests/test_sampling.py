"""Splits and resampling depend only on keys and seeds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyfold.operators.sampling import ordered_split, random_split, stratified_resample


def _keys(spark, n=2000):
    return spark.range(n).select(
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file_name"),
        (F.col("id") + 1).alias("line_no"), (F.col("id") % 5 == 0).cast("double").alias("label"))


def test_random_split_is_partition_independent_and_normalised(spark):
    df = _keys(spark)
    a = {(r[0], r[1]): r[2] for r in random_split(df, ["file_name", "line_no"]).select(
        "file_name", "line_no", "split").collect()}
    b = {(r[0], r[1]): r[2] for r in random_split(df.repartition(13).orderBy(F.rand(1)),
                                                     ["file_name", "line_no"], (3, 2)).select(
        "file_name", "line_no", "split").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / len(a))


def test_ordered_split_first_rows_by_key(spark):
    rows = [("b", 2), ("a", 10), ("a", 2), ("b", 1), ("c", 1), ("a", 3)]
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    got = {(r[0], r[1]): r[2] for r in ordered_split(df, 4).collect()}
    expected_train = {("a", 2), ("a", 3), ("a", 10), ("b", 1)}
    assert {k for k, v in got.items() if v == "train"} == expected_train
    assert all(v == "train" for v in ordered_split(df, 10).select("split").toPandas()["split"])


def test_stratified_resample_bounds_and_unique_copies(spark):
    df = _keys(spark, 5000)
    out = stratified_resample(df, ["file_name", "line_no"], "label", {0.0: 1.0, 1.0: 8.0}, seed=11)
    assert out.select("file_name", "line_no", "copy").distinct().count() == out.count()
    for label, mean in ((0.0, 1.0), (1.0, 8.0)):
        n = df.where(F.col("label") == label).count()
        rows = out.where(F.col("label") == label).count()
        assert abs(rows - mean * n) <= 4 * math.sqrt(mean * n) + 1
    zero_share = 1 - out.where(F.col("label") == 0.0).select("file_name", "line_no").distinct().count() / \
        df.where(F.col("label") == 0.0).count()
    assert abs(zero_share - 0.368) <= 4 * math.sqrt(0.23 / 4000)
