"""Load validation across the raw line tables: invalid-line report and first examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.plans.census import census_parsed
from tallyfold.plans.common import labeled_parsed, libsvm_parsed, lines, year_parsed
from tallyfold.plans.common import labeled_examples, year_examples
from tallyfold.sources.parse import QUARANTINE

RAW_TABLES = ["wine_lines", "wine_quality_lines", "year_lines", "census_lines", "sparse_lines"]


def _parsed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table in ("wine_lines", "wine_quality_lines"):
        return labeled_parsed(spark, data_dir, table)
    if table == "year_lines":
        return year_parsed(spark, data_dir)
    if table == "census_lines":
        return census_parsed(spark, data_dir)
    return libsvm_parsed(spark, data_dir)


def invalid_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: distinct lines, lines failing its parse rules, and repeated rows."""
    rows = []
    for table in RAW_TABLES:
        raw = lines(spark, data_dir, table).count()
        stats = _parsed(spark, data_dir, table).agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum((F.col("status") == QUARANTINE).cast("long")), F.lit(0)).alias("invalid")).first()
        rows.append((table, int(stats["lines"]), int(stats["invalid"]), int(raw - stats["lines"])))
    return spark.createDataFrame(rows, "table_name string, lines long, invalid long, repeated_rows long")


def preview_first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid example with the smallest (file_name, line_no) of each labelled data set."""
    sets = {
        "wine": labeled_examples(spark, data_dir, "wine_lines"),
        "quality": labeled_examples(spark, data_dir, "wine_quality_lines"),
        "year": year_examples(spark, data_dir).withColumnRenamed("year", "label"),
    }
    parts = [df.orderBy("file_name", "line_no").limit(1).select(
        F.lit(name).alias("dataset"), "file_name", "line_no", "label",
        F.size("features").cast("int").alias("width"), "features") for name, df in sets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line set apart by the loads, with the table it came from (skipped comments excluded)."""
    parts = [_parsed(spark, data_dir, t).where(F.col("status") == QUARANTINE)
             .select(F.lit(t).alias("table_name"), "file_name", "line_no", "line") for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set and feature position: count, mean, sample deviation, minimum and maximum."""
    sets = {
        "wine": labeled_examples(spark, data_dir, "wine_lines"),
        "quality": labeled_examples(spark, data_dir, "wine_quality_lines"),
        "year": year_examples(spark, data_dir),
    }
    cells = None
    for name, df in sets.items():
        part = df.select(F.lit(name).alias("dataset"), F.posexplode("features").alias("feature", "value"))
        cells = part if cells is None else cells.unionByName(part)
    return cells.groupBy("dataset", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max")).select(
        "dataset", F.col("feature").cast("int"), "n", "mean", "stddev", "min", "max")
