"""Table loading shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.linear import margin_column
from tallyfold.operators.metrics import classification_report
from tallyfold.session import new_path, table_path
from tallyfold.sources.lines import read_line_table
from tallyfold.sources.parse import (
    EXAMPLE, Parsed, parse_labeled_lines, parse_libsvm, parse_wide_lines, split_parsed, write_parsed)

EXAMPLE_COLS = ["file_name", "line_no", "label", "features"]
YEAR_COLS = ["file_name", "line_no", "year", "features"]


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, name))


def labeled_parsed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parse_labeled_lines(lines(spark, data_dir, name), width=11)


def labeled_examples(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Valid label-first examples of a wine-style table: file_name, line_no, label, features."""
    return split_parsed(labeled_parsed(spark, data_dir, name), EXAMPLE_COLS).examples


def year_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_wide_lines(lines(spark, data_dir, "year_lines"), width=90)


def year_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid year examples: file_name, line_no, year, features (90 values)."""
    return split_parsed(year_parsed(spark, data_dir), YEAR_COLS).examples


def libsvm_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_libsvm(lines(spark, data_dir, "sparse_lines"))


def write_and_split(spark: SparkSession, parsed: DataFrame, name: str, cols: list[str]) -> Parsed:
    """Write the parsed lines of a job (examples and quarantine) and read both back."""
    return write_parsed(parsed, new_path(spark, name), cols)


def report_models(examples: DataFrame, weights: dict[str, Sequence[float]]) -> DataFrame:
    """Metrics of linear classifiers, given by name, for each split; one pass scores them all."""
    outcomes = F.array(*[F.struct((margin_column(w) > 0).cast("double").alias("prediction"), F.lit(name).alias("model"))
                         for name, w in weights.items()])
    scored = examples.select("split", "label", F.explode(outcomes).alias("outcome")).select("split", "label", "outcome.*")
    report = classification_report(scored, ["split", "model"])
    return report.select(*[c for c in report.columns if c != "model"], "model")
