"""Codes of categories, looked up in a dictionary table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_codes(df: DataFrame, vocabulary: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``<name>_code`` for each named dictionary: the code of the given value, null if it isn't listed.

    ``vocabulary`` has column_name, category and code.  Each dictionary is
    joined, so Spark sends it to all executors only where it is small.
    """
    for name, value in values.items():
        entries = (vocabulary.where(F.col("column_name") == name).groupBy(F.col("category").alias(f"{name}_category"))
                   .agg(F.min("code").cast("int").alias(f"{name}_code")))
        df = df.join(entries, value == F.col(f"{name}_category"), "left").drop(f"{name}_category")
    return df
