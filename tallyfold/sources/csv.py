"""Delimited files read directly with Spark's CSV reader and an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_labeled_csv(spark: SparkSession, path: str, width: int, label: int = 0,
                     mode: str = "FAILFAST") -> DataFrame:
    """Headerless numeric CSV: the ``label`` column and the others packed in order as features.

    ``mode`` is Spark's parse mode: FAILFAST raises on a bad line, DROPMALFORMED
    drops it, PERMISSIVE keeps nulls.
    """
    names = [f"c{i}" for i in range(width + 1)]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    df = spark.read.schema(schema).option("mode", mode).option("header", "false").csv(path)
    features = [n for i, n in enumerate(names) if i != label]
    return df.select(F.col(names[label]).alias("label"), F.array(*features).alias("features"))


def read_mixed_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   mode: str = "FAILFAST") -> DataFrame:
    """Delimited file of numeric and text fields; text fields are trimmed of spaces."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("mode", mode).option("sep", sep).csv(path)
    cols = []
    for f in schema.fields:
        value = F.trim(F.col(f.name))
        if not isinstance(f.dataType, T.StringType):
            value = value.cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)
