"""Raw line tables: one row per delivered line of a text file.

A line table has ``file_name``, ``line_no`` and ``line``.  Files may be
delivered more than once, so (file_name, line_no) identifies a line, not a
row; :func:`distinct_lines` keeps one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LINE_KEY = ["file_name", "line_no"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table with its declared schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path).select(*LINE_SCHEMA.fieldNames())


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into the line-table layout.

    ``line_no`` is the 1-based position within each file.  Numbering needs the
    file's lines in order, so each file is read whole by one task
    (``wholetext``) and split there; files are many and each is bounded in size.
    """
    whole = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("file_name"), F.col("value")))
    lines = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    lines = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return (whole.select("file_name", F.posexplode(lines).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated deliveries are identical rows."""
    return lines.dropDuplicates(LINE_KEY)


def line_counts(lines: DataFrame) -> DataFrame:
    """Rows, distinct lines and repeated rows of a line table, as one row."""
    per_key = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_key.agg(
        F.count(F.lit(1)).alias("lines"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"))
