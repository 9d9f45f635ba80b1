"""Saving and loading fitted weights.

A fitted linear model is a small Parquet table (index, weight) in a folder that
outlasts the session, named after the job and the version of its input table.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyfold.session import work_dir


def input_version(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and times of a table's files, in any store that Spark reads."""
    files = (spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             .distinct().orderBy("file_path").collect())
    return hashlib.sha1(repr([path, *map(tuple, files)]).encode()).hexdigest()[:16]


def model_path(spark: SparkSession, name: str, input_path: str) -> str:
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or work_dir(spark)
    return f"{folder.rstrip('/')}/models/{name}-{input_version(spark, input_path)}"


def save_weights(spark: SparkSession, path: str, weights) -> None:
    rows = [(i, float(v)) for i, v in enumerate(weights)]
    spark.createDataFrame(rows, "index int, weight double").coalesce(1).write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str):
    """Weights saved by :func:`save_weights`, or None when nothing is saved there."""
    try:
        rows = spark.read.parquet(path).orderBy("index").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not rows:
        return None
    return np.array([r["weight"] for r in rows], dtype=float)
