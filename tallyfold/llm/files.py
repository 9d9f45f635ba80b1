"""Small model files that every task of a job reads."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Vocabulary files are a few megabytes; anything larger is not one and is not sent to the executors.
MAX_MODEL_BYTES = 64_000_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a model file on the driver's disk, sent once to each executor."""
    size = os.path.getsize(path)
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has {size} bytes; a model file has {MAX_MODEL_BYTES} at most")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
