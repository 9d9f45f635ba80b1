"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as a
Parquet table, so a lost executor costs part of one stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.files import tokenizer_file
from tallyfold.llm.line_dedup import drop_boilerplate_lines
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.simhash import drop_near_duplicates
from tallyfold.llm.toxicity import corpus_model, drop_toxic
from tallyfold.session import new_path, save_table, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the corpus's labels, lets pass."""
    return drop_toxic(docs, corpus_model(spark, data_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many documents of their source share; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, as pieces with their place in the sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), new_path(spark, name.replace(" ", "-")))
    return docs
