"""Token counts of whole texts, for budgets and length filters."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.files import broadcast_file, tokenizer_file
from tallyfold.llm.transducer import word_tokenizer
from tallyfold.session import table_path


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text under a word vocabulary file of the ``tokenizers`` library.

    The vocabulary is compiled into a transducer (see ``transducer``).  Special
    tokens are not added, but count where a text spells them out.  A null text
    has no tokens.
    """
    definition = broadcast_file(spark, vocabulary)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_tokenizer(definition.value.decode()).counts(texts.to_pylist()))

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    Null texts count as empty; repeated rows are counted one by one.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokens = token_count(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
