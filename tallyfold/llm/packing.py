"""Packing documents into token sequences of one length by concatenating and cutting.

The first pass tokenizes the documents and notes, within each partition, how
many tokens precede every document.  Sums over the partitions' totals turn that
into places in one global token stream, which the second pass cuts into fixed
windows.  A document that crosses a border has a piece on either side of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.files import broadcast_file, tokenizer_file
from tallyfold.llm.transducer import word_tokenizer
from tallyfold.session import new_path, save_table, table_path

ID_BYTES = 4


def tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Documents' tokens, each closed by ``end_id``, with their place among those of their partition.

    Returns doc_id, part, part_start, doc_tokens and ids (little-endian unsigned 32-bit integers).
    """
    definition = broadcast_file(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        tokenizer = word_tokenizer(definition.value.decode())
        for batch in batches:
            ids, lengths = [], []
            for document in tokenizer.encode(batch.column("text").to_pylist()):
                ids.append(document.astype("<u4").tobytes() + end_id.to_bytes(ID_BYTES, "little"))
                lengths.append(len(document) + 1)
            starts = start + np.cumsum([0, *lengths])
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts[:-1], pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                "part int, part_start long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Cut the concatenated tokens of all documents into sequences of ``window`` tokens.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    piece: doc_id, start (tokens of its document before it), length, ids,
    doc_tokens, sequence_id and offset in the sequence.  Only the last sequence
    can be short.  A null or empty text is its end token alone, repeated rows
    are packed as often as they occur, and an empty table gives no pieces.
    """
    spark = docs.sparkSession
    stream = save_table(tokenized(docs, vocabulary, end_id), new_path(spark, "tokens"))
    # One row for each partition of the input, however many documents it holds.
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    offsets = save_table(
        totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_offset")),
        new_path(spark, "offsets"))
    first, last = F.col("at"), F.col("at") + F.col("doc_tokens") - 1
    border = F.greatest(F.col("sequence_id") * window, first)
    piece_end = F.least((F.col("sequence_id") + 1) * window, last + 1)
    ids = F.expr(f"substring(ids, cast(start * {ID_BYTES} + 1 as int), cast(length * {ID_BYTES} as int))")
    return (stream.join(offsets, "part")
            .withColumn("at", F.col("part_offset") + F.col("part_start"))
            .withColumn("sequence_id", F.explode(F.sequence(F.floor(first / window), F.floor(last / window))))
            .select("doc_id", (border - first).alias("start"), (piece_end - border).alias("length"), "ids",
                    "doc_tokens", "sequence_id", (border - F.col("sequence_id") * window).alias("offset"))
            .withColumn("ids", ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
