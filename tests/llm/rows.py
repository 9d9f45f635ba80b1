"""Small made-up documents, odd ones among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Invented texts that are hard for tokenizers and splitters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "it's 'string's' ''s we'll 'll'd CAN'T", "<|endoftext|>x<|startoftext|>", "a" * 3000,
    "  two  spaces ", "Ab\r\ncd\té", "日本語 12345 ½ 😀👨‍👩‍👧", "ΑΣ Σ İstanbul ß", "\x00\x1c a▁b　c", "x" * 60 + " y", "same", "same",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, n long, line string"


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """Documents numbered from 0, with columns whose names operators might use themselves."""
    sources = sources or ["site"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None, "own", None, "own") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)
