"""The whole corpus pipeline over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tallyfold.session import table_path
from tests.llm.rows import ODD_TEXTS, documents


def test_pipeline_with_odd_and_empty_tables(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinorst", k=6)) for _ in range(300)]
    # "vile" stands for the wording of toxic documents.
    texts = [" ".join(draw.choices(words, k=60)) + " vile vile vile" * (i % 4 == 0) for i in range(120)]
    docs = documents(spark, [*texts, *ODD_TEXTS, texts[1]])
    docs = docs.union(docs.where("doc_id in (1, 2)"))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    for name, kept in (("full", True), ("empty", False)):
        folder = str(tmp_path / name)
        (docs if kept else docs.limit(0)).write.parquet(table_path(folder, "documents"))
        (labels if kept else labels.limit(0)).write.parquet(table_path(folder, "labels"))
        pieces = corpus_pipeline.run(spark, folder).collect()
        packed = [r["doc_id"] for r in pieces if r["start"] == 0]
        assert len(packed) == len(set(packed))
        clean = {i for i in range(120) if i % 4}
        assert clean <= set(packed) if kept else not packed
        assert not any(i < 120 and i % 4 == 0 for i in packed)
        assert 120 + len(ODD_TEXTS) not in packed
