"""Tokenizers agree with their libraries; packing loses no token."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfold.llm.files import tokenizer_file
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.sentence_pieces import encode_and_decode, piece_codec
from tallyfold.llm.token_counts import token_count
from tallyfold.llm.transducer import CHUNK, word_tokenizer
from tests.llm.rows import ODD_TEXTS, documents

WORDS = tokenizer_file("word_bpe_49k.json")
PIECES = tokenizer_file("piece_bpe_32k.model")


def random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    letters = "ab'sdtheein re1 \n.!éΣ<|▁;\r"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 90))) for _ in range(n)]


def word_ids(texts: list) -> list[list[int]]:
    library = Tokenizer.from_file(WORDS)
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_transducer_gives_the_librarys_ids_and_counts():
    texts = ODD_TEXTS + random_texts(2000)
    with open(WORDS) as file:
        tokenizer = word_tokenizer(file.read())
    expected = word_ids(texts)
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == expected
    assert tokenizer.counts(texts).tolist() == [len(ids) for ids in expected]


def test_words_longer_than_a_chunk_are_walked_from_their_true_state():
    texts = ["x" * 7 + "ab" * CHUNK * 2, "y" + "a" * (3 * CHUNK + 1)]
    with open(WORDS) as file:
        assert word_tokenizer(file.read()).counts(texts).tolist() == [len(ids) for ids in word_ids(texts)]


def test_token_counts_in_spark(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = docs.select("doc_id", token_count(spark, F.col("text"), WORDS).alias("tokens")).collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == {i: len(ids) for i, ids in enumerate(word_ids(ODD_TEXTS))}


def test_pieces_agree_with_the_library_both_ways(spark):
    texts = ODD_TEXTS + random_texts(2000)
    library = SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        codec = piece_codec(file.read())
    for text, ids in zip(texts, codec.encode(texts)):
        expected = [library.bos_id(), *library.encode(text or ""), library.eos_id()]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected)
    coded = documents(spark, ODD_TEXTS).select("doc_id", encode_and_decode(spark, F.col("text"), PIECES).alias("c"))
    first = coded.orderBy("doc_id").first()["c"]
    assert np.frombuffer(first["ids"], "<u4").tolist() == [1, 2] and first["decoded"] == ""


def test_packing_places_every_token_once(spark):
    window = 16
    docs = documents(spark, ODD_TEXTS).repartition(3)
    pieces = sorted(pack_documents(docs, WORDS, window=window).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    tokens: dict[int, list] = {}
    place = 0
    for piece in pieces:
        assert piece["sequence_id"] * window + piece["offset"] == place
        assert 0 < piece["length"] <= window - piece["offset"]
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"]
        place += len(ids)
        tokens.setdefault(piece["doc_id"], []).append((piece["start"], ids))
    rebuilt = {doc: [i for _, ids in sorted(parts) for i in ids] for doc, parts in tokens.items()}
    assert rebuilt == {i: [*ids, 2] for i, ids in enumerate(word_ids(ODD_TEXTS))}


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), WORDS).isEmpty()
