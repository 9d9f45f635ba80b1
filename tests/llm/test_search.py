"""Searches against brute force over small made-up rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallyfold.llm.hard_negatives import build_tree, hard_negatives
from tallyfold.llm.lexical_search import rank_documents
from tests.llm.rows import ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]


def plain_ranking(texts, items, k):
    docs = {i: plain_terms(t) for i, t in enumerate(texts)}
    filled = [words for words in docs.values() if words]
    n_docs, n_terms = len(filled), sum(map(len, filled))
    ranking = []
    for item, text in items.items():
        scores = []
        for doc, words in docs.items():
            score = 0
            for term in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for w in filled) + 1)))
                damper = 25 + 75 * len(words) * n_docs // n_terms
                score += weight * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 8 * damper))
            if score > 0:
                scores.append((-score, doc))
        ranking += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranking)


def test_ranking_equals_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["Été", "日本", "W3"]
    texts = [*ODD_TEXTS, *(" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(80))]
    texts += texts[-3:]
    shared = " ".join(words[:6])
    items = {i: shared + " " + " ".join(draw.choices(words, k=i % 9)) for i in range(20)} | {50: None, 51: "", 52: "absent", 53: "same a SAME"}
    table = spark.createDataFrame([*items.items(), (3, items[3]), (None, "w1")], "item_id long, text string")
    found = rank_documents(documents(spark, texts), table, k=7)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(texts, items, 7)
    assert rank_documents(documents(spark, texts).limit(0), table).isEmpty()
    assert rank_documents(documents(spark, texts), table.limit(0)).isEmpty()


def plain_negatives(rows):
    def scored(anchor, same):
        found = [(-sum(a * b for a, b in zip(anchor[2], r[2])), r[0]) for r in rows
                 if None not in r and r[0] != anchor[0] and (r[1] == anchor[1]) == same and len(r[2]) == len(anchor[2])]
        return [(i, int(-s)) for s, i in sorted(found)]

    result = []
    for anchor in {r[0]: r for r in rows if None not in r and r[0] % 5 == 0}.values():
        for positive, score in scored(anchor, True)[:5]:
            hard = [(i, s) for i, s in scored(anchor, False) if 50 * score <= 100 * s <= 95 * score]
            result += [(anchor[0], positive, rank, i, score, s) for rank, (i, s) in enumerate(hard[:3], 1)]
    return sorted(result)


def test_hard_negatives_equal_brute_force(spark):
    draw = random.Random(11)
    centres = [[draw.gauss(0, 60) for _ in range(6)] for _ in range(12)]
    rows = [(i, i % 4, [float(round(x + draw.gauss(0, 15))) for x in centres[draw.randrange(12)]]) for i in range(600)]
    rows += [(600 + i, i % 3, [50.0] * 6) for i in range(60)] + [(700 + i, 1, [0.0] * 6) for i in range(3)]
    rows += [(800, None, [1.0] * 6), (805, 1, None), (None, 1, [1.0] * 6), (810, 1, [9.0, 1.0]), (811, 2, [8.0, 1.0]), (812, 1, [9.0, 2.0]), (815, 1, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    found = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect())
    assert found == plain_negatives(rows)
    assert len(found) > 500
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).isEmpty()


def test_tree_nodes_cover_their_vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 100, (40, 8))
    vectors = np.round(centres[np.arange(4000) % 40] + draw.normal(0, 3, (4000, 8)))
    tree = build_tree(np.arange(4000), np.zeros(4000, int), vectors)
    covered = [tree.vectors[start:end] for start, end in tree.slices]
    for centre, angle, below in zip(tree.centres, tree.angles, covered):
        whole = [np.append(v, np.sqrt(max(0, tree.sphere ** 2 - v @ v))) / tree.sphere for v in (centre, *below)]
        assert max(np.arccos(np.clip(whole[0] @ w, -1, 1)) for w in whole[1:]) <= angle + 1e-6
    assert sorted(tree.ids) == list(range(4000))
