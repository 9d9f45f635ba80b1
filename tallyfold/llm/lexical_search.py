"""Ranked lexical search for many items at once, in which sums over shared terms are taken once.

Items of one block are written as lists of terms, the widely used ones first.
Neighbouring terms that several items have in common become one node, then
neighbouring nodes do, until no pair is shared.  Each document's partial scores
are worked out once for every node, and an item adds up the few nodes it is left
with.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table, table_path

#: Items whose terms are sent to the tasks at once.
ITEM_BLOCK = 1024
#: Partial scores that a task holds at once.
CELLS = 1 << 21
#: Letters and digits of ASCII in lower case, all else of ASCII as a space; bytes of other characters stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and all non-ASCII characters of a text, with A-Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


class SharedSums(NamedTuple):
    """How to add up the scores of items from those of their terms.

    Nodes are numbered: first the leaves (a term and how often an item has it),
    then the ones of each level, which add two earlier nodes.  Item i adds the
    nodes ``parts[starts[i]:starts[i + 1]]``.
    """

    leaf_terms: np.ndarray
    leaf_counts: np.ndarray
    levels: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.leaf_terms) + sum(len(level) for level in self.levels)


def share_sums(items: list[dict[int, int]]) -> SharedSums:
    """Find the terms that items (term number and count) have in common, and the order in which to add them."""
    users: dict[tuple[int, int], list[int]] = {}
    for i, item in enumerate(items):
        for leaf in item.items():
            users.setdefault(leaf, []).append(i)
    # Terms of the same items become neighbours.
    leaves = sorted(users, key=lambda leaf: (-len(users[leaf]), users[leaf], leaf))
    lists: list[list[int]] = [[] for _ in items]
    for node, leaf in enumerate(leaves):
        for i in users[leaf]:
            lists[i].append(node)
    levels, size = [], len(leaves)
    while True:
        uses = Counter(pair for nodes in lists for pair in set(zip(nodes, nodes[1:])))
        made: dict[tuple[int, int], int] = {}
        for i, nodes in enumerate(lists):
            merged, at = [], 0
            while at < len(nodes):
                pair = tuple(nodes[at:at + 2])
                if uses[pair] > 1:
                    merged.append(made.setdefault(pair, size + len(made)))
                    at += 2
                else:
                    merged.append(nodes[at])
                    at += 1
            lists[i] = merged
        if not made:
            break
        levels.append(np.array(list(made), np.int64))
        size += len(made)
    leaf_array = np.array(leaves, np.int64).reshape(-1, 2)
    return SharedSums(leaf_array[:, 0], leaf_array[:, 1], levels, np.array([n for nodes in lists for n in nodes], np.int64),
                      np.cumsum([0, *map(len, lists)])[:-1])


def _count_terms(numbers: dict[bytes, int]) -> Callable:
    """Length of each document in terms, and how often it has each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = {numbers[word]: n for word, n in Counter(words).items() if word in numbers}
                lengths.append(len(words))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "times"])

    return count


def _rank_documents(sums: SharedSums, weights: np.ndarray, item_ids: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    """The ``k`` best documents of a task for each item."""

    def item_scores(docs: pa.RecordBatch) -> np.ndarray:
        lengths, lists = docs.column("length").to_numpy(), docs.column("terms")
        sizes = lists.value_lengths().to_numpy()
        places = np.repeat(np.arange(len(sizes)), sizes)
        exact = lengths.astype(object) if 75 * int(lengths.max()) * n_docs >= 1 << 63 else lengths
        dampers = (25 + 75 * exact * n_docs // n_terms).astype(np.int64)[places]
        words, times = lists.flatten().to_numpy(), docs.column("times").flatten().to_numpy()
        by_term = np.zeros((len(weights), len(sizes)), np.int64)
        by_term[words, places] = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * dampers))
        nodes = np.empty((sums.size, len(sizes)), np.int64)
        end = len(sums.leaf_terms)
        nodes[:end] = by_term[sums.leaf_terms] * sums.leaf_counts[:, None]
        for level in sums.levels:
            nodes[end:end + len(level)] = nodes[level[:, 0]] + nodes[level[:, 1]]
            end += len(level)
        return np.add.reduceat(nodes[sums.parts], sums.starts, axis=0)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(item_ids), np.int64)
        item, doc, score = (np.empty(0, np.int64) for _ in range(3))
        step = max(1, CELLS // (sums.size + len(sums.parts)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                docs = batch.slice(start, step)
                scores = item_scores(docs)
                row, column = np.nonzero(scores >= least[:, None])
                item, score = np.append(item, row), np.append(score, scores[row, column])
                doc = np.append(doc, docs.column("doc_id").to_numpy()[column])
                order = np.lexsort((doc, -score, item))
                item, doc, score = item[order], doc[order], score[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                least[item[place == k - 1]] = score[place == k - 1]
                item, doc, score = item[place < k], doc[place < k], score[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return rank


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    A term weighs more the fewer documents have it, counts less with each repeat
    in a document, and less in long documents.  Only scores above 0 count; ties
    go to the smaller doc_id.  Null and empty texts have no terms.  Documents
    without doc_id count in all statistics but are never returned; repeated rows
    of documents are ranked one by one.  Items without item_id take no part, and
    rows that repeat an item_id are one item, with the smallest of their texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = save_table(items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
                       .agg(F.min("text").alias("text")), new_path(spark, "items"))
    found, last_id = new_path(spark, "ranked"), None
    save_table(spark.createDataFrame([], "item_id long, doc_id long, score long"), found)
    while True:
        rest = items if last_id is None else items.where(F.col("item_id") > last_id)
        block = rest.orderBy("item_id").limit(ITEM_BLOCK).collect()
        if not block:
            break
        last_id = block[-1]["item_id"]
        counts = {row["item_id"]: Counter(terms(row["text"])) for row in block}
        counts = {item: words for item, words in counts.items() if words}
        numbers = {word: i for i, word in enumerate(sorted(set().union(*counts.values())))}
        if not numbers:
            continue
        postings = save_table(docs.mapInArrow(_count_terms(numbers), "doc_id long, length long, terms array<int>, times array<long>"),
                              new_path(spark, "postings"))
        n_docs, n_terms = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not n_docs:
            break
        holders = np.zeros(len(numbers), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        sums = share_sums([{numbers[word]: n for word, n in words.items()} for words in counts.values()])
        matching = postings.where("doc_id is not null and size(terms) > 0")
        best = matching.mapInArrow(_rank_documents(sums, weights, np.array(list(counts), np.int64), n_docs, n_terms, k),
                                   "item_id long, doc_id long, score long")
        save_table(best, found, "append")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (spark.read.parquet(found).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its text may have leaked from."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
