"""Exact nearest neighbours by inner product, found by refining histograms of all scores.

Queries are taken in blocks of bounded size, each compared with every vector.
A pass counts each query's scores in equal bins over the interval that holds its
k-th best score, and the bin that holds it is the next, smaller interval.  Once
bins are one score wide the k-th value is known, and one more pass keeps the
vectors that reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table, table_path

#: Each pass narrows the interval by this power of two.
BIN_BITS = 6
BINS = 1 << BIN_BITS
#: Queries sent to the tasks at once, and vectors scored at once in a task.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 1024
#: Double precision adds up integers exactly below this.
EXACT = 1 << 53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that is null or holds a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors as a matrix, for each vector length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]
    for length in np.unique(lengths):
        here = np.flatnonzero(lengths == length)
        for i in range(0, len(here), VECTOR_BLOCK):
            some = here[i:i + VECTOR_BLOCK]
            yield ids.to_numpy()[some], values[starts[some][:, None] + np.arange(length)]


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; exact as long as they fit a long."""
    largest = max(1, np.abs(queries).max(initial=0)) * max(1, np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _count_bins(queries: dict, low: np.ndarray, wanted: np.ndarray, shift: int) -> Callable:
    """A pass that counts the scores in the bins of each query's interval, from the top until ``wanted`` are found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), BINS), np.int64)
        for batch in batches:
            for ids, vectors in _matrices(batch.column("vec_id"), batch.column("vector")):
                rows, own_ids, matrix = queries.get(vectors.shape[1], (None,) * 3)
                if rows is None:
                    continue
                bins = _scores(matrix, vectors) - low[rows][:, None] >> shift
                inside = (bins >= 0) & (bins < BINS) & (own_ids[:, None] != ids)
                query, vector = np.nonzero(inside)
                counts[rows] += np.bincount(query * BINS + bins[query, vector], minlength=len(rows) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < wanted[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(place.astype(np.int32)),
                                          pa.array(counts[query, place])], ["query", "bin", "n"])

    return count


def _reaching(queries: dict, low: np.ndarray, wanted: np.ndarray) -> Callable:
    """The last pass: vectors above each query's k-th score, and of those equal to it the ``wanted`` smallest ids."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in _matrices(batch.column("vec_id"), batch.column("vector")):
                rows, own_ids, matrix = queries.get(vectors.shape[1], (None,) * 3)
                if rows is None:
                    continue
                order = np.argsort(ids, kind="stable")
                ids, scores = ids[order], _scores(matrix, vectors[order])
                other = own_ids[:, None] != ids
                equal = (scores == low[rows][:, None]) & other
                equal &= equal.cumsum(axis=1) <= wanted[rows][:, None]
                query, vector = np.nonzero((scores > low[rows][:, None]) & other | equal)
                yield pa.RecordBatch.from_arrays([pa.array(own_ids[query]), pa.array(ids[vector]),
                                                  pa.array(scores[query, vector])], ["query_id", "vec_id", "score"])

    return keep


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own: query_id, rank, vec_id, score.

    Both tables have a long ``vec_id`` and a ``vector`` of whole numbers; rows
    where either is null take no part, nor do vectors of another length than
    the query's.  Ties go to the smaller vec_id.  A query with fewer partners
    gets them all.  Repeated vectors count one by one; a repeated query id is
    one query, with the smallest of its vectors.
    """
    spark = vectors.sparkSession
    vectors = save_table(vectors.select("vec_id", "vector").dropna(), new_path(spark, "vectors"))
    queries = save_table(queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector")),
                         new_path(spark, "queries"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.select("vector").union(queries.select("vector")).agg(F.max(length)).first()[0] or 0.0
    found, last_id = [], None
    while True:
        rest = queries if last_id is None else queries.where(F.col("vec_id") > last_id)
        block = rest.orderBy("vec_id").limit(QUERY_BLOCK).toArrow().combine_chunks()
        if not block.num_rows:
            break
        ids = block["vec_id"].to_numpy()
        last_id = int(ids[-1])
        by_length: dict = {}
        for some, matrix in _matrices(block["vec_id"].combine_chunks(), block["vector"].combine_chunks()):
            rows, seen, above = by_length.get(matrix.shape[1], (np.empty(0, int), some[:0], matrix[:0]))
            by_length[matrix.shape[1]] = (np.append(rows, np.searchsorted(ids, some)), np.append(seen, some),
                                          np.concatenate([above, matrix]))
        # No inner product exceeds the product of the two vectors' lengths.
        bits = (2 * int(longest) + 2).bit_length()
        low, wanted = np.full(len(ids), -int(longest) - 1, np.int64), np.full(len(ids), k, np.int64)
        for shift in range((bits - 1) // BIN_BITS * BIN_BITS, -1, -BIN_BITS):
            counted = vectors.mapInArrow(_count_bins(by_length, low, wanted, shift), "query int, bin int, n long")
            counts = np.zeros((len(ids), BINS), np.int64)
            for row in counted.groupBy("query", "bin").agg(F.sum("n").alias("n")).collect():
                counts[row["query"], row["bin"]] = row["n"]
            down = counts[:, ::-1].cumsum(axis=1)
            place = np.where(down[:, -1] >= wanted, BINS - 1 - (down >= wanted[:, None]).argmax(axis=1), 0)
            wanted = wanted - np.where(place < BINS - 1, down[np.arange(len(ids)), BINS - 2 - place], 0)
            low = low + (place << shift)
        found.append(vectors.mapInArrow(_reaching(by_length, low, wanted), "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    reached = found[0]
    for more in found[1:]:
        reached = reached.union(more)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reached.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
