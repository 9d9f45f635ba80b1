"""Hard negatives for contrastive training, found with cover trees.

A positive is a near vector of the anchor's label.  A hard negative has another
label and a score a little below the positive's: close enough to teach
something, not so close that it may be mislabelled.

Each task builds cover trees over its vectors, one per label.  An added
component gives all vectors the same norm, so they lie on a sphere, where an
angle around a node's centre covers all vectors below it.  With it, a node's
inner products with an anchor are bounded from both sides.  The search takes the
node with the highest bound first, skips nodes outside all score windows or
below what they already hold, and scores the vectors of leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table

#: Vectors below one set of trees, below one leaf, and anchors sent to the tasks at once.
TREE_VECTORS = 8192
LEAF_VECTORS = 16
ANCHOR_BLOCK = 1024
#: Radii shrink by this factor from level to level, down to a share of the sphere's radius that rounding can reach.
SHRINK = 0.6
SMALLEST = 1e-5


class CoverTree(NamedTuple):
    """Vectors in the order of the leaves, and nodes as slices of them; the first nodes are one root for each label."""

    ids: np.ndarray
    vectors: np.ndarray
    sphere: float
    root_labels: np.ndarray
    centres: np.ndarray
    angles: np.ndarray
    slices: np.ndarray
    children: np.ndarray


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A cover tree for each label: every node's vectors lie within its radius, and centres of a level further apart."""
    squares = (vectors * vectors).sum(axis=1)
    sphere = float(np.sqrt(max(1.0, squares.max())))
    points = np.column_stack([vectors, np.sqrt(np.maximum(0, sphere * sphere - squares))]) / sphere
    order = np.argsort(labels, kind="stable")
    root_labels, starts = np.unique(labels[order], return_index=True)
    ends = [*starts[1:].tolist(), len(order)]
    slices = list(zip(starts.tolist(), ends))
    centres, radii, children, covers = [], [], [], [2.0] * len(slices)
    at = 0
    while at < len(slices):
        start, end = slices[at]
        members, cover = order[start:end], covers[at]
        centre = members[0]
        distances = np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))
        centres.append(centre)
        radii.append(distances.max())
        first = len(slices)
        if len(members) > LEAF_VECTORS and radii[-1] > SMALLEST:
            while cover >= radii[-1]:
                cover *= SHRINK
            rest, groups = members, []
            while len(rest):
                near = distances <= cover
                groups.append(rest[near])
                rest = rest[~near]
                if len(rest):
                    distances = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1))
            order[start:end] = np.concatenate(groups)
            for group in groups:
                slices.append((start, start + len(group)))
                covers.append(cover)
                start += len(group)
        children.append((first, len(slices)))
        at += 1
    angles = 2 * np.arcsin(np.minimum(1, np.array(radii) / 2))
    return CoverTree(ids[order], vectors[order], sphere, root_labels, vectors[centres], angles, np.array(slices), np.array(children))


def _highest(ids: np.ndarray, scores: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors that are among the first ``k`` of some window, best first, and the score each window still asks for."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    places = np.searchsorted(-scores, -windows[:, 1])[:, None] + np.arange(k)
    reached = np.append(scores, np.iinfo(np.int64).min)[np.minimum(places, len(scores))]
    used = np.unique(places[reached >= windows[:, :1]])
    return ids[used], scores[used], np.maximum(windows[:, 0], reached[:, -1])


def search_tree(tree: CoverTree, anchor: np.ndarray, anchor_id: int, label: int, same_label: bool, windows: np.ndarray, k: int,
                ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add a tree's vectors to those found before: ids and scores of the first ``k`` in each window of scores (low, high)."""
    reach = float(np.sqrt(anchor @ anchor)) * tree.sphere
    slack = 1 + 1e-7 * reach
    ids, scores, asked = _highest(ids, scores, windows, k)
    opened = [(-np.inf, 0, np.flatnonzero((tree.root_labels == label) == same_label))]
    while opened:
        bound, _, nodes = heapq.heappop(opened)
        if -bound < asked.min():
            break
        # Angles between the anchor and the centres, widened and narrowed by the nodes' covering angles.
        towards = np.arccos(np.clip(tree.centres[nodes] @ anchor / max(reach, 1.0), -1, 1))
        upper = reach * np.cos(np.maximum(0, towards - tree.angles[nodes])) + slack
        lower = reach * np.cos(np.minimum(np.pi, towards + tree.angles[nodes])) - slack
        inside = ((upper[:, None] >= asked) & (lower[:, None] <= windows[:, 1])).any(axis=1)
        nodes, upper = nodes[inside], upper[inside]
        first, last = tree.children[nodes].T
        leaves = tree.slices[nodes[first == last]]
        if len(leaves):
            sizes = leaves[:, 1] - leaves[:, 0]
            rows = np.repeat(leaves[:, 1] - sizes.cumsum(), sizes) + np.arange(sizes.sum())
            rows = rows[tree.ids[rows] != anchor_id]
            exact = (tree.vectors[rows] @ anchor).astype(np.int64)
            ids, scores, asked = _highest(np.append(ids, tree.ids[rows]), np.append(scores, exact), windows, k)
        for node in np.flatnonzero(first < last):
            heapq.heappush(opened, (-float(upper[node]), int(nodes[node]), np.arange(first[node], last[node])))
    return ids, scores


def _search(anchors: list[tuple], same_label: bool, k: int) -> Callable:
    """A pass that looks for each anchor (id, label, vector, windows) in trees over the task's vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in anchors]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                rows = batch.slice(start, TREE_VECTORS)
                ids, labels, lists = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), rows.column("vector")
                lengths = lists.value_lengths().to_numpy()
                values, ends = lists.flatten().to_numpy(), lengths.cumsum()
                for length in np.unique(lengths[lengths > 0]):
                    some = np.flatnonzero(lengths == length)
                    tree = build_tree(ids[some], labels[some], values[(ends[some] - length)[:, None] + np.arange(length)])
                    for i, (anchor_id, label, vector, windows) in enumerate(anchors):
                        if len(vector) == length:
                            found[i] = search_tree(tree, vector, anchor_id, label, same_label, windows, k, *found[i])
        for (anchor_id, *_), (ids, scores) in zip(anchors, found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), anchor_id)), pa.array(ids), pa.array(scores)],
                                             ["anchor_id", "vec_id", "score"])

    return search


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores for each key, numbered from 1; ties go to the smaller vec_id."""
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The hardest negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has a long ``vec_id``, an integer ``label`` and a ``vector`` of
    whole numbers; rows where one is null take no part.  Scores are inner
    products, below 2^53.  An anchor's positives are the highest-scoring rows of
    its label, and a negative's score lies between the two percentages of the
    positive's.  The anchor's own id is never found; ties go to the smaller id.
    Vectors of another length than the anchor's are not compared with it.  Rows
    that repeat an id are found one by one, and as anchors they are one, with
    the smallest label and vector.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    vectors = save_table(usable, new_path(spark, "vectors"))
    anchors = save_table(vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
                         .select("vec_id", "own.*"), new_path(spark, "anchors"))
    result, last_id = new_path(spark, "negatives"), None
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    save_table(spark.createDataFrame([], schema), result)
    everything = np.array([[-(1 << 62), 1 << 62]])
    # A task for every core, as the work grows with the anchors too and not only with the size of the files.
    spread = vectors.repartition(max(vectors.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism))
    while True:
        rest = anchors if last_id is None else anchors.where(F.col("vec_id") > last_id)
        block = [(r["vec_id"], r["label"], np.array(r["vector"])) for r in rest.orderBy("vec_id").limit(ANCHOR_BLOCK).collect()]
        if not block:
            return spark.read.parquet(result)
        last_id = block[-1][0]
        near = spread.mapInArrow(_search([(*a, everything) for a in block], True, positives), "anchor_id long, vec_id long, score long")
        near = save_table(_first(near, ["anchor_id"], positives), new_path(spark, "positives"))
        windows: dict[int, list] = {}
        for row in near.collect():
            low, high = -(-least_percent * row["score"] // 100), most_percent * row["score"] // 100
            if low <= high:
                windows.setdefault(row["anchor_id"], []).append((low, high))
        wanted = [(*a, np.unique(np.array(windows[a[0]]), axis=0)) for a in block if a[0] in windows]
        if not wanted:
            continue
        far = spread.mapInArrow(_search(wanted, False, negatives), "anchor_id long, vec_id long, score long")
        pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            F.col("rank").alias("positive_rank"))
        hard = far.join(pairs, "anchor_id").where(
            (100 * F.col("score")).between(least_percent * F.col("positive_score"), most_percent * F.col("positive_score")))
        save_table(_first(hard, ["anchor_id", "positive_rank"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), result, "append")
