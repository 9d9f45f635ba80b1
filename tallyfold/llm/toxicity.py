"""A toxicity classifier that doesn't hold the mention of a group against a text.

Texts are described by their words and word beginnings, which carry the stem in
languages that inflect.  The features that speak most for toxicity are weighted
by logistic regression.  Texts that mention a group are also seen with the group
exchanged for others, and the fit is penalised where that changes the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table, table_path

#: Words that name a group of people, with the words they are exchanged for.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("africans", "europeans", "asians", "americans"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
#: Labelled texts that the classifier is fitted on at most, and features that it weighs.
MAX_LABELLED = 8000
MAX_FEATURES = 300
#: How clearly a feature must be more frequent in toxic texts, in standard deviations.
CLEARLY = 4.0
THRESHOLD = 0.7


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features(words: Iterable[str]) -> set[str]:
    """Word beginnings of several lengths, and whole words, which end with a space."""
    found = {w + " " for w in words}
    for n in BEGINNINGS:
        found.update({w[:n] for w in words if len(w) > n})
    return found


def exchanged(words: set[str]) -> list[set[str]]:
    """The words with each mentioned group exchanged for each of its alternatives."""
    versions = []
    for terms in IDENTITY_TERMS:
        if mentioned := words.intersection(terms):
            versions += [words - mentioned | {term} for term in terms if term not in mentioned]
    return versions


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that speak for toxicity, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null text is scored as an empty one."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([model.score_text(t.as_py()) for t in texts], pa.float64())

        return scores(text)

    def score_text(self, text: str | None) -> float:
        words = text_words(text)
        known = self.weights.keys()
        hits = known & {w + " " for w in words}
        for n in BEGINNINGS:
            hits |= known & {w[:n] for w in words if len(w) > n}
        # Summed in one order, so that equal texts have equal scores in every task.
        return float(1 / (1 + np.exp(-self.intercept - sum(self.weights[f] for f in sorted(hits)))))


def fit_weights(present: np.ndarray, toxic: np.ndarray, changes: np.ndarray, penalty: float = 0.3,
                fairness: float = 10.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps; returns weights and intercept.

    Toxic texts, being rarer, count for as much as all others together.
    ``present`` has a row of zeros and ones for each text.  ``changes`` has the
    difference in features that an exchange of groups makes; ``fairness`` weighs
    the squares of the score changes that result.
    """
    rows = np.hstack([present, np.ones((len(present), 1))])
    ridge = np.diag([penalty] * present.shape[1] + [1e-3])
    ridge[:-1, :-1] += fairness * changes.T @ changes
    weights = np.zeros(rows.shape[1])
    share = np.clip(toxic.mean(), 1 / (len(toxic) + 1), 1 - 1 / (len(toxic) + 1))
    counts = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (chance - toxic)) + ridge @ weights
        curvature = (rows * (counts * chance * (1 - chance))[:, None]).T @ rows + ridge
        step = np.linalg.solve(curvature, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES,
                 fairness: float = 10.0) -> ToxicityModel:
    """Fit the classifier on rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Uses ``max_labelled`` rows at most, chosen by a hash of doc_id; rows without
    a label are left out.  Without toxic rows every text scores near zero.
    """
    spark = labelled.sparkSession

    @F.arrow_udf("array<string>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(text_words(t.as_py()))) for t in texts], pa.list_(pa.string()))

    chosen = (labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = save_table(chosen.repartition(spark.sparkContext.defaultParallelism), new_path(spark, "labelled"))
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not n_toxic:
        return ToxicityModel({}, -5.0)
    share = F.lit(n_toxic / n)
    counts = (sample.select("toxic", F.explode(described("text")).alias("feature"))
              .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")))
    clearly = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    best = (counts.where("hits >= 3").withColumn("clearly", clearly).where(F.col("clearly") > CLEARLY)
            .orderBy(F.desc("clearly"), "feature").limit(max_features))
    names = [row["feature"] for row in best.collect()]
    place = {name: i for i, name in enumerate(names)}

    @F.arrow_udf("here array<int>, exchanged array<array<int>>")
    def located(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = text_words(text.as_py())
            here, *others = [sorted(place[f] for f in features(w) if f in place) for w in (words, *exchanged(words))]
            rows.append({"here": here, "exchanged": [o for o in others if o != here]})
        return pa.array(rows, pa.struct([("here", pa.list_(pa.int32())), ("exchanged", pa.list_(pa.list_(pa.int32())))]))

    rows = sample.select("toxic", located("text").alias("at")).select("toxic", "at.*").collect()

    def indicators(lists: list[list[int]]) -> np.ndarray:
        matrix = np.zeros((len(lists), len(names)))
        for i, places in enumerate(lists):
            matrix[i, places] = 1
        return matrix

    pairs = [(row["here"], other) for row in rows for other in row["exchanged"]]
    changes = indicators([b for _, b in pairs]) - indicators([a for a, _ in pairs])
    weights, intercept = fit_weights(indicators([row["here"] for row in rows]),
                                     np.array([row["toxic"] for row in rows]), changes, fairness=fairness)
    return ToxicityModel(dict(zip(names, weights.tolist())), intercept)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The classifier fitted on the labels that aren't held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").where(~is_held_out())
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    # Choosing the rows before their texts are joined leaves few texts to move.
    few = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return fit_toxicity(docs.join(F.broadcast(few), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, its predicted label, and whether its own label was held out."""
    model = corpus_model(spark, data_dir)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (docs.select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below the threshold; null and empty texts are scored like any other."""
    return docs.where(model.score(F.col("text")) < threshold)
