"""Wine jobs: parsing, fixed-rule metrics, splits and reports.

The fixed rule predicts class 1 when alcohol (the last of the eleven
features) is at least 10.5; it gives the metric jobs a prediction to measure
without a fitted model.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.functions.labels import rule_prediction
from tallyfold.operators import metrics
from tallyfold.operators.linear import (
    GradientDescent, Objective, descend, design, margin_column, minimise, minimise_all, weights_frame)
from tallyfold.operators.sampling import ordered_split, random_split
from tallyfold.plans.common import (
    EXAMPLE_COLS, labeled_examples, labeled_parsed, report_models, write_and_split)
from tallyfold.plans.models import load_weights, model_path, save_weights
from tallyfold.session import new_path, save_table, table_path
from tallyfold.sources.lines import LINE_KEY, LINE_SCHEMA
from tallyfold.sources.parse import EXAMPLE, at, parse_labeled_lines
from tallyfold.streaming.sinks import read_batches, run_to_end
from tallyfold.streaming.sources import file_stream

ALCOHOL_CUT = 10.5
ORDERED_TRAIN_ROWS = 2939
SPLIT_SEED = 11


def wine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_examples(spark, data_dir, "wine_lines")


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wine examples with the alcohol-rule prediction."""
    ex = wine_examples(spark, data_dir)
    return ex.withColumn("prediction", rule_prediction(at(F.col("features"), 10), ALCOHOL_CUT))


def parse_wine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid binary-labelled wine examples; the quarantine is written beside them."""
    parsed = write_and_split(spark, labeled_parsed(spark, data_dir, "wine_lines"),
                             "wine_examples", EXAMPLE_COLS)
    return parsed.examples


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(rule_scored(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rate(rule_scored(spark, data_dir))


def overall_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_precision_recall(rule_scored(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_precision_recall(rule_scored(spark, data_dir))


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hard_label_auc(rule_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = wine_examples(spark, data_dir).withColumn("score", at(F.col("features"), 10))
    return metrics.roc_auc(ex, "label", "score")


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = wine_examples(spark, data_dir).withColumn("score", at(F.col("features"), 10))
    return metrics.binned_roc_auc(ex, "label", "score", bins=1000)


def misclassified_wine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples whose rule prediction differs from the label."""
    return (rule_scored(spark, data_dir).where(F.col("prediction") != F.col("label"))
            .select("file_name", "line_no", "label", "prediction"))


def random_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = wine_examples(spark, data_dir)
    return random_split(ex, ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED).select(
        "file_name", "line_no", "split")


def ordered_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = wine_examples(spark, data_dir)
    return ordered_split(ex, ORDERED_TRAIN_ROWS).select("file_name", "line_no", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples and largest feature width per ordered split."""
    ex = ordered_split(wine_examples(spark, data_dir), ORDERED_TRAIN_ROWS)
    return ex.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                   F.max(F.size("features")).cast("int").alias("width"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule metrics side by side for the ordered train and test splits."""
    scored = ordered_split(rule_scored(spark, data_dir), ORDERED_TRAIN_ROWS)
    return metrics.classification_report(scored, ["split"])


# ------------------------------------------------------------ fitted models

GD_STEP = 1e-5
GD_ITERATIONS = 200
GD_L2 = 0.01
HINGE_ALPHA = 0.01


def _gd_pair(spark: SparkSession, train: DataFrame) -> tuple:
    """Logistic and hinge descent (200 steps, 1e-5, L2 0.01) fitted in shared passes."""
    d, width = design(train, width=11)
    d = d.persist()
    try:
        logistic = GradientDescent("logistic", "l2", GD_L2, GD_STEP, GD_ITERATIONS, name="logistic")
        svm = GradientDescent("hinge", "l2", GD_L2, GD_STEP, GD_ITERATIONS, name="svm")
        descend(d, width, [logistic, svm])
    finally:
        d.unpersist()
    for m in (logistic, svm):
        if m.diverged:
            raise ArithmeticError(f"{m.name}: a weight became non-finite")
    return logistic, svm


def _fit_and_save(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray]:
    """Logistic and hinge descent weights of the whole table, fitted anew and saved for scoring."""
    source = table_path(data_dir, "wine_lines")
    fitted = {m.name: m.weights for m in _gd_pair(spark, parse_wine_lines(spark, data_dir))}
    for name, weights in fitted.items():
        save_weights(spark, model_path(spark, f"wine_gd_{name}", source), weights)
    return fitted


def logistic_gd_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of 200 full-batch logistic steps (step 1e-5, L2 0.01); saved for scoring."""
    return weights_frame(spark, _fit_and_save(spark, data_dir)["logistic"])


def svm_gd_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of 200 full-batch hinge steps (step 1e-5, L2 0.01); saved for scoring."""
    return weights_frame(spark, _fit_and_save(spark, data_dir)["svm"])


def score_wine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved logistic weights, score every example and write the scored table.

    Weights saved for another version of the table don't count; without any, the model is fitted first.
    """
    w = load_weights(spark, model_path(spark, "wine_gd_logistic", table_path(data_dir, "wine_lines")))
    if w is None:
        w = _fit_and_save(spark, data_dir)["logistic"]
    margin = margin_column(w)
    scored = wine_examples(spark, data_dir).select(
        "file_name", "line_no", "label", margin.alias("margin"))
    scored = scored.select(
        "file_name", "line_no", "label", "margin",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        (F.col("margin") > 0).cast("double").alias("prediction"))
    return save_table(scored, new_path(spark, "wine_scored"))


def wine_gd_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by key draw, fit logistic and hinge descent on train, report both splits."""
    ex = random_split(parse_wine_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    logistic, svm = _gd_pair(spark, ex.where(F.col("split") == "train"))
    return report_models(ex, {m.name: m.weights for m in (logistic, svm)})


def _spark_logistic(train: DataFrame):
    """Unpenalised logistic regression fitted to convergence with L-BFGS."""
    lr = LogisticRegression(featuresCol="_v", labelCol="label", regParam=0.0, maxIter=1000,
                            tol=1e-12, fitIntercept=True, standardization=True)
    return lr.fit(train.select(array_to_vector(F.col("features")).alias("_v"), "label"))


def _model_weights(model) -> np.ndarray:
    return np.append(np.array(model.coefficients.toArray(), dtype=float), float(model.intercept))


def logistic_lbfgs_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression to convergence on all examples, with its mean loss and accuracy."""
    ex = parse_wine_lines(spark, data_dir)
    w = _model_weights(_spark_logistic(ex))
    m = margin_column(w)
    y = F.col("label")
    loss = F.when(m > 0, F.log1p(F.exp(-m)) + (F.lit(1.0) - y) * m).otherwise(F.log1p(F.exp(m)) - y * m)
    fit = ex.agg(F.avg(loss).alias("train_loss"),
                 F.avg(((m > 0).cast("double") == y).cast("double")).alias("train_accuracy")).first()
    return weights_frame(spark, w, {"train_loss": float(fit["train_loss"]),
                                    "train_accuracy": float(fit["train_accuracy"])})


def wine_lbfgs_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit logistic regression on train to convergence, save it, report both splits."""
    ex = random_split(parse_wine_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    model = _spark_logistic(ex.where(F.col("split") == "train"))
    model.write().save(new_path(spark, "wine_lbfgs_model"))
    return report_models(ex, {"lbfgs": _model_weights(model)})


def penalized_classifier_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimiser of mean hinge loss + 0.01 / 2 |w|^2 (intercept free), with its objective."""
    d, width = design(wine_examples(spark, data_dir), width=11)
    d = d.persist()
    try:
        res = minimise(d, width, d.count(), "hinge", HINGE_ALPHA)
    finally:
        d.unpersist()
    return weights_frame(spark, res.weights, {"objective": res.objective})


def wine_ordered_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 2939 examples train a C = 1 logistic model and a hinge model; report both splits."""
    ex = ordered_split(parse_wine_lines(spark, data_dir), ORDERED_TRAIN_ROWS)
    d, width = design(ex.where(F.col("split") == "train"), width=11)
    d = d.persist()
    try:
        n = d.count()
        logistic = minimise(d, width, n, "logistic", 1.0 / n)
        hinge = minimise(d, width, n, "hinge", HINGE_ALPHA)
    finally:
        d.unpersist()
    return report_models(ex, {"logistic": logistic.weights, "hinge": hinge.weights})


def wine_gd_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and hinge descent with an L1 and with no penalty: weights, and error on both splits."""
    ex = random_split(parse_wine_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    models = [GradientDescent(loss, penalty, GD_L2 if penalty == "l1" else 0.0, GD_STEP, GD_ITERATIONS)
              for loss in ("logistic", "hinge") for penalty in ("l1", "none")]
    d, width = design(ex.where(F.col("split") == "train"), width=11)
    base = d.persist()
    try:
        if not base.count():
            return spark.createDataFrame([], PENALTY_WEIGHTS)
        descend(base, width, models)
    finally:
        base.unpersist()
    wrong = [((margin_column(m.weights) > 0).cast("double") != F.col("label")).cast("double") for m in models]
    errors = {r["split"]: r for r in ex.groupBy("split").agg(*[F.avg(w).alias(f"e{i}") for i, w in enumerate(wrong)]).collect()}
    rows = [(m.loss, m.penalty, index, float(weight), *[errors[s][f"e{i}"] if s in errors else None for s in ("train", "test")])
            for i, m in enumerate(models) for index, weight in enumerate(m.weights)]
    return spark.createDataFrame(rows, PENALTY_WEIGHTS)


PENALTY_WEIGHTS = "loss string, penalty string, index int, weight double, train_error double, test_error double"


def wine_penalty_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and hinge models with no, L1 and L2 penalty fitted to convergence on train, reported for each split.

    A table without training examples gives no rows.
    """
    ex = random_split(parse_wine_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    aims = {(loss, penalty): Objective(loss, **({} if penalty == "none" else {penalty: PENALTY}))
            for loss in ("logistic", "hinge") for penalty in ("none", "l1", "l2")}
    d, width = design(ex.where(F.col("split") == "train"), width=11)
    base = d.persist()
    try:
        n = base.count()
        if not n:
            return spark.createDataFrame([], PENALTY_REPORT)
        fits = minimise_all(base, width, n, list(aims.values()))
    finally:
        base.unpersist()
    report = report_models(ex, {f"{loss} {penalty}": fit.weights for (loss, penalty), fit in zip(aims, fits)})
    fitted = spark.createDataFrame([(f"{loss} {penalty}", loss, penalty, fit.objective, fit.weights.tolist())
                                    for (loss, penalty), fit in zip(aims, fits)],
                                   "model string, loss string, penalty string, objective double, weights array<double>")
    return report.join(F.broadcast(fitted), "model").select(*[column.split()[0] for column in PENALTY_REPORT.split(", ")])


PENALTY = 0.01
PENALTY_REPORT = ("loss string, penalty string, split string, n long, objective double, error_rate double, accuracy double, "
                  "precision_1 double, recall_1 double, precision_0 double, recall_0 double, hard_auc double, weights array<double>")


def file_scores(lines: DataFrame, weights: np.ndarray) -> DataFrame:
    """A stream of wine lines as scored test examples: file_name, line_no, wrong, loss; each line once.

    The keys of the lines seen are kept as state, so a line delivered again in
    any later batch, or after a restart, is left out.
    """
    examples = parse_labeled_lines(lines, width=11, deduplicate=False).where(F.col("status") == EXAMPLE)
    test = random_split(examples, LINE_KEY, (0.6, 0.4), SPLIT_SEED).where(F.col("split") == "test")
    against = F.when(F.col("label") > 0, -margin_column(weights)).otherwise(margin_column(weights))
    wrong = (margin_column(weights) > 0).cast("double") != F.col("label")
    return (test.select(*LINE_KEY, wrong.cast("long").alias("wrong"), against.alias("against"))
            .select(*LINE_KEY, "wrong", (F.greatest("against", F.lit(0.0)) + F.log1p(F.exp(-F.abs("against")))).alias("loss"))
            .dropDuplicates(LINE_KEY))


FILE_ERRORS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("n", T.LongType()),
                            T.StructField("errors", T.LongType()), T.StructField("loss", T.DoubleType())])


def add_file_errors(batch: DataFrame, _id: int) -> DataFrame:
    """The examples, errors and summed loss that one batch adds to each file."""
    return batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.sum("wrong").alias("errors"), F.sum("loss").alias("loss"))


def file_error_report(batches: DataFrame) -> DataFrame:
    """Error rate and mean loss of each file over all batches."""
    total = batches.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("n", "errors", "loss")])
    return total.select("file_name", "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate"),
                        (F.col("loss") / F.col("n")).alias("mean_loss"))


def stream_score_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then score the test lines with it as their files arrive: errors and mean loss per file."""
    ex = random_split(parse_wine_lines(spark, data_dir), LINE_KEY, (0.6, 0.4), SPLIT_SEED)
    saved, sink = new_path(spark, "wine_stream_model"), new_path(spark, "wine_scores-sink")
    save_weights(spark, saved, _model_weights(_spark_logistic(ex.where(F.col("split") == "train"))))
    arriving = file_stream(spark, table_path(data_dir, "wine_lines"), LINE_SCHEMA)
    run_to_end(file_scores(arriving, load_weights(spark, saved)), sink, new_path(spark, "wine_scores-checkpoint"), add_file_errors,
               disk_state=True)
    return file_error_report(read_batches(spark, sink, FILE_ERRORS))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts, precision and recall when examples with at least a given alcohol content are called class 1."""
    ex = wine_examples(spark, data_dir).withColumn("score", at(F.col("features"), 10))
    return metrics.threshold_curve(ex, "label", "score")
