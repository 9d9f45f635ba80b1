"""Wine-quality regression jobs: parsing, fixed-rule errors, linear fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import metrics
from tallyfold.operators.linear import (
    GradientDescent, about_zero, descend, descend_squared, design, lasso, least_squares, margin_column, moments, weights_frame)
from tallyfold.operators.metrics import root_mean_square
from tallyfold.operators.sampling import ordered_split, random_split
from tallyfold.plans.common import EXAMPLE_COLS, labeled_examples, labeled_parsed, write_and_split
from tallyfold.sources.parse import at

WIDTH = 11
RIDGE_ALPHA = 1e-4
LASSO_ALPHA = 1e-3
REGRESSOR_ALPHA = 1e-4
ORDERED_TRAIN_ROWS = 2939
SPLIT_SEED = 11


def quality_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_examples(spark, data_dir, "wine_quality_lines")


def parse_quality_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quality examples; the quarantine is written beside them."""
    parsed = write_and_split(spark, labeled_parsed(spark, data_dir, "wine_quality_lines"),
                             "quality_examples", EXAMPLE_COLS)
    return parsed.examples


def _rule(spark, data_dir):
    ex = quality_examples(spark, data_dir)
    return ex.withColumn("prediction", at(F.col("features"), 10) - F.lit(4.5))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the rule alcohol - 4.5."""
    return metrics.rmse(_rule(spark, data_dir))


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the rule alcohol - 4.5."""
    return metrics.mse(_rule(spark, data_dir))


def _standardized_descent(spark, data_dir, model: GradientDescent) -> DataFrame:
    d, width = design(quality_examples(spark, data_dir), width=WIDTH)
    mom = moments(d, width)
    n = mom.n
    sd = np.sqrt(np.diag(mom.cov_xx) * (n / (n - 1))) if n > 1 else np.zeros(width)
    g_mat, c_vec = mom.second_moments(standardize=True, sd=sd)
    descend_squared(model, g_mat, c_vec)
    if model.diverged:
        raise ArithmeticError(f"{model.name}: a weight became non-finite")
    return weights_frame(spark, model.weights)


def linear_gd_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 full-batch steps of least squares on standardised features, no penalty."""
    return _standardized_descent(spark, data_dir, GradientDescent("squared", "none", 0.0, 1e-3, 100))


def lasso_gd_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 full-batch steps of least squares with an L1 penalty of 0.01."""
    return _standardized_descent(spark, data_dir, GradientDescent("squared", "l1", 0.01, 1e-3, 100))


def ridge_gd_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 full-batch steps of least squares with an L2 penalty of 0.01."""
    return _standardized_descent(spark, data_dir, GradientDescent("squared", "l2", 0.01, 1e-3, 100))


def _moments(spark, data_dir):
    d, width = design(quality_examples(spark, data_dir), width=WIDTH)
    return moments(d, width)


def least_squares_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ordinary least squares with intercept."""
    return weights_frame(spark, least_squares(_moments(spark, data_dir)))


def ridge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ridge: sum of squared residuals + 1e-4 |w|^2, intercept free."""
    mom = _moments(spark, data_dir)
    return weights_frame(spark, least_squares(mom, RIDGE_ALPHA / mom.n))


def lasso_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso solved to convergence: sum r^2 / 2n + 1e-3 |w|_1."""
    return weights_frame(spark, lasso(_moments(spark, data_dir), LASSO_ALPHA))


def penalized_regressor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimiser of mean r^2 / 2 + 1e-4 / 2 |w|^2, fitted from one pass of moments."""
    return weights_frame(spark, least_squares(_moments(spark, data_dir), REGRESSOR_ALPHA))


def _split_errors(scored: DataFrame, fits: list[tuple[str, np.ndarray | None, bool]],
                  with_mse: bool) -> DataFrame:
    """Per (model, split): n, and squared error of each model in one grouped pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for k, (name, w, diverged) in enumerate(fits):
        if diverged:
            aggs.append(F.lit(None).cast("double").alias(f"m{k}"))
        else:
            scale = max(1.0, float(abs(w).max()))
            aggs.append(root_mean_square(F.col("label") - margin_column(w), scale).alias(f"m{k}"))
    per_split = scored.groupBy("split").agg(*aggs)
    parts = []
    for k, (name, w, diverged) in enumerate(fits):
        cols = [F.lit(name).alias("model"), F.col("split"), F.col("n")]
        if with_mse:
            cols += [F.pow(f"m{k}", F.lit(2)).alias("mse"), F.col(f"m{k}").alias("rmse")]
        else:
            cols += [F.lit(bool(diverged)).alias("diverged"), F.col(f"m{k}").alias("rmse")]
        parts.append(per_split.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_gd_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain, lasso and ridge descent on raw features of the train split; error per split."""
    ex = random_split(parse_quality_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    d, width = design(ex.where(F.col("split") == "train"), width=WIDTH)
    models = [GradientDescent("squared", "none", 0.0, 1e-3, 100, name="linear"),
              GradientDescent("squared", "l1", 0.01, 1e-3, 100, name="lasso"),
              GradientDescent("squared", "l2", 0.01, 1e-3, 100, name="ridge")]
    descend(d, width, models)
    fits = [(m.name, m.weights, m.diverged) for m in models]
    return _split_errors(ex, fits, with_mse=False)


def quality_ordered_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, ridge and lasso on the first 2939 examples; squared error per split."""
    ex = ordered_split(parse_quality_lines(spark, data_dir), ORDERED_TRAIN_ROWS)
    d, width = design(ex.where(F.col("split") == "train"), width=WIDTH)
    mom = moments(d, width)
    fits = [("least_squares", least_squares(mom), False),
            ("ridge", least_squares(mom, RIDGE_ALPHA / mom.n), False),
            ("lasso", lasso(mom, LASSO_ALPHA), False)]
    return _split_errors(ex, fits, with_mse=True)


PENALTIES = {"none": 0.0, "l1": 1e-4, "l2": 1e-4}
PENALTY_REPORT = ("penalty string, intercept boolean, split string, n long, objective double, mse double, rmse double, "
                  "weights array<double>")


def quality_penalty_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with no, L1 and L2 penalty, with and without intercept; squared error per split."""
    ex = random_split(parse_quality_lines(spark, data_dir), ["file_name", "line_no"], (0.6, 0.4), SPLIT_SEED)
    train = ex.where(F.col("split") == "train")
    if train.isEmpty():
        return spark.createDataFrame([], PENALTY_REPORT)
    centred = moments(design(train, width=WIDTH)[0], WIDTH)
    fits = []
    for intercept, mom in ((True, centred), (False, about_zero(centred))):
        for penalty, alpha in PENALTIES.items():
            w = lasso(mom, alpha) if penalty == "l1" else least_squares(mom, alpha)
            size = {"none": 0.0, "l1": np.abs(w[:-1]).sum(), "l2": np.square(w[:-1]).sum() / 2}[penalty]
            loss = (mom.var_y - 2 * w[:-1] @ mom.cov_xy + w[:-1] @ mom.cov_xx @ w[:-1]) / 2
            fits.append((penalty, intercept, float(loss + alpha * size), w.tolist()))
    errors = [F.avg(F.pow(F.col("label") - margin_column(w), 2)).alias(f"e{i}") for i, (*_, w) in enumerate(fits)]
    splits = ex.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *errors).collect()
    rows = [(penalty, intercept, r["split"], r["n"], objective, r[f"e{i}"], r[f"e{i}"] ** 0.5, w)
            for i, (penalty, intercept, objective, w) in enumerate(fits) for r in splits]
    return spark.createDataFrame(rows, PENALTY_REPORT)
