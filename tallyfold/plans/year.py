"""Year jobs: wide-line parsing, labelling, scaling, projection, rebalanced and tuned models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.labels import slice_features, threshold_label
from tallyfold.operators import metrics
from tallyfold.operators.features import fit_projection, fit_scaled_projection, fit_standardizer
from tallyfold.operators.linear import (
    GradientDescent, descend, descend_squared, design, margin_column, moments)
from tallyfold.operators.sampling import fold_column, random_split, stratified_resample
from tallyfold.plans.common import YEAR_COLS, report_models, write_and_split, year_examples, year_parsed
from tallyfold.session import new_path

KEY = ["file_name", "line_no"]
USED_FEATURES = 88
YEAR_CUT = 1965.0
RESAMPLE_MEANS = {0.0: 8.0, 1.0: 1.0}
SEED = 11
COMPONENTS = 10
GRID = {"reg_param": [0.1, 0.01], "max_iter": [5, 10, 20], "tol": [1e-5, 1e-3, 1e-4]}
FOLDS = 4


def parse_year_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid year examples with all 90 features; the quarantine is written beside them."""
    return write_and_split(spark, year_parsed(spark, data_dir), "year_examples", YEAR_COLS).examples


def first_features(examples: DataFrame) -> DataFrame:
    """Year examples keeping the first 88 features."""
    return examples.select(*KEY, "year", slice_features(F.col("features"), 0, USED_FEATURES).alias("features"))


def sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_features(year_examples(spark, data_dir))


def with_label(examples: DataFrame) -> DataFrame:
    """Add label 1.0 from 1965 on."""
    return examples.withColumn("label", threshold_label(F.col("year"), YEAR_CUT))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(sliced(spark, data_dir))


def written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as :func:`sliced` from a written table, for jobs that read the examples many times."""
    return first_features(parse_year_lines(spark, data_dir))


def slice_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliced(spark, data_dir)


def year_threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select(*KEY, "year", "label")


def standardize_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the 88 features scaled to mean 0 and sample deviation 1 (constant -> 0)."""
    ex = sliced(spark, data_dir)
    scaler = fit_standardizer(ex, "features", USED_FEATURES)
    return ex.select(*KEY, scaler.transform(F.col("features")).alias("scaled"))


def pca_year_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten principal directions of the 88 features with their eigenvalues."""
    proj = fit_projection(sliced(spark, data_dir), "features", USED_FEATURES, COMPONENTS)
    rows = [(c + 1, j, float(proj.components[c][j]), float(proj.variances[c]))
            for c in range(len(proj.components)) for j in range(USED_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature int, loading double, variance double")


def pca_year_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example's 88 raw features projected, uncentred, on the ten directions."""
    ex = sliced(spark, data_dir)
    proj = fit_projection(ex, "features", USED_FEATURES, COMPONENTS)
    return ex.select(*KEY, proj.transform(F.col("features")).alias("projected"))


def stratified_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson resampling per class: mean 8 for pre-1965 examples, 1 for the rest."""
    ex = labelled(spark, data_dir)
    return stratified_resample(ex, KEY, "label", RESAMPLE_MEANS, SEED).select(*KEY, "label", "copy")


class Prep:
    """Scaling (mean, sample deviation) then an uncentred ten-component projection."""

    def __init__(self, df: DataFrame, col: str = "features"):
        self.scaler, self.projection = fit_scaled_projection(df, col, USED_FEATURES, COMPONENTS)

    def column(self, col: str = "features"):
        return self.projection.transform(self.scaler.transform(F.col(col)))

    def transform(self, df: DataFrame, out: str = "projected") -> DataFrame:
        return df.withColumn(out, self.column())

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [("mean", i, float(v)) for i, v in enumerate(self.scaler.mean)]
        rows += [("sd", i, float(v)) for i, v in enumerate(self.scaler.sd)]
        rows += [(f"component_{c + 1}", i, float(v))
                 for c, comp in enumerate(self.projection.components) for i, v in enumerate(comp)]
        spark.createDataFrame(rows, "part string, position int, value double").write.parquet(path)


def year_rebalanced_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, oversample the rare class in train, scale and project, classify, report per split."""
    ex = random_split(with_label(written(spark, data_dir)), KEY, (0.6, 0.4), SEED)
    train = stratified_resample(ex.where(F.col("split") == "train"), KEY, "label", RESAMPLE_MEANS, SEED)
    prep = Prep(train)
    projected_train = (train.select(prep.column().alias("features"), "label")
                       .withColumn("_p", array_to_vector("features")).persist())
    try:
        lbfgs = LogisticRegression(featuresCol="_p", labelCol="label", regParam=0.0, maxIter=1000,
                                   tol=1e-10).fit(projected_train)
        d, width = design(projected_train, width=COMPONENTS)
        gd = [GradientDescent("logistic", "l2", 0.01, 1e-5, 200, name="logistic_gd"),
              GradientDescent("hinge", "l2", 0.01, 1e-5, 200, name="svm_gd")]
        descend(d, width, gd)
    finally:
        projected_train.unpersist()
    weights = {"lbfgs": np.append(lbfgs.coefficients.toArray(), lbfgs.intercept)}
    for m in gd:
        if m.diverged:
            raise ArithmeticError(f"{m.name}: a weight became non-finite")
        weights[m.name] = m.weights
    scored = ex.select("split", "label", prep.column().alias("features"))
    return report_models(scored, weights)


def year_pca_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten components of unscaled train features, 100 descent steps of 0.01; error per split."""
    ex = random_split(written(spark, data_dir), KEY, (0.6, 0.4), SEED)
    train = ex.where(F.col("split") == "train")
    proj = fit_projection(train, "features", USED_FEATURES, COMPONENTS)
    projected = ex.select("split", F.col("year").alias("label"), proj.transform(F.col("features")).alias("features"))
    d, width = design(projected.where(F.col("split") == "train"), width=COMPONENTS)
    model = GradientDescent("squared", "none", 0.0, 0.01, 100, name="linear")
    g_mat, c_vec = moments(d, width).second_moments()
    descend_squared(model, g_mat, c_vec)
    agg = [F.count(F.lit(1)).alias("n")]
    if model.diverged:
        agg.append(F.lit(None).cast("double").alias("rmse"))
    else:
        agg.append(metrics.root_mean_square(F.col("label") - margin_column(model.weights),
                                            max(1.0, float(abs(model.weights).max()))).alias("rmse"))
    return projected.groupBy("split").agg(*agg).select(
        "split", "n", F.lit(bool(model.diverged)).alias("diverged"), "rmse")


def _grid():
    return [dict(zip(GRID, values)) for values in product(*GRID.values())]


def _fold_frames(ex: DataFrame):
    train = ex.where(F.col("split") == "train").withColumn("fold", fold_column(KEY, FOLDS, SEED))
    return train


def _fit_all(est, df: DataFrame, maps: list, parallelism: int = 8) -> list:
    """Fit one model per parameter map, several at a time (each fit is a series of small jobs)."""
    fits = est.fitMultiple(df, maps)
    models = [None] * len(maps)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for index, model in pool.map(lambda _: next(fits), range(len(maps))):
            models[index] = model
    return models


def _tuned(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    examples = written(spark, data_dir)
    base = with_label(examples) if task == "classify" else examples.withColumn("label", F.col("year"))
    ex = random_split(base, KEY, (0.6, 0.4), SEED)
    train = _fold_frames(ex)
    grid = _grid()
    scores = {i: [] for i in range(len(grid))}

    def fit_models(part: DataFrame):
        if task == "classify":
            part = stratified_resample(part, KEY, "label", RESAMPLE_MEANS, SEED)
        prep = Prep(part)
        fitted = part.select(array_to_vector(prep.column()).alias("_p"), "label").persist()
        try:
            if task == "classify":
                est = LogisticRegression(featuresCol="_p", labelCol="label", elasticNetParam=0.0)
                maps = [{est.regParam: g["reg_param"], est.maxIter: g["max_iter"], est.tol: g["tol"]}
                        for g in grid]
            else:
                est = LinearRegression(featuresCol="_p", labelCol="label", elasticNetParam=0.0)
                maps = [{est.regParam: g["reg_param"], est.maxIter: g["max_iter"], est.tol: g["tol"]}
                        for g in grid]
            models = _fit_all(est, fitted, maps)
        finally:
            fitted.unpersist()
        return prep, [np.append(m.coefficients.toArray(), m.intercept) for m in models]

    def measure(prep, weights, rows: DataFrame, by_setting: bool = True) -> DataFrame:
        proj = rows.select("label", prep.column().alias("features"))
        scored = proj.select("label", F.explode(F.array(*[
            F.struct(F.lit(i).alias("setting"), margin_column(w).alias("score"))
            for i, w in enumerate(weights)])).alias("s")).select("label", "s.setting", "s.score")
        if task == "classify":
            return metrics.roc_auc(scored, "label", "score", by=["setting"]).select(
                "setting", F.col("auc").alias("value"))
        return scored.groupBy("setting").agg(
            F.sqrt(F.avg(F.pow(F.col("label") - F.col("score"), 2))).alias("value"))

    for f in range(FOLDS):
        prep, weights = fit_models(train.where(F.col("fold") != f))
        for row in measure(prep, weights, train.where(F.col("fold") == f)).collect():
            if row["value"] is not None:
                scores[row["setting"]].append(float(row["value"]))
    means = [float(np.mean(scores[i])) if scores[i] else float("nan") for i in range(len(grid))]
    better = (lambda a, b: a > b) if task == "classify" else (lambda a, b: a < b)
    chosen = None
    for i in sorted(range(len(grid)), key=lambda i: (grid[i]["reg_param"], grid[i]["max_iter"], grid[i]["tol"])):
        if np.isnan(means[i]):
            continue
        if chosen is None or better(means[i], means[chosen]):
            chosen = i
    final_part = train
    if task == "classify":
        final_part = stratified_resample(train, KEY, "label", RESAMPLE_MEANS, SEED)
    g = grid[chosen]
    if task == "classify":
        est = LogisticRegression(featuresCol="_p", labelCol="label", elasticNetParam=0.0,
                                 regParam=g["reg_param"], maxIter=g["max_iter"], tol=g["tol"])
    else:
        est = LinearRegression(featuresCol="_p", labelCol="label", elasticNetParam=0.0,
                               regParam=g["reg_param"], maxIter=g["max_iter"], tol=g["tol"])
    prep_model = Prep(final_part)
    last = est.fit(final_part.select(array_to_vector(prep_model.column()).alias("_p"), "label"))
    saved = new_path(spark, f"year_tuned_{task}_model")
    prep_model.save(spark, f"{saved}/prep")
    last.write().save(f"{saved}/model")
    w = np.append(last.coefficients.toArray(), last.intercept)
    test_value = measure(prep_model, [w], ex.where(F.col("split") == "test")).first()
    test_value = None if test_value is None else test_value["value"]
    metric = "auc" if task == "classify" else "rmse"
    rows = [(float(gp["reg_param"]), int(gp["max_iter"]), float(gp["tol"]),
             None if np.isnan(means[i]) else means[i], i == chosen,
             None if test_value is None else float(test_value)) for i, gp in enumerate(grid)]
    return spark.createDataFrame(
        rows, f"reg_param double, max_iter int, tol double, mean_{metric} double, chosen boolean, "
              f"test_{metric} double")


def year_tuned_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-fold search over 18 logistic settings on scaled, projected, rebalanced year data."""
    return _tuned(spark, data_dir, "classify")


def year_tuned_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-fold search over 18 ridge settings predicting the year itself."""
    return _tuned(spark, data_dir, "regress")
