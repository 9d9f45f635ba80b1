"""Classification, regression and clustering metrics as aggregations.

Classification metrics all derive from one small table of counts per
(group, label, prediction), so train and test (or any grouping) are measured
in a single pass.  ROC areas of real scores are exact: scores are grouped,
bucketed by range and turned into running sums without a global sort.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml.feature import Bucketizer

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ["n", "error_rate", "accuracy", "precision_1", "recall_1",
                  "precision_0", "recall_0", "hard_auc"]


def _cnt(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _ratio_or_null(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Per group: counts tp1 (1,1), fn1 (1,0), fp1 (0,1), tn1 (0,0) and n."""
    y, p = F.col(label), F.col(prediction)
    aggs = [_cnt((y == 1) & (p == 1)).alias("tp"), _cnt((y == 1) & (p != 1)).alias("fn"),
            _cnt((y != 1) & (p == 1)).alias("fp"), _cnt((y != 1) & (p != 1)).alias("tn"),
            F.count(F.lit(1)).alias("n")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows always: (label, prediction, n) for both binary classes, zeros included."""
    c = confusion_counts(df, label, prediction)
    return c.selectExpr(
        "stack(4, 0.0D, 0.0D, tn, 0.0D, 1.0D, fp, 1.0D, 0.0D, fn, 1.0D, 1.0D, tp) "
        "as (label, prediction, n)")


def error_rate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, errors, error_rate = errors / n and accuracy; rates null when empty."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(F.count(F.lit(1)).alias("n"), _cnt(y != p).alias("errors"))
    rate = _ratio_or_null(F.col("errors"), F.col("n"))
    return c.select("n", "errors", rate.alias("error_rate"), (F.lit(1.0) - rate).alias("accuracy"))


def overall_precision_recall(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Micro-averaged precision and recall over both classes (both equal accuracy)."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(F.count(F.lit(1)).alias("n"), _cnt(y == p).alias("correct"))
    acc = _ratio_or_null(F.col("correct"), F.col("n"))
    return c.select(acc.alias("precision"), acc.alias("recall"))


def class_precision_recall(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Two rows, classes 0.0 and 1.0: tp, fp, fn, precision and recall (0.0 when undefined)."""
    c = confusion_counts(df, label, prediction)
    rows = c.selectExpr("stack(2, 0.0D, tn, fn, fp, 1.0D, tp, fp, fn) as (class, tp, fp, fn)")
    return rows.select(
        "class", "tp", "fp", "fn",
        _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """ROC area of 0/1 predictions: (TPR + TNR) / 2; null when a class is absent."""
    c = confusion_counts(df, label, prediction)
    return c.select(_hard_auc().alias("auc"))


def _hard_auc() -> Column:
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return F.when((pos == 0) | (neg == 0), F.lit(None).cast("double")).otherwise(
        (F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0))


def classification_report(df: DataFrame, by: Sequence[str] = ("split",), label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per group: n, error rate, accuracy, precision and recall of both classes, hard AUC."""
    c = confusion_counts(df, label, prediction, by)
    n = F.col("n")
    correct = F.col("tp") + F.col("tn")
    return c.select(
        *by, "n",
        (F.lit(1.0) - correct / n).alias("error_rate"),
        (correct / n).alias("accuracy"),
        _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_1"),
        _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall_1"),
        _ratio_or_zero(F.col("tn"), F.col("tn") + F.col("fn")).alias("precision_0"),
        _ratio_or_zero(F.col("tn"), F.col("tn") + F.col("fp")).alias("recall_0"),
        _hard_auc().alias("hard_auc"))


def mse(df: DataFrame, label: str = "label", prediction: str = "prediction",
        by: Sequence[str] = ()) -> DataFrame:
    """n and the mean squared residual (null with no rows)."""
    aggs = [F.count(F.lit(1)).alias("n"),
            F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """n and the root mean squared residual (null with no rows)."""
    m = mse(df, label, prediction, by)
    return m.select(*by, "n", F.sqrt("mse").alias("rmse"))


def root_mean_square(residual: Column, scale: float) -> Column:
    """Root of the mean squared residual, squared at ``scale`` so that huge but finite residuals don't overflow."""
    return F.sqrt(F.avg(F.pow(residual / F.lit(scale), 2))) * F.lit(scale)


def _score_bounds(df: DataFrame, score: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(score, probs, 10000).alias("q")).first()
    qs = row["q"] or []
    return sorted(set(float(q) for q in qs if q is not None))


def _with_bucket(df: DataFrame, score: str, bounds: list[float], out: str = "_b") -> DataFrame:
    """Add the number of bounds strictly below the score (binary search, not a scan)."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    # A bound equal to a score must leave that score above it, as in "bound < score".
    splits = [-float("inf")] + [math.nextafter(b, math.inf) for b in bounds] + [float("inf")]
    splits = sorted(set(splits))
    tmp = f"{out}_d"
    placed = Bucketizer(splits=splits, inputCol=score, outputCol=tmp, handleInvalid="keep").transform(df)
    return placed.withColumn(out, F.col(tmp).cast("int")).drop(tmp)


def roc_auc(df: DataFrame, label: str = "label", score: str = "score",
            by: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Exact ROC area of a real score with ties counted half, per group.

    Distinct scores are counted per class, assigned to score-range buckets
    (bounds from an approximate quantile sketch, so a bucket is a function of
    the score alone), and the negatives below each score come from a
    per-bucket running sum plus the totals of lower buckets.  No step sorts
    the whole table in one task.  Output: by..., n_pos, n_neg, auc.
    """
    by = list(by)
    y = F.col(label)
    per_score = df.groupBy(*by, score).agg(
        _cnt(y == 1).alias("_pos"), _cnt(y != 1).alias("_neg"))
    bounds = _score_bounds(per_score, score, buckets)
    bucketed = _with_bucket(per_score, score, bounds)
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    lower = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_bneg").over(lower), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(offsets, by + ["_b"])
              .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))))
    wins = F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg"))
    aggs = [F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"),
            F.sum(wins).alias("_wins")]
    out = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0) | F.col("n_pos").isNull(),
                 F.lit(None).cast("double")).otherwise(F.col("_wins") / pairs)
    return out.select(*by, F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).alias("n_neg"), auc.alias("auc"))


def binned_roc_auc(df: DataFrame, label: str = "label", score: str = "score",
                   bins: int = 1000) -> DataFrame:
    """ROC area after grouping scores into at most ``bins`` consecutive bins of similar size.

    Bin bounds are approximate quantiles of the scores over all examples; all
    examples of one score share a bin, and within a bin pairs count half, which
    is the trapezoid rule on the binned curve.  Output: n_pos, n_neg, auc_binned.
    """
    y = F.col(label)
    bounds = _score_bounds(df, score, bins)
    per_bin = (_with_bucket(df, score, bounds)
               .groupBy("_b").agg(_cnt(y == 1).alias("_pos"), _cnt(y != 1).alias("_neg")))
    # At most ``bins`` rows remain, so one ordered window over them is cheap.
    lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(lower), F.lit(0)))
    out = ranked.agg(F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"),
                     F.sum(F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg"))).alias("_wins"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when((F.coalesce("n_pos", F.lit(0)) == 0) | (F.coalesce("n_neg", F.lit(0)) == 0),
                 F.lit(None).cast("double")).otherwise(F.col("_wins") / pairs)
    return out.select(F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).alias("n_neg"), auc.alias("auc_binned"))


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    return F.aggregate(
        F.zip_with(features, F.array(*[F.lit(float(c)) for c in centre]), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties go to the lower index."""
    dists = F.array(*[squared_distance(features, c) for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def cluster_cost(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row: k, n and the sum of squared distances to the nearest centre."""
    if not centres:
        return df.agg(F.lit(0).alias("k"), F.count(F.lit(1)).alias("n"), F.lit(None).cast("double").alias("cost"))
    _, best = nearest_centre(F.col(features), centres)
    return df.agg(F.lit(len(centres)).alias("k"), F.count(F.lit(1)).alias("n"),
                  F.sum(best).alias("cost"))


def threshold_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Outcomes at every distinct score taken as the cut-off: threshold, tp, fp, fn, tn and the rates they give.

    Distinct scores are counted in ranges, so no task runs over all of them.
    """
    counts = (df.groupBy(F.col(score).alias("threshold"))
              .agg(F.sum((F.col(label) == 1).cast("long")).alias("ones"), F.sum((F.col(label) != 1).cast("long")).alias("zeros")))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _with_bucket(counts, "threshold", _score_bounds(counts, "threshold", ranges))
    down, whole = Window.orderBy(F.desc("_b")), Window.partitionBy(F.lit(0))
    above = ranged.groupBy("_b").agg(F.sum("ones").alias("o"), F.sum("zeros").alias("z")).select(
        "_b", *[(F.sum(c).over(down) - F.col(c)).alias(f"{c}_above") for c in "oz"], *[F.sum(c).over(whole).alias(f"{c}_all") for c in "oz"])
    within = Window.partitionBy("_b").orderBy(F.desc("threshold"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (ranged.select("threshold", "_b", F.sum("ones").over(within).alias("o"), F.sum("zeros").over(within).alias("z")).join(above, "_b")
            .select("threshold", (F.col("o") + F.col("o_above")).alias("tp"), (F.col("z") + F.col("z_above")).alias("fp"), "o_all", "z_all")
            .select("threshold", "tp", "fp", (F.col("o_all") - tp).alias("fn"), (F.col("z_all") - fp).alias("tn"))
            .select("*", _ratio_or_zero(tp, tp + fp).alias("precision"), _ratio_or_zero(tp, tp + fn).alias("recall"),
                    _ratio_or_zero(fp, fp + tn).alias("false_positive_rate")))
