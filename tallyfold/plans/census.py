"""Census jobs: dictionary-checked parsing, encoding, labels and decision trees."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.dictionaries import with_codes
from tallyfold.functions.labels import substring_label
from tallyfold.operators import metrics
from tallyfold.operators.sampling import random_split
from tallyfold.plans.common import lines, write_and_split
from tallyfold.session import new_path, table_path
from tallyfold.sources.lines import LINE_KEY, distinct_lines
from tallyfold.sources.parse import (
    CENSUS_CATEGORICAL, CENSUS_FIELDS, EXAMPLE, at, census_fields, parse_census, split_parsed)

log = logging.getLogger(__name__)

KEY = list(LINE_KEY)
SEED = 11
NEGATIVE_INCOME = "<=50K"
# The 13 tree features in vector order; native_country is encoded but not used.
FEATURE_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                   "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                   "hours_per_week"]
# Declared arities of the categorical tree features, by zero-based vector position.
DECLARED_ARITIES = {1: 8, 3: 16, 5: 7, 6: 14, 7: 6, 8: 5, 9: 2}
MAX_CATEGORIES = 41
TREE = dict(impurity="gini", maxDepth=5, maxBins=64, minInstancesPerNode=1, minInfoGain=0.0)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "census_vocab"))


def with_category_codes(examples: DataFrame, vocab: DataFrame) -> DataFrame:
    return with_codes(examples, vocab, {c: F.col(c) for c in CENSUS_CATEGORICAL})


def census_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_census(lines(spark, data_dir, "census_lines"), vocabulary(spark, data_dir))


def census_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid census examples with typed fields."""
    return split_parsed(census_parsed(spark, data_dir), KEY + CENSUS_FIELDS).examples


def parse_census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid census examples; lines breaking the rules are written to a quarantine."""
    return write_and_split(spark, census_parsed(spark, data_dir), "census_examples",
                           KEY + CENSUS_FIELDS).examples


def census_income_label(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = census_examples(spark, data_dir)
    return ex.select(*KEY, "income", substring_label(F.col("income"), NEGATIVE_INCOME).alias("label"))


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid examples with every categorical column replaced by its dictionary code."""
    ex = with_category_codes(parse_census_lines(spark, data_dir), vocabulary(spark, data_dir))
    return ex.select(*KEY, *[F.col(f"{c}_code").alias(c) if c in CENSUS_CATEGORICAL else F.col(c) for c in CENSUS_FIELDS])


def census_dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary codes of the eight categories; lines with unknown values are counted apart."""
    parsed = census_parsed(spark, data_dir)
    unknown = unknown_values(spark, data_dir).agg(F.countDistinct(*KEY).alias("lines")).first()["lines"]
    log.info("census lines set apart for unknown categories: %d", unknown)
    report = new_path(spark, "census_unknown_count")
    spark.createDataFrame([(int(unknown),)], "lines_set_apart long").write.parquet(report)
    ex = with_category_codes(parsed.where(F.col("status") == EXAMPLE), vocabulary(spark, data_dir))
    return ex.select(*KEY, *[F.col(f"{c}_code").alias(c) for c in CENSUS_CATEGORICAL])


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 13-feature vectors as array<double>."""
    enc = encoded(spark, data_dir)
    return enc.select(*KEY, substring_label(F.col("income"), NEGATIVE_INCOME).alias("label"),
                      F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors(spark, data_dir)


def census_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label texts indexed by falling frequency, ties by text."""
    labels = vectors(spark, data_dir).select(F.col("label").cast("string").alias("label_value"))
    counts = labels.groupBy("label_value").agg(F.count(F.lit(1)).alias("n"))
    # Distinct label values are few, so ranking them in one window is cheap.
    order = Window.orderBy(F.col("n").desc(), F.col("label_value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def census_category_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with at most 41 distinct values and the code of each value (0.0 first)."""
    vec = vectors(spark, data_dir).select(array_to_vector("features").alias("v"))
    model = VectorIndexer(inputCol="v", outputCol="c", maxCategories=MAX_CATEGORIES).fit(vec)
    rows = []
    for feature, mapping in model.categoryMaps.items():
        # 0.0 keeps code 0 when present; every other value is numbered 1, 2, ... in order.
        others = sorted(float(v) for v in mapping if float(v) != 0.0)
        if any(float(v) == 0.0 for v in mapping):
            rows.append((int(feature), 0.0, 0))
        rows += [(int(feature), v, i + 1) for i, v in enumerate(others)]
    return spark.createDataFrame(rows, "feature int, value double, code int")


def unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line with 15 fields: (column_name, value) for each category missing from its dictionary."""
    src = distinct_lines(lines(spark, data_dir, "census_lines"))
    staged = src.select(*KEY, census_fields(F.col("line")).alias("_f")).where(F.size("_f") == len(CENSUS_FIELDS))
    values = {c: at(F.col("_f"), CENSUS_FIELDS.index(c)) for c in CENSUS_CATEGORICAL}
    staged = with_codes(staged, vocabulary(spark, data_dir), values)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), value.alias("value"), F.col(f"{c}_code").isNull().alias("missing"))
                        for c, value in values.items()])
    return (staged.select(*KEY, F.explode(entries).alias("e"))
            .where(F.col("e.missing")).select(*KEY, "e.column_name", "e.value"))


def census_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values missing from the dictionaries, with the number of lines holding each."""
    return unknown_values(spark, data_dir).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("lines"))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions made from features alone, joined back to labels by example key."""
    ex = census_examples(spark, data_dir)
    predictions = ex.select(*KEY, ((F.col("education_num") >= 13) & (F.col("hours_per_week") >= 40))
                            .cast("double").alias("prediction"))
    labels = ex.select(*KEY, substring_label(F.col("income"), NEGATIVE_INCOME).alias("label"))
    return labels.join(predictions, KEY, "inner").select(*KEY, "label", "prediction")


def census_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns by how strongly they depend on income (Pearson's chi-square), to choose tree features.

    With one value or one label a column tells nothing and has chi-square 0.
    """
    ex = census_examples(spark, data_dir).withColumn("label", substring_label(F.col("income"), NEGATIVE_INCOME))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CENSUS_CATEGORICAL])
    counts = (ex.select("label", F.explode(entries).alias("e")).groupBy("e.column_name", "e.value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive")))
    # From here on there is one row for each value of the dictionaries.
    column = Window.partitionBy("column_name")
    counts = counts.withColumns({"total": F.sum("n").over(column), "total_positive": F.sum("positive").over(column)})

    def deviation(observed: Column, total: Column) -> Column:
        expected = F.col("n") * total / F.col("total")
        return F.when(total > 0, F.pow(observed - expected, 2) / expected).otherwise(0.0)

    negative, total_negative = F.col("n") - F.col("positive"), F.col("total") - F.col("total_positive")
    chi_square = F.sum(deviation(F.col("positive"), F.col("total_positive")) + deviation(negative, total_negative))
    labels = F.max((F.col("total_positive") > 0).cast("long") + (total_negative > 0).cast("long"))
    return (counts.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("categories"), chi_square.alias("chi_square"), labels.alias("labels"))
            .select("column_name", "categories", "chi_square",
                    ((F.col("categories") - 1) * (F.col("labels") - 1)).alias("degrees_of_freedom"),
                    F.row_number().over(Window.orderBy(F.desc("chi_square"), "column_name")).alias("rank")))


def _declared_vector():
    attrs = {"nominal": [], "numeric": []}
    for i, name in enumerate(FEATURE_COLUMNS):
        if i in DECLARED_ARITIES:
            attrs["nominal"].append({"idx": i, "name": name, "num_vals": DECLARED_ARITIES[i]})
        else:
            attrs["numeric"].append({"idx": i, "name": name})
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(FEATURE_COLUMNS)}}
    return array_to_vector(F.col("features")).alias("v", metadata=meta)


def census_tree_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree with declared category arities; saved; reported per split."""
    ex = random_split(vectors(spark, data_dir), KEY, (0.6, 0.4), SEED).select(
        "split", "label", _declared_vector())
    tree = DecisionTreeClassifier(featuresCol="v", labelCol="label", **TREE).fit(ex.where(F.col("split") == "train"))
    if tree.depth > TREE["maxDepth"]:
        raise AssertionError("tree deeper than allowed")
    tree.write().save(new_path(spark, "census_tree_declared"))
    scored = tree.transform(ex).select("split", "label", "prediction")
    return metrics.classification_report(scored, ["split"])


def census_tree_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree with labels indexed by frequency and categories detected on train; saved."""
    ex = random_split(vectors(spark, data_dir), KEY, (0.6, 0.4), SEED).select(
        "split", "label", F.col("label").cast("string").alias("label_text"),
        array_to_vector("features").alias("v"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="_y", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        VectorIndexer(inputCol="v", outputCol="_c", maxCategories=MAX_CATEGORIES, handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="_c", labelCol="_y", **TREE),
    ])
    model = pipeline.fit(ex.where(F.col("split") == "train"))
    model.write().save(new_path(spark, "census_tree_detected"))
    texts = model.stages[0].labelsArray[0]
    back = F.element_at(F.array(*[F.lit(float(t)) for t in texts]), F.col("prediction").cast("int") + 1)
    scored = model.transform(ex).select("split", "label", back.alias("prediction"))
    return metrics.classification_report(scored, ["split"])
