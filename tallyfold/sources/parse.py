"""Parsers from raw line tables to typed examples, with a quarantine.

Every parser works on one row per distinct (file_name, line_no) and returns a
single DataFrame carrying ``status``: ``example`` for a valid line,
``quarantine`` for one that breaks the rules (LIBSVM also has ``skipped`` for
comments and blank lines).  :func:`split_parsed` separates the two outputs;
:func:`write_parsed` writes both in one job, partitioned by status, so the
line table is deduplicated and parsed once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dictionaries import with_codes
from tallyfold.functions.numbers import (
    DECIMAL_PATTERN, all_finite_numbers, drop_carriage_return, is_finite_number,
    strip_line, to_doubles)
from tallyfold.sources.lines import LINE_KEY, distinct_lines

EXAMPLE = "example"
QUARANTINE = "quarantine"
SKIPPED = "skipped"

# Column names of the fifteen census fields, in file order.
CENSUS_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "income",
]
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                  "hours_per_week"]
CENSUS_CATEGORICAL = ["workclass", "education", "marital_status", "occupation",
                      "relationship", "race", "sex", "native_country"]


class Parsed(NamedTuple):
    examples: DataFrame
    quarantine: DataFrame


def at(arr: Column, i: int | Column) -> Column:
    """Zero-based element of an array, null when out of range."""
    pos = (i + 1) if isinstance(i, Column) else F.lit(i + 1)
    return F.try_element_at(arr, pos)


def _status(valid: Column) -> Column:
    return F.when(valid, F.lit(EXAMPLE)).otherwise(F.lit(QUARANTINE))


def parse_labeled_lines(lines: DataFrame, width: int = 11, deduplicate: bool = True) -> DataFrame:
    """Label-first numeric lines separated by commas or single spaces.

    The line loses one trailing carriage return and surrounding spaces, then
    splits at every comma and every single space.  It is valid with exactly
    ``width + 1`` tokens, all finite decimals.  Output: file_name, line_no,
    line, status, label, features (array<double>).
    """
    src = distinct_lines(lines) if deduplicate else lines
    tokens = F.split(strip_line(F.col("line")), "[, ]", -1)
    staged = src.select(*LINE_KEY, "line", tokens.alias("_tok"))
    checked = staged.select(
        *LINE_KEY, "line", "_tok",
        ((F.size("_tok") == width + 1) & all_finite_numbers(F.col("_tok"))).alias("_ok"))
    valid = F.col("_ok")
    values = to_doubles(F.col("_tok"))
    return checked.select(
        *LINE_KEY, "line", _status(valid).alias("status"),
        F.when(valid, at(values, 0)).alias("label"),
        F.when(valid, F.slice(values, 2, width)).alias("features"))


def parse_wide_lines(lines: DataFrame, width: int = 90, deduplicate: bool = True) -> DataFrame:
    """Comma-separated numeric lines whose first token is the target.

    One trailing carriage return is removed; tokens are split at commas only
    and trimmed of spaces.  Valid with exactly ``width + 1`` finite decimals.
    Output: file_name, line_no, line, status, year, features.
    """
    src = distinct_lines(lines) if deduplicate else lines
    tokens = F.transform(F.split(drop_carriage_return(F.col("line")), ",", -1), lambda t: F.trim(t))
    staged = src.select(*LINE_KEY, "line", tokens.alias("_tok"))
    checked = staged.select(
        *LINE_KEY, "line", "_tok",
        ((F.size("_tok") == width + 1) & all_finite_numbers(F.col("_tok"))).alias("_ok"))
    valid = F.col("_ok")
    values = to_doubles(F.col("_tok"))
    return checked.select(
        *LINE_KEY, "line", _status(valid).alias("status"),
        F.when(valid, at(values, 0)).alias("year"),
        F.when(valid, F.slice(values, 2, width)).alias("features"))


def census_fields(line: Column) -> Column:
    """The census line split at commas, each field trimmed of spaces."""
    return F.transform(F.split(drop_carriage_return(line), ",", -1), lambda t: F.trim(t))


def parse_census(lines: DataFrame, vocabulary: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Mixed census lines checked against fixed category dictionaries.

    ``vocabulary`` lists the categories of each column (see
    :func:`tallyfold.functions.dictionaries.with_codes`).
    A line is valid with exactly 15 fields, finite numbers in the numeric
    fields and every category present, exactly, in its dictionary.
    """
    src = distinct_lines(lines) if deduplicate else lines
    staged = src.select(*LINE_KEY, "line", census_fields(F.col("line")).alias("_f"))
    field = {name: at(F.col("_f"), i) for i, name in enumerate(CENSUS_FIELDS)}
    staged = with_codes(staged, vocabulary, {name: field[name] for name in CENSUS_CATEGORICAL})
    valid = F.size("_f") == len(CENSUS_FIELDS)
    for name in CENSUS_NUMERIC:
        valid = valid & F.coalesce(is_finite_number(field[name]), F.lit(False))
    for name in CENSUS_CATEGORICAL:
        valid = valid & F.col(f"{name}_code").isNotNull()
    checked = staged.select(*LINE_KEY, "line", "_f", valid.alias("_ok"))
    ok = F.col("_ok")
    out = [*LINE_KEY, "line", _status(ok).alias("status")]
    for name in CENSUS_FIELDS:
        value = field[name]
        if name in CENSUS_NUMERIC:
            value = (value).try_cast("double")
        out.append(F.when(ok, value).alias(name))
    return checked.select(*out)


_PAIR_PATTERN = r"^[0-9]+:" + DECIMAL_PATTERN[1:]


def parse_libsvm(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """LIBSVM lines: ``label index:value ...`` with one-based, ascending indices.

    Lines empty after trimming spaces, or starting with ``#``, are ``skipped``.
    Otherwise tokens are the non-empty pieces split at single spaces; the first
    is a finite label, the rest ``i:v`` with i a positive integer, v finite and
    the indices strictly ascending.  Output: file_name, line_no, line, status,
    label, indices (zero-based array<int>), values (array<double>).
    """
    src = distinct_lines(lines) if deduplicate else lines
    trimmed = F.trim(F.col("line"))
    tokens = F.filter(F.split(trimmed, " ", -1), lambda t: t != F.lit(""))
    staged = src.select(*LINE_KEY, "line", trimmed.alias("_t"), tokens.alias("_tok"))
    pairs = F.slice(F.col("_tok"), 2, F.greatest(F.size("_tok") - 1, F.lit(0)))
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1))
    shaped = (F.forall(pairs, lambda p: p.rlike(_PAIR_PATTERN))
              & F.forall(idx, lambda i: i.isNotNull() & (i > 0))
              & F.forall(vals, is_finite_number))
    ascending = (F.size(idx) <= 1) | F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
        lambda k: at(idx, k) > at(idx, k - 1))
    skipped = (F.col("_t") == F.lit("")) | F.col("_t").startswith("#")
    checked = staged.select(
        *LINE_KEY, "line", "_tok", skipped.alias("_skip"),
        ((~skipped) & F.coalesce(is_finite_number(at(F.col("_tok"), 0)), F.lit(False))
         & shaped & ascending).alias("_ok"))
    skipped, valid = F.col("_skip"), F.col("_ok")
    status = (F.when(skipped, F.lit(SKIPPED)).when(valid, F.lit(EXAMPLE))
              .otherwise(F.lit(QUARANTINE)))
    return checked.select(
        *LINE_KEY, "line", status.alias("status"),
        F.when(valid, at(F.col("_tok"), 0).try_cast("double")).alias("label"),
        F.when(valid, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(valid, to_doubles(vals)).alias("values"))


def split_parsed(parsed: DataFrame, example_cols: list[str]) -> Parsed:
    """Examples (selected columns) and quarantine (file_name, line_no, line)."""
    examples = parsed.where(F.col("status") == EXAMPLE).select(*example_cols)
    quarantine = parsed.where(F.col("status") == QUARANTINE).select(*LINE_KEY, "line")
    return Parsed(examples, quarantine)


def write_parsed(parsed: DataFrame, path: str, example_cols: list[str]) -> Parsed:
    """Write parsed lines once, partitioned by status, and read both parts back."""
    parsed.write.partitionBy("status").parquet(path)
    table = parsed.sparkSession.read.schema(parsed.schema).parquet(path)
    return split_parsed(table, example_cols)
