"""Label derivations and feature slicing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_label(col: Column, cut: float = 1965.0) -> Column:
    """1.0 when the value is at least ``cut``, else 0.0; NaN or null gives null."""
    return F.when(F.isnan(col) | col.isNull(), F.lit(None).cast("double")).otherwise(
        (col >= F.lit(cut)).cast("double"))


def substring_label(col: Column, negative: str = "<=50K") -> Column:
    """0.0 when the text contains the marker (case-sensitive), 1.0 for anything else."""
    return F.when(F.instr(col, negative) > 0, F.lit(0.0)).otherwise(F.lit(1.0))


def slice_features(col: Column, start: int, stop: int | None = None) -> Column:
    """Zero-based, end-exclusive slice of an array; a negative start counts from the end."""
    if start < 0:
        n = -start
        return F.slice(col, -n, n)
    if stop is None:
        raise ValueError("stop is required for a non-negative start")
    if stop < start:
        raise ValueError("stop must not be below start")
    return F.slice(col, start + 1, stop - start)


def rule_prediction(col: Column, cut: float) -> Column:
    """1.0 when the value is at least ``cut``, else 0.0 (a fixed scoring rule)."""
    return (col >= F.lit(cut)).cast("double")
