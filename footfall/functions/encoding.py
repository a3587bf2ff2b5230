"""Indicator (one-hot) columns for a categorical column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.flags import flag


def category_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a low-cardinality column."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()
    return [r[0] for r in rows]


def one_hot(col: str, levels: Sequence, drop_first: bool = True, prefix: str | None = None) -> dict[str, Column]:
    """One 0/1 column per level (``<prefix>_<level>``), the first sorted level left out by default."""
    prefix = prefix or col
    kept = sorted(levels)[1:] if drop_first else sorted(levels)
    return {f"{prefix}_{level}": flag(F.col(col) == F.lit(level)) for level in kept}
