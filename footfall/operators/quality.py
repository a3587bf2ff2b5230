"""Data-quality figures returned as tables: counts, ranges, nulls, key audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(stages: Mapping[str, DataFrame], name: str = "stage", count: str = "row_count") -> DataFrame:
    """One row per stage with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(stage).alias(name), count) for stage, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows_before, rows_after (distinct keys) and duplicates_removed."""
    distinct_keys = F.count_distinct(*[F.col(k) for k in keys]) if len(keys) == 1 else F.count_distinct(
        F.struct(*[F.col(k) for k in keys])
    )
    return df.agg(F.count(F.lit(1)).alias("rows_before"), distinct_keys.alias("rows_after")).withColumn(
        "duplicates_removed", F.col("rows_before") - F.col("rows_after")
    )


def date_range(df: DataFrame, col: str, source: str) -> DataFrame:
    """One row: ``source`` and the earliest and latest value of ``col`` (null when empty)."""
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date")).select(
        F.lit(source).alias("source"), "first_date", "last_date"
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], name: str = "column_name", count: str = "null_count", any_row: str | None = None
) -> DataFrame:
    """Null count per column in one pass, unpivoted to one row per column.

    With ``any_row``, an extra row of that name counts rows with a null in
    any of ``columns``.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    ids = list(columns)
    if any_row:
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        aggs.append(F.count_if(any_null).alias(any_row))
        ids.append(any_row)
    wide = df.agg(*aggs)
    return wide.unpivot([], ids, name, count)


def describe(df: DataFrame, col: str) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of ``col``."""
    c = F.col(col).cast("double")
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("q25"),
        F.percentile(c, 0.5).alias("q50"),
        F.percentile(c, 0.75).alias("q75"),
        F.max(c).alias("max"),
    ).withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with, per name, the number of rows where its predicate holds."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def key_violations(df: DataFrame, keys: Sequence[str], count: str = "row_count") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
