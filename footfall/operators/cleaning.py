"""Filters, de-duplication and membership steps used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import spread_semi_join


def filter_category(df: DataFrame, tag: str, col: str = "categories") -> DataFrame:
    """Rows whose tag text contains ``tag`` exactly (case-sensitive); null fails."""
    return df.where(F.col(col).contains(tag))


def filter_locality(df: DataFrame, city: str, state: str) -> DataFrame:
    """Rows whose city and state equal the arguments exactly, without trimming."""
    return df.where((F.col("city") == F.lit(city)) & (F.col("state") == F.lit(state)))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with a value in every ``subset`` column."""
    return df.na.drop(how="any", subset=list(subset))


def keep_matching(events: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Semi join: events whose ``key`` occurs in ``entities``."""
    return events.join(entities.select(key), key, "left_semi")


def _order_value(order_by: Sequence[str]) -> Column:
    if len(order_by) == 1:
        return F.col(order_by[0])
    return F.struct(*[F.col(c) for c in order_by])


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by`` value.

    Written as a grouped ``min_by`` so Spark reduces map-side before the
    shuffle, which keeps heavily repeated keys cheap.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    kept = df.groupBy(*keys).agg(F.min_by(packed, _order_value(order_by)).alias("__first"))
    return kept.select(*[F.col(c) for c in keys], *[F.col(f"__first.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def active_keys(events: DataFrame, key: str, min_count: int) -> DataFrame:
    """Keys with at least ``min_count`` events."""
    return count_by(events, key, "__n").where(F.col("__n") >= min_count).select(key)


def filter_active(
    events: DataFrame, entities: DataFrame, key: str, min_count: int, spread_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Keep keys with at least ``min_count`` events, in both tables.

    With ``spread_by`` (a column of ``events`` with many distinct values),
    keys holding a large share of the events are salted on it, so the filter
    stays balanced when one key dominates.
    """
    counts = count_by(events, key, "__n")
    keys = counts.where(F.col("__n") >= min_count).select(key)
    if spread_by:
        kept = spread_semi_join(events, keys, key, counts, "__n", spread_by)
    else:
        kept = keep_matching(events, keys, key)
    return kept, keep_matching(entities, keys, key)


def merge_first_wins(existing: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keyed merge where a stored row is never overwritten.

    New keys of ``batch`` (their first row by ``order_by``) are inserted; keys
    already in ``existing`` are left unchanged. Merging the same batch again
    changes nothing.
    """
    fresh = keep_first(batch, [key], order_by).join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))
