"""Sparse time-series panels: daily counts, trailing windows and calendar roll-ups.

A panel holds one row per entity and period *with at least one event*; days
without events have no row. Window frames therefore count observed rows, not
calendar days. Windows are partitioned by the entity, so one entity's history
(bounded by the study period, not by the number of events) sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import round3


def daily_counts(
    events: DataFrame, key: str = "business_id", date: str = "date", name: str = "daily_review_count"
) -> DataFrame:
    """Events per entity and day; no zero rows. Reduced map-side before the shuffle."""
    return events.groupBy(key, date).agg(F.count(F.lit(1)).alias(name))


def with_trailing_features(
    panel: DataFrame,
    key: str = "business_id",
    order: Sequence[str] = ("date",),
    value: str = "daily_review_count",
    sizes: Sequence[int] = (7, 14, 30),
    lag_name: str | None = "previous_day_review_count",
    mean_name: str = "moving_avg_{n}_day",
) -> DataFrame:
    """Previous observation's value and trailing means of up to ``n`` earlier rows.

    The current row is excluded from each mean, so the first row of an entity
    has null everywhere. All frames share one window ordering, so Spark sorts
    each partition once.
    """
    w = Window.partitionBy(key).orderBy(*order)
    cols: dict[str, Column] = {}
    if lag_name:
        cols[lag_name] = F.lag(value).over(w)
    for n in sizes:
        cols[mean_name.format(n=n)] = round3(F.avg(value).over(w.rowsBetween(-n, -1)))
    return panel.withColumns(cols)


def with_lag(panel: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Value of the entity's previous observed row in ``order`` (null for its first)."""
    return panel.withColumn(name, F.lag(value).over(Window.partitionBy(key).orderBy(*order)))


def reducer(kind: str, source: str, time_col: str = "date") -> Column:
    """Aggregate expression for one roll-up reducer.

    ``sum``: plain sum; ``sum0``: sum of non-null values, 0 when there are
    none; ``max``/``min``/``mean``: over non-null values; ``earliest``: the
    value on the earliest ``time_col`` where it is non-null; ``mode``: the most
    frequent non-null value, the smallest on a tie.
    """
    c = F.col(source)
    if kind == "sum":
        return F.sum(c)
    if kind == "sum0":
        return F.coalesce(F.sum(c), F.lit(0).cast("double"))
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "mean":
        return F.avg(c)
    if kind == "earliest":
        return F.min_by(c, F.when(c.isNotNull(), F.col(time_col)))
    if kind == "mode":
        return F.mode(c, True)
    raise ValueError(f"unknown reducer {kind!r}")


def rollup(
    panel: DataFrame,
    keys: Sequence[Column | str],
    spec: Sequence[tuple[str, str, str, str]],
    time_col: str = "date",
) -> DataFrame:
    """Group by ``keys`` and apply ``spec`` = [(output, reducer, source, type), ...] in one pass."""
    exprs = [reducer(kind, source, time_col).cast(dtype).alias(out) for out, kind, source, dtype in spec]
    return panel.groupBy(*keys).agg(*exprs)
