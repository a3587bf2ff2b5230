"""Ordered prefixes and top-k reports.

``first_rows_in_order`` returns the first ``n`` rows by a position column
without funnelling rows through one task: it narrows down the cut-off
position with small histograms (one aggregate per round, each collected to
the driver as at most ``buckets`` counts), then keeps every row before the
cut-off with a plain filter. Only the rows that share the final, narrow
position range are ordered and limited, and that range is bounded by
``exact_rows`` rows, unless it is a single position holding more copies
than that; those are taken by per-partition offsets instead of a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows_in_order(
    df: DataFrame, position: str, n: int, buckets: int = 4096, exact_rows: int = 100_000
) -> DataFrame:
    """The ``n`` rows with the smallest ``position`` (all rows if fewer).

    Rows equal in ``position`` must be interchangeable (copies), because which
    of them falls inside the prefix is not defined.
    """
    if n <= 0:
        return df.limit(0)
    pos = F.col(position)
    stats = df.agg(F.min(pos).alias("lo"), F.max(pos).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    if stats["rows"] <= n:
        return df
    lo, hi = int(stats["lo"]), int(stats["hi"])
    before = 0  # rows with position < lo
    while True:
        width = -(-(hi - lo + 1) // buckets)
        counts = (
            df.where(pos.between(lo, hi))
            .groupBy(F.floor((pos - F.lit(lo)) / F.lit(width)).cast("long").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        if sum(r["c"] for r in counts) <= exact_rows:
            break
        running = before
        for r in sorted(counts, key=lambda r: r["b"]):
            if running + r["c"] >= n:
                lo, hi = lo + r["b"] * width, min(hi, lo + (r["b"] + 1) * width - 1)
                break
            running += r["c"]
        before = running
        if width == 1:
            # One position left, holding more than ``exact_rows`` copies.
            return df.where(pos < F.lit(lo)).unionByName(_take_copies(df.where(pos == F.lit(lo)), n - before))
    head = df.where(pos < F.lit(lo))
    tail = df.where(pos.between(lo, hi)).orderBy(pos).limit(n - before)
    return head.unionByName(tail)


def _take_copies(copies: DataFrame, m: int) -> DataFrame:
    """Any ``m`` rows of ``copies`` (interchangeable rows), chosen without a single-task merge.

    Each row is numbered within its partition; per-partition counts (one
    small row per partition) give each partition's offset, and rows whose
    global number is below ``m`` are kept.
    """
    numbered = copies.withColumn("__id", F.monotonically_increasing_id()).withColumn(
        "__part", F.shiftright(F.col("__id"), 33)
    )
    sizes = sorted(
        (r["__part"], r["c"]) for r in numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("c")).collect()
    )
    offsets, total = [], 0
    for p, c in sizes:
        offsets.append((p, total))
        total += c
    # One row per partition: broadcast with a bound set by the partition count.
    table = copies.sparkSession.createDataFrame(offsets, "__part long, __offset long")
    local = F.col("__id") - F.shiftleft(F.col("__part"), 33)
    kept = numbered.join(F.broadcast(table), "__part").where(F.col("__offset") + local < F.lit(m))
    return kept.drop("__id", "__part", "__offset")


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank", partition_by: Sequence[str] = ()
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition_by`` group), with a 1-based rank."""
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    # A global top-k keeps only k rows per partition before the final merge.
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
