"""Joins that stay balanced when one key holds a large share of the rows.

``spread_semi_join`` keeps the rows of a large table whose key occurs in a
key table, when the large table's rows per key are known (for example from a
map-side-reduced count). With ``P`` shuffle partitions, a key is hot when it
holds more than ``1/P`` of all rows; at most ``P`` keys can be hot, so the
table of hot keys is bounded by ``P`` rows by construction and is broadcast.
Each hot key's rows are spread over ``ceil(rows / (total / P))`` salts by a
hash of a row column, and the key table is replicated once per salt, so the
shuffle on (key, salt) gives no task more than about ``1/P`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(counts: DataFrame, key: str, count_col: str, partitions: int) -> DataFrame:
    """Keys holding more than 1/``partitions`` of all rows, with their spread factor (at most ``partitions`` rows)."""
    total = counts.agg(F.sum(count_col)).scalar()
    share = F.col(count_col) * F.lit(partitions)
    per_task = total / F.lit(partitions)
    return counts.where(share > total).select(
        key, F.ceil(F.col(count_col) / per_task).cast("int").alias("spread")
    )


def spread_semi_join(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    counts: DataFrame,
    count_col: str,
    spread_by: str,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``keys``; hot keys are salted by ``hash(spread_by)``.

    ``counts`` holds the number of ``rows`` per key (column ``count_col``).
    """
    if partitions is None:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(counts, key, count_col, partitions).withColumnRenamed("spread", "__spread"))
    spread = F.coalesce(F.col("__spread"), F.lit(1))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "__salt", F.pmod(F.xxhash64(F.col(spread_by)), spread).cast("int")
    ).drop("__spread")
    salted_keys = (
        keys.select(key)
        .join(hot, key, "left")
        .select(key, F.explode(F.sequence(F.lit(0), spread - 1)).alias("__salt"))
    )
    return salted_rows.join(salted_keys, [key, "__salt"], "left_semi").drop("__salt")
