"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """Columns id and label of at most ``most`` documents, drawn by a hash of the id.

    Rows without id or label are left out; of repeated ids the highest label counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    single = known.groupBy(F.col("doc_id").alias("id")).agg(F.max(label).cast("int").alias("label"))
    return materialize(single.orderBy(F.xxhash64("id"), "id").limit(most))
