"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be repeated ``epochs`` times at most. The
target of a source is its weight times one common level, clamped at the cap.
Clamping frees words, which are shared again by weight until no source is
above its cap. The level where that ends is the highest of the levels met when
sources are clamped in order of cap per unit of weight, so one pass over
running sums finds it.

A source is then taken a whole number of times, and the rest of its target
comes from documents in a seeded random order. The order is cut where the
words are used up, so one document of a source may count in part and the
words counted equal the rounded target; copied out, it is taken or left whole. The random order is cut into slices
first; only the slice that holds the cut is sorted, so a source with a third
of all rows is never sorted in one task.

Defined results: null texts have size 0; a null source is a source of its own,
sorted last; an empty table gives an empty mix; the draw depends on id, text
and seed only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.text import word_count
from footfall.session import materialize

SLICES = 1 << 16
_BROADCAST_SOURCES = 100_000  # rows of about 100 bytes; up to here documents stay where they are


def measure(docs: DataFrame, keep: Sequence[str] | None = None, id_column: str = "doc_id", text_column: str = "text",
            source_column: str = "source", seed: int = 42) -> DataFrame:
    """Columns row (the columns to keep, default all), source, size, draw and slice of every document."""
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    return docs.select(
        F.struct(*(keep or ["*"])).alias("row"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"), draw.alias("draw"),
        F.pmod(draw, F.lit(SLICES)).alias("slice"))


def source_targets(measured: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
                   epochs: int = 3) -> DataFrame:
    """One row per source: source, source_size and target in words.

    Sources sorted by code point take the weights in turn, again and again.
    The mix holds ``share`` of all words, as far as the caps allow.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
    clamped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = clamped_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = clamped_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's whole repetitions, the slice where its random order is cut, and the words that slice gives."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(F.lit(0))
    wanted = (targets.withColumn("whole", whole.cast("long"))
              .withColumn("extra", F.round("target").cast("long") - F.col("whole") * F.col("source_size")))
    slices = measured.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("slice")
    running = slices.withColumn("before", F.sum("words").over(order) - F.col("words"))
    same = running["source"].eqNullSafe(wanted["source"])
    within = F.col("before") < F.col("extra")
    return (wanted.join(running.drop("words").withColumnRenamed("source", "of"),
                        wanted["source"].eqNullSafe(F.col("of")), "left")
            .groupBy("source", "source_size", "target", "whole", "extra")
            .agg(F.coalesce(F.max(F.when(within, F.col("slice"))), F.lit(-1)).alias("cut"),
                 F.coalesce(F.max(F.when(within, F.col("before"))), F.lit(0)).alias("cut_before")))


def mix(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Columns row, size, source_size, target and taken of every document.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted. Both inputs come from ``measure`` and ``source_targets``.
    """
    cuts = materialize(_cuts(measured, targets)).withColumnRenamed("source", "of")
    if cuts.count() <= _BROADCAST_SOURCES:  # else Spark joins by shuffling, with the same result
        cuts = F.broadcast(cuts)
    placed = measured.join(cuts, measured["source"].eqNullSafe(cuts["of"]))
    result = ["row", "size", "source_size", "target"]
    base = F.col("size") * F.col("whole")
    sure = placed.where("slice <> cut").select(
        *result, (base + F.when(F.col("slice") < F.col("cut"), F.col("size")).otherwise(0)).alias("taken"))
    edge = Window.partitionBy("of").orderBy("draw", "size")
    used = F.sum("size").over(edge.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.col("cut_before")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("extra") - used))
    return sure.unionByName(placed.where("slice = cut").select(*result, (base + part).alias("taken")))


def repeated_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents of a mix, each row as often as it is taken.

    No text is cut: a document taken in part is taken whole from half of its
    words on, else left out. That moves the words of a source by half a document
    at most. Documents of size 0 have no words to take and are left out.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return mixed.where("taken > 0").select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
