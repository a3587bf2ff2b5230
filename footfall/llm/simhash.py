"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Every run of ``shingle`` words is hashed; a fingerprint bit is set when more
than half of the hashes have it. Two fingerprints that differ in few bits come
from similar texts.

Pairs within ``distance`` bits are found through deletion variants. The
fingerprint is cut into ``distance // 2 + 1`` segments, so at least one segment
of a close pair differs in one bit at most. Each segment is indexed once for
every bit, with that bit left out; close pairs meet in an equality join on such
a variant and are verified bit by bit. Documents with equal fingerprints are
gathered before the join, so copies never meet each other there.

Defined results: a text shorter than a shingle is hashed whole; a text without
words (or null) has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.marks import mark_slots, slot_of, with_mark
from footfall.llm.text import send_few_texts
from footfall.session import materialize

SEED = 42
_BLOCK = 1 << 14  # hashes whose bits are counted at a time


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text, as a signed 64-bit integer. ASCII letters are compared without case."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], ">u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes))
    return int(bits.view(">i8")[0])


def with_fingerprint(docs: DataFrame, column: str, text_column: str = "text", shingle: int = 3) -> DataFrame:
    """Add the fingerprint of every text as a bigint column."""
    send_few_texts(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.withColumn(column, fingerprints(F.col(text_column).cast("string")))


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in ``distance`` bits or fewer.

    ``prints`` has one column ``print`` of different values.
    """
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        ones = (1 << high) - (1 << low)
        for bit in range(low, high):
            mask = ones & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            variants.append(F.struct(F.lit(bit).alias("bit"), F.col("print").bitwiseAND(F.lit(signed)).alias("rest")))
    keyed = prints.select("print", F.explode(F.array(*variants)).alias("key")).select("print", "key.bit", "key.rest")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Equal segments share every variant; only the one of the segment's first bit counts.
    low = F.element_at(F.array(*[F.lit(edges[i]) for i in range(segments) for _ in range(edges[i], edges[i + 1])]),
                       F.col("a.bit") + 1)
    once = (F.getbit(differ, F.col("a.bit")) == 1) | (F.col("a.bit") == low)
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.print") < F.col("b.print")) & (F.bit_count(differ) <= distance) & once)
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: id, print (fingerprint) and component_id, the smallest id reachable over close pairs."""
    printed = materialize(with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                                           "print", shingle=shingle).select("id", "print"))
    return printed.join(component_ids(printed, distance), "print").select("id", "print", "component_id")


def component_ids(printed: DataFrame, distance: int = 3) -> DataFrame:
    """One row per fingerprint of the documents (id, print): print, first (its smallest id) and component_id."""
    firsts = materialize(printed.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected_components(close_pairs(firsts.select("print"), distance))
    rooted = materialize(firsts.join(roots, firsts["print"] == roots["node"], "left")
                         .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    return materialize(rooted.join(least, "root").select("print", "first", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """The documents with one left of each group of near-duplicates: all columns, the row of smallest id.

    Only rows that may have to go are shuffled: their ids are marked in a bitmap, and marked rows are settled exactly.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    printed = materialize(with_fingerprint(rows.select("id", "text"), "print", shingle=shingle).select("id", "print"))
    first = materialize(component_ids(printed, distance).where(F.col("first").eqNullSafe(F.col("component_id")))
                        .groupBy(F.col("component_id").alias("first_id")).agg(F.min("print").alias("first_print")))

    def staying(table: DataFrame) -> list:
        return [table["print"] == first["first_print"], table["id"].eqNullSafe(first["first_id"])]

    known = printed.join(first, staying(printed), "left").groupBy("id").agg(
        F.count("*").alias("rows"), F.count("first_print").alias("stay"))
    marks = mark_slots(known.where("rows > 1 or stay = 0").select(slot_of(F.col("id")).alias("slot")))
    marked = with_mark(rows, marks, slot_of(F.col("id")))
    # Stored, or Spark would move the join below the marks and take the fingerprints of all texts again.
    open_ = materialize(with_fingerprint(marked.where("marked"), "print", shingle=shingle).select("row", "id", "print"))
    settled = open_.join(first, staying(open_), "left_semi").dropDuplicates(["print", "id"])
    return marked.where("not marked").select("row.*").unionByName(settled.select("row.*"))
