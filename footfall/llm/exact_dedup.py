"""Exact duplicates, found by progressive refinement.

Texts are equal when they match after deleting all white space. Three keys of
rising cost narrow the search: the length, a hash of the first characters, and
a digest of the whole text. The first two come from one pass that shuffles
nothing but counts. Lengths and prefixes held by more than one document are
marked in a bitmap of fixed size, and only documents that hit a mark have
their full content digested. When many groups share few marks, more documents
than needed are digested and the result stays the same.

Defined results: a null text equals an empty one; of equal texts the longest
original stays, then the smallest id, null ids last; rows that repeat both id
and text are one document delivered again and carry the same marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.marks import mark_slots, slot_of, with_mark
from footfall.llm.text import whole_text, without_white_space
from footfall.session import materialize

PREFIX_CHARS = 64


def _form(text: str) -> tuple[Column, Column]:
    """Length and prefix hash of a text without white space."""
    bare = without_white_space(F.col(text))
    return F.length(bare), F.xxhash64(F.left(bare, F.lit(PREFIX_CHARS)))


def _contested(rows: DataFrame, text: str) -> DataFrame:
    """Add ``marked``: whether another document may have the text's length and prefix."""
    size, prefix = _form(text)
    shared = rows.select(size.alias("size"), prefix.alias("prefix")).groupBy("size", "prefix").count().where("count > 1")
    return with_mark(rows, mark_slots(shared.select(slot_of(F.col("size"), F.col("prefix")).alias("slot"))), slot_of(size, prefix))


def _winners(contested: DataFrame) -> DataFrame:
    """For each digest: the row that stays and the number of rows."""
    order = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    return materialize(contested.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size")))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                digest_all: bool = False) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and digest.

    ``digest`` is the SHA-256 of the text without white space. It is null where
    the length and prefix already show the text to be unique, unless
    ``digest_all`` asks for every document's.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = _contested(rows, "text")
    digest = F.sha2(without_white_space(F.col("text")), 256)
    narrow = materialize(marked.select("id", F.length(whole_text(F.col("text"))).alias("chars"), "marked",
                                       digest if digest_all else F.when(F.col("marked"), digest))
                         .toDF("id", "chars", "marked", "digest"))
    contested = narrow.where("marked")
    grouped = contested.join(_winners(contested), "digest").select(
        "id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("chars") == -F.col("best.chars"))).alias("kept"), "digest")
    alone = narrow.where("not marked").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their copies: all columns, one row for each different text.

    Documents of unique length and prefix stay where they are; only contested
    ones are shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = _contested(rows, "text")
    digested = marked.where("marked").select(
        "row", "id", F.length(whole_text(F.col("text"))).alias("chars"),
        F.sha2(without_white_space(F.col("text")), 256).alias("digest"))
    winners = _winners(digested.select("id", "chars", "digest"))
    best = winners.select("digest", F.col("best.id").alias("id"), (-F.col("best.chars")).alias("chars"))
    same = [digested[c].eqNullSafe(best[c]) for c in ("digest", "id", "chars")]
    staying = digested.join(best, same, "left_semi").dropDuplicates(["digest", "id", "chars"])
    return marked.where("not marked").select("row.*").unionByName(staying.select("row.*"))
