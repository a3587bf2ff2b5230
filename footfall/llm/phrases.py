"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted by partitioned mining. The partitions of the documents are
dealt to ``SHARDS`` shards. A phrase with ``min_count`` occurrences has at least
``min_count / SHARDS`` of them in some shard, so mining each shard completely at
that lower support misses none. Those that also reach ``min_count`` over all
shards are then counted exactly, by their words. The number of shards is fixed, since with
more of them the lower support would reach one and spare nothing; a shard is
mined by many tasks.

Mining takes two passes: words and pairs first, then longer phrases all of whose
pairs are frequent somewhere. It works on hashes, and the frequent ones become
marks in a bitmap of fixed size. A collision or a full bitmap adds phrases to the
last count but never loses one, and the last count goes by the words themselves.

Defined results: ASCII letters are compared without case; null texts are empty; a
null language is ``und``; repeated rows count each time; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.marks import SLOT_BITS, mark_slots, marks_array
from footfall.session import store

SHARDS = 10
LONGEST = 4  # words in a phrase
_CHUNK_BYTES = 8 << 20  # texts are split into words in groups of about this size
_SALTS = 256
_RUN_BITS = np.uint64(2**64 - 2**24)  # the part of a hash by which runs are counted; shorter numbers take less room in a shuffle
_END = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
# Lower case for A-Z; the characters that end a piece all become _END.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)


class Words:
    """The words of some texts in order, with a hash and a flag for every run of words within a piece."""

    def __init__(self, texts: list[str], lang: str):
        folded = _END.join(text.encode("utf-8") for text in texts).translate(_FOLDED)
        self.words = [_END, *folded.replace(_END, b" \xff ").replace(b"\t", b" ").split(b" "), _END]
        self.words = [word for word in self.words if word]
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids = np.fromiter(map(numbers.__getitem__, self.words), np.int64, len(self.words))
        self.different = len(numbers)
        start = xxhash.xxh64_intdigest(lang.encode("utf-8"))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))[self.ids]
        # runs[n - 1]: hash of the n words from each place, and whether no piece ends among them
        self.runs = [(_mixed(hashes ^ np.uint64(start)), self.ids != 0)]
        for length in range(2, LONGEST + 1):
            before, inside = self.runs[-1]
            self.runs.append((_mixed(before[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[length - 1 :]),
                              inside[:-1] & self.runs[0][1][length - 1 :]))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return marks[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def _short_runs(words: Words) -> np.ndarray:
    """Hashes of all words and pairs."""
    return np.concatenate([hashes[inside] for hashes, inside in words.runs[:2]])


def _long_runs(words: Words, marks: np.ndarray) -> np.ndarray:
    """Hashes of the longer phrases all of whose pairs are marked."""
    pairs, inside = words.runs[1]
    whole = inside & _is_marked(marks, pairs)
    found = []
    for length in range(3, LONGEST + 1):
        whole = whole[:-1] & inside[length - 2 :] & _is_marked(marks, pairs[length - 2 :])
        found.append(words.runs[length - 1][0][whole])
    return np.concatenate(found)


def _phrases(words: Words, marks: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The marked phrases and their exact numbers of occurrences; the empty phrase counts all words."""
    phrases, counts = [b""], [np.array([words.runs[0][1].sum()])]
    at, same = np.arange(len(words.ids)), np.zeros(len(words.ids), np.int64)
    for length in range(1, LONGEST + 1):
        hashes, inside = words.runs[length - 1]
        kept = at < len(hashes)
        at, same = at[kept], same[kept]
        kept = inside[at] & _is_marked(marks, hashes[at])  # the phrase without its last word is marked, too
        at = at[kept]
        _, first, same, many = np.unique(same[kept] * words.different + words.ids[at + length - 1],
                                         return_index=True, return_inverse=True, return_counts=True)
        phrases += [b" ".join(words.words[i : i + length]) for i in at[first].tolist()]
        counts.append(many)
    return phrases, np.concatenate(counts)


def _per_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, in groups of one language and a bounded size (or one longer text)."""
    waiting: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size >= _CHUNK_BYTES:
                yield from ((name, Words(texts, name)) for name, texts in waiting.items())
                waiting, size = {}, 0
    yield from ((name, Words(texts, name)) for name, texts in waiting.items())


def _mine(texts: DataFrame, min_count: int, runs: Callable[[Words], np.ndarray]) -> np.ndarray:
    """Marks of the runs that are frequent in some shard and occur ``min_count`` times in all."""

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for _, words in _per_language(batches):
            keys, many = np.unique(runs(words) & _RUN_BITS, return_counts=True)
            yield pa.RecordBatch.from_arrays([np.full(len(keys), shard, np.int32), keys.view(np.int64), many], ["shard", "run", "many"])

    # Rows of one run lie together from the start, so that a single shuffle serves both sums.
    sharded = (texts.mapInArrow(count_runs, "shard int, run bigint, many bigint").repartition("run")
               .groupBy("shard", "run").agg(F.sum("many").alias("many")))
    counted = sharded.groupBy("run").agg(F.max("many").alias("most"), F.sum("many").alias("total"))
    frequent = counted.where((F.col("most") >= -(-min_count // SHARDS)) & (F.col("total") >= min_count))
    slot = F.shiftrightunsigned("run", 64 - SLOT_BITS).alias("slot")
    return marks_array(mark_slots(frequent.select(slot)))


def phrase_counts(docs: DataFrame, min_count: int = 30, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Columns lang, phrase, f: all phrases of up to ``LONGEST`` words that occur ``min_count`` times in a language.

    The empty phrase stands for all words of the language, however few.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    context = docs.sparkSession.sparkContext
    short = context.broadcast(_mine(texts, min_count, _short_runs))
    long_ = _mine(texts, min_count, lambda words: _long_runs(words, short.value))
    every = context.broadcast(short.value | long_)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _per_language(batches):
            phrases, many = _phrases(words, every.value)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast("string"), many],
                                             ["lang", "phrase", "many"])

    counted = texts.mapInArrow(count_phrases, "lang string, phrase string, many bigint")
    return (counted.groupBy("lang", "phrase").agg(F.sum("many").alias("f"))
            .where((F.col("f") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, min_count: int = 30, most: int = 2000, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count. Its weakest cut into two parts, of counts ``l``
    and ``r``, gives the score: millionths of 2a / (l + r), rounded down. A phrase
    that stands inside a longer one in four of five cases is left out.
    ``n`` is the number of words of the language.
    """
    counts = store(phrase_counts(docs, min_count, lang_column, text_column))
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").withColumn("words", words)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    wide = "cast({} as decimal(20, 0))"
    score = F.expr(f"(2000000 * {wide.format('a')}) div ({wide.format('l')} + {wide.format('r')})")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                                   lambda first: F.array_join(F.slice("words", first, length), " "))))).alias("phrase")
    longer = (candidates.where(F.size("words") > 2).select("lang", inner, "a").groupBy("lang", "phrase")
              .agg(F.max("a").alias("longer")))
    part_of_longer = F.expr(f"100 * {wide.format('longer')} >= 80 * {wide.format('a')}")
    standing = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(part_of_longer, F.lit(False)))

    # Ranked within salts first, so that no task sorts all phrases of a language.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    salted = standing.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))
    near = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= most)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
