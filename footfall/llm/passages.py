"""Near-duplicate passages shared by different documents.

A text is a sequence of shingles (runs of ``SHINGLE`` words), each given a
number by several hash functions. Under one function, all stretches whose
smallest number is the same shingle form a compact window: a node of the
Cartesian tree over the numbers with its span. For stretches of the least
passage length these windows are the runs of equal sliding minima, so whole
texts are cut into windows with array operations. Two functions make a band;
where a window of one overlaps a window of the other, the stretches in the
overlap share both minima, which is their signature.

Documents that are equal but for white space are linked first, and one of each
group goes on. The minima of all windows are then counted over the documents. A
bitmap of fixed size keeps those that occur twice, and their windows are laid
over each other: a stretch inside another document's passage lies in most of
them, one that only contains a common line does not and is left out before any
join. Every other stretch is first compared with the first document that has its
signature. The passages found get a number for their words. Documents that hold
a passage word for word are linked through this number, so a passage held by a
third of all documents costs one comparison each. All others with a common
signature are compared with each other, whether they matched the first or not.
A window comes with a set of bits for its shingles, so two documents whose
windows have only a common line in common are told apart without their texts.
What is left is compared shingle by shingle, but only the blocks of both texts
around the shared window: a passage counts when it is at least ``WORDS`` words
long and the two stretches have a Jaccard similarity of ``SIMILARITY`` or more.
Passages that run on through several blocks are put together again.

Defined results: ASCII letters are compared without case; null, empty and
short texts share nothing; rows without id take no part; an id delivered twice
counts once; a passage repeated only inside one document is not reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.exact_dedup import copy_groups, drop_copies
from footfall.llm.marks import SLOT_BITS, mark_slots, marks_array, slot_of, with_mark
from footfall.llm.text import word_count
from footfall.session import store

SHINGLE = 5
WORDS = 50
SIMILARITY = 0.8
SPAN = WORDS - SHINGLE + 1  # shingles in the shortest passage
# Two stretches of SPAN shingles this similar have at least so many in common.
COMMON = int(SPAN * 2 * SIMILARITY / (1 + SIMILARITY))
HASHES = 8  # two of them make a band
# Stretches this similar agree in 6.4 of 8 minima on average, and in 4 or more in 99 of 100 cases.
ENOUGH = 4
ROWS = "id bigint, signature bigint"
STEP = 256  # shingles between the beginnings of two blocks of a text
MARGIN = 128  # shingles that a block holds before and after the windows that begin in it
WORDS_OF_BITS = 16  # 64 bits each: the shingles of a window take few places twice
SLACK = 4  # shingles in common that may fall on a bit taken already
BITS = [f"bits{i}" for i in range(WORDS_OF_BITS)]
BLOCKS = "id bigint, block int, start int, shingles binary"
PASSAGES = "array<struct<first_word:int,last_word:int,other_first_word:int,other_last_word:int>>"
SPANS = ("first_word", "last_word", "other_first_word", "other_last_word")
FOUND = PASSAGES.replace(">>", ",held:bigint,other_held:bigint>>")  # with numbers for the words of both stretches
MEMBERS = ", ".join([ROWS, "at int", "least double", *(f"{name} bigint" for name in BITS)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a number, modulo 2**64."""
    return _all_powers(int(base), max(1 << 16, 1 << (n - 1).bit_length()))[:n]


def shingles(text: str | None) -> np.ndarray:
    """A number for every run of ``SHINGLE`` words, from a rolling hash of the text's bytes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - SHINGLE + 1]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * _powers(_BASE, len(raw)), dtype=np.uint64)])
    return _mix((sums[ends[SHINGLE - 1 :]] - sums[starts]) * _powers(_INVERSE, len(raw))[starts])


def _sliding_minima(x: np.ndarray) -> np.ndarray:
    """Smallest value of every stretch of ``SPAN`` values."""
    padded = np.full(-(-len(x) // SPAN) * SPAN, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, SPAN)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - SPAN + 1
    return np.minimum(behind[:n], ahead[SPAN - 1 : SPAN - 1 + n])


def _minima(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All shingles in one array, and for every stretch of ``SPAN``: its text's number, its place and its minima.

    They come as text numbers, places, shingles, minima under each hash
    function, and the place where each text begins.
    """
    each = list(map(shingles, texts))
    sizes = np.fromiter(map(len, each), np.int64, len(each))
    begins = np.cumsum(sizes) - sizes
    x = np.concatenate([*each, np.zeros(0, np.uint64)])
    if len(x) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), x, np.zeros((HASHES, 0), np.uint64), begins
    owner = np.repeat(np.arange(len(each)), sizes)
    whole = owner[: len(x) - SPAN + 1] == owner[SPAN - 1 :]  # stretches inside one text
    minima = np.stack([_sliding_minima(_mix(x ^ salt))[whole] for salt in _powers(_BASE, HASHES + 1)[1:]])
    return owner[: len(whole)][whole], np.flatnonzero(whole), x, minima, begins


def _window_starts(owner: np.ndarray, *minima: np.ndarray) -> np.ndarray:
    """Where a compact window begins: the first stretch with these minima."""
    new = np.ones(len(owner), bool)
    new[1:] = owner[1:] != owner[:-1]
    for values in minima:
        new[1:] |= values[1:] != values[:-1]
    return new


def _different(owners: list[np.ndarray], found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different numbers."""
    owner, number = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((number, owner))
    owner, number = owner[order], number[order]
    first = _window_starts(owner, number)
    return owner[first], number[first].view(np.int64)


def window_minima(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of texts and the different minima of their windows."""
    owner, _, _, minima, _ = _minima(texts)
    starts = [_window_starts(owner, values) for values in minima]
    return _different([owner[new] for new in starts], [values[new] for new, values in zip(starts, minima)])


def _bits_of(x: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each range of shingles, a set of ``64 * WORDS_OF_BITS`` bits that marks them."""
    out = np.zeros((len(first), WORDS_OF_BITS), np.int64)
    bit = (x >> np.uint64(32)).astype(np.int64) % (64 * WORDS_OF_BITS)
    for start in range(0, len(first), 4096):
        low, sizes = first[start : start + 4096], (last - first)[start : start + 4096] + 1
        row = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        marks = np.zeros((len(low), 64 * WORDS_OF_BITS), bool)
        marks[row, bit[at]] = True
        out[start : start + 4096] = np.packbits(marks, axis=1).view(np.int64)
    return out


def signatures(texts: list[str | None], repeated: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Numbers of texts, the signatures of their stretches that may stand in another text, where they are and what they hold.

    ``repeated`` tells which minima other texts have, too. The windows of such
    minima are laid over each other: only stretches that lie in ``ENOUGH`` of
    them get signatures. All stretches with one signature form a range of
    shingles. It comes as a set of bits, with its part of the least number that
    it shares with a similar stretch: for two stretches of n and m shingles that
    is (n + m) * SIMILARITY / (1 + SIMILARITY).
    """
    owner, at, x, minima, begins = _minima(texts)
    known = np.zeros(minima.shape, bool)
    for values, row in zip(minima, known):
        new = _window_starts(owner, values)
        row[:] = repeated(values[new])[np.cumsum(new) - 1]
    enough = known.sum(axis=0) >= ENOUGH
    owners, found, firsts, lasts = [], [], [], []
    for band in range(HASHES // 2):
        both = enough & known[2 * band] & known[2 * band + 1]
        one, other, mine, place = minima[2 * band][both], minima[2 * band + 1][both], owner[both], at[both]
        new = np.flatnonzero(_window_starts(mine, one, other))
        owners.append(mine[new])
        found.append(_mix(one[new] + _mix(other[new] + np.uint64(band))).view(np.int64))
        firsts.append(place[new])
        lasts.append(place[np.append(new[1:], len(mine))[: len(new)] - 1] + SPAN - 1)
    owner, first, last = np.concatenate(owners), np.concatenate(firsts), np.concatenate(lasts)
    bits = _bits_of(x, first, last)
    different = np.bitwise_count(bits.view(np.uint64)).sum(axis=1, dtype=np.int64) - (last - first + 1 - SPAN)
    least = np.maximum(0, SIMILARITY * different / (1 + SIMILARITY) - SLACK / 2)
    return owner, np.concatenate(found), first - begins[owner], least, bits


def _follow(here: np.ndarray, there: np.ndarray, start: int, shift: int) -> tuple[int, int]:
    """How far the text from ``start`` on runs along with the other text at ``shift``: first and last common shingle."""
    reach = 4 * SPAN
    while True:
        part = here[start : start + reach]
        common = np.zeros(len(part), bool)
        for slip in sorted(range(-SHINGLE, SHINGLE + 1), key=abs):  # words put in or left out move the rest a little
            low, high = max(0, -start - shift - slip), min(len(part), len(there) - start - shift - slip)
            if low < high:
                common[low:high] |= part[low:high] == there[start + shift + slip + low : start + shift + slip + high]
            if common.all():
                break
        counts = np.concatenate([[0], np.cumsum(common)])
        sparse = np.flatnonzero(counts[SPAN:] - counts[:-SPAN] < COMMON)
        if len(sparse) or start + reach >= len(here):
            hits = np.flatnonzero(common[: sparse[0] + SPAN - 1] if len(sparse) else common)
            return (start + int(hits[0]), start + int(hits[-1])) if len(hits) else (start, start)
        reach *= 4


def _alike(here: np.ndarray, there: np.ndarray) -> bool:
    """Whether two stretches have a Jaccard similarity of ``SIMILARITY`` or more."""
    a, b = np.unique(here), np.unique(there)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= SIMILARITY * (len(a) + len(b) - common)


def _enough(mine: np.ndarray, theirs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether stretches of these lengths are long enough and have enough shingles in common."""
    return (np.minimum(mine, theirs) >= SPAN) & (common >= SIMILARITY * (mine + theirs - common))


def _likely_starts(first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Runs, but for the last, from which a stretch with enough in common reaches to some later run."""
    runs, found = np.arange(len(first)), []
    step = max(1, 1_000_000 // len(first))
    for start in range(0, len(first) - 1, step):
        k = runs[start : min(start + step, len(first) - 1), None]
        enough = _enough(last - first[k] + 1, high - low[k] + 1, before[1:] - before[k]) & (runs >= k)
        found.append(start + np.flatnonzero(enough.any(axis=1)))
    return np.concatenate([np.zeros(0, np.int64), *found])


def _joined_runs(here: np.ndarray, there: np.ndarray, hit: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Passages of several matched runs, each at a shift of its own, as a clause put in or left out leaves them."""
    at = np.flatnonzero(hit)
    if len(at) < COMMON:
        return []
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(shifts[at], prepend=shifts[at[0]]) != 0))
    before = np.append(new, len(at))  # common shingles before each run
    first, last = at[new], at[before[1:] - 1]
    low, high = first + shifts[first], last + shifts[last]
    found, k = [], 0
    likely = _likely_starts(first, last, low, high, before)
    while (next_one := np.searchsorted(likely, k)) < len(likely):
        k = int(likely[next_one])
        ends = k + np.flatnonzero(_enough(last[k:] - first[k] + 1, high[k:] - low[k] + 1, before[k + 1 :] - before[k]))
        end = next((int(e) for e in ends[::-1] if _alike(here[first[k] : last[e] + 1], there[low[k] : high[e] + 1])), None)
        if end is not None and end > k:
            found.append((int(first[k]), int(last[end]), int(low[k]), int(high[end])))
        k = k + 1 if end is None else end + 1
    return found


def repeated_stretches(text: str | None, other: str | None) -> list[tuple[int, int, int, int]]:
    """Passages of the text that the other text holds too: first and last shingle here, and there."""
    return common_stretches(shingles(text), shingles(other))


def common_stretches(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Passages that two sequences of shingles share: first and last shingle here, and there."""
    if min(len(here), len(there)) < SPAN:
        return []
    if len(here) == len(there) and (here == there).all():
        return [(0, len(here) - 1, 0, len(here) - 1)]
    order = np.argsort(there, kind="stable")
    ordered = there[order]
    at = np.minimum(np.searchsorted(ordered, here), len(there) - 1)
    hit = ordered[at] == here
    shifts = order[at] - np.arange(len(here))
    counts = np.concatenate([[0], np.cumsum(hit)])
    starts = np.flatnonzero(counts[SPAN:] - counts[:-SPAN] >= COMMON)
    found, k = [], 0
    while k < len(starts):
        start = int(starts[k])
        likely, support = np.unique(shifts[start : start + SPAN][hit[start : start + SPAN]], return_counts=True)
        best = None
        for shift in {int(likely[support.argmax()]), int(likely[-1])}:
            first, last = _follow(here, there, start, shift)
            low, high = max(0, first + shift), min(len(there), last + shift + 1)
            if last - first + 1 >= COMMON and (not best or last > best[1]) and _alike(here[first : last + 1], there[low:high]):
                best = (first, last, low, high - 1)
        if best:
            found.append(best)
        k = int(np.searchsorted(starts, max(start, best[1] - SHINGLE) + 1 if best else start + SHINGLE))
    joined = _joined_runs(here, there, hit, shifts)
    apart = [one for one in found if all(one[1] < other[0] or other[1] < one[0] for other in joined)]
    return sorted(joined + apart)


def _rows(batches: Iterator[pd.DataFrame], find: Callable[[list], tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """Rows (id, signature) of what ``find`` gets from the texts, with the windows' bits if it gives them."""
    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.iloc[start : start + 100]
            owner, found, *more = find(part["text"].tolist())
            rows = {"id": part["id"].to_numpy()[owner], "signature": found}
            if more:
                rows |= {"at": more[0], "least": more[1]} | dict(zip(BITS, more[2].T))
            yield pd.DataFrame(rows)


def _slots(minima: np.ndarray) -> np.ndarray:
    """Where minima are marked: by their last digits, since the first ones of a smallest number are nearly always zero."""
    return (minima & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _members(docs: DataFrame) -> DataFrame:
    """Rows (id, signature, at, least, bits) of the stretches that may stand in more than one document."""
    counted = docs.mapInPandas(lambda batches: _rows(batches, window_minima), ROWS).groupBy("signature").count()
    slot = F.col("signature").bitwiseAND((1 << SLOT_BITS) - 1).alias("slot")  # as in _slots
    shared = docs.sparkSession.sparkContext.broadcast(marks_array(mark_slots(counted.where("count > 1").select(slot))))

    def repeated(minima: np.ndarray) -> np.ndarray:
        slots = _slots(minima)
        return (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    return store(docs.mapInPandas(lambda batches: _rows(batches, lambda texts: signatures(texts, repeated)), MEMBERS))


def _common(one: str, other: str) -> Column:
    """How many bits two windows share."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{one}.{name}").bitwiseAND(F.col(f"{other}.{name}"))) for name in BITS])


def _close(one: str, other: str) -> Column:
    """Whether two windows with a common signature share enough to hold similar stretches."""
    return _common(one, other) >= F.col(f"{one}.least") + F.col(f"{other}.least")


def _end(member: str) -> Column:
    """Where a member's window is: its document and block."""
    return F.struct(F.col(f"{member}.id").alias("id"), F.expr(f"cast({member}.at div {STEP} as int)").alias("block"))


def _with_first(members: DataFrame) -> DataFrame:
    """Rows (signature, here, there, close): every member with the first document that has its signature."""
    window = F.struct("id", "at", "least", *BITS)
    firsts = store(members.groupBy("signature").agg(F.max("id").alias("last"), F.min_by(window, "id").alias("first"))
                   .where("first.id < last").drop("last"))
    both = members.select("signature", window.alias("mine")).join(firsts, "signature").where("mine.id <> first.id")
    return both.select("signature", _end("mine").alias("here"), _end("first").alias("there"), _close("mine", "first").alias("close"))


def _labelled(members: DataFrame, held: DataFrame) -> DataFrame:
    """Add ``label``: the most common passage that a member holds where its window begins, or a number of its own."""
    known = held.join(held.groupBy("held").agg(F.count("*").alias("holders")), "held")
    here = (F.col("first_word") < F.col("at") + SPAN) & (F.col("last_word") >= F.col("at"))
    best = (members.select("id", "signature", "at").join(known, "id").where(here)
            .groupBy("id", "signature", "at").agg(F.max(F.struct("holders", "held")).alias("best")))
    return members.join(best, ["id", "signature", "at"], "left").withColumn("label", F.coalesce("best.held", F.xxhash64("id", "at"))).drop("best")


def _others(members: DataFrame, held: DataFrame) -> DataFrame:
    """Rows (here, there): blocks that may share a passage, but for those that hold the same one word for word.

    Of two members with different labels, at least one does not have the most
    common label of their signature. Only these are laid against all others.
    """
    every = store(_labelled(members, held))
    sizes = every.groupBy("signature", "label").agg(F.count("*").alias("size"))
    most = sizes.groupBy("signature").agg(F.max(F.struct("size", "label"))["label"].alias("most"), F.count("*").alias("labels")).where("labels > 1")
    window = F.struct("id", "at", "least", "label", *BITS)
    mine = every.join(most, "signature").where("label <> most").select("signature", window.alias("mine"))
    both = mine.join(every.select("signature", window.alias("theirs")), "signature")
    apart = (F.col("mine.id") != F.col("theirs.id")) & (F.col("mine.label") != F.col("theirs.label"))
    return both.where(apart & _close("mine", "theirs")).select(_end("mine").alias("here"), _end("theirs").alias("there"))


def _pairs(tried: DataFrame) -> DataFrame:
    """Each pair of blocks once, the later document first."""
    return tried.select(F.greatest("here", "there").alias("here"), F.least("here", "there").alias("there")).distinct()


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of shingles, half of each number, that overlap enough to hold any window with its surroundings."""
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"]):
            x = (shingles(text) >> np.uint64(32)).astype(np.uint32)
            for block, start in enumerate(range(0, len(x) - SPAN + 1, STEP)):
                low = max(0, start - MARGIN)
                rows.append((key, block, low, x[low : start + STEP + SPAN + MARGIN].tobytes()))
        yield pd.DataFrame(rows, columns=["id", "block", "start", "shingles"])


def _blocks_of(texts: DataFrame, ends: DataFrame) -> DataFrame:
    """Rows (end, start, shingles) of the given blocks, and of a few others; texts stay where they are."""
    wanted = with_mark(texts, mark_slots(ends.select(slot_of(F.col("end.id")).alias("slot"))), slot_of(F.col("id"))).where("marked")
    blocks = wanted.select("id", "text").mapInPandas(_cut, BLOCKS)
    marks = mark_slots(ends.select(slot_of(F.col("end.id"), F.col("end.block")).alias("slot")))
    return with_mark(blocks, marks, slot_of(F.col("id"), F.col("block"))).where("marked").select(F.struct("id", "block").alias("end"), "start", "shingles")


def _number(stretch: np.ndarray) -> int:
    """A number for the words of a stretch."""
    return int.from_bytes(blake2b(stretch.tobytes(), digest_size=8).digest(), "little", signed=True)


def _compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows (here, there, passages) for the pairs of blocks that share a passage."""
    blocks = store(_blocks_of(texts, pairs.select(F.col("here").alias("end")).union(pairs.select("there"))))

    @F.pandas_udf(FOUND)
    def compare(mine: pd.Series, start: pd.Series, theirs: pd.Series, other_start: pd.Series) -> pd.Series:
        more = SHINGLE - 1
        return pd.Series([[{"first_word": i + a, "last_word": i + b + more, "other_first_word": j + c, "other_last_word": j + d + more,
                            "held": _number(x[a : b + 1]), "other_held": _number(y[c : d + 1])} for a, b, c, d in common_stretches(x, y)]
                          for x, i, y, j in zip(map(shingles_of, mine), start, map(shingles_of, theirs), other_start)], dtype=object)

    def shingles_of(block: bytes) -> np.ndarray:
        return np.frombuffer(block, np.uint32)

    both = pairs.join(blocks.toDF("here", "start", "shingles"), "here").join(blocks.toDF("there", "other_start", "other_shingles"), "there")
    found = both.select("here", "there", compare("shingles", "start", "other_shingles", "other_start").alias("passages"))
    return found.where(F.size("passages") > 0)


def _held(found: DataFrame) -> DataFrame:
    """Rows (id, held, first_word, last_word): the passages of each document, by the numbers of their words."""
    each = found.select(F.col("here.id").alias("id"), F.col("there.id").alias("other"), F.explode("passages").alias("p"))
    sides = (each.select("id", "p.held", F.struct("p.first_word", "p.last_word").alias("span"))
             .union(each.select("other", "p.other_held", F.struct("p.other_first_word", "p.other_last_word"))))
    return store(sides.groupBy("id", "held").agg(F.min("span").alias("span")).select("id", "held", "span.first_word", "span.last_word"))


def _with_holder(held: DataFrame) -> DataFrame:
    """Rows (id, other, passages): each document with the first one that holds the same passage word for word."""
    first = held.groupBy("held").agg(F.min_by(F.struct("id", "first_word", "last_word"), "id").alias("first"))
    span = F.struct("first_word", "last_word", F.col("first.first_word").alias("other_first_word"), F.col("first.last_word").alias("other_last_word"))
    return held.join(first, "held").where("id <> first.id").select("id", F.col("first.id").alias("other"), F.array(span).alias("passages"))


def _put_together(found: DataFrame) -> DataFrame:
    """The same rows (id, other, passages), one for each pair: passages that overlap in both texts, as those of neighbouring blocks do, become one."""
    def add(done: Column, one: Column) -> Column:
        last = F.element_at(done, -1)
        meets = ((one["first_word"] <= last["last_word"]) & (one["other_first_word"] <= last["other_last_word"])
                 & (one["other_last_word"] >= last["other_first_word"]))
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["last_word"], one["last_word"]).alias("last_word"),
                          F.least(last["other_first_word"], one["other_first_word"]).alias("other_first_word"),
                          F.greatest(last["other_last_word"], one["other_last_word"]).alias("other_last_word"))
        return F.when((F.size(done) > 0) & meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(one)))

    every = found.groupBy("id", "other").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages")))).alias("passages"))
    return every.withColumn("passages", F.aggregate("passages", F.expr(f"cast(array() as {PASSAGES})"), add))


def _copies(docs: DataFrame) -> DataFrame:
    """Rows (id, other, passages) for documents equal to another one but for white space: the whole text."""
    groups = copy_groups(docs, "id").where("group_size > 1 and id <> keep_id").select("id", F.col("keep_id").alias("other")).distinct()
    lengths = docs.groupBy("id").agg(F.max(word_count(F.col("text"))).cast("int").alias("words")).where(F.col("words") >= WORDS)
    last = F.col("words") - 1
    whole = F.struct(F.lit(0).alias("first_word"), last.alias("last_word"), F.lit(0).alias("other_first_word"), last.alias("other_last_word"))
    return store(groups.join(lengths, "id").select("id", "other", F.array(whole).alias("passages")))


def _found(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs with their passages, the passages that each document holds, and copies with the document they are copies of.

    Under each signature all members are compared with the first, and then all
    with each other whose windows share enough shingles, unless both hold the
    same passage word for word.
    """
    every = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    copies = _copies(every)
    texts = store(drop_copies(every, "id"))
    members = _members(texts)
    compared = store(_pairs(_with_first(members).where("close")))
    found = store(_compare(texts, compared))
    more = store(_pairs(_others(members, _held(found))).join(compared, ["here", "there"], "left_anti"))
    found = found.unionByName(store(_compare(texts, more)))
    held = _held(found)
    spans = F.transform("passages", lambda p: F.struct(*[p[name].alias(name) for name in SPANS]))
    pairs = found.select(F.col("here.id").alias("id"), F.col("there.id").alias("other"), spans.alias("passages"))
    return store(_put_together(pairs.unionByName(_with_holder(held)))), held, copies


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, other, passages): the verified passages that a document shares with an earlier one.

    A passage has the numbers of its first and last word in both texts.
    Documents that hold a passage word for word each come with the first one
    that holds it, not with one another; every other pair has its own row.
    """
    pairs, _, copies = _found(docs, id_column, text_column)
    return pairs.unionByName(copies)


def _link_counts(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Rows (id, links): how many documents each one shares a passage with, in a pair or word for word.

    Documents that hold the same set of passages are counted as one kind, so
    the holders of a common passage need not be paired.
    """
    sets = held.groupBy("id").agg(F.sort_array(F.collect_set("held")).alias("set"))
    kinds = store(sets.groupBy("set").agg(F.min("id").alias("kind"), F.count("*").alias("size")))
    kind_of = store(sets.join(kinds, "set").select("id", "kind"))
    holds = kinds.select("kind", "size", F.explode("set").alias("held"))
    related = store(holds.select("kind", "held").join(holds.toDF("other_kind", "size", "held"), "held").select("kind", "other_kind", "size").distinct())
    same = related.groupBy("kind").agg((F.sum("size") - 1).alias("same"))
    ends = pairs.select("id", "other").union(pairs.select("other", "id")).join(kind_of, "id").join(kind_of.toDF("other", "other_kind"), "other")
    further = ends.join(related, ["kind", "other_kind"], "left_anti").groupBy("id").agg(F.count_distinct("other").alias("further"))
    return (kind_of.join(same, "kind").join(further, "id", "left")
            .select("id", (F.col("same") + F.coalesce("further", F.lit(0))).alias("links")))


def passage_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document that shares a passage: id, class_id, links and repeats.

    Documents linked by shared passages form a class, named after its smallest
    id. ``links`` counts the documents it shares a passage with; a document
    equal to an earlier one but for white space is linked to that one alone.
    ``repeats`` lists (first_word, last_word, other) for each passage that an
    earlier document holds too; it is empty where the document is the first
    itself.
    """
    pairs, held, copies = _found(docs, id_column, text_column)
    found = pairs.unionByName(copies)
    of_copies = copies.select("id").union(copies.select("other")).groupBy("id").agg(F.count("*").alias("links"))
    links = _link_counts(pairs, held).unionByName(of_copies).groupBy("id").agg(F.sum("links").alias("links"))
    spans = F.transform("passages", lambda p: F.struct(p["first_word"], p["last_word"], F.col("other").alias("other")))
    repeats = (found.select("id", spans.alias("spans")).groupBy("id")
               .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("repeats")))
    classes = connected_components(found.select("id", "other")).withColumnRenamed("node", "id")
    return (links.join(repeats, "id", "left").join(classes, "id", "left")
            .select("id", F.coalesce("root", "id").alias("class_id"), "links",
                    F.coalesce("repeats", F.expr("array()")).alias("repeats")))
