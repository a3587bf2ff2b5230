"""Toxicity scores from two Kneser-Ney language models of letters.

One model is learned from toxic documents and one from ordinary documents.
Both predict the next letter from the four before it. They share their backoff
distribution, built from the continuation counts of all documents, so an
expression that is rare in both classes is equally likely under both and says
nothing. What remains is the difference of the two log-likelihoods per letter.

Abuse may be one word of a long text, so the difference is normalised by
length over short passages as well as over the whole text. The highest
passages and the whole are weighed by a logistic function fitted on labelled
documents that the language models have not seen.

Letters are reduced to 32 symbols (accents dropped, everything that is neither
letter nor digit one separator), so every run of five is a number below 2**25
and the tables have a fixed size. Letters of other scripts than the Latin one
take two symbols each, which keeps 124 neighbouring letters apart. Labelled documents for fitting are a sample
of bounded size; the shared counts cover every document.

Defined results: null and empty texts have no evidence and get the score of a
neutral text; without labels of both classes every score is 0.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.labels import labelled_sample
from footfall.llm.scoring import fit_logistic
from footfall.session import materialize

ORDER = 5
BITS = 5
DISCOUNT = 0.75
PASSAGES = (6, 12, 24, 96)  # letters
STEP = 0.1  # resolution of stored log-likelihood ratios
MOST_LABELLED = 20_000
_KEYS = 1 << (ORDER * BITS)
_OTHER_SCRIPTS = 0x370  # where the Latin letters and marks end
_CHARACTERS = 1 << 18  # no letter has a higher code point


@cache
def _symbol_tables() -> tuple[np.ndarray, np.ndarray]:
    """Symbols of every character: a-z 1 to 26, digits 27, other letters 28 to 31, the rest 0; and second ones."""
    first, second = np.zeros(_CHARACTERS, np.uint8), np.zeros(_CHARACTERS, np.uint8)
    for code in range(_CHARACTERS):
        letter = chr(code)
        if letter.isalnum():
            base = unicodedata.normalize("NFKD", letter.lower())[0]
            if "a" <= base <= "z":
                first[code] = ord(base) - 96
            elif letter.isdigit():
                first[code] = 27
            elif code < _OTHER_SCRIPTS:
                first[code] = 28 + code % 4
            else:
                first[code], second[code] = 28 + ord(base) // 31 % 4, 1 + ord(base) % 31
    return first, second


def letter_runs(text: str | None) -> np.ndarray:
    """The text's runs of five symbols as numbers, one for each symbol, with a separator at both ends."""
    codes = np.minimum(np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32), _CHARACTERS - 1)
    first, second = (table[codes] for table in _symbol_tables())
    if second.any():
        both = np.stack([first, second], axis=1).ravel()
        first = both[np.stack([np.ones(len(first), bool), second > 0], axis=1).ravel()]
    symbols = np.concatenate([[0] * ORDER, first, [0]]).astype(np.int32)
    again = (symbols[1:] == 0) & (symbols[:-1] == 0)
    again[: ORDER - 1] = False
    symbols = symbols[np.concatenate([[True], ~again])]
    runs = np.zeros(len(symbols) - ORDER + 1, np.int32)
    for i in range(ORDER):
        runs = runs << BITS | symbols[i : len(runs) + i]
    return runs[1:]


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            for start in range(0, len(texts), 500):
                runs, counts = np.unique(np.concatenate([letter_runs(t) for t in texts[start : start + 500]]), return_counts=True)
                yield pd.DataFrame({"label": label, "run": runs, "n": counts})


def _different_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(_KEYS, bool)
    for batch in batches:
        for text in batch["text"]:
            seen[letter_runs(text)] = True
    yield pd.DataFrame({"run": np.flatnonzero(seen).astype(np.int32)})


def shared_backoff(continuations: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities of a symbol after the three before it, from how many different runs end that way."""
    counts = continuations.reshape((1 << BITS,) * (ORDER - 1)).astype(np.float64)
    levels = [counts]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0).astype(np.float64))
    lower = np.full(1 << BITS, 1 / (1 << BITS))
    for level in reversed(levels):
        total = np.maximum(level.sum(axis=-1, keepdims=True), 1)
        spared = np.where(level.sum(axis=-1, keepdims=True) > 0, DISCOUNT * (level > 0).sum(axis=-1, keepdims=True) / total, 1)
        lower = np.maximum(level - DISCOUNT, 0) / total + spared * lower
    return lower.reshape(-1, 1 << BITS)


def likelihood_ratios(toxic: pd.Series, ordinary: pd.Series, backoff: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every run in units of ``STEP``; the counts are indexed by run."""
    wide = 1 << BITS
    out = np.zeros(_KEYS, np.int8)
    block = len(backoff)  # the contexts that share their first symbol
    for first in range(wide):
        logs = []
        for counts in (toxic, ordinary):
            start = first * block * wide
            low, high = np.searchsorted(counts.index, [start, start + block * wide])
            own = np.zeros(block * wide)
            own[counts.index[low:high] - start] = counts.to_numpy()[low:high]
            own = own.reshape(block, wide)
            total = own.sum(axis=1, keepdims=True)
            spared = np.where(total > 0, DISCOUNT * (own > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
            logs.append(np.log(np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1) + spared * backoff))
        ratio = np.clip(np.round((logs[0] - logs[1]) / STEP), -127, 127)
        out[first * block * wide : (first + 1) * block * wide] = ratio.astype(np.int8).ravel()
    return out


def evidence(text: str | None, ratios: np.ndarray) -> list[float]:
    """Mean log-likelihood ratio of the whole text and of its most toxic passage of each length."""
    each = ratios[letter_runs(text)].astype(np.float64) * STEP
    if not len(each):
        return [0.0] * (1 + len(PASSAGES))
    sums = np.concatenate([[0.0], np.cumsum(each)])
    best = [(sums[width:] - sums[:-width]).max() / width if len(each) >= width else sums[-1] / width for width in PASSAGES]
    return [sums[-1] / len(each), *best]


class ToxicityModel:
    """Log-likelihood ratios and the weights of the evidence they give."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray | None):
        self.ratios, self.weights = ratios, weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.weights is None:
            return np.zeros(len(texts))
        x = np.array([[*evidence(text, self.ratios), 1.0] for text in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), at most ``most`` of them.

    Four in five labelled documents teach the language models, the rest the
    weights of the evidence.
    """
    sample = labelled_sample(labels, "toxic", most)
    texts = materialize(docs.join(F.broadcast(sample), docs["doc_id"] == sample["id"]).select("id", "label", "text"))
    weighing = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(5)) == 0
    counts = (texts.where(~weighing).select("label", "text").mapInPandas(_count_runs, "label int, run int, n bigint")
              .groupBy("label", "run").agg(F.sum("n").alias("n")).toPandas())
    toxic, ordinary = (counts[counts["label"] == label].set_index("run")["n"].sort_index() for label in (1, 0))
    if not len(toxic) or not len(ordinary):
        return ToxicityModel(np.zeros(_KEYS, np.int8), None)
    ends = F.expr(f"run & {(1 << (ORDER - 1) * BITS) - 1}")
    endings = (docs.select("text").mapInPandas(_different_runs, "run int").distinct()
               .groupBy(ends.alias("ending")).count().toPandas())
    continuations = np.zeros(1 << (ORDER - 1) * BITS, np.int32)
    continuations[endings["ending"]] = endings["count"]
    ratios = likelihood_ratios(toxic, ordinary, shared_backoff(continuations))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("array<double>")
    def weigh(column: pd.Series) -> pd.Series:
        return pd.Series([evidence(text, shared.value) for text in column])

    seen = texts.where(weighing).select("label", weigh("text").alias("x")).toPandas()
    if seen["label"].nunique() < 2:
        return ToxicityModel(ratios, None)
    return ToxicityModel(ratios, fit_logistic(np.array(seen["x"].tolist()), seen["label"].to_numpy()))
