"""Text quality learned from trusted good documents and unlabelled web text.

Only documents labelled good are used as examples; nothing is assumed about
the rest. Training minimises the non-negative unbiased risk of
positive-unlabelled learning: the loss of unlabelled text taken as bad, less
the part that the good documents hidden in it cause, where that difference may
not fall below zero. The share of good documents, the class prior, is estimated
from the labels.

A text is described by its form, not its words: how often each run of three
character classes occurs, and how much the text repeats its words and lines.
Form works in every language and is read in one pass over the whole text.

Defined results: null and empty texts have an all-zero description and a score
like any other; without good examples, or with good ones only, every document
scores 1, so nothing is rejected without evidence.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.labels import labelled_sample
from footfall.session import materialize

MOST_EXAMPLES = 8_000  # good documents, and as many unlabelled ones
_CLASSES = 10
_FORMS = _CLASSES**3
_SIZE = _FORMS + 4


@cache
def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower case, upper case, digit, blank, line break, sentence marks, other signs."""
    table = np.full(256, 9, np.int16)  # parts of characters beyond ASCII
    for code in range(128):
        letter = chr(code)
        table[code] = (0 if letter.islower() else 1 if letter.isupper() else 2 if letter.isdigit() else 3 if letter in " \t"
                       else 4 if letter in "\r\n" else 5 if letter in ".,;:" else 6 if letter in "!?" else 7 if letter in "'\"()-" else 8)
    return table


def describe(text: str | None) -> np.ndarray:
    """The text's form: roots of the shares of class runs, and how much words and lines repeat."""
    out = np.zeros(_SIZE, np.float32)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return out
    kinds = _byte_classes()[np.frombuffer(b" " + raw + b" ", np.uint8)]
    runs = np.bincount(kinds[:-2] * _CLASSES**2 + kinds[1:-1] * _CLASSES + kinds[2:], minlength=_FORMS)
    out[:_FORMS] = np.sqrt(runs / runs.sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    out[_FORMS:] = (len(set(words)) / len(words) ** 0.9, sum(a == b for a, b in zip(words, words[1:])) / len(words),
                    len(set(lines)) / len(lines), len(raw) / len(words) / 20)
    return out


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 2000, batch: int = 256,
                            rate: float = 0.02, penalty: float = 1e-5, seed: int = 0) -> np.ndarray:
    """Weights (last one the constant) of a linear score with the least non-negative unbiased logistic risk.

    A step on examples whose estimated risk of bad text is below zero has
    nothing to learn from them and is skipped.
    """
    good, mixed = (np.column_stack([x, np.ones(len(x), np.float32)]) for x in (good, mixed))
    random = np.random.default_rng(seed)
    weights = np.zeros(good.shape[1], np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        u, p = (x[random.integers(0, len(x), batch)] for x in (mixed, good))
        up, pp = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (u, p))
        bad_risk = prior * np.log1p(-np.minimum(pp, 0.999999)).mean() - np.log1p(-np.minimum(up, 0.999999)).mean()
        slope = np.zeros_like(weights)
        if bad_risk >= 0:
            slope = (up @ u - prior * (pp @ p) + prior * ((pp - 1) @ p)) / batch + penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


class QualityModel:
    """Weights of the description of a text."""

    def __init__(self, weights: np.ndarray | None):
        self.weights = weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        if self.weights is None:
            return np.ones(len(texts))
        marks = np.array([describe(text) @ self.weights[:-1] for text in texts], np.float64) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(marks, -30, 30)))


def _descriptions(texts: DataFrame) -> np.ndarray:
    @F.pandas_udf("binary")
    def described(column: pd.Series) -> pd.Series:
        return pd.Series([describe(text).tobytes() for text in column], dtype=object)

    rows = texts.select(described("text").alias("x")).toPandas()["x"]
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, _SIZE)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    At most ``most`` good and ``most`` unlabelled documents are read, drawn by
    a hash of the id.
    """
    known = labelled_sample(labels, "quality", 4 * most)
    prior = known.agg(F.avg("label")).first()[0]
    if not prior or prior == 1:
        return QualityModel(None)
    good = known.where("label = 1").orderBy(F.xxhash64("id"), "id").limit(most).select("id", F.lit(True).alias("good"))
    web = (docs.select(F.col("doc_id").alias("id")).where("id is not null").orderBy(F.xxhash64(F.lit(1), "id"), "id")
           .limit(most).select("id", F.lit(False).alias("good")))
    chosen = materialize(good.unionByName(web))
    texts = materialize(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select("text", "good"))
    examples, mixed = _descriptions(texts.where("good")), _descriptions(texts.where("not good"))
    if not len(examples) or not len(mixed):
        return QualityModel(None)
    return QualityModel(fit_positive_unlabelled(examples, mixed, prior))
