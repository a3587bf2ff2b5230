"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split by a pattern, and every distinct piece is encoded once per
batch of texts. Pieces of similar length form a padded matrix of token ids.
In each round every row merges its leftmost pair of lowest rank; pair ranks
come from a hash table held in two arrays. A merge removes one column from a
row, so the matrix shrinks by one column a round, and rows without a pair left
are taken out.

Tokens are packed as little-endian unsigned 32-bit integers, the usual form of
training files. Defined results: a null text encodes as an empty one, and
special tokens do not exist, so their names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.llm.text import send_few_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int32).max  # rank of a pair that does not merge
_CHUNK_CHARS = 1 << 18  # texts are handled in groups of about this size
_CELLS = 1 << 18  # largest matrix of pieces
_KNOWN_PIECES = 200_000  # distinct pieces remembered between batches


class PairRanks:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(merged) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = self.keys[slots[rest]] == -1
            self.keys[slots[rest[free]]] = keys[rest[free]]
            placed = self.keys[slots[rest]] == keys[rest]
            self.values[slots[rest[placed]]] = merged[rest[placed]]
            rest = rest[~placed]
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; a negative id (padding) never merges."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        out = np.full(len(keys), _NONE, np.int32)
        rest = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slot(keys[rest])
        while len(rest):
            there = self.keys[slots]
            same = there == keys[rest]
            out[rest[same]] = self.values[slots[same]]
            further = ~same & (there != -1)
            rest, slots = rest[further], (slots[further] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


class Vocabulary:
    """Token ranks as flat tables to encode and decode, built once and sent to the workers as they are."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        found = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        self.pairs = PairRanks(*np.array(found, np.int64).reshape(-1, 3).T)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.packed = b"".join(ranks), np.fromiter(map(len, ranks), np.int32, len(ranks)), np.fromiter(ranks.values(), np.int32, len(ranks))
        self._forget()

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("pattern", "pairs", "byte_ids", "packed")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.tokens = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    @cached_property
    def split(self) -> Callable[[str], list[str]]:
        return regex.compile(self.pattern).findall

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        tokens, lengths, ranks = self.packed
        ends = np.cumsum(lengths).tolist()
        return {rank: tokens[end - length : end] for end, length, rank in zip(ends, lengths.tolist(), ranks.tolist())}

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a padded matrix; yields (row numbers, their final ids) as rows finish."""
        rows = np.arange(len(ids))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                yield rows, ids
                return
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            going = lowest < _NONE
            if not going.all():
                yield rows[~going], ids[~going]
                rows, ids, ranks, at, lowest = rows[going], ids[going], ranks[going], at[going], lowest[going]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            ids[line, at] = lowest
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for side in (at - 1, at):  # the pairs on both sides of the merged token are new
                there = (side >= 0) & (side < ranks.shape[1])
                r, c = line[there], side[there]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember them."""
        raw = [piece.encode("utf-8") for piece in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        encoded: list[np.ndarray] = [np.zeros(0, np.int32)] * len(raw)
        order = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(order):
            width = max(4, 1 << int(sizes[order[start]] - 1).bit_length())
            end = min(int(np.searchsorted(sizes[order], width, "right")), start + max(1, _CELLS // width))
            members = order[start:end]
            width = int(sizes[members[-1]])
            ids = np.full((len(members), width), -1, np.int32)
            inside = np.arange(width) < sizes[members][:, None]
            ids[inside] = self.byte_ids[np.frombuffer(b"".join(raw[m] for m in members), np.uint8)]
            for rows, final in self._merge(ids):
                counts = (final >= 0).sum(axis=1)
                for row, count, tokens in zip(members[rows].tolist(), counts.tolist(), final):
                    encoded[row] = tokens[:count]
            start = end
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, *encoded])

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        pieces = [piece for parts in split for piece in parts]
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        if new := list(set(pieces) - self.known.keys()):
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[which] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        packed = self.tokens[at].astype("<u4").tobytes()
        stops = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])] * 4
        return [packed[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text."""
        out: list[bytes] = []
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= _CHUNK_CHARS:
                out += self._encode_chunk(chunk)
                chunk, size = [], 0
        return out + self._encode_chunk(chunk) if chunk else out

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a rank file, by default the English one in the folder TOKENIZER_DIR."""
    return Vocabulary.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def codec(spark: SparkSession, vocabulary: Vocabulary) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode, decode): text to packed token ids, and packed token ids to bytes."""
    send_few_texts(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.encode(texts.tolist()), dtype=object)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(ids) for ids in packed], dtype=object)

    return encode, decode
