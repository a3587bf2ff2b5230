"""Exact search for the vectors of highest inner product.

Vectors are cut into shards. A ball tree over each shard bounds the inner
product of a query with all vectors of a node by ``q.center + |q| * radius``.
Nodes are visited in order of that bound, and a query skips every node whose
bound is below its current k-th best score. That score is shared: it starts
from the best matches among the queries themselves, which are rows of the
table too, and is carried from shard to shard within a task.

Queries are sent to the shards in blocks of fixed size, so neither the driver
nor a task holds more than one block of them.

Defined results: a vector that is null, empty or holds a null or non-finite
component takes no part, nor does a row without an id; only vectors of the
query's length are compared; rows that carry the query's own id are never its
results; equal scores go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import materialize

LEAF = 256  # vectors in a leaf
QUERY_BLOCK = 2048
_SHARD = 16384
_EXACT = float(1 << 53)  # below this, sums of integers in floating point are exact


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer-valued rows of a with those of b."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class BallTree:
    """Nodes (center, radius, rows or children) over the rows of a matrix."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, tuple[int, ...]]] = []
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray) -> int:
        members = self.points[rows]
        center = members.mean(axis=0)
        away = np.linalg.norm(members - center, axis=1)
        children: tuple[int, ...] = ()
        if len(rows) > LEAF and away.max() > 0:
            one = members[away.argmax()]
            other = members[np.linalg.norm(members - one, axis=1).argmax()]
            side = members @ (other - one)
            order = np.argsort(side, kind="stable")
            children = (self._grow(rows[order[: len(rows) // 2]]), self._grow(rows[order[len(rows) // 2 :]]))
        self.nodes.append((center, float(away.max()), None if children else rows, children))
        return len(self.nodes) - 1

    def bounds(self, node: int, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Upper bounds of the queries' inner products with the node's vectors, rounding included."""
        center, radius = self.nodes[node][:2]
        spread = norms * radius
        return queries @ center + spread + 1e-9 * (norms * np.linalg.norm(center) + spread) + 1e-6


class TopK:
    """The k best (score, id) of each query so far."""

    def __init__(self, ids: np.ndarray, floors: np.ndarray, k: int):
        self.query_ids, self.k = ids, k
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.floors = floors.copy()  # no result of a query is below its floor

    def add(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the scores of candidates to the queries ``who``."""
        scores = np.where(self.query_ids[who][:, None] == ids, np.iinfo(np.int64).min, scores)
        better = scores.max(axis=1) >= self.floors[who]
        who, scores = who[better], scores[better]
        every = np.concatenate([self.scores[who], scores], axis=1)
        names = np.concatenate([self.ids[who], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((names, -every.astype(np.float64) if np.abs(scores).max(initial=0) < _EXACT else ~every))[:, : self.k]
        self.scores[who], self.ids[who] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
        self.floors[who] = np.maximum(self.floors[who], self.scores[who, -1])

    def frame(self) -> pd.DataFrame:
        """All results found that reach their query's floor."""
        row, column = np.nonzero((self.scores > np.iinfo(np.int64).min) & (self.scores >= self.floors[:, None]))
        return pd.DataFrame({"query_id": self.query_ids[row], "vec_id": self.ids[row, column],
                             "score": self.scores[row, column]})


def search_shard(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, best: TopK) -> None:
    """Offer a shard's vectors to the queries, best bound first, skipping nodes that cannot matter."""
    tree, norms = BallTree(points), np.linalg.norm(queries, axis=1)
    everyone = np.arange(len(queries))
    waiting = [(-np.inf, tree.root, everyone, tree.bounds(tree.root, queries, norms))]
    while waiting:
        _, node, who, bound = heapq.heappop(waiting)
        still = bound >= best.floors[who]
        who = who[still]
        if not len(who):
            continue
        rows, children = tree.nodes[node][2:]
        if rows is not None:
            best.add(who, inner_products(queries[who], points[rows]), ids[rows])
        for child in children:
            limits = tree.bounds(child, queries[who], norms[who])
            heapq.heappush(waiting, (-float(limits.max()), child, who, limits))


def _floors(queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """A k-th best score that each query is sure to reach, from the other queries of its block."""
    if len(ids) <= k:
        return np.full(len(ids), np.iinfo(np.int64).min)
    scores = inner_products(queries, queries)
    np.fill_diagonal(scores, np.iinfo(np.int64).min)
    return np.partition(scores, -k, axis=1)[:, -k]


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The queries (id, vector) in blocks of one vector length."""
    waiting: dict[int, list] = {}
    for row in queries.toLocalIterator():
        block = waiting.setdefault(len(row.vector), [])
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield np.array([r.id for r in block]), np.array([r.vector for r in waiting.pop(len(row.vector))])
    for block in waiting.values():
        yield np.array([r.id for r in block]), np.array([r.vector for r in block])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have the columns id (bigint) and vector (array of whole
    numbers as double). Every query is also a row of ``vectors``.
    """
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for ids, matrix in _blocks(queries.dropDuplicates(["id"])):
        shared = spark.sparkContext.broadcast((ids, matrix, _floors(matrix, ids, k)))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, matrix, floors = shared.value
            best = TopK(ids, floors, k)
            for batch in batches:
                for start in range(0, len(batch), _SHARD):
                    shard = batch.iloc[start : start + _SHARD]
                    search_shard(np.array(shard["vector"].tolist()), shard["id"].to_numpy(), matrix, best)
            yield best.frame()

        same_length = vectors.where(F.size("vector") == matrix.shape[1]).select("id", "vector")
        found = found.unionByName(materialize(same_length.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")))
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_number_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         scale: int = 1024) -> DataFrame:
    """Columns id and vector, each component x as floor(scale * x); rows that cannot take part are left out."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    return (table.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector")))
