"""Approximate nearest neighbours by cosine, through pruned neighbour graphs.

Vectors are dealt to shards by a hash of their id, about ``SHARD_ROWS`` to a
shard, and every shard gets a directed graph. Vectors join the graph in growing
groups: a greedy beam search through the graph so far proposes neighbours, and
robust pruning keeps an edge only if no shorter kept edge leads to about the
same place (``SLACK`` relaxes that test, which leaves some long edges to travel
by). The index is a table with one row per different vector.

A search sends every query to every shard. A task holds one shard at a time and
streams the queries past it in blocks; the best results of all shards are ranked
together. Beam candidates are scored exactly, in double precision.

Defined results: a vector that is null, empty or zero, or holds a null or
non-finite component takes no part, nor does a row without an id; an id
delivered twice counts once (its smallest vector); only vectors of the query's
length are compared; rows with the query's own id are never its results; equal
scores go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
DEGREE = 32  # most edges of a node
BEAM = 64  # nodes kept in view during a search
SLACK = 1.2  # by how much a detour may be longer than the edge it replaces
_BLOCK = 512  # searches done at a time
_AT_ONCE = 4  # nodes expanded in one step of a search

INDEX = "dims int, shard int, node int, ids array<bigint>, vector array<double>, edges array<int>"
FOUND = "query_id bigint, vec_id bigint, score double"


class NeighborGraph:
    """Unit vectors with up to ``DEGREE`` edges each; -1 stands for no edge. Searches begin at node 0."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = points.astype(np.float32)
        self.edges = np.full((len(points), DEGREE), -1, np.int32) if edges is None else edges

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector: the nodes met that are nearest to it (-1: none), and all nodes expanded on the way."""
        count = len(queries)
        queries = queries.astype(np.float32)
        near = np.full((count, beam), -1, np.int32)
        away = np.full((count, beam), np.inf, np.float32)
        done = np.ones((count, beam), bool)
        near[:, 0], away[:, 0], done[:, 0] = 0, 1 - queries @ self.points[0], False
        seen = np.zeros((count, len(self.points)), bool)
        seen[:, 0] = True
        path: list[np.ndarray] = []
        going = np.arange(count)
        while len(going):
            row = np.arange(len(going))[:, None]
            at = np.argsort(done[going], axis=1, kind="stable")[:, :_AT_ONCE]
            chosen = np.where(done[going[:, None], at], -1, near[going[:, None], at])
            done[going[:, None], at] = True
            step = np.full((count, chosen.shape[1]), -1, np.int32)
            step[going] = chosen
            path.append(step)
            ahead = np.where((chosen >= 0)[:, :, None], self.edges[chosen], -1).reshape(len(going), -1)
            ahead.sort(axis=1)
            ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
            fresh = (ahead >= 0) & ~seen[going[:, None], ahead]
            r, c = np.nonzero(fresh)
            seen[going[r], ahead[r, c]] = True
            gap = np.full(ahead.shape, np.inf, np.float32)
            gap[r, c] = 1 - np.einsum("ij,ij->i", queries[going[r]], self.points[ahead[r, c]])
            every = np.concatenate([away[going], gap], axis=1)
            best = np.argsort(every, axis=1, kind="stable")[:, :beam]
            away[going] = every[row, best]
            near[going] = np.concatenate([near[going], np.where(fresh, ahead, -1)], axis=1)[row, best]
            done[going] = np.concatenate([done[going], ~fresh], axis=1)[row, best]
            going = going[~done[going].all(axis=1)]
        return near, np.concatenate(path, axis=1) if path else near[:, :0]

    def prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Choose the edges of ``nodes`` among the proposed ones (-1: none), nearest first, dropping those with a short detour."""
        proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        places = self.points[proposed]
        away = np.where(proposed < 0, np.inf, 1 - np.einsum("ijk,ik->ij", places, self.points[nodes]))
        between = 1 - places @ places.transpose(0, 2, 1)
        chosen = np.full((len(nodes), DEGREE), -1, np.int32)
        line = np.arange(len(nodes))
        for edge in range(DEGREE):
            pick = away.argmin(axis=1)
            open_ = np.isfinite(away[line, pick])
            if not open_.any():
                break
            chosen[open_, edge] = proposed[line, pick][open_]
            # 1 - cosine is half the squared distance of unit vectors
            away[open_[:, None] & (SLACK**2 * between[line, pick] <= away)] = np.inf
            away[line, pick] = np.inf
        return chosen

    def _link_back(self, nodes: np.ndarray) -> None:
        """Add the opposite of every edge of ``nodes``; full nodes are pruned again."""
        source, target = np.repeat(nodes, DEGREE), self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = 1 - np.einsum("ij,ij->i", self.points[source], self.points[target])
        order = np.lexsort((near, target))
        source, target = source[order], target[order]
        owners, first, many = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(owners), _BLOCK):
            part = slice(start, start + _BLOCK)
            width = min(int(many[part].max()), 2 * DEGREE)  # a hub hears of its nearest new neighbours only
            at = first[part, None] + np.arange(width)
            offered = np.where(np.arange(width) < many[part, None], source[np.minimum(at, len(source) - 1)], -1)
            together = np.concatenate([self.edges[owners[part]], offered], axis=1)
            full = (together >= 0).sum(axis=1) > DEGREE
            kept = -np.sort(-together, axis=1)[:, :DEGREE]
            if full.any():
                kept[full] = self.prune(owners[part][full], together[full])
            self.edges[owners[part]] = kept

    def connect(self) -> NeighborGraph:
        """Let all nodes join the graph, in groups that grow with it."""
        joined = 1
        while joined < len(self.points):
            nodes = np.arange(joined, min(len(self.points), joined + min(joined, _BLOCK)))
            near, path = self.search(self.points[nodes])
            self.edges[nodes] = self.prune(nodes, np.concatenate([near, path], axis=1))
            self._link_back(nodes)
            joined += len(nodes)
        return self


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, also where their squares leave the range of doubles."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _index_shard(rows: pa.Table) -> pa.Table:
    """Graph rows of one shard. Equal vectors share a node."""
    points, where = np.unique(_matrix(rows["vector"]), axis=0, return_inverse=True)
    ids = rows["id"].to_numpy()
    # Joining in random order keeps early edges long; the most central vector comes first.
    order = np.random.default_rng(len(points)).permutation(len(points))
    unit = _unit(points)
    middle = np.flatnonzero(order == (unit @ unit.mean(axis=0)).argmax())[0]
    order[[0, middle]] = order[[middle, 0]]
    place = np.argsort(order)[where.ravel()]
    graph = NeighborGraph(unit[order]).connect()
    sequence = np.lexsort((ids, place))
    ends = np.cumsum(np.bincount(place, minlength=len(points)))
    dims, shard = rows["dims"][0].as_py(), rows["shard"][0].as_py()
    return pa.table({
        "dims": pa.array(np.full(len(points), dims, np.int32)), "shard": pa.array(np.full(len(points), shard, np.int32)),
        "node": pa.array(np.arange(len(points), dtype=np.int32)),
        "ids": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids[sequence]),
        "vector": pa.ListArray.from_arrays(np.arange(0, points.size + 1, points.shape[1], dtype=np.int32), points[order].ravel()),
        "edges": pa.ListArray.from_arrays(np.arange(0, graph.edges.size + 1, DEGREE, dtype=np.int32), graph.edges.ravel())})


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Columns id and vector of the rows that can take part in a search by cosine."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs over all vectors (id, vector), one row per shard and different vector. Store it before searching."""
    shards = max(1, -(-vectors.count() // shard_rows))
    placed = vectors.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                            "id", "vector").repartition("dims", "shard")
    once = placed.groupBy("dims", "shard", "id").agg(F.min("vector").alias("vector"))
    return once.groupBy("dims", "shard").applyInArrow(_index_shard, INDEX)


class _Shard:
    """One shard during a search: filled row by row, then asked in blocks."""

    def __init__(self) -> None:
        self.parts: list[pa.RecordBatch] = []
        self.graph: NeighborGraph | None = None

    def _load(self) -> None:
        rows = pa.Table.from_batches(self.parts)
        self.vectors = _matrix(rows["vector"])
        self.unit = _unit(self.vectors)
        self.graph = NeighborGraph(self.unit, _matrix(rows["edges"]))
        ids = rows["ids"].combine_chunks()
        self.ids, self.stops = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().to_pylist()])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[pa.RecordBatch]:
        """The k best vectors of this shard for each query."""
        if not self.parts:
            return
        if self.graph is None:
            self._load()
        for start in range(0, len(queries), _BLOCK):
            block, own = _unit(queries[start : start + _BLOCK]), query_ids[start : start + _BLOCK]
            nodes, _ = self.graph.search(block, max(beam, k + 1))
            row, column = np.nonzero(nodes >= 0)
            node = nodes[row, column]
            score = np.einsum("ij,ij->i", block[row], self.unit[node])
            # k + 1 ids of a node are enough: ties go to the smaller id, and one may be the query's own
            many = np.minimum(self.stops[node + 1] - self.stops[node], k + 1)
            inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            row, score, ids = np.repeat(row, many), np.repeat(score, many), self.ids[np.repeat(self.stops[node], many) + inside]
            other = ids != own[row]
            row, score, ids = row[other], score[other], ids[other]
            order = np.lexsort((ids, -score, row))
            row, score, ids = row[order], score[order], ids[order]
            first = np.searchsorted(row, np.arange(len(own)))
            best = np.arange(len(row)) - first[row] < k
            yield pa.RecordBatch.from_arrays([own[row[best]], ids[best], score[best]], ["query_id", "vec_id", "score"])


def nearest_neighbors(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM) -> DataFrame:
    """The k nearest vectors found for each query (id, vector): query_id, rank, vec_id, score (cosine)."""
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = (queries.groupBy("id").agg(F.min("vector").alias("vector"))
             .select(F.size("vector").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"),
                     F.lit(-1).alias("node"), F.array("id").alias("ids"), "vector",
                     F.lit(None).cast("array<int>").alias("edges"), F.lit(1).alias("asks")))
    stream = (index.withColumn("asks", F.lit(0)).unionByName(asked).repartition("dims", "shard")
              .sortWithinPartitions("dims", "shard", "asks", "node"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, _Shard()
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in ("dims", "shard", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if start == stop:
                    continue
                if current != (name := tuple(keys[start, :2])):
                    current, shard = name, _Shard()
                part = batch.slice(start, stop - start)
                if keys[start, 2]:
                    yield from shard.nearest(part["ids"].flatten().to_numpy(), _matrix(part["vector"]), k, beam)
                else:
                    shard.parts.append(part)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stream.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
