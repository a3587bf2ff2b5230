"""k-means clustering in whole numbers, with bounds that spare most distances.

Every vector remembers its nearest centroid, the second nearest, an upper bound
of its distance to the first and a lower bound of its distance to all others.
While the bounds prove the first still nearest, a round computes nothing. Else
the distances to both remembered centroids are taken, and the search starts from
the closer one: its neighbours are looked at in order of distance, as long as
they lie in a ball around it that can hold a better first or second. The ball
shrinks with every better one found. Bounds are floating-point and err on the
safe side; distances that decide are whole numbers, so results are exact.

The first centroids are the vectors whose id has the smallest seeded SHA-256.

Defined results: only vectors of ``dims`` components, none null or non-finite,
with an id take part; rows with the same id are clustered one by one; equal
distances go to the centroid of smaller number; an empty cluster keeps its
centroid; with fewer vectors than clusters every vector is a centroid; an empty
table gives an empty result. Squared distances must fit 64 bits, so a component
beyond ``LARGEST`` after scaling is an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import store

LARGEST = 1 << 26
_MARGIN = 1e-9  # relative room for rounding in the bounds
STATE = "id bigint, vector array<int>, near int, next int, upper double, lower double, distance bigint"


def grid_vectors(table: DataFrame, dims: int, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Columns id and vector, each component x as floor(scale * x), of the rows that take part."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    fits = F.forall(vector, lambda x: F.abs(x * scale) <= LARGEST)
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit(f"a scaled component is beyond {LARGEST}")))
    return (table.where(F.col(id_column).isNotNull() & (F.size(vector) == dims) & finite)
            .select(F.col(id_column).cast("long").alias("id"), checked.cast("array<int>").alias("vector")))


class Centroids:
    """Centroids with their distances from each other, and how far each moved in the last round."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        self.gaps = np.sqrt([self.squares(places, np.full(len(places), c)) for c in range(len(places))])
        self.order = np.argsort(self.gaps, axis=1, kind="stable")
        others = self.gaps + np.where(np.eye(len(places), dtype=bool), np.inf, 0)
        self.safe = others.min(axis=1) / 2  # within this distance no other centroid is as near
        moved = np.zeros(len(places)) if before is None else np.linalg.norm((places - before).astype(float), axis=1)
        self.moved = moved * (1 + _MARGIN)
        self.others_moved = np.array([np.delete(self.moved, c).max(initial=0) for c in range(len(places))])

    def squares(self, points: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Exact squared distance of each point to its centroid in ``which``."""
        apart = points - self.places[which]
        return np.einsum("ij,ij->i", apart, apart)

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> int:
        """Bring the four columns of state up to date in place; returns how many points needed a search."""
        upper += self.moved[near]
        lower -= self.others_moved[near]
        enough = np.maximum(lower, self.safe[near]) * (1 - _MARGIN)
        open_ = np.flatnonzero(upper >= enough)
        first = self.squares(points[open_], near[open_])
        upper[open_] = np.sqrt(first) * (1 + _MARGIN)
        still = upper[open_] >= enough[open_]
        open_, first = open_[still], first[still]
        a, b = near[open_], second[open_]
        other = np.where(a == b, np.iinfo(np.int64).max, self.squares(points[open_], b))
        swap = (other < first) | (other == first) & (b < a)
        a, b, first, other = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, other, first), np.where(swap, first, other)
        start, reach, remembered = a.copy(), np.sqrt(first), b.copy()
        for centre in np.unique(start):
            mine = np.flatnonzero(start == centre)
            for candidate in self.order[centre]:
                ball = (reach[mine] + np.sqrt(other[mine].astype(float))) * (1 + _MARGIN)
                mine = mine[self.gaps[centre, candidate] <= ball]
                if not len(mine):
                    break
                ask = mine[(remembered[mine] != candidate) & (candidate != centre)]
                far = self.squares(points[open_[ask]], np.full(len(ask), candidate))
                wins = (far < first[ask]) | (far == first[ask]) & (candidate < a[ask])
                places = ~wins & (far < other[ask])
                won, placed = ask[wins], ask[places]
                b[won], other[won] = a[won], first[won]
                a[won], first[won] = candidate, far[wins]
                b[placed], other[placed] = candidate, far[places]
        near[open_], second[open_] = a, b
        upper[open_] = np.sqrt(first) * (1 + _MARGIN)
        lower[open_] = np.sqrt(other.astype(float)) * (1 - _MARGIN)
        return len(open_)


def _assigned(state: DataFrame, centroids: Centroids, measure: bool = False) -> DataFrame:
    """The state after one more assignment, stored; with ``measure`` also every vector's exact distance."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = batch["vector"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
            columns = [np.array(batch[name]) for name in ("near", "next", "upper", "lower")]
            centroids.assign(points, *columns)
            distance = centroids.squares(points, columns[0]) if measure else np.zeros(len(batch), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], *map(pa.array, columns), pa.array(distance)],
                ["id", "vector", "near", "next", "upper", "lower", "distance"])

    return store(state.mapInArrow(step, STATE))


def _moved(state: DataFrame, places: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors."""
    out = places.copy()
    means = (state.select("near", F.posexplode("vector").alias("axis", "x")).groupBy("near", "axis")
             .agg(F.sum("x").alias("total"), F.count("*").alias("members")))
    for row in means.collect():  # one row per centroid and component
        out[row.near, row.axis] = row.total // row.members
    return out


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Columns id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 of every vector (id, vector)."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(drawn, "vector").limit(k).collect()
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                                         "centroid_sha256 string")
    centroids = Centroids(np.array([row.vector for row in first], np.int64))
    state = _assigned(vectors.select(
        "id", "vector", F.lit(0).alias("near"), F.lit(min(1, len(first) - 1)).alias("next"), F.lit(float("inf")).alias("upper"),
        F.lit(0.0).alias("lower"), F.lit(0).cast("bigint").alias("distance")), centroids, measure=rounds == 0)
    for left in reversed(range(rounds)):
        centroids = Centroids(_moved(state, centroids.places), centroids.places)
        state = _assigned(state, centroids, measure=left == 0)
    names = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, place)).encode()).hexdigest()) for i, place in enumerate(centroids.places.tolist())],
        "cluster int, centroid_sha256 string")
    sums = state.groupBy(F.col("near").alias("cluster")).agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    about = F.broadcast(sums.join(names, "cluster"))  # one row per cluster
    return (state.select("id", F.col("near").alias("cluster"), "distance").join(about, "cluster")
            .select("id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))
