"""Neighbour graphs, clustering and phrase mining against brute force, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import centroids, neighbor_graph, phrases

VECTORS = "vec_id bigint, embedding array<float>, label int, shard int, id string"  # the last two clash with inner names
ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [float("inf")] * 8),
       (None, [1.0] * 8), (906, [1.0, 2.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0, "x") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 8))
    made = (middles[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) / 3).astype(np.float32)
    made[300:550] = made[299]  # a third of all rows are copies of one vector
    return made


def by_cosine(points, query, k):
    score = points.astype(float) @ points[query].astype(float)
    score /= np.linalg.norm(points.astype(float), axis=1) * np.linalg.norm(points[query].astype(float))
    score[query] = -2
    return [(int(i), score[i]) for i in np.lexsort((np.arange(len(points)), -score.round(12)))[:k]]


def test_graph_search_finds_the_nearest(spark, points):
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(points)] + ODD + [(7, points[7].tolist())])
    usable = neighbor_graph.usable_vectors(table)
    index = neighbor_graph.build_index(usable, shard_rows=250).cache()
    assert index.select(F.explode("ids").alias("id")).distinct().count() == len(points) + 1  # every row is indexed
    found = neighbor_graph.nearest_neighbors(index, usable.where("id % 10 = 0"), k=5).collect()
    hits, copies = 0, 0
    for query in range(0, 700, 10):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert [r[1:] for r in mine] == sorted((r[1:] for r in mine), key=lambda r: (-r[1], r[0]))
        expected = by_cosine(points, query, 5)
        hits += len({i for i, _ in expected} & {r[1] for r in mine})
        if 299 <= query < 550:
            assert {r[1] for r in mine} == {i for i, _ in expected}  # smallest ids among equal vectors
            copies += 1
    assert copies and hits >= 0.95 * 350
    lonely = [r for r in neighbor_graph.nearest_neighbors(index, usable.where("id = 906")).collect()]
    assert lonely == []


def test_graph_search_of_nothing(spark):
    nothing = neighbor_graph.usable_vectors(vectors(spark, ODD[:5]))
    assert neighbor_graph.nearest_neighbors(neighbor_graph.build_index(nothing), nothing).count() == 0


def plain_clusters(rows, k, rounds):
    """The same clustering with all distances computed."""
    def name(row):
        return hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    places = np.array([v for _, v in sorted(rows, key=name)[:k]], np.int64)
    matrix = np.array([v for _, v in rows], np.int64)
    for left in reversed(range(rounds + 1)):
        far = ((matrix[:, None] - places) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if left:
            places = np.array([matrix[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else places[c]
                               for c in range(len(places))])
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    least = far.min(axis=1)
    return sorted((i, int(c), int(d), int(least[near == c].sum()), int(least.sum()), digest[c])
                  for (i, _), c, d in zip(rows, near, least))


@pytest.mark.parametrize(("k", "scale"), [(16, 64), (5, 2), (1, 3), (2000, 1)])
def test_clusters_equal_plain_rounds(spark, points, k, scale):
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(points)] + ODD[:2] + ODD[3:] + [(7, points[7].tolist())])
    kept = [(i, np.floor(scale * v.astype(float)).astype(int).tolist()) for i, v in enumerate(points)]
    kept.append(kept[7])
    got = centroids.cluster(centroids.grid_vectors(table, dims=8, scale=scale), k=k, rounds=3)
    assert sorted(map(tuple, got.collect())) == plain_clusters(kept, k, 3)


def test_clusters_of_nothing_and_of_huge_values(spark):
    assert centroids.cluster(centroids.grid_vectors(vectors(spark, ODD[:2]), dims=8, scale=64)).count() == 0
    with pytest.raises(Exception, match="beyond"):
        centroids.grid_vectors(vectors(spark, [(1, [1e30] * 8)]), dims=8, scale=64).collect()


def plain_collocations(rows, min_count, most):
    """The same figures from counting every phrase."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * f[p[i : i + n]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    draw = random.Random(5)
    vocabulary = ["new", "York", "city", "É", "é", "x\x1cy", "\x00", "漢字", "of", "the", "The", "'"]
    rows = [(draw.choice(["en", "en", "fr", None, ""]), "".join(
        draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\x0b"]) for _ in range(draw.randint(0, 60))))
        for _ in range(400)]
    rows += [("en", "one two three four five"), ("fr", None), (None, ""), ("en", "so so so so so")] * 20 + [("en", "again and again " * 9000)]
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, f int")
    for min_count, most in ((30, 2000), (12, 15), (3, 40)):
        got = phrases.collocations(docs.repartition(13), min_count=min_count, most=most)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, min_count, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_only_phrases_frequent_over_all_shards_are_marked(spark):
    # One partition holds all rows of the second text, whose words are frequent there but not in all.
    often, seldom = (spark.createDataFrame([("en", text)] * n, "lang string, text string") for text, n in (("c d", 40), ("a b", 9)))
    marks = phrases._mine(often.repartition(10).union(seldom.coalesce(1)), 30, phrases._short_runs)
    assert np.unpackbits(marks).sum() == 3  # c, d and both together
