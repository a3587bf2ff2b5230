"""The boosted model against its own steps, worked out from the trees it holds."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from footfall.plans import boosting as boosting_module
from footfall.plans.boosting import Boosting


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: ten inputs, of which the first two matter; the fifth equals the first.
    rng = np.random.default_rng(5)
    x = rng.integers(0, 9, (3000, 10)).astype(float)
    x[:, 4] = x[:, 0]
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.normal(0, 1, len(x))
    rows = [(i, Vectors.dense(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["id", "features", "label"]).repartition(4).cache()


def predicted(model, rows):
    return {r.id: r.prediction for r in model.transform(rows).collect()}


def test_steps_from_the_mean(rows, monkeypatch):
    monkeypatch.setattr(boosting_module, "KEEP_EVERY", 2)  # so that stored predictions take part
    boosting = Boosting(key=("id",), rounds=3)
    model = boosting.fit(rows)
    assert model.treeWeights == [1.0, 0.05, 0.05, 0.05]
    data = rows.collect()
    labels = np.array([r.label for r in data])
    assert model.trees[0].depth == 0 and model.trees[0].predict(data[0].features) == pytest.approx(labels.mean())
    known = np.full(len(data), labels.mean())
    for turn, tree in enumerate(model.trees[1:]):
        assert tree.depth == 3
        taken = {r.id for r in rows.where(boosting.drawn_rows(turn)).select("id").collect()}
        assert len(taken) == pytest.approx(0.8 * len(data), rel=0.05)
        steps = np.array([tree.predict(r.features) for r in data])
        drawn = np.array([r.id in taken for r in data])
        for leaf in np.unique(steps):  # a leaf holds the mean of what its drawn rows leave unexplained
            assert leaf == pytest.approx((labels - known)[drawn & (steps == leaf)].mean(), abs=1e-3)
        known = known + 0.05 * steps
    got = predicted(model, rows)
    assert [got[r.id] for r in data] == pytest.approx(known.tolist())


def test_each_round_uses_its_own_inputs(rows):
    boosting = Boosting(key=("id",), rounds=6, input_share=0.5)
    draws = [boosting.drawn_inputs(turn, 10) for turn in range(6)]
    assert all(len(set(draw)) == 5 for draw in draws) and len({tuple(draw) for draw in draws}) > 1
    for draw, tree in zip(draws, boosting.fit(rows).trees[1:]):
        assert set(tree.featureImportances.indices.tolist()) <= set(draw)


def test_same_model_on_any_partitions(rows):
    boosting = Boosting(key=("id",), rounds=5)
    few, many = (predicted(boosting.fit(rows.repartition(n)), rows) for n in (8, 64))
    assert few == pytest.approx(many, abs=1e-9)


def test_few_or_equal_rows(rows):
    one = rows.limit(1)
    label = one.first().label
    assert list(predicted(Boosting(key=("id",), rounds=2).fit(one), one).values()) == pytest.approx([label])


def test_a_level_takes_one_pass_over_the_rows(spark, rows):
    def jobs(rounds):
        group = f"boosting {rounds}"
        spark.sparkContext.setJobGroup(group, group)
        Boosting(key=("id",), rounds=rounds).fit(rows)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(5) - jobs(1) <= 4 * 3


def test_further_rounds_plan_no_queries(rows, monkeypatch):
    planned, frame = [], type(rows)
    plain = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda *args, **more: planned.append(args) or plain(*args, **more))
    Boosting(key=("id",), rounds=1).fit(rows)
    first = len(planned)
    Boosting(key=("id",), rounds=6).fit(rows)
    assert len(planned) == 2 * first


def test_an_input_of_many_values_is_cut_into_even_ranges(spark):
    # Made-up rows: one input with a value of its own in every row, most of them small.
    x = np.random.default_rng(3).exponential(1.0, 5000)
    frame = spark.createDataFrame([([float(value), 1.0],) for value in x], "x array<double>").repartition(3)
    ranges = boosting_module.Ranges.of(frame)
    assert [ranges.size(0), ranges.size(1)] == [boosting_module.BINS, 1]
    assert np.bincount(np.searchsorted(ranges.cuts[0], x)).max() < 3 * len(x) / boosting_module.BINS


def test_only_the_smaller_of_two_nodes_is_counted():
    ranges = boosting_module.Ranges([np.array([0.5, 1.5, 2.5])], [[0]])
    tree = boosting_module.Tree()
    sums, counts = [np.array([[1.0, 2.0, 90.0, 80.0]])], [np.array([[5.0, 4.0, 2.0, 1.0]])]
    assert tree.counted().tolist() == [0]
    tree.grow(ranges, [0], tree.completed(sums, []), tree.completed(counts, []))
    assert tree.counted().tolist() == [-1, 0]  # the right node has 3 rows, the left one 9
    assert tree.completed([np.array([[0.0, 0.0, 90.0, 80.0]])], sums)[0].tolist() == [[1, 2, 0, 0], [0, 0, 90, 80]]
