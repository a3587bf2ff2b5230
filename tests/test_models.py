"""Model fits: least-squares optimality, prediction bounds, importances, metrics, planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.config import StudyConfig
from footfall.plans import jobs, reports
from footfall.plans.modeling import MODEL_INPUTS, fit_models, regression_metrics
from footfall.plans.study import Study


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_linear_is_least_squares(spark, folder):
    s = Study.of(spark, folder)
    run = s.model_run
    train = run.design.where(F.col("split") == "train")
    pdf = run.models["linear"].transform(train).select("label", "prediction", "features").toPandas()
    x = np.column_stack([np.ones(len(pdf)), np.vstack([v.toArray() for v in pdf["features"]])])
    assert x.shape[1] == len(MODEL_INPUTS) + 1
    y = pdf["label"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(((x @ beta - y) ** 2).sum())
    got = float(((pdf["prediction"] - y) ** 2).sum())
    assert got <= best * (1 + 1e-6) + 1e-6


def test_predictions_metrics_and_winner(spark, folder):
    s = Study.of(spark, folder)
    train_labels = s.model_run.design.where(F.col("split") == "train").agg(F.min("label"), F.max("label")).first()
    forest = jobs.forest_test_predictions(spark, folder).toPandas()
    assert forest["predicted"].between(train_labels[0], train_labels[1]).all()
    metrics = {r.model: r for r in jobs.model_comparison_job(spark, folder).collect()}
    for name, q in (("linear", jobs.linear_test_predictions), ("forest", jobs.forest_test_predictions),
                    ("boosted", jobs.boosted_test_predictions)):
        p = q(spark, folder).toPandas()
        e = p["predicted"] - p["actual"]
        sst = ((p["actual"] - p["actual"].mean()) ** 2).sum()
        assert metrics[name].test_rows == len(p) == metrics["linear"].test_rows
        assert metrics[name].mae == pytest.approx(e.abs().mean())
        assert metrics[name].rmse == pytest.approx(np.sqrt((e ** 2).mean()))
        assert metrics[name].r2 == pytest.approx(1 - (e ** 2).sum() / sst)
    best = max(metrics.values(), key=lambda r: r.r2)
    assert [r.model for r in metrics.values() if r.is_winner] == [best.model]
    assert jobs.winning_model(spark, folder).first().model == best.model


def test_importances(spark, folder):
    for q in (jobs.boosted_feature_importances, jobs.forest_feature_importances):
        imp = q(spark, folder).toPandas()
        assert list(imp["feature"]) == list(MODEL_INPUTS)
        assert (imp["importance"] >= 0).all() and imp["importance"].sum() == pytest.approx(1.0)
    top = reports.top_importance_features(spark, folder).toPandas()
    assert sorted(top.groupby("model").size().to_dict().items()) == [("boosted", 15), ("forest", 15)]
    for _, grp in top.groupby("model"):
        assert list(grp.sort_values("rank")["importance"]) == sorted(grp["importance"], reverse=True)


def test_planted_signal_is_recovered(spark):
    # Made-up weekly rows: the label is three times last week's count plus a little noise.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1500):
        prev = int(rng.integers(0, 20))
        year = 2016 + i % 4
        feats = {c: 0 for c in MODEL_INPUTS}
        feats.update(week=1 + i % 52, month=1 + i % 12, year=year, prev_week_review_count=prev,
                     moving_avg_14_day=float(rng.random()), moving_avg_30_day=float(rng.random()),
                     temp_max=50.0, temp_avg=40.0, temp_min=30.0, precipitation=0.0, restaurant_stars=4.0,
                     avg_nearby_stars=3.5)
        label = 3.0 * prev + float(rng.normal(0, 0.5))
        rows.append({"business_id": f"b{i % 50}", "split": "train" if year < 2019 else "test", "label": label,
                     **{c: (float(v) if isinstance(v, float) else int(v)) for c, v in feats.items()}})
    design = spark.createDataFrame(rows)
    run = fit_models(design, StudyConfig())
    assert run.predictions("linear").count() == run.test_rows
    assert set(run.models) == {"linear"}  # what a report does not ask for is not fitted
    scored = run.all_scored().withColumn("actual", F.col("actual").cast("double"))
    r2 = {r.model: r.r2 for r in regression_metrics(scored).collect()}
    assert r2["linear"] > 0.95 and r2["forest"] > 0.8 and r2["boosted"] > 0.8
    imp = dict(run.importances("boosted"))
    assert max(imp, key=imp.get) == "prev_week_review_count"


def test_stored_rows_hold_each_input_once(spark, folder):
    columns = Study.of(spark, folder).model_run.design.columns
    assert sorted(columns) == ["business_id", "features", "has_precipitation", "label", "month", "split", "week", "year"]
