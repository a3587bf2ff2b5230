"""The forecast frame against a day-by-day count, and forecasts that do not look ahead."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.plans import forecast
from tests import brute
from tests.compare import assert_same


def weeks_of(folder, first_after, last):
    """Weekly rows counted from single days."""
    daily, out = brute.daily_counts(folder), []
    weather = {w.weather_date: w for w in brute.daily_weather(folder).itertuples()}
    for place, rows in daily.groupby("business_id"):
        counts = dict(zip(rows["date"], rows["daily_review_count"]))

        def total(start, days, counts=counts):
            return sum(counts.get(start + timedelta(i), 0) for i in range(days))

        monday = first_after(min(counts))
        while monday <= last:
            days = [monday + timedelta(i) for i in range(7)]
            seen = [weather[d] for d in days if d in weather]
            out.append((place, monday, *monday.isocalendar()[:2], total(monday, 7), *[total(monday - timedelta(n), n) for n in (7, 14, 30)],
                        float(np.mean([w.temp_avg for w in seen])) if seen else None, sum(w.precipitation for w in seen) if seen else None,
                        sum(w.precipitation > 0 for w in seen) if seen else None, sum((d.month, d.day) in brute.HOLIDAYS for d in days)))
            monday += timedelta(7)
    return pd.DataFrame(out, columns=forecast.FRAME_COLUMNS)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_frame_equals_a_count_of_days(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected = weeks_of(folder, lambda first: first + timedelta(7 - first.weekday()), date(2019, 12, 23))
    got = forecast.forecast_frame_job(spark, folder).toPandas()
    assert_same(got, expected, ["business_id", "week_start"])
    for _, rows in got.sort_values("week_start").groupby("business_id"):
        assert list(rows["reviews_prev_7_days"])[1:] == list(rows["review_count"])[:-1]


def test_backtest_and_next_week(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tested, backtest = [], forecast.backtest
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecast, "backtest", lambda study, rows, year: tested.append(year) or backtest(study, rows, year))
        forecast.next_week_forecast_job(spark, folder)
    assert set(tested) <= {2019}  # the scores of the last year choose the model
    scores = forecast.forecast_backtest_job(spark, folder).toPandas()
    frame = forecast.forecast_frame_job(spark, folder).toPandas().dropna()
    flags = brute.active_restaurants(folder).set_index("business_id")["categories"]
    cuisines = np.array([[word in flags[b].lower() for _, word in brute.CUISINES] for b in frame["business_id"]], float)
    inputs = np.column_stack([np.ones(len(frame)), frame[["week", *forecast.PAST, *forecast.WEEK_COLUMNS]].astype(float), cuisines])
    for year in (2017, 2018, 2019):
        train, test = (frame["year"] < year).to_numpy(), (frame["year"] == year).to_numpy()
        label = frame["review_count"].to_numpy(float)
        weights = np.linalg.lstsq(inputs[train], label[train], rcond=None)[0]
        guesses = {"last_week": frame["reviews_prev_7_days"].to_numpy(float)[test], "linear": inputs[test] @ weights}
        mine = scores[scores["test_year"] == year].set_index("model")
        assert set(mine.index) == set(forecast.MODELS)
        assert (mine["train_rows"] == train.sum()).all() and (mine["test_rows"] == test.sum()).all()
        assert list(mine["beats_last_week"]) == list(mine["mae"] < mine.loc["last_week", "mae"])
        for model, guess in guesses.items():
            error = guess - label[test]
            r2 = 1 - (error**2).sum() / ((label[test] - label[test].mean()) ** 2).sum()
            assert mine.loc[model, ["mae", "rmse", "r2"]].tolist() == pytest.approx(
                [abs(error).mean(), (error**2).mean() ** 0.5, r2], rel=1e-5 if model == "linear" else 1e-9)

    coming = forecast.next_week_forecast_job(spark, folder).toPandas()
    last = scores[scores["test_year"] == 2019].set_index("model")["mae"]
    assert set(coming["model"]) == {last.idxmin()} and set(coming["week_start"]) == {date(2019, 12, 30)}
    expected = weeks_of(folder, lambda first: date(2019, 12, 30), date(2019, 12, 30))
    assert_same(coming, expected, ["business_id"], columns=["business_id", "week_start", "reviews_prev_7_days"])
    assert coming["predicted"].notna().all()


def test_ties_and_missing_scores_choose_the_simpler_model(spark):
    scores = spark.createDataFrame([(2019, "forest", 1.0), (2019, "linear", 1.0), (2018, "boosted", 0.1)], "test_year int, model string, mae double")
    assert forecast.best_model(scores, 2019) == "linear"
    assert forecast.best_model(scores, 2017) == "last_week"
