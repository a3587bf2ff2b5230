"""The study tables against an independent single-machine computation.

Runs on the small sf0.01 folder and on the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

import pytest

from footfall.plans import jobs
from footfall.plans.localities import all_locality_features_job
from footfall.plans.study import Study
from tests import brute
from tests.compare import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_business_records(spark, folder):
    actual = jobs.business_records(spark, folder).toPandas()
    assert_same(actual, brute.business_records(folder), ["line_no"])


def test_line_kinds(spark, folder):
    row = jobs.malformed_business_lines(spark, folder).first().asDict()
    kinds = brute.line_kinds(folder)
    assert row == {"valid_lines": kinds["valid"], "blank_lines": kinds["blank"], "malformed_lines": kinds["malformed"]}


def test_candidates(spark, folder):
    actual = jobs.candidate_restaurants(spark, folder).toPandas()
    assert_same(actual, brute.candidates(folder), ["line_no"])


def test_cleaned_reviews(spark, folder):
    actual = jobs.cleaned_reviews(spark, folder).toPandas()
    assert_same(actual, brute.cleaned_reviews(folder), ["review_id"])


def test_active_restaurants(spark, folder):
    actual = jobs.active_restaurants(spark, folder).toPandas()
    assert_same(actual, brute.active_restaurants(folder), ["business_id"])


def test_daily_counts(spark, folder):
    actual = jobs.daily_review_counts(spark, folder).toPandas()
    expected = brute.daily_counts(folder)
    assert_same(actual, expected, ["business_id", "date"])
    assert actual["daily_review_count"].sum() == len(brute.cleaned_reviews(folder))


def test_weather_rows(spark, folder):
    actual = jobs.weather_rows(spark, folder).toPandas()
    assert_same(actual, brute.weather_rows(folder), ["file_name", "line_no"])


def test_daily_weather(spark, folder):
    actual = jobs.daily_weather(spark, folder).toPandas()
    assert_same(actual, brute.daily_weather(folder), ["weather_date"])


def test_competition(spark, folder):
    actual = jobs.competition_stats(spark, folder).toPandas()
    expected = brute.competition(brute.active_restaurants(folder))
    assert_same(actual, expected, ["business_id"])


def test_neighbor_pairs_count_matches_stats(spark, folder):
    pairs = jobs.box_neighbor_pairs(spark, folder).toPandas()
    stats = jobs.competition_stats(spark, folder).toPandas()
    per = pairs.groupby("business_id").size().to_dict()
    nonzero = {r.business_id: r.nearby_restaurant_count for r in stats.itertuples() if r.nearby_restaurant_count}
    assert per == nonzero


def test_trailing_features(spark, folder):
    actual = jobs.trailing_demand_features(spark, folder).toPandas()
    expected = brute.trailing(brute.daily_counts(folder))
    assert_same(actual, expected, ["business_id", "date"])


def test_daily_features(spark, folder):
    s = Study.of(spark, folder)
    actual = s.daily_features.toPandas()
    expected = brute.features(folder)
    assert list(actual.columns)[:3] == ["business_id", "date", "daily_review_count"]
    assert len(actual.columns) == 51
    assert_same(actual, expected, ["business_id", "date"], columns=[c for c in expected.columns])


def test_weekly_rollup(spark, folder):
    actual = jobs.weekly_rollup_before_drop(spark, folder).toPandas()
    expected = brute.weekly(brute.features(folder))
    assert_same(actual, expected, ["business_id", "year", "week"])
    assert actual["weekly_review_count"].sum() == len(brute.cleaned_reviews(folder))


def test_all_locality_daily_demand(spark, folder):
    _, expected = brute.all_locality(folder)
    actual = jobs.all_locality_daily_demand(spark, folder).toPandas()
    assert_same(actual, expected, ["business_id", "date"])


def test_all_locality_features(spark, folder):
    actual = all_locality_features_job(spark, folder).toPandas()
    assert len(actual.columns) == 53
    assert_same(actual, brute.all_locality_features(folder), ["business_id", "date"], columns=list(actual.columns))


def test_all_restaurant_neighbor_stats(spark, folder):
    first, _ = brute.all_locality(folder)
    expected = brute.competition(first).merge(first[["business_id", "city", "state"]], on="business_id")
    actual = jobs.all_restaurant_neighbor_stats(spark, folder).toPandas()
    assert_same(actual, expected, ["business_id"])
