"""Audits and reports against direct pandas computations from the independent tables."""

from datetime import datetime

import pandas as pd
import pytest

from footfall.functions.flags import CUISINE_KEYWORDS
from footfall.plans import audits, jobs, reports
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _matched_complete(folder):
    feed = brute.read(folder, "review_feed")
    cand = brute.candidates(folder)
    m = feed[feed["business_id"].isin(set(cand["business_id"]))]
    m = m[m["review_id"].notna() & m["business_id"].notna() & m["date"].notna()].copy()
    m["day"] = [datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date() for t in m["date"]]
    return m


def test_business_key_violations(spark, folder):
    c = brute.candidates(folder)
    fields = ["name", "latitude", "longitude", "stars", "review_count", "categories"]
    rows = []
    for bid, g in c.groupby("business_id"):
        if len(g) > 1:
            rows.append({"business_id": bid, "line_count": len(g), "first_line_no": int(g["line_no"].min()),
                         "versions": len(g[fields].drop_duplicates())})
    exp = pd.DataFrame(rows, columns=["business_id", "line_count", "first_line_no", "versions"])
    assert_same(audits.business_key_violations(spark, folder).toPandas(), exp, ["business_id"])


def test_business_null_profile(spark, folder):
    rec = brute.business_records(folder)
    exp = pd.DataFrame([{"column_name": f, "null_count": int(rec[f].isna().sum())} for f, _ in brute.FIELDS])
    assert_same(audits.business_null_profile(spark, folder).toPandas(), exp, ["column_name"])


def test_duplicates_and_years(spark, folder):
    m = _matched_complete(folder)
    in_years = m[[2013 <= d.year <= 2019 for d in m["day"]]]
    got = audits.review_duplicate_count(spark, folder).first()
    assert (got.rows_before, got.rows_after) == (len(in_years), in_years["review_id"].nunique())
    assert got.duplicates_removed == got.rows_before - got.rows_after
    per_year = m.groupby([d.year for d in m["day"]]).size().rename("review_rows").rename_axis("year").reset_index()
    assert_same(reports.reviews_per_year(spark, folder).toPandas(), per_year, ["year"])


def test_source_date_ranges_and_sanity(spark, folder):
    m = _matched_complete(folder)
    clean = brute.cleaned_reviews(folder)
    wx = brute.daily_weather(folder)
    feats = brute.features(folder)
    exp = pd.DataFrame([
        {"source": "reviews_before_year_filter", "first_date": m["day"].min(), "last_date": m["day"].max()},
        {"source": "reviews_clean", "first_date": clean["date"].min(), "last_date": clean["date"].max()},
        {"source": "weather", "first_date": wx["weather_date"].min(), "last_date": wx["weather_date"].max()},
        {"source": "features", "first_date": feats["date"].min(), "last_date": feats["date"].max()},
    ])
    assert_same(audits.source_date_ranges(spark, folder).toPandas(), exp, ["source"])
    s = audits.feature_sanity_report(spark, folder).first().asDict()
    assert s == {
        "total_restaurants": len(brute.active_restaurants(folder)), "total_reviews": len(clean),
        "total_daily_demand_rows": len(brute.daily_counts(folder)), "total_feature_rows": len(feats),
        "restaurants_in_features": feats["business_id"].nunique(), "start_date": feats["date"].min(),
        "end_date": feats["date"].max(), "rows_missing_weather": int(feats["temp_avg"].isna().sum()),
        "rows_with_holidays": int((feats["is_holiday"] == 1).sum()),
    }


def test_calendar_and_cuisine_flags(spark, folder):
    feats = brute.features(folder)
    cal = feats[["date", "day_of_week", "day_of_month", "day_name", "month", "year", "is_weekend", "season",
                 "is_holiday"]].drop_duplicates().rename(columns={"date": "calendar_date"})
    assert_same(jobs.observed_calendar(spark, folder).toPandas(), cal, ["calendar_date"])
    rest = brute.active_restaurants(folder)
    flags = rest[["business_id", "categories"]].copy()
    for col, word in CUISINE_KEYWORDS:
        flags[col] = [int(word.lower() in c.lower()) for c in flags["categories"]]
    assert_same(jobs.restaurant_cuisine_flags(spark, folder).toPandas(), flags, ["business_id"])


def test_weekly_reports(spark, folder):
    w = brute.weekly(brute.features(folder))
    cols = [c for c in w.columns]
    drop = pd.DataFrame([{"column_name": c, "null_rows": int(w[c].isna().sum())} for c in cols]
                        + [{"column_name": "any_column", "null_rows": int(w.isna().any(axis=1).sum())}])
    assert_same(reports.weekly_drop_profile(spark, folder).toPandas(), drop, ["column_name"])
    rows = []
    for col, _ in CUISINE_KEYWORDS:
        sub = w[w[col] == 1]
        for year, g in sub.groupby("year"):
            rows.append({"cuisine": col[len("cuisine_"):], "year": year, "restaurants": g["business_id"].nunique(),
                         "weekly_rows": len(g), "total_reviews": int(g["weekly_review_count"].sum()),
                         "mean_weekly_review_count": g["weekly_review_count"].sum() / len(g)})
    exp = pd.DataFrame(rows, columns=["cuisine", "year", "restaurants", "weekly_rows", "total_reviews",
                                      "mean_weekly_review_count"])
    assert_same(reports.cuisine_weekly_demand(spark, folder).toPandas(), exp, ["cuisine", "year"])


def test_model_input_rows(spark, folder):
    w = brute.weekly(brute.features(folder)).dropna()
    w = w[w["year"] <= 2019].copy()
    w["split"] = ["train" if y < 2019 else "test" for y in w["year"]]
    w["label"] = w["weekly_review_count"].astype(float)
    for season in ("spring", "summer", "winter"):
        w[f"season_{season}"] = (w["season"] == season).astype(int)
    got = jobs.model_input_rows(spark, folder).toPandas()
    assert_same(got, w[list(got.columns)], ["business_id", "year", "week"])


def test_review_reports(spark, folder):
    clean = brute.cleaned_reviews(folder)
    monthly = clean.assign(year=[d.year for d in clean["date"]], month=[d.month for d in clean["date"]]).groupby(
        ["year", "month"]).agg(reviews=("review_id", "size"), restaurants=("business_id", "nunique"),
                               reviewers=("user_id", "nunique")).reset_index()
    assert_same(reports.monthly_demand_trend(spark, folder).toPandas(), monthly, ["year", "month"])
    per = clean.groupby("business_id").agg(cleaned_reviews=("review_id", "size"),
                                           active_days=("date", "nunique")).reset_index()
    per = per.sort_values(["cleaned_reviews", "business_id"], ascending=[False, True]).head(20)
    per["rank"] = range(1, len(per) + 1)
    per["share"] = per["cleaned_reviews"] / len(clean)
    per = per.merge(brute.active_restaurants(folder)[["business_id", "name"]], on="business_id")
    assert_same(reports.restaurant_review_leaders(spark, folder).toPandas(), per, ["rank"],
                columns=["rank", "business_id", "name", "cleaned_reviews", "share", "active_days"])
    feats = brute.features(folder)
    hol = feats.groupby("is_holiday").agg(daily_rows=("date", "size"), total_reviews=("daily_review_count", "sum"),
                                         restaurants=("business_id", "nunique")).reset_index()
    hol["mean_daily_review_count"] = hol["total_reviews"] / hol["daily_rows"]
    assert_same(reports.holiday_demand_comparison(spark, folder).toPandas(), hol, ["is_holiday"])


def test_review_orphans(spark, folder):
    feed = brute.read(folder, "review_feed")
    known = set(brute.business_records(folder)["business_id"].dropna())
    f = feed[feed["business_id"].notna() & ~feed["business_id"].isin(known)]
    exp = f.groupby("business_id").size().rename("review_rows").reset_index()
    assert_same(audits.review_orphans(spark, folder).toPandas(), exp, ["business_id"])
