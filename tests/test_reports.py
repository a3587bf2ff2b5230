"""Reports against direct pandas computations over the same study tables."""

import pytest

from footfall.plans import jobs, reports
from footfall.plans.study import Study
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_reviewer_concentration(spark, folder):
    r = brute.cleaned_reviews(folder)
    per = r.groupby("user_id").agg(cleaned_reviews=("review_id", "size"), restaurants=("business_id", "nunique"),
                                   active_days=("date", "nunique")).reset_index()
    per = per.sort_values(["cleaned_reviews", "user_id"], ascending=[False, True]).head(20)
    per["rank"] = range(1, len(per) + 1)
    per["share"] = per["cleaned_reviews"] / len(r)
    assert_same(reports.reviewer_concentration(spark, folder).toPandas(), per, ["rank"],
                columns=["rank", "user_id", "cleaned_reviews", "share", "restaurants", "active_days"])


def test_competition_demand_profile(spark, folder):
    w = brute.weekly(brute.features(folder))
    w = w[w["nearby_restaurant_count"].notna()].copy()
    bands = [("none", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, 10**9)]
    w["band"] = [next(b for b, lo, hi in bands if lo <= n <= hi) for n in w["nearby_restaurant_count"]]
    exp = w.groupby("band").agg(restaurants=("business_id", "nunique"), weekly_rows=("week", "size"),
                                total_reviews=("weekly_review_count", "sum"),
                                mean_nearby_stars=("avg_nearby_stars", "mean")).reset_index()
    exp["mean_weekly_review_count"] = exp["total_reviews"] / exp["weekly_rows"]
    got = reports.competition_demand_profile(spark, folder).toPandas()
    assert_same(got, exp, ["band"], columns=list(exp.columns))


def test_demand_profiles_sum_to_totals(spark, folder):
    f = Study.of(spark, folder).daily_features.toPandas()
    total = int(f["daily_review_count"].sum())
    for q in (reports.weekday_demand_profile, reports.holiday_demand_comparison, reports.weather_condition_demand):
        df = q(spark, folder).toPandas()
        assert int(df["total_reviews"].sum()) == total and int(df["daily_rows"].sum()) == len(f)
    wk = reports.weekday_demand_profile(spark, folder).toPandas().set_index("day_of_week")
    exp = f.groupby("day_of_week")["daily_review_count"].mean()
    assert (wk["mean_daily_review_count"] - exp).abs().max() < 1e-12


def test_split_sizes_and_stage_counts(spark, folder):
    w = brute.weekly(brute.features(folder)).dropna()
    sizes = {r.split: (r.weekly_rows, r.restaurants) for r in reports.split_sizes(spark, folder).collect()}
    for split, rows in (("train", w[w.year < 2019]), ("test", w[w.year == 2019]), ("neither", w[w.year > 2019])):
        assert sizes[split] == (len(rows), rows["business_id"].nunique())
    stages = {r.stage: r.row_count for r in jobs.prep_stage_counts(Study.of(spark, folder)).collect()}
    feed = brute.read(folder, "review_feed")
    cand = brute.candidates(folder)
    matched = feed[feed["business_id"].isin(set(cand["business_id"]))]
    complete = matched[matched["review_id"].notna() & matched["business_id"].notna() & matched["date"].notna()]
    in_years = complete[[2013 <= int(d[:4]) <= 2019 for d in complete["date"]]]
    wx = brute.weather_rows(folder)
    expected = {
        "business_lines_read": len(brute.read(folder, "business_lines")),
        "business_records": len(brute.business_records(folder)),
        "restaurants_selected": len(cand),
        "reviews_read": len(feed),
        "reviews_of_candidates": len(matched),
        "reviews_complete": len(complete),
        "reviews_in_years": len(in_years),
        "reviews_deduplicated": in_years["review_id"].nunique(),
        "reviews_active": len(brute.cleaned_reviews(folder)),
        "restaurants_active": len(brute.active_restaurants(folder)),
        "daily_demand_rows": len(brute.daily_counts(folder)),
        "weather_rows_read": len(wx),
        "weather_rows_complete": int((wx["time"].notna() & wx["temperature_2m_mean"].notna()
                                      & wx["precipitation_sum"].notna()).sum()),
        "weather_days": len(brute.daily_weather(folder)),
    }
    assert stages == expected


def test_label_summaries(spark, folder):
    w = brute.weekly(brute.features(folder)).dropna()
    y = w["weekly_review_count"].astype(float)
    s = reports.weekly_label_summary(spark, folder).first()
    assert s.n == len(y) and s.mean == pytest.approx(y.mean()) and s.std == pytest.approx(y.std(ddof=1))
    assert (s.q25, s.q50, s.q75) == tuple(pytest.approx(v) for v in y.quantile([0.25, 0.5, 0.75]))
    a = reports.approx_weekly_label_quartiles(spark, folder).first()
    ranked = sorted(y)
    for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
        ranks = [i + 1 for i, v in enumerate(ranked) if v == q]
        assert ranks and min(abs(r - p * len(y)) for r in ranks) <= 0.01 * len(y) + 1


def test_top_localities(spark, folder):
    rec = brute.business_records(folder)
    rec = rec[[isinstance(c, str) and "Restaurants" in c for c in rec["categories"]]]
    rec = rec[rec["city"].notna() & rec["state"].notna()]
    exp = rec.groupby(["city", "state"]).size().rename("restaurant_lines").reset_index()
    exp = exp.sort_values(["restaurant_lines", "city", "state"], ascending=[False, True, True]).head(20)
    exp["rank"] = range(1, len(exp) + 1)
    assert_same(reports.top_localities(spark, folder).toPandas(), exp, ["rank"])


def test_late_deliveries_against_rolling_median(spark, folder):
    from datetime import date, datetime

    import numpy as np

    feed = brute.read(folder, "review_feed")
    feed = feed[feed["file_pos"].notna() & feed["date"].notna()].drop_duplicates("file_pos").sort_values("file_pos")
    epoch = date(1970, 1, 1)
    days = {int(p): (datetime.strptime(d, "%Y-%m-%d %H:%M:%S").date() - epoch).days
            for p, d in zip(feed["file_pos"], feed["date"])}
    positions = sorted(days)
    expected = {}
    for i, p in enumerate(positions):
        prev = [days[q] for q in positions[max(0, i - 400):i] if p - 300 <= q < p]
        expected[p] = bool(prev) and days[p] < np.percentile(prev, 50) - 365
    df = spark.read.parquet(f"{folder}/review_feed.parquet")
    # Small blocks, so most windows straddle a block edge.
    got = {r.file_pos: r.is_late for r in reports.late_deliveries(df, 300, 365, 1000).collect()}
    assert got == expected and any(expected.values())
    profile = reports.late_delivery_profile(spark, folder).toPandas()
    assert profile["deliveries"].sum() == len(positions)
