"""Hand-worked cases on small rows built by the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.functions import calendar as cal
from footfall.functions.flags import CUISINE_COLUMNS, keyword_flags, weather_flags
from footfall.operators.ordering import first_rows_in_order
from footfall.operators.panel import rollup, with_trailing_features
from footfall.operators.quality import describe
from footfall.operators.spatial import box_neighbor_pairs, neighbor_stats
from footfall.plans import audits, jobs
from footfall.plans.modeling import regression_metrics
from footfall.sources.business import classify_lines, parse_business_records
from tests.fixtures import business_line, review, write_inputs


def test_dirty_json_lines(spark):
    # Made-up export lines covering each way a line can be dirty.
    lines = [
        b'{"business_id":"a"}',
        b"",
        b"   \t\r",
        b'{"business_id":"b","stars":',
        b'{"business_id":"c\xff"}',
        b"{'business_id':'d'}",
        b'{"business_id":"e"} junk',
        b'{"business_id":"f"}{"business_id":"g"}',
        b"\xef\xbb\xbf",
        b'\xef\xbb\xbf{"business_id":"h"}',
        b'  {"business_id":"i","business_id":"j","review_count":"39","stars":4} \r',
        b'[{"business_id":"k"}]',
        b'{"business_id":"l","stars":NaN}',
        b'{"business_id":"m","review_count":8.0,"latitude":40,"name":true}',
    ]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line binary")
    kinds = {r.line_no: r.line_kind for r in classify_lines(df).select("line_no", "line_kind").collect()}
    assert kinds == {1: "valid", 2: "blank", 3: "blank", 4: "malformed", 5: "valid", 6: "malformed",
                     7: "malformed", 8: "malformed", 9: "malformed", 10: "malformed", 11: "valid",
                     12: "malformed", 13: "malformed", 14: "valid"}
    recs = {r.line_no: r for r in parse_business_records(df).collect()}
    assert recs[5].business_id == "c�"
    assert recs[11].business_id == "j" and recs[11].review_count is None and recs[11].stars == 4.0
    assert recs[14].review_count is None and recs[14].latitude == 40.0 and recs[14].name is None


def _points(spark):
    rows = [("A", 39.950, -75.160, 4.0), ("B", 39.957, -75.153, 3.0), ("C", 39.950, -75.160, 5.0),
            ("D", 39.958, -75.160, 2.5), ("E", 40.100, -75.000, 4.5), ("F", None, None, 3.5)]
    return spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double")


def test_neighbor_stats(spark):
    got = {r.business_id: (r.nearby_restaurant_count, r.avg_nearby_stars)
           for r in neighbor_stats(_points(spark)).collect()}
    assert got == {"A": (2, 4.0), "B": (3, 3.833), "C": (2, 3.5), "D": (1, 3.0), "E": (0, None), "F": (0, None)}


def test_neighbor_pairs_and_plan(spark):
    pairs = box_neighbor_pairs(_points(spark))
    got = sorted((r.business_id, r.neighbor_id) for r in pairs.collect())
    assert got == sorted([("A", "B"), ("A", "C"), ("B", "A"), ("B", "C"), ("B", "D"), ("C", "A"), ("C", "B"),
                          ("D", "B")])
    plan = neighbor_stats(_points(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_shared_location_counts_each_other(spark):
    rows = [(f"s{i}", 39.9, -75.1, 1.0 + (i % 2)) for i in range(5)] + [("t", 39.9 + 0.00724, -75.1, None)]
    df = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double")
    got = {r.business_id: (r.nearby_restaurant_count, r.avg_nearby_stars) for r in neighbor_stats(df).collect()}
    inside = 39.9 + 0.00724 <= 39.9 + 0.00724
    assert got["s0"] == (4 + int(inside), round(sum([2.0, 1.0, 2.0, 1.0]) / 4, 3))
    assert got["t"][0] == 5


def test_cleaning_boundaries(spark, scratch_dir):
    # Made-up restaurants: one at the year edges, one with nine reviews, one with a repeated id.
    lines = [business_line("edge"), business_line("nine"), business_line("dup"),
             business_line("lower", categories="restaurants"), business_line("none", categories=None)]
    reviews, pos = [], 0

    def add(rid, bid, d):
        nonlocal pos
        pos += 1
        reviews.append(review(rid, bid, d, pos))

    for i, d in enumerate(["2012-12-31 23:59:59", "2013-01-01 00:00:00", "2019-12-31 12:00:00",
                           "2020-01-01 00:00:00"]):
        add(f"e{i}", "edge", d)
    add("moved", "edge", "2012-06-01 10:00:00")
    for i in range(8):
        add(f"x{i}", "edge", "2015-03-03 10:00:00")
    add("moved", "edge", "2014-06-01 10:00:00")
    for i in range(9):
        add(f"n{i}", "nine", "2016-01-01 10:00:00")
    for i in range(9):
        add(f"d{i}", "dup", "2016-01-01 10:00:00")
    add("d0", "dup", "2016-01-02 10:00:00")
    for i in range(12):
        add(f"l{i}", "lower", "2016-01-01 10:00:00")
    write_inputs(scratch_dir, lines, reviews)
    cand = {r.business_id for r in jobs.candidate_restaurants(spark, scratch_dir).collect()}
    assert cand == {"edge", "nine", "dup"}
    cleaned = {r.review_id: r for r in jobs.cleaned_reviews(spark, scratch_dir).collect()}
    assert set(cleaned) == {"e1", "e2", "moved", *[f"x{i}" for i in range(8)]}
    assert cleaned["moved"].date == date(2014, 6, 1)
    assert {r.business_id for r in jobs.active_restaurants(spark, scratch_dir).collect()} == {"edge"}


def test_unparseable_kept_date_fails(spark, scratch_dir):
    # Made-up rows; the impossible date on a non-candidate business is corrupted on purpose.
    lines = [business_line("p"), business_line("q", city="Camden")]
    reviews = [review(f"r{i}", "p", "2016-01-01 10:00:00", i) for i in range(10)]
    reviews.append(review("bad-other", "q", "2016-13-45 99:00:00", 50))
    write_inputs(scratch_dir, lines, reviews)
    # A bad date on a row the cleaning drops anyway does not fail the job.
    assert jobs.cleaned_reviews(spark, scratch_dir).count() == 10
    bad = [r.file_pos for r in audits.unparseable_review_dates(spark, scratch_dir).collect()]
    assert bad == [50]


def test_unparseable_kept_date_raises(spark, scratch_dir):
    # Made-up rows; February 30 is corrupted on purpose.
    lines = [business_line("p")]
    reviews = [review(f"r{i}", "p", "2016-01-01 10:00:00", i) for i in range(10)]
    reviews.append(review("bad", "p", "2016-02-30 10:00:00", 50))
    write_inputs(scratch_dir, lines, reviews)
    with pytest.raises(Exception, match="does not parse"):
        jobs.cleaned_reviews(spark, scratch_dir).collect()


def test_calendar_and_flags(spark):
    df = spark.createDataFrame([(date(2019, 12, 29),), (date(2019, 11, 23),), (date(2019, 11, 28),),
                                (date(2019, 7, 4),), (date(2018, 12, 31),), (date(2019, 12, 30),)], "d date")
    rows = df.select(
        "d", *[c.alias(n) for n, c in cal.calendar_columns("d").items()],
        cal.iso_year("d").alias("iy"), cal.iso_week("d").alias("iw"),
    ).collect()
    got = {r.d: r for r in rows}
    assert got[date(2019, 12, 29)].day_of_week == 0 and got[date(2019, 12, 29)].day_name == "Sunday"
    assert got[date(2019, 12, 29)].is_weekend == 1
    assert [got[date(2019, 11, d)].is_holiday for d in (23, 28)] == [1, 0]
    assert got[date(2019, 7, 4)].is_holiday == 0 and got[date(2019, 7, 4)].season == "summer"
    assert (got[date(2018, 12, 31)].iy, got[date(2018, 12, 31)].iw) == (2019, 1)
    assert got[date(2019, 12, 30)].iy == 2020
    wx = spark.createDataFrame([(0.0, 31.9), (0.1, 32.0), (0.11, None), (None, 40.0)], "p double, t double")
    flags = [tuple(r) for r in wx.select(*[c for c in weather_flags("p", "t").values()]).collect()]
    assert flags == [(0, 0, 1), (1, 0, 0), (1, 1, 0), (0, 0, 0)]
    cats = spark.createDataFrame([("Food Delivery Services, pizza",), ("",)], "c string")
    got = cats.select(*[c.alias(n) for n, c in keyword_flags("c").items()]).collect()
    on = {n for n in CUISINE_COLUMNS if got[0][n] == 1}
    assert on == {"cuisine_deli", "cuisine_pizza"} and all(got[1][n] == 0 for n in CUISINE_COLUMNS)


def test_sparse_panel(spark):
    days = [("2018-12-24", 2), ("2018-12-25", 1), ("2018-12-31", 3), ("2019-01-01", 1), ("2019-02-28", 1),
            ("2019-03-01", 2), ("2019-12-30", 1)]
    df = spark.createDataFrame([("r", date.fromisoformat(d), c) for d, c in days],
                               "business_id string, date date, daily_review_count bigint")
    t = {r.date.isoformat(): r for r in with_trailing_features(df).collect()}
    assert [t[d].previous_day_review_count for d, _ in days] == [None, 2, 1, 3, 1, 1, 2]
    assert [t[d].moving_avg_7_day for d, _ in days] == [None, 2.0, 1.5, 2.0, 1.75, 1.6, 1.667]
    assert all(t[d].moving_avg_7_day == t[d].moving_avg_30_day for d, _ in days)
    feats = with_trailing_features(df).withColumns(cal.calendar_columns("date"))
    spec = [("weekly_review_count", "sum", "daily_review_count", "bigint"), ("month", "earliest", "month", "int"),
            ("season", "mode", "season", "string"), ("num_holiday_days", "sum", "is_holiday", "bigint"),
            ("m14", "mean", "moving_avg_14_day", "double")]
    keys = [F.col("business_id"), cal.iso_year("date").alias("year"), cal.iso_week("date").alias("week")]
    w = {(r.year, r.week): r for r in rollup(feats, keys, spec).collect()}
    assert (w[(2018, 52)].weekly_review_count, w[(2018, 52)].month, w[(2018, 52)].num_holiday_days) == (3, 12, 1)
    assert (w[(2019, 1)].weekly_review_count, w[(2019, 1)].month, w[(2019, 1)].season) == (4, 12, "winter")
    assert w[(2019, 1)].m14 == pytest.approx(1.75)
    assert (w[(2019, 9)].weekly_review_count, w[(2019, 9)].month, w[(2019, 9)].season) == (3, 2, "spring")
    assert w[(2019, 9)].m14 == pytest.approx(1.675)
    assert (w[(2020, 1)].weekly_review_count, w[(2020, 1)].month) == (1, 12)


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("a", 61), ("a", 3), ("b", None)], "k string, v int")
    got = {r.k: r.m for r in df.groupBy("k").agg(F.mode("v", True).alias("m")).collect()}
    assert got == {"a": 3, "b": None}


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    r = describe(df, "v").first()
    assert (r.n, r.q25, r.q50, r.q75, r.min, r.max) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    one = describe(spark.createDataFrame([(5,)], "v int"), "v").first()
    assert one.std is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([("m", 1, 2.0), ("m", 2, 3.0), ("m", 3, 4.0), ("c", 2, 2.0), ("c", 2, 2.0),
                                ("d", 2, 3.0)], "model string, actual bigint, predicted double")
    got = {r.model: r for r in regression_metrics(df).collect()}
    assert (got["m"].mae, got["m"].rmse) == (1.0, 1.0) and got["m"].r2 == pytest.approx(-0.5)
    assert got["c"].r2 == 1.0 and got["d"].r2 == 0.0


def test_first_rows_in_order(spark):
    # Positions with gaps and a copied row; small buckets force several narrowing rounds.
    pos = [p * 3 for p in range(2000)] + [300]
    df = spark.createDataFrame([(p, f"row{p}") for p in pos], "pos bigint, v string")
    for n in (1, 101, 102, 1500, 5000):
        got = sorted(r.pos for r in first_rows_in_order(df, "pos", n, buckets=8, exact_rows=50).collect())
        assert got == sorted(pos)[:n]


def test_spread_semi_join_balances_hot_key(spark):
    from footfall.operators.skew import hot_keys, spread_semi_join

    # Made-up rows: key "h" holds half of them.
    rows = spark.createDataFrame([(f"r{i}", "h" if i % 2 else f"k{i % 40}") for i in range(4000)], "rid string, k string")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    keys = counts.where(F.col("k").isin("h", "k2", "k4", "nope")).select("k")
    hot = {r.k: r.spread for r in hot_keys(counts, "k", "n", 8).collect()}
    assert hot == {"h": 4}
    got = spread_semi_join(rows, keys, "k", counts, "n", "rid", partitions=8)
    expected = rows.join(keys, "k", "left_semi")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_neighbor_stats_dense_against_brute_force(spark):
    import random

    from tests import brute

    # Made-up dense points: a lattice spaced exactly half a box apart (so many
    # pairs sit exactly on the box edge), random points, co-located copies and
    # missing ratings.
    rng = random.Random(3)
    rows = []
    for i in range(12):
        for j in range(12):
            rows.append((f"g{i}-{j}", round(39.95 + i * 0.00362, 5), round(-75.16 + j * 0.00362, 5), 0.5 * rng.randint(2, 10)))
    for k in range(150):
        rows.append((f"r{k}", 39.95 + rng.random() * 0.04, -75.16 + rng.random() * 0.04,
                     None if k % 7 == 0 else 0.5 * rng.randint(2, 10)))
    for k in range(20):
        rows.append((f"c{k}", 39.96, -75.15, 3.0))
    rows.append(("none", None, -75.15, 4.0))
    df = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double")
    expected = brute.competition(df.toPandas())
    # Also with tiny blocks, so dense blocks are cut into sorted sub-ranges.
    for block_rows in (1_000_000, 7):
        got = {r.business_id: (r.nearby_restaurant_count, r.avg_nearby_stars)
               for r in neighbor_stats(df, block_rows=block_rows).collect()}
        for r in expected.itertuples():
            exp_mean = None if r.avg_nearby_stars != r.avg_nearby_stars else r.avg_nearby_stars
            assert got[r.business_id] == (r.nearby_restaurant_count, exp_mean), (block_rows, r.business_id)
    plan = neighbor_stats(df)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filter_active_with_and_without_spread(spark):
    from footfall.operators.cleaning import filter_active

    # Made-up events: key "h" dominates, "few" stays under the threshold.
    ev = spark.createDataFrame([(f"e{i}", "h" if i % 3 else f"k{i % 5}") for i in range(300)] + [("x", "few")],
                               "eid string, k string")
    ent = spark.createDataFrame([("h",), ("k0",), ("few",), ("none",)], "k string")
    plain = filter_active(ev, ent, "k", 10)
    spread = filter_active(ev, ent, "k", 10, spread_by="eid")
    assert sorted(tuple(r) for r in plain[0].collect()) == sorted(tuple(r) for r in spread[0].collect())
    assert sorted(r.k for r in plain[1].collect()) == ["h", "k0"] == sorted(r.k for r in spread[1].collect())
    assert plain[0].where("k = 'few'").count() == 0


def test_one_hot(spark):
    from footfall.functions.encoding import category_levels, one_hot

    df = spark.createDataFrame([("winter",), ("fall",), ("spring",), (None,)], "season string")
    levels = category_levels(df, "season")
    assert levels == ["fall", "spring", "winter"]
    cols = one_hot("season", levels)
    assert list(cols) == ["season_spring", "season_winter"]
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert got == [(0, 1), (0, 0), (1, 0), (0, 0)]


def test_first_rows_in_order_with_a_huge_copy_group(spark):
    # Made-up positions: position 500 is delivered 3,000 times, a third of the rows.
    pos = [p for p in range(6000) if p % 2 == 0] + [500] * 3000
    df = spark.createDataFrame([(p, f"row{p}") for p in pos], "pos bigint, v string").repartition(7)
    for n in (200, 251, 252, 1000, 3250, 3251, 4000):
        got = sorted(r.pos for r in first_rows_in_order(df, "pos", n, buckets=8, exact_rows=50).collect())
        assert got == sorted(pos)[:n], n
