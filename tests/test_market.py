"""Shared audiences and the effect of rain against plain computations."""

import random
from statistics import fmean

import pandas as pd
import pytest

from footfall.operators.audience import shared_visitors
from footfall.plans import market
from tests import brute
from tests.compare import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def in_box(a, b, h=brute.H):
    return a[0] - h <= b[0] <= a[0] + h and a[1] - h <= b[1] <= a[1] + h


def test_audience_overlap(spark, folder):
    reviews, places = brute.cleaned_reviews(folder), brute.active_restaurants(folder)
    at = {p.business_id: (p.latitude, p.longitude) for p in places.itertuples() if not pd.isna(p.latitude + p.longitude)}
    guests = reviews.groupby("business_id")["user_id"].agg(set).to_dict()
    nearby = brute.competition(places).set_index("business_id")["nearby_restaurant_count"]
    rows = []
    for place, mine in guests.items():
        near = [b for b in at if b != place and place in at and in_box(at[place], at[b])]
        both = mine & set().union(*(guests[b] for b in near))
        rows.append((place, nearby[place], len(mine), len(both), len(both) / len(mine)))
    expected = pd.DataFrame(rows, columns=["business_id", "nearby_restaurant_count", "reviewers", "shared_reviewers", "share"])
    assert_same(market.competitor_audience_overlap(spark, folder).toPandas(), expected, ["business_id"])


def test_shared_visitors_on_a_lattice_at_the_edge_of_the_box(spark):
    draw = random.Random(2)
    places = {i: (round(39.9 + 0.00724 * draw.randint(-4, 4) / 2, 5), round(-75.1 + 0.00724 * draw.randint(-4, 4) / 2, 5)) for i in range(60)}
    visits = {(v, draw.randrange(64)) for v in range(40) for _ in range(draw.choice([1, 2, 3, 40]))}
    rows = [(i, *at) for i, at in places.items()] + [(60, None, 1.0), (61, 1.0, None), (62, None, None), (63, -10.0, 10.0)]
    got = shared_visitors(spark.createDataFrame([*visits, *visits], "visitor int, place int"),
                          spark.createDataFrame(rows, "place int, latitude double, longitude double"), 0.00724)
    expected = {}
    for v, p in visits:
        others = [q for w, q in visits if w == v and q != p and q in places]
        near = p in places and any(in_box(places[p], places[q], 0.00724) for q in others)
        total, shared = expected.get(p, (0, 0))
        expected[p] = total + 1, shared + near
    assert {r.place: (r.visitors, r.shared_visitors) for r in got.collect()} == expected


def test_rain_effect(spark, folder):
    days = {w.weather_date: w.precipitation > 0 for w in brute.daily_weather(folder).itertuples() if 2013 <= w.weather_date.year <= 2019}
    blocks = {}
    for day, wet in days.items():
        blocks.setdefault((day.year, day.month, day.weekday() >= 5), {True: [], False: []})[wet].append(day)
    blocks = [b for b in blocks.values() if b[True] and b[False]]
    places, counts = brute.active_restaurants(folder), brute.daily_counts(folder)
    rows = []
    for name, word in [("all", ""), *[(c.removeprefix("cuisine_"), w) for c, w in brute.CUISINES]]:
        members = set(places[[word in c.lower() for c in places["categories"]]]["business_id"])
        if members:
            demand = counts[counts["business_id"].isin(members)].groupby("date")["daily_review_count"].sum().to_dict()
            means = [{wet: fmean(demand.get(d, 0) for d in b[wet]) for wet in b} for b in blocks]
            wet, dry = (sum(len(b[side]) for b in blocks) for side in (True, False))
            rows.append((name, len(members), wet, dry, sum(m[True] * len(b[True]) for m, b in zip(means, blocks)) / wet,
                         sum(m[False] * len(b[False]) for m, b in zip(means, blocks)) / dry,
                         sum((m[True] - m[False]) * len(b[True]) for m, b in zip(means, blocks)) / wet))
    columns = ["cuisine", "restaurants", "wet_days", "dry_days", "mean_wet", "mean_dry", "rain_effect"]
    assert_same(market.weather_effect_by_cuisine(spark, folder).toPandas(), pd.DataFrame(rows, columns=columns), ["cuisine"], tol=1e-8)
