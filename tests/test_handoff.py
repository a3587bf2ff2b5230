"""Tables handed over as CSV files arrive whole; repeated keys and orphans are refused."""

import pytest

from footfall.plans.handoff import file_handoff_job
from tests import brute
from tests.fixtures import WEATHER_HEADER, business_line, review, write_inputs

# Made up to break a careless CSV reader.
NAMES = ['plain', 'a,b', '"quoted"', 'back\\slash', 'back\\"both', 'two\nlines', 'win\r\nlines', 'lone\rreturn', '  spaces  ', 'Café 漢字 🙂',
         "'", '""', '"', ',', '\n', ' ', 'tab\t', '#x', '\\', '\\N', 'null', 'a"b,c"\n"d']


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_tables_arrive(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {r.table_name: tuple(r)[1:] for r in file_handoff_job(spark, folder).collect()}
    reviews, days = len(brute.cleaned_reviews(folder)), len(brute.daily_counts(folder))
    listed = brute.candidates(folder)
    listed = listed[listed["business_id"].isin(set(brute.active_restaurants(folder)["business_id"]))]
    weather = brute.weather_rows(folder).dropna(subset=["time", "temperature_2m_mean", "precipitation_sum"])
    places, dates = listed["business_id"].nunique(), weather["time"].nunique()
    assert got == {"restaurants": (len(listed), places, len(listed) - places, 0), "reviews": (reviews, reviews, 0, 0),
                   "daily_demand": (days, days, 0, 0), "weather": (len(weather), dates, len(weather) - dates, 0),
                   "features": (days, days, 0, 0)}


def test_first_line_of_a_restaurant_is_loaded(spark, scratch_dir):
    lines = [business_line("a", name=name) for name in ("first\nline", "second", "third")]
    weather = [("w.csv", i, "x") for i in (1, 2, 3)] + [("w.csv", 4, WEATHER_HEADER), ("w.csv", 5, "2015-01-01,1.5,1,0.5,3,0.1"),
                                                         ("w.csv", 6, "2015-01-01,9,9,9,9,9")]
    write_inputs(scratch_dir, lines, [review(f"r{i}", "a", "2015-01-01 10:00:00", i) for i in range(11)], weather)
    got = {r.table_name: tuple(r)[1:] for r in file_handoff_job(spark, scratch_dir).collect()}
    assert got == {"restaurants": (3, 1, 2, 0), "reviews": (11, 11, 0, 0), "daily_demand": (1, 1, 0, 0), "weather": (2, 1, 1, 0),
                   "features": (1, 1, 0, 0)}
