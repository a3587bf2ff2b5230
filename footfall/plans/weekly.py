"""Stage three, first half: the weekly model frame.

Daily feature rows are rolled up per restaurant and ISO-8601 week (the ISO
year replaces the calendar year), each column with its own reducer, in one
aggregation. The daily table arrives hash-partitioned by ``business_id``, so
the roll-up and the previous-week lag reuse that partitioning and add no
shuffle. Rows with a null in any column are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import iso_week, iso_year
from footfall.functions.flags import CUISINE_COLUMNS
from footfall.operators.panel import rollup, with_lag

# (output column, reducer, source column, type)
WEEKLY_SPEC = (
    ("weekly_review_count", "sum", "daily_review_count", "bigint"),
    ("month", "earliest", "month", "int"),
    ("season", "mode", "season", "string"),
    ("temp_max", "max", "temp_max", "double"),
    ("temp_avg", "mean", "temp_avg", "double"),
    ("temp_min", "min", "temp_min", "double"),
    ("weather_code", "mode", "weather_code", "int"),
    ("precipitation", "sum0", "precipitation", "double"),
    ("has_precipitation", "max", "has_precipitation", "int"),
    ("heavy_precipitation", "max", "heavy_precipitation", "int"),
    ("is_freezing", "max", "is_freezing", "int"),
    ("is_holiday", "max", "is_holiday", "int"),
    ("num_holiday_days", "sum", "is_holiday", "bigint"),
    ("moving_avg_14_day", "mean", "moving_avg_14_day", "double"),
    ("moving_avg_30_day", "mean", "moving_avg_30_day", "double"),
    ("restaurant_stars", "earliest", "restaurant_stars", "double"),
    ("total_review_count", "earliest", "total_review_count", "int"),
    ("nearby_restaurant_count", "earliest", "nearby_restaurant_count", "bigint"),
    ("avg_nearby_stars", "earliest", "avg_nearby_stars", "double"),
    *[(c, "earliest", c, "int") for c in CUISINE_COLUMNS],
)

WEEKLY_COLUMNS = ("business_id", "year", "week", *[s[0] for s in WEEKLY_SPEC], "prev_week_review_count")


def weekly_rollup(features: DataFrame) -> DataFrame:
    """Weekly rows before the complete-case drop, with last observed week's count."""
    keys = [F.col("business_id"), iso_year("date").alias("year"), iso_week("date").alias("week")]
    weekly = rollup(features, keys, WEEKLY_SPEC, time_col="date")
    weekly = with_lag(weekly, "business_id", ["year", "week"], "weekly_review_count", "prev_week_review_count")
    return weekly.select(*WEEKLY_COLUMNS)


def drop_incomplete(weekly: DataFrame) -> DataFrame:
    """Weekly rows with no null in any column."""
    return weekly.na.drop(how="any")
