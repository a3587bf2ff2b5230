"""Stage two: the daily feature table.

One row per restaurant and reviewed day, carrying the day's review count, its
calendar attributes, the previous observation and trailing means, the day's
weather and weather flags, the restaurant's attributes and cuisine flags, and
its competition figures.

Plan shape: the daily panel is shuffled once by ``business_id`` for the
trailing windows; calendar columns are computed in place (no date-dimension
join); the weather of the study window is broadcast (at most one row per day
of the window, a size fixed by the configuration); and restaurant attributes,
cuisine flags and competition are combined per restaurant first, so the panel
meets them in a single join on the partitioning it already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import StudyConfig
from footfall.functions.calendar import calendar_columns, year_window
from footfall.functions.flags import CUISINE_COLUMNS, keyword_flags, weather_flags
from footfall.operators.panel import with_trailing_features
from footfall.operators.spatial import box_neighbor_pairs, neighbor_stats

CALENDAR_COLUMNS = (
    "calendar_date", "day_of_week", "day_of_month", "day_name", "month", "year", "is_weekend", "season", "is_holiday",
)

TRAILING_COLUMNS = (
    "business_id", "date", "daily_review_count", "previous_day_review_count",
    "moving_avg_7_day", "moving_avg_14_day", "moving_avg_30_day",
)

FEATURE_COLUMNS = (
    "business_id", "date", "daily_review_count",
    "day_of_week", "day_of_month", "day_name", "month", "year", "is_weekend", "is_holiday", "season",
    "previous_day_review_count", "moving_avg_7_day", "moving_avg_14_day", "moving_avg_30_day",
    "temp_max", "temp_avg", "temp_min", "weather_code", "precipitation",
    "has_precipitation", "heavy_precipitation", "is_freezing",
    "restaurant_name", "restaurant_stars", "total_review_count", "latitude", "longitude", "categories",
    *CUISINE_COLUMNS,
    "nearby_restaurant_count", "avg_nearby_stars",
)


def observed_calendar(daily: DataFrame) -> DataFrame:
    """Date dimension over the distinct dates of the daily panel."""
    dates = daily.select(F.col("date").alias("calendar_date")).distinct()
    return dates.withColumns(calendar_columns("calendar_date")).select(*CALENDAR_COLUMNS)


def weather_day_flags(weather: DataFrame) -> DataFrame:
    """Per weather day: precipitation, mean temperature and the three weather flags."""
    return weather.select("weather_date", "precipitation", "temp_avg").withColumns(weather_flags())


def restaurant_cuisine_flags(restaurants: DataFrame) -> DataFrame:
    """The cuisine flags, computed once per restaurant."""
    return restaurants.select("business_id", "categories").withColumns(keyword_flags("categories"))


def competition_stats(restaurants: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per active restaurant: nearby competitors in the box and their mean rating."""
    return neighbor_stats(restaurants, half_width=cfg.half_width)


def competitor_pairs(restaurants: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Every ordered pair of active restaurants within each other's box, with the neighbour's rating."""
    pairs = box_neighbor_pairs(restaurants, half_width=cfg.half_width)
    return pairs.select("business_id", "neighbor_id", F.col("neighbor_value").alias("neighbor_stars"))


def trailing_demand_features(daily: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Daily counts with the previous observation and trailing observation means."""
    return with_trailing_features(daily, sizes=cfg.trailing_sizes).select(*TRAILING_COLUMNS)


def restaurant_profile(restaurants: DataFrame, competition: DataFrame) -> DataFrame:
    """Restaurant attributes, cuisine flags and competition: one row per restaurant."""
    attrs = restaurants.select(
        "business_id",
        F.col("name").alias("restaurant_name"),
        F.col("stars").alias("restaurant_stars"),
        F.col("review_count").alias("total_review_count"),
        "latitude",
        "longitude",
        "categories",
    ).withColumns(keyword_flags("categories"))
    return attrs.join(competition, "business_id", "left")


def study_weather(weather: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Weather of the study window: at most one row per day of the configured years."""
    return weather.where(year_window("weather_date", cfg.first_year, cfg.last_year))


def daily_features(
    daily: DataFrame, weather: DataFrame, restaurants: DataFrame, competition: DataFrame, cfg: StudyConfig
) -> DataFrame:
    """The daily feature table: one row per restaurant and reviewed day, in the published column order."""
    trailing = with_trailing_features(daily, sizes=cfg.trailing_sizes)
    with_calendar = trailing.withColumns(calendar_columns("date"))
    wx = F.broadcast(study_weather(weather, cfg))
    with_weather = with_calendar.join(wx, with_calendar["date"] == wx["weather_date"], "left").drop("weather_date")
    with_flags = with_weather.withColumns(weather_flags())
    profile = restaurant_profile(restaurants, competition)
    joined = with_flags.join(profile, "business_id", "left")
    # Restaurants always match, but keep the flags 0 rather than null if one did not.
    joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in CUISINE_COLUMNS})
    return joined.select(*FEATURE_COLUMNS)
