"""The daily feature table for every locality at once, each with its own weather.

Weather is a dimension keyed by city, state and date. It grows with the number
of cities, so Spark plans its join by size. The date in the key keeps a city
that holds most of the rows spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import calendar_columns
from footfall.functions.flags import CUISINE_COLUMNS, weather_flags
from footfall.operators.cleaning import keep_first, keep_matching
from footfall.operators.panel import with_trailing_features
from footfall.plans import prep
from footfall.plans.features import FEATURE_COLUMNS, competition_stats, restaurant_profile
from footfall.plans.jobs import all_locality_daily_demand
from footfall.plans.study import Study
from footfall.session import store, table_dir
from footfall.sources import tables
from footfall.sources.files import publish_table, read_published
from footfall.sources.weather import parse_weather_lines

PLACE = ["city", "state"]
COLUMNS = ("business_id", *PLACE, "date", *FEATURE_COLUMNS[2:])


def city_weather(lines: DataFrame) -> DataFrame:
    """One row per city, state and date; the first in file and line order wins."""
    # File names are only sure to differ within a city.
    named = lines.withColumn("file_name", F.to_json(F.struct(*PLACE, "file_name"))).withColumn("line_no", F.col("line_no").cast("int"))
    complete = prep.weather_stages(parse_weather_lines(named.drop(*PLACE)))["complete"]
    placed = complete.withColumns({c: F.get_json_object("file_name", f"$.{c}") for c in PLACE})
    return keep_first(placed, [*PLACE, "weather_date"], ["file_name", "line_no"]).select(*PLACE, *prep.WEATHER_COLUMNS)


def all_locality_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily features of restaurants in all localities and return them."""
    s = Study.of(spark, data_dir)
    daily = store(all_locality_daily_demand(spark, data_dir))
    listed = keep_matching(s.restaurant_records, daily.select("business_id").distinct(), "business_id")
    restaurants = store(prep.first_line_per_business(listed.select(*prep.CANDIDATE_COLUMNS)).na.fill({"categories": ""}))
    profile = restaurant_profile(restaurants, competition_stats(restaurants, s.cfg))

    own = s.daily_weather.select(F.lit(s.cfg.city).alias("city"), F.lit(s.cfg.state).alias("state"), "*")
    others = city_weather(tables.city_weather_lines(spark, data_dir))
    weather = own.unionByName(others.where((F.col("city") != s.cfg.city) | (F.col("state") != s.cfg.state)))

    dated = with_trailing_features(daily, sizes=s.cfg.trailing_sizes).withColumns(calendar_columns("date"))
    features = (dated.join(weather.withColumnRenamed("weather_date", "date"), [*PLACE, "date"], "left").withColumns(weather_flags())
                .join(profile, "business_id", "left").withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in CUISINE_COLUMNS})
                .select(*COLUMNS))
    path = table_dir(spark, data_dir, "locality_features")
    return read_published(spark, path, publish_table(features, path), features.schema)
