"""Locating the raw inputs under a data folder.

Each input is one Parquet table named after it: ``business_lines`` (one row
per line of the business export), ``review_feed`` (one row per delivered
review record), ``weather_lines`` (one row per line of the yearly weather
files) and ``city_weather_lines`` (the same for other cities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUSINESS_LINES = "business_lines"
REVIEW_FEED = "review_feed"
WEATHER_LINES = "weather_lines"
CITY_WEATHER_LINES = "city_weather_lines"

# Declared read schemas: a column of another type fails the read instead of
# flowing through the jobs.
SCHEMAS = {
    BUSINESS_LINES: "line_no bigint, line binary",
    REVIEW_FEED: (
        "review_id string, user_id string, business_id string, stars double, useful int, funny int, "
        "cool int, text string, date string, file_pos bigint"
    ),
    WEATHER_LINES: "file_name string, line_no int, line string",
    CITY_WEATHER_LINES: "file_name string, city string, state string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the named input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business export, one row per line."""
    return read_table(spark, data_dir, BUSINESS_LINES)


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed, one row per delivered record."""
    return read_table(spark, data_dir, REVIEW_FEED)


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather files, one row per line."""
    return read_table(spark, data_dir, WEATHER_LINES)


def city_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather files of other cities, one row per line."""
    return read_table(spark, data_dir, CITY_WEATHER_LINES)
