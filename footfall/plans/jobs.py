"""Named queries for the cleaned tables, feature tables, jobs and models.

Each function takes a Spark session and the folder holding the three raw
inputs, and returns a DataFrame. The ``*_job`` functions also write their
tables under the session's shared ``spark.checkpoint.dir`` folder, replacing
earlier output, and return the table they produce read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT, StudyConfig
from footfall.functions.calendar import to_day, year_window
from footfall.operators.cleaning import merge_first_wins
from footfall.operators.ordering import first_rows_in_order
from footfall.operators.quality import row_counts
from footfall.operators.spatial import neighbor_stats
from footfall.plans import features as feat
from footfall.plans import prep
from footfall.plans.study import Study
from footfall.session import materialize, table_dir
from footfall.sources.business import kind_counts, parse_business_records
from footfall.sources.files import new_version, publish_table, read_published, write_csv
from footfall.sources.reviews import REVIEW_FEED_COLUMNS

PREFIX_ROWS = 600_000


# Sources and cleaned tables ------------------------------------------------------

def business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per valid line of the business export."""
    return Study.of(spark, data_dir).business_records


def malformed_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid, blank and malformed business export lines."""
    return kind_counts(Study.of(spark, data_dir).parsed_lines)


def candidate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant lines of the configured locality, one row per kept line."""
    return Study.of(spark, data_dir).candidate_restaurants


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique, dated reviews of active candidate restaurants within the study years."""
    return Study.of(spark, data_dir).cleaned_reviews


def active_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate restaurants with enough cleaned reviews, one row per business."""
    return Study.of(spark, data_dir).active_restaurants


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather records read by header name after each file's preamble."""
    return Study.of(spark, data_dir).weather_rows


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per date, the first in file and line order winning."""
    return Study.of(spark, data_dir).daily_weather


def daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per active restaurant and day (no zero rows)."""
    return Study.of(spark, data_dir).daily_review_counts


def first_reviews_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 600,000 review records in file order, every column unchanged."""
    feed = Study.of(spark, data_dir).review_feed.select(*REVIEW_FEED_COLUMNS)
    return first_rows_in_order(feed, "file_pos", PREFIX_ROWS)


# Features -------------------------------------------------------------------------

def observed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the dates that have demand."""
    return Study.of(spark, data_dir).observed_calendar


def trailing_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts with the previous observation and trailing 7, 14 and 30 observation means."""
    s = Study.of(spark, data_dir)
    return feat.trailing_demand_features(s.daily_review_counts, s.cfg)


def competition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby competitors and their mean rating per active restaurant."""
    return Study.of(spark, data_dir).competition_stats


def box_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of active restaurants within each other's competition box."""
    s = Study.of(spark, data_dir)
    return feat.competitor_pairs(s.active_restaurants, s.cfg)


def restaurant_cuisine_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cuisine flags per active restaurant, computed once per restaurant."""
    return feat.restaurant_cuisine_flags(Study.of(spark, data_dir).active_restaurants)


def weather_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day precipitation and freezing flags."""
    return feat.weather_day_flags(Study.of(spark, data_dir).daily_weather)


def weekly_rollup_before_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows per restaurant and ISO week, before incomplete rows are dropped."""
    return Study.of(spark, data_dir).weekly_rollup


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The design matrix: encoded inputs, label and split of every training and test week."""
    return Study.of(spark, data_dir).model_inputs


# Every locality at once ---------------------------------------------------------

def all_locality_daily_demand(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Daily review counts for restaurants of every city, with the restaurant's city and state."""
    s = Study.of(spark, data_dir, config)
    restaurants = s.restaurant_records.select("line_no", "business_id", "city", "state")
    date_check = Observation(f"locality_dates_{uuid.uuid4().hex[:12]}")
    stages = prep.review_cleaning_stages(s.review_feed, restaurants, s.cfg, date_check)
    cleaned = materialize(stages["cleaned"])
    prep.assert_dates_parse(date_check, stages["complete"])
    daily = prep.review_counts(cleaned)
    places = prep.first_line_per_business(restaurants).select("business_id", "city", "state")
    return daily.join(places, "business_id", "left").select("business_id", "city", "state", "date", "daily_review_count")


def all_restaurant_neighbor_stats(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Competition figures for every restaurant record in every locality."""
    s = Study.of(spark, data_dir, config)
    points = prep.first_line_per_business(
        s.restaurant_records.select("line_no", "business_id", "city", "state", "latitude", "longitude", "stars")
    )
    return neighbor_stats(points, half_width=s.cfg.half_width, carry=("city", "state"))


# Jobs that write tables -----------------------------------------------------------



def _stack_counts(wide: DataFrame, names: list[str]) -> DataFrame:
    """One-row wide counts to (stage, row_count) rows."""
    return wide.unpivot([], names, "stage", "row_count").select("stage", F.col("row_count").cast("bigint"))


def prep_stage_counts(s: Study) -> DataFrame:
    """Rows after each stage of the first job, one pass per input where the stages share one."""
    r = s.review_stages
    lines = s.parsed_lines.agg(
        F.count(F.lit(1)).alias("business_lines_read"),
        F.count_if(F.col("line_kind") == F.lit("valid")).alias("business_records"),
    )
    # The matched reviews are scanned once for the next three stages: rows,
    # complete rows, and complete rows inside the year window.
    complete = F.col("review_id").isNotNull() & F.col("business_id").isNotNull() & F.col("date").isNotNull()
    dated = r["of_candidates"].select(
        complete.alias("__complete"),
        F.when(complete, year_window(to_day("date"), s.cfg.first_year, s.cfg.last_year)).alias("__in_years"),
    )
    reviews = dated.agg(
        F.count(F.lit(1)).alias("reviews_of_candidates"),
        F.count_if(F.col("__complete")).alias("reviews_complete"),
        F.count_if(F.col("__in_years")).alias("reviews_in_years"),
    )
    weather = s.weather_stages["renamed"].agg(
        F.count(F.lit(1)).alias("weather_rows_read"),
        F.count_if(
            F.col("weather_date").isNotNull() & F.col("temp_avg").isNotNull() & F.col("precipitation").isNotNull()
        ).alias("weather_rows_complete"),
    )
    singles = row_counts(
        {
            "restaurants_selected": s.candidate_restaurants,
            "reviews_read": s.review_feed,
            "reviews_deduplicated": r["deduplicated"],
            "reviews_active": s.cleaned_reviews,
            "restaurants_active": s.active_restaurants,
            "daily_demand_rows": s.daily_review_counts,
            "weather_days": s.daily_weather,
        }
    )
    parts = [
        _stack_counts(lines, ["business_lines_read", "business_records"]),
        _stack_counts(reviews, ["reviews_of_candidates", "reviews_complete", "reviews_in_years"]),
        _stack_counts(weather, ["weather_rows_read", "weather_rows_complete"]),
        singles,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def demand_prep_job(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Stage one: publish restaurants, reviews, daily_demand and weather; return the daily demand.

    Also publishes ``prep_report`` (rows per stage, malformed business lines
    and duplicate reviews removed). Each run publishes a new version of every
    table; readers see the latest, so a re-run replaces the tables without
    appending to or deleting earlier output.
    """
    s = Study.of(spark, data_dir, config)
    out = table_dir(spark, data_dir, "prep")
    version = new_version()
    publish_table(s.active_restaurants, f"{out}/restaurants", version)
    publish_table(s.cleaned_reviews, f"{out}/reviews", version)
    publish_table(s.daily_review_counts, f"{out}/daily_demand", version)
    publish_table(s.daily_weather, f"{out}/weather", version)
    counts = prep_stage_counts(s)
    lines = kind_counts(s.parsed_lines).select(
        F.lit("malformed_business_lines").alias("stage"), F.col("malformed_lines").alias("row_count")
    )
    dups = s.review_stages["in_years"].agg(
        (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("row_count")
    ).select(F.lit("duplicate_reviews_removed").alias("stage"), "row_count")
    publish_table(counts.unionByName(lines).unionByName(dups), f"{out}/prep_report", version)
    return read_published(spark, f"{out}/daily_demand", version, s.daily_review_counts.schema)


def feature_sanity(s: Study) -> DataFrame:
    """The eight sanity figures of the feature table as one row."""
    f = s.daily_features
    parts = [
        s.active_restaurants.agg(F.count(F.lit(1)).alias("total_restaurants")),
        s.cleaned_reviews.agg(F.count(F.lit(1)).alias("total_reviews")),
        s.daily_review_counts.agg(F.count(F.lit(1)).alias("total_daily_demand_rows")),
        f.agg(
            F.count(F.lit(1)).alias("total_feature_rows"),
            F.count_distinct("business_id").alias("restaurants_in_features"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count_if(F.col("temp_avg").isNull()).alias("rows_missing_weather"),
            F.count_if(F.col("is_holiday") == 1).alias("rows_with_holidays"),
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = [
        "total_restaurants", "total_reviews", "total_daily_demand_rows", "total_feature_rows",
        "restaurants_in_features", "start_date", "end_date", "rows_missing_weather", "rows_with_holidays",
    ]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def daily_features_job(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Stage two: publish calendar, competition and features (plus a CSV export); return the features."""
    s = Study.of(spark, data_dir, config)
    out = table_dir(spark, data_dir, "features")
    version = new_version()
    publish_table(s.observed_calendar, f"{out}/calendar", version)
    publish_table(s.competition_stats, f"{out}/competition", version)
    publish_table(s.daily_features, f"{out}/features", version)
    written = read_published(spark, f"{out}/features", version, s.daily_features.schema)
    write_csv(written, f"{out}/features_csv/{version}")
    publish_table(feature_sanity(s), f"{out}/feature_sanity", version)
    return written


def weekly_frame_job(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Stage three, first half: the complete weekly rows, published and read back."""
    s = Study.of(spark, data_dir, config)
    out = table_dir(spark, data_dir, "weekly")
    version = publish_table(s.weekly_frame, f"{out}/weekly_frame")
    return read_published(spark, f"{out}/weekly_frame", version, s.weekly_frame.schema)


def model_comparison_job(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Stage three, second half: one row per model with split sizes, errors and the winner."""
    return Study.of(spark, data_dir, config).model_metrics


def _predictions(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return Study.of(spark, data_dir).model_run.predictions(name)

    return run


def linear_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions for every test week."""
    return _predictions("linear")(spark, data_dir)


def forest_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions for every test week."""
    return _predictions("forest")(spark, data_dir)


def boosted_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted-tree predictions for every test week."""
    return _predictions("boosted")(spark, data_dir)


def winning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest test R-squared (ties: linear, forest, boosted)."""
    return Study.of(spark, data_dir).model_metrics.where(F.col("is_winner")).select("model", "r2")


def boosted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the boosted model's split improvement per input."""
    return Study.of(spark, data_dir).importances("boosted")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the forest's split improvement per input, averaged over its trees."""
    return Study.of(spark, data_dir).importances("forest")


# Incremental restaurant dimension -------------------------------------------------

def merge_business_batches(
    spark: SparkSession, lines: DataFrame, out_dir: str, config: StudyConfig = DEFAULT, batches: int = 4
) -> DataFrame:
    """Merge the business export into a keyed restaurant table, batch by batch in line order.

    Batches are line_no ranges cut at approximate quantiles. Each merge
    inserts business ids not yet stored (their smallest line_no row) and
    leaves stored ones unchanged. The table after each batch is published as a
    new version of ``out_dir``; merging a batch again inserts nothing.
    """
    probs = [i / batches for i in range(1, batches)]
    cuts = sorted(set(lines.approxQuantile("line_no", probs, 0.001))) if batches > 1 else []
    bounds = [None, *cuts, None]
    columns = list(prep.CANDIDATE_COLUMNS)
    table = spark.createDataFrame([], "line_no bigint, business_id string, name string, latitude double, "
                                  "longitude double, stars double, review_count int, categories string")
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = lines
        if lo is not None:
            part = part.where(F.col("line_no") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("line_no") <= F.lit(hi))
        batch = prep.candidate_restaurants(parse_business_records(part), config).select(*columns)
        merged = merge_first_wins(table, batch, "business_id", ["line_no"])
        version = publish_table(merged, out_dir)
        table = read_published(spark, out_dir, version, merged.schema)
    return table.select(*columns)


def restaurant_dimension_merge(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Keyed restaurant table built by merging the business export in batches, first row per id kept."""
    s = Study.of(spark, data_dir, config)
    return merge_business_batches(spark, s.business_lines, table_dir(spark, data_dir, "restaurant_dimension"), config)

