"""Stage one: raw business, review and weather inputs to clean tables.

Cleaning order matters and follows the study's rules: reviews are matched to
candidate restaurants, rows missing an id or date are dropped, dates are cut
to calendar days, the calendar-year window is applied, each review id keeps
its earliest delivery (smallest ``file_pos``), and finally only restaurants
with enough remaining reviews stay, in both the review and restaurant tables.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.config import StudyConfig
from footfall.functions.calendar import REVIEW_TIME_FORMAT, year_window
from footfall.operators.cleaning import (
    count_by,
    drop_missing,
    filter_category,
    filter_locality,
    keep_first,
    keep_matching,
)
from footfall.operators.panel import daily_counts
from footfall.operators.skew import spread_semi_join
from footfall.sources.reviews import REVIEW_COLUMNS
from footfall.sources.weather import WEATHER_RENAMES

CANDIDATE_COLUMNS = ("line_no", "business_id", "name", "latitude", "longitude", "stars", "review_count", "categories")
RESTAURANT_COLUMNS = ("business_id", "name", "latitude", "longitude", "stars", "review_count", "categories")
WEATHER_COLUMNS = ("weather_date", "temp_max", "temp_avg", "temp_min", "weather_code", "precipitation")


def restaurant_records(records: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Records tagged with the category and carrying a business id, in any locality."""
    return filter_category(records, cfg.category).where(F.col("business_id").isNotNull())


def candidate_restaurants(records: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Restaurant records of the configured locality; one row per kept line."""
    return filter_locality(restaurant_records(records, cfg), cfg.city, cfg.state).select(*CANDIDATE_COLUMNS)


def first_line_per_business(rows: DataFrame) -> DataFrame:
    """The row with the smallest line_no per business_id, as a keep-first import stores it."""
    return keep_first(rows, ["business_id"], ["line_no"])


def review_cleaning_stages(
    feed: DataFrame, candidates: DataFrame, cfg: StudyConfig, date_check: Observation | None = None
) -> dict[str, DataFrame]:
    """Every intermediate of the review cleaning, keyed by stage name.

    Stages: ``of_candidates`` (business match), ``complete`` (null drop),
    ``dated`` (date cut to a day, null where it does not parse),
    ``in_years``, ``deduplicated`` and ``cleaned`` (activity threshold
    applied).

    The business match is a left-semi join, which adaptive execution can
    split when one restaurant holds a large share of the reviews (or turn
    into a broadcast join when the candidates are few). With ``date_check``,
    the ``cleaned`` path counts matched, complete rows whose date does not
    parse (``unparseable_dates``); the metric node also keeps the year filter
    above it, so only kept rows are counted. ``assert_dates_parse`` fails the
    job on a non-zero count after the cleaned table is computed.
    """
    of_candidates = keep_matching(feed, candidates, "business_id")
    complete = drop_missing(of_candidates, ["review_id", "business_id", "date"])
    parsed = F.try_to_timestamp(F.col("date"), F.lit(REVIEW_TIME_FORMAT))
    keep = ["review_id", "business_id", "user_id", "stars", "date", "useful", "funny", "cool", "file_pos"]

    def dated_of(rows: DataFrame) -> DataFrame:
        return rows.withColumn("date", F.to_date(parsed))

    def after_years(dated: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        in_years = dated.where(year_window("date", cfg.first_year, cfg.last_year))
        deduplicated = keep_first(in_years.select(*keep), ["review_id"], ["file_pos"])
        # Reviews per business, reduced map-side; the activity filter then
        # salts the few restaurants that hold a large share of the reviews.
        per_business = count_by(deduplicated, "business_id", "__n")
        active_ids = per_business.where(F.col("__n") >= cfg.min_reviews)
        active = spread_semi_join(deduplicated, active_ids, "business_id", per_business, "__n", "review_id")
        cleaned = active.select(
            "review_id", "business_id", "user_id", F.col("stars").cast("int").alias("stars"),
            "date", "useful", "funny", "cool",
        ).select(*REVIEW_COLUMNS)
        return in_years, deduplicated, cleaned

    dated = dated_of(complete)
    in_years, deduplicated, cleaned = after_years(dated)
    if date_check is not None:
        checked = complete.observe(date_check, F.count_if(parsed.isNull()).alias("unparseable_dates"))
        cleaned = after_years(dated_of(checked))[2]
    return {
        "of_candidates": of_candidates,
        "complete": complete,
        "dated": dated,
        "in_years": in_years,
        "deduplicated": deduplicated,
        "cleaned": cleaned,
    }


def assert_dates_parse(date_check: Observation, complete: DataFrame) -> None:
    """Fail when a kept review's date text is not a valid timestamp.

    ``complete`` holds the rows that were checked. They are counted again when
    the metric is lost, which happens when adaptive execution finds the result
    to be empty and drops the plan with it.
    """
    try:
        bad = date_check.get["unparseable_dates"]
    except Py4JJavaError:
        bad = complete.where(F.try_to_timestamp(F.col("date"), F.lit(REVIEW_TIME_FORMAT)).isNull()).count()
    if bad:
        raise ValueError(f"a kept review date does not parse as {REVIEW_TIME_FORMAT} ({bad} rows)")


def active_restaurants(candidates: DataFrame, cleaned_reviews: DataFrame) -> DataFrame:
    """Candidate restaurants that kept enough cleaned reviews, one row per business."""
    kept = keep_matching(candidates, cleaned_reviews.select("business_id").distinct(), "business_id")
    return first_line_per_business(kept).select(*RESTAURANT_COLUMNS).na.fill({"categories": ""})


def review_counts(cleaned_reviews: DataFrame) -> DataFrame:
    """Cleaned reviews per restaurant and day."""
    return daily_counts(cleaned_reviews, "business_id", "date", "daily_review_count")


def weather_stages(rows: DataFrame) -> dict[str, DataFrame]:
    """``renamed`` (all rows), ``complete`` (required fields present) and ``daily`` (one row per date)."""
    renamed = rows.select("file_name", "line_no", *[F.col(src).alias(dst) for src, dst in WEATHER_RENAMES.items()])
    complete = drop_missing(renamed, ["weather_date", "temp_avg", "precipitation"])
    daily = keep_first(complete, ["weather_date"], ["file_name", "line_no"]).select(*WEATHER_COLUMNS)
    return {"renamed": renamed, "complete": complete, "daily": daily}
