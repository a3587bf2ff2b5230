"""Named data-quality audits: stage counts, duplicates, key violations, nulls and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.quality import date_range, duplicate_count, find_orphans, null_profile, row_counts
from footfall.plans import modeling
from footfall.plans.jobs import feature_sanity, prep_stage_counts
from footfall.plans.study import Study
from footfall.sources.business import BUSINESS_FIELDS
from footfall.sources.reviews import REVIEW_FEED_COLUMNS, unparseable_dates
from footfall.plans.prep import WEATHER_COLUMNS


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each stage of the three jobs, one row per stage."""
    s = Study.of(spark, data_dir)
    split = modeling.split_label("year", s.cfg.test_year)
    later = row_counts(
        {
            "feature_rows": s.daily_features,
            "weekly_rows": s.weekly_rollup,
            "weekly_rows_complete": s.weekly_frame,
            "train_rows": s.weekly_frame.where(split == "train"),
            "test_rows": s.weekly_frame.where(split == "test"),
        }
    )
    return prep_stage_counts(s).unionByName(later)


def review_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching the keep-first dedupe, distinct review ids among them, and the rows it removes."""
    in_years = Study.of(spark, data_dir).review_stages["in_years"]
    return duplicate_count(in_years, ["review_id"])


def source_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest date of the reviews (before and after cleaning), weather and features."""
    s = Study.of(spark, data_dir)
    parts = [
        date_range(s.review_stages["dated"], "date", "reviews_before_year_filter"),
        date_range(s.cleaned_reviews, "date", "reviews_clean"),
        date_range(s.daily_weather, "weather_date", "weather"),
        date_range(s.daily_features, "date", "features"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per weather column after the required-field drop, before repeated dates are removed."""
    complete = Study.of(spark, data_dir).weather_stages["complete"]
    return null_profile(complete, WEATHER_COLUMNS)


def business_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per field over all parsed business records (missing or wrong-type fields count)."""
    recs = Study.of(spark, data_dir).business_records
    return null_profile(recs, [name for name, _ in BUSINESS_FIELDS])


def business_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids on more than one candidate line, with how many distinct versions they carry."""
    cands = Study.of(spark, data_dir).candidate_restaurants
    version = F.struct("name", "latitude", "longitude", "stars", "review_count", "categories")
    return (
        cands.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("line_count") > 1)
    )


def review_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once, with their distinct versions and first position.

    A version is a row ignoring ``file_pos``. Rows are compared by the SHA-256
    digest of their canonical JSON form, computed map-side, so the shuffle
    carries 32 bytes per row instead of the review text.
    """
    feed = Study.of(spark, data_dir).review_feed.where(F.col("review_id").isNotNull())
    fields = F.struct(*[c for c in REVIEW_FEED_COLUMNS if c not in ("file_pos",)])
    version = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)
    return (
        feed.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(version).alias("versions"),
            F.min("file_pos").alias("first_file_pos"),
        )
        .where(F.col("row_count") > 1)
    )


def weather_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on more than one complete weather row, with the row that is kept."""
    complete = Study.of(spark, data_dir).weather_stages["complete"]
    first = F.min_by(F.struct("file_name", "line_no"), F.struct("file_name", "line_no"))
    return (
        complete.groupBy("weather_date")
        .agg(F.count(F.lit(1)).alias("row_count"), first.alias("__kept"))
        .where(F.col("row_count") > 1)
        .select(
            "weather_date", "row_count",
            F.col("__kept.file_name").alias("kept_file"),
            F.col("__kept.line_no").alias("kept_line_no"),
        )
    )


def feature_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sanity figures of the feature table as one row."""
    return feature_sanity(Study.of(spark, data_dir))


def unparseable_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose date text is not a valid timestamp (they would fail the cleaning if kept)."""
    return unparseable_dates(Study.of(spark, data_dir).review_feed)


def review_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review business ids that match no parsed business record, with their review rows."""
    s = Study.of(spark, data_dir)
    known = s.business_records.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    # Count first (reduced map-side, one row per business id), then match.
    per_id = s.review_feed.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows")
    )
    return find_orphans(per_id, known, "business_id")
