"""Named analytical reports over the study's tables.

Demand profiles by weekday, holiday, weather and cuisine; review activity by
year, month and restaurant; the model reports (predictions against actuals,
R-squared comparison, importances, means by month, weather and week); and
label summaries, exact and approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import label_values, try_to_day
from footfall.functions.flags import CUISINE_COLUMNS
from footfall.operators.cleaning import filter_category
from footfall.operators.ordering import top_k
from footfall.operators.quality import describe, null_profile
from footfall.plans import modeling
from footfall.plans.study import Study
from footfall.plans.weekly import WEEKLY_COLUMNS

TOP_LOCALITIES = 20
TOP_RESTAURANTS = 20
TOP_BOOSTED = 10
TOP_IMPORTANCES = 15


def _demand(df: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("daily_rows"),
        F.sum("daily_review_count").cast("bigint").alias("total_reviews"),
    ]


def _mean_col(total: str, rows: str, name: str):
    return (F.col(total) / F.col(rows)).cast("double").alias(name)


# Study design -----------------------------------------------------------------------

def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, complete review rows per calendar year, before the year filter; fails on a date that does not parse."""
    dated = Study.of(spark, data_dir).review_stages["dated"]
    day = F.coalesce("date", F.raise_error(F.lit("a kept review date does not parse")).cast("date"))
    return dated.groupBy(F.year(day).cast("int").alias("year")).agg(F.count(F.lit(1)).alias("review_rows"))


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city and state pairs with the most restaurant records (a business on two lines counts twice)."""
    s = Study.of(spark, data_dir)
    recs = filter_category(s.business_records, s.cfg.category)
    counts = (
        recs.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("restaurant_lines"))
    )
    ranked = top_k(counts, TOP_LOCALITIES, [F.desc("restaurant_lines"), F.col("city"), F.col("state")])
    return ranked.select("rank", "city", "state", "restaurant_lines")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows and restaurants in the train, test and neither splits (all three always present)."""
    s = Study.of(spark, data_dir)
    split = modeling.split_label("year", s.cfg.test_year)
    names = ("train", "test", "neither")
    wide = s.weekly_frame.select("business_id", split.alias("split")).agg(
        *[F.count_if(F.col("split") == n).alias(f"{n}_rows") for n in names],
        *[F.count_distinct(F.when(F.col("split") == n, F.col("business_id"))).alias(f"{n}_ids") for n in names],
    )
    stack = ", ".join(f"'{n}', {n}_rows, {n}_ids" for n in names)
    return wide.selectExpr(f"stack(3, {stack}) as (split, weekly_rows, restaurants)").select(
        "split", F.col("weekly_rows").cast("bigint"), F.col("restaurants").cast("bigint")
    )


# Demand profiles ----------------------------------------------------------------------

def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant-days, reviews and mean daily reviews per weekday."""
    f = Study.of(spark, data_dir).daily_features
    return (
        f.groupBy("day_of_week", "day_name")
        .agg(*_demand(f))
        .select("day_of_week", "day_name", "daily_rows", "total_reviews",
                _mean_col("total_reviews", "daily_rows", "mean_daily_review_count"))
    )


def holiday_demand_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand on the fixed holidays against other days."""
    f = Study.of(spark, data_dir).daily_features
    return (
        f.groupBy("is_holiday")
        .agg(*_demand(f), F.count_distinct("business_id").alias("restaurants"))
        .select("is_holiday", "daily_rows", "total_reviews", "restaurants",
                _mean_col("total_reviews", "daily_rows", "mean_daily_review_count"))
    )


def weather_condition_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per combination of the three weather flags."""
    f = Study.of(spark, data_dir).daily_features
    keys = ["has_precipitation", "heavy_precipitation", "is_freezing"]
    return (
        f.groupBy(*keys)
        .agg(*_demand(f), F.count_if(F.col("temp_avg").isNull()).alias("missing_weather_rows"))
        .select(*keys, "daily_rows", "total_reviews", "missing_weather_rows",
                _mean_col("total_reviews", "daily_rows", "mean_daily_review_count"))
    )


def cuisine_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand per cuisine flag and ISO year, over all weekly rows."""
    w = Study.of(spark, data_dir).weekly_rollup
    stack = ", ".join(f"'{c[len('cuisine_'):]}', {c}" for c in CUISINE_COLUMNS)
    long = w.selectExpr(
        "business_id", "year", "weekly_review_count", f"stack({len(CUISINE_COLUMNS)}, {stack}) as (cuisine, flag)"
    ).where(F.col("flag") == 1)
    return (
        long.groupBy("cuisine", "year")
        .agg(
            F.count_distinct("business_id").alias("restaurants"),
            F.count(F.lit(1)).alias("weekly_rows"),
            F.sum("weekly_review_count").cast("bigint").alias("total_reviews"),
        )
        .select("cuisine", "year", "restaurants", "weekly_rows", "total_reviews",
                _mean_col("total_reviews", "weekly_rows", "mean_weekly_review_count"))
    )


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews, reviewed restaurants and reviewers per calendar month."""
    r = Study.of(spark, data_dir).cleaned_reviews
    return r.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_id").alias("restaurants"),
        F.count_distinct("user_id").alias("reviewers"),
    )


def restaurant_review_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurants with the most cleaned reviews and their share of all cleaned reviews."""
    s = Study.of(spark, data_dir)
    per = s.cleaned_reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("cleaned_reviews"), F.count_distinct("date").alias("active_days")
    )
    top = top_k(per, TOP_RESTAURANTS, [F.desc("cleaned_reviews"), F.col("business_id")])
    total = s.cleaned_reviews.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    named = top.join(s.active_restaurants.select("business_id", "name"), "business_id", "left")
    return named.select(
        "rank", "business_id", "name", "cleaned_reviews",
        (F.col("cleaned_reviews") / F.lit(total)).cast("double").alias("share"),
        "active_days",
    )


# Weekly frame ---------------------------------------------------------------------------

def weekly_drop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per weekly column, and rows with any null (the rows the complete-case drop removes)."""
    w = Study.of(spark, data_dir).weekly_rollup
    return null_profile(w, WEEKLY_COLUMNS, "column_name", "null_rows", any_row="any_column")


def weekly_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and interpolated quartiles of the weekly label."""
    return describe(Study.of(spark, data_dir).weekly_frame, "weekly_review_count")


def approx_weekly_label_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about 1/10,000 of n)."""
    c = F.col("weekly_review_count").cast("double")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000)
    return Study.of(spark, data_dir).weekly_frame.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_feature_restaurant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct restaurants from a HyperLogLog++ sketch (about 1% relative error)."""
    f = Study.of(spark, data_dir).daily_features
    return f.agg(
        F.approx_count_distinct("business_id", 0.01).cast("double").alias("approx_restaurants"),
        F.count(F.lit(1)).alias("feature_rows"),
    )


# Model reports -----------------------------------------------------------------------------

def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted weekly counts per model and test week, with the range of actual values."""
    run = Study.of(spark, data_dir).model_run
    scored = run.all_scored()
    bounds = run.test.agg(
        F.min("label").cast("bigint").alias("lo"), F.max("label").cast("bigint").alias("hi")
    ).first()
    return scored.select(
        "model", "business_id", "year", "week", "actual", "predicted",
        F.lit(bounds["lo"]).cast("bigint").alias("actual_min"),
        F.lit(bounds["hi"]).cast("bigint").alias("actual_max"),
    )


def model_r2_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R-squared of the three models in their fixed order."""
    m = Study.of(spark, data_dir).model_metrics
    return m.select(modeling.model_order_col().alias("model_order"), "model", "r2")


def _scored_means(df: DataFrame, keys: list, count_name: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def boosted_mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted weekly counts per month for the boosted model."""
    scored = Study.of(spark, data_dir).model_run.scored("boosted")
    return _scored_means(scored, ["month"], "test_weeks")


def boosted_mean_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted weekly counts for rainy and dry test weeks (boosted model)."""
    scored = Study.of(spark, data_dir).model_run.scored("boosted")
    labelled = scored.withColumn("has_rain", label_values("has_precipitation", {1: "Rainy Week", 0: "Dry Week"}))
    return _scored_means(labelled.where(F.col("has_rain").isNotNull()), ["has_rain"], "test_weeks")


def mean_by_week_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted weekly counts per ISO week and model."""
    scored = Study.of(spark, data_dir).model_run.all_scored()
    return _scored_means(scored, ["model", "week"], "test_rows").select(
        "model", "week", "test_rows", "mean_actual", "mean_predicted"
    )


def _ranked_importances(df: DataFrame, k: int) -> DataFrame:
    return top_k(df, k, [F.desc("importance"), F.col("feature")])


def top_boosted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important inputs of the boosted model."""
    imp = Study.of(spark, data_dir).importances("boosted")
    return _ranked_importances(imp, TOP_BOOSTED).select("rank", "feature", "importance")


def top_importance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most important inputs of each tree model."""
    s = Study.of(spark, data_dir)
    parts = [
        _ranked_importances(s.importances(m), TOP_IMPORTANCES).select(F.lit(m).alias("model"), "rank", "feature", "importance")
        for m in ("forest", "boosted")
    ]
    return parts[0].unionByName(parts[1])


# Further demand analyses ------------------------------------------------------------------

TOP_REVIEWERS = 20

# Bands of nearby competitors: (label, lowest count, highest count or None).
COMPETITION_BANDS = (("none", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, None))


def reviewer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewers with the most cleaned reviews, their share, and how many restaurants they cover.

    Review counts stand in for demand, so a few very prolific reviewers can
    dominate a restaurant's count; this report shows how concentrated the
    signal is.
    """
    r = Study.of(spark, data_dir).cleaned_reviews
    per = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cleaned_reviews"),
        F.count_distinct("business_id").alias("restaurants"),
        F.count_distinct("date").alias("active_days"),
    )
    top = top_k(per, TOP_REVIEWERS, [F.desc("cleaned_reviews"), F.col("user_id")])
    total = r.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return top.select(
        "rank", "user_id", "cleaned_reviews",
        (F.col("cleaned_reviews") / F.lit(total)).cast("double").alias("share"),
        "restaurants", "active_days",
    )


def restaurant_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and model: test weeks, mean actual and predicted counts, and mean absolute error."""
    scored = Study.of(spark, data_dir).model_run.all_scored()
    e = F.abs(F.col("predicted") - F.col("actual"))
    return scored.groupBy("model", "business_id").agg(
        F.count(F.lit(1)).alias("test_weeks"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg(e).alias("mae"),
    )


def competition_band(count_col: str = "nearby_restaurant_count"):
    """Band label of a nearby-competitor count."""
    c = F.col(count_col)
    expr = None
    for label, lo, hi in COMPETITION_BANDS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def competition_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand by band of nearby competitors, over all weekly rows before the complete-case drop."""
    w = Study.of(spark, data_dir).weekly_rollup
    banded = w.where(F.col("nearby_restaurant_count").isNotNull()).withColumn("band", competition_band())
    order = {label: i for i, (label, _, _) in enumerate(COMPETITION_BANDS, start=1)}
    band_order = None
    for label, i in order.items():
        band_order = (F.when if band_order is None else band_order.when)(F.col("band") == F.lit(label), F.lit(i))
    return (
        banded.groupBy("band")
        .agg(
            F.count_distinct("business_id").alias("restaurants"),
            F.count(F.lit(1)).alias("weekly_rows"),
            F.sum("weekly_review_count").cast("bigint").alias("total_reviews"),
            F.avg("avg_nearby_stars").alias("mean_nearby_stars"),
        )
        .select(
            band_order.cast("int").alias("band_order"), "band", "restaurants", "weekly_rows", "total_reviews",
            _mean_col("total_reviews", "weekly_rows", "mean_weekly_review_count"), "mean_nearby_stars",
        )
    )


# Late deliveries --------------------------------------------------------------------------

LATE_WINDOW_POSITIONS = 200
LATE_LAG_DAYS = 365


def late_deliveries(
    feed: DataFrame,
    window_positions: int = LATE_WINDOW_POSITIONS,
    lag_days: int = LATE_LAG_DAYS,
    block_positions: int = 1_000_000,
) -> DataFrame:
    """Deliveries dated more than ``lag_days`` before the dates delivered just before them.

    One row per delivered position (copies at one position are one delivery)
    with a parseable date: ``file_pos``, ``review_id``, ``business_id``,
    ``day``, ``typical_before`` (the median day among positions in
    ``[file_pos - window_positions, file_pos)``; a median, so a few moved or
    late neighbours do not shift it) and ``is_late``. Positions
    are cut into blocks of ``block_positions``; each block also receives the
    last ``window_positions`` positions of the block before it as context, so
    the running maximum is computed block by block and no task holds more
    than one block.
    """
    rows = (
        feed.where(F.col("file_pos").isNotNull())
        .withColumn("day", try_to_day("date"))
        .where(F.col("day").isNotNull())
        .groupBy("file_pos")
        .agg(F.first("review_id").alias("review_id"), F.first("business_id").alias("business_id"),
             F.min("day").alias("day"))
    )
    block = F.floor(F.col("file_pos") / F.lit(block_positions))
    own = rows.withColumn("block", block).withColumn("context", F.lit(False))
    spill = rows.where(F.pmod(F.col("file_pos"), F.lit(block_positions)) >= block_positions - window_positions)
    context = spill.withColumn("block", block + 1).withColumn("context", F.lit(True))
    before = Window.partitionBy("block").orderBy("file_pos").rangeBetween(-window_positions, -1)
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01"))
    typical = F.percentile(day_no, 0.5).over(before)
    marked = own.unionByName(context).withColumn("__typical", typical).where(~F.col("context"))
    typical_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("__typical")).cast("int"))
    late = F.coalesce(F.datediff(F.col("day"), F.lit("1970-01-01")) < F.col("__typical") - F.lit(lag_days), F.lit(False))
    return marked.select(
        "file_pos", "review_id", "business_id", "day", typical_day.alias("typical_before"), late.alias("is_late")
    )


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year of the review date: deliveries, late deliveries and their share.

    A late delivery is dated more than a year before the median date of the
    200 file positions before it; such rows land on old days and distort the
    daily demand counts of those days.
    """
    marked = late_deliveries(Study.of(spark, data_dir).review_feed)
    return (
        marked.groupBy(F.year("day").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("is_late")).alias("late_deliveries"))
        .withColumn("late_share", (F.col("late_deliveries") / F.col("deliveries")).cast("double"))
    )
