"""Questions about the market: do neighbours share guests, and does rain keep guests away?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import is_weekend, year_window
from footfall.functions.flags import CUISINE_COLUMNS
from footfall.operators.audience import shared_visitors
from footfall.plans.features import restaurant_cuisine_flags
from footfall.plans.study import Study


def competitor_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each restaurant's reviewers who also reviewed one of its neighbours."""
    s = Study.of(spark, data_dir)
    visits = s.cleaned_reviews.select(F.col("user_id").alias("visitor"), F.col("business_id").alias("place"))
    places = s.active_restaurants.select(F.col("business_id").alias("place"), "latitude", "longitude")
    shared = shared_visitors(visits, places, s.cfg.half_width)
    return s.competition_stats.join(shared, F.col("business_id") == F.col("place")).select(
        "business_id", "nearby_restaurant_count", F.col("visitors").alias("reviewers"), F.col("shared_visitors").alias("shared_reviewers"),
        (F.col("shared_visitors") / F.col("visitors")).alias("share"))


def weather_effect_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand on wet against dry days of the same month and kind of day, per cuisine and for all restaurants.

    Days without reviews count: a mean divides by the days of the weather table,
    so they need no rows. The days of a study are a few thousand and broadcast.
    """
    s = Study.of(spark, data_dir)
    block = ["year", "month", "is_weekend"]
    days = s.daily_weather.where(year_window("weather_date", s.cfg.first_year, s.cfg.last_year)).select(
        F.col("weather_date").alias("date"), F.year("weather_date").alias("year"), F.month("weather_date").alias("month"),
        is_weekend("weather_date").alias("is_weekend"), (F.col("precipitation") > 0).alias("wet"))
    blocks = days.groupBy(*block).agg(F.count_if("wet").alias("wet_days"), F.count_if(~F.col("wet")).alias("dry_days"))
    compared = blocks.where("wet_days > 0 and dry_days > 0")

    flags = restaurant_cuisine_flags(s.active_restaurants)
    names = F.array(F.lit("all"), *[F.when(F.col(c) == 1, F.lit(c.removeprefix("cuisine_"))) for c in CUISINE_COLUMNS])
    groups = flags.select("business_id", F.explode(F.array_compact(names)).alias("cuisine"))

    per_block = (s.daily_review_counts.join(F.broadcast(days), "date").groupBy("business_id", *block).agg(
        F.sum(F.when(F.col("wet"), F.col("daily_review_count")).otherwise(0)).alias("wet"),
        F.sum(F.when(~F.col("wet"), F.col("daily_review_count")).otherwise(0)).alias("dry"))
        .join(F.broadcast(compared), block))
    weighed_dry = F.col("dry") * F.col("wet_days") / F.col("dry_days")  # dry demand over as many days as were wet
    demand = per_block.groupBy("business_id").agg(F.sum("wet").alias("wet"), F.sum("dry").alias("dry"), F.sum(weighed_dry).alias("matched"))
    sums = groups.join(demand, "business_id", "left").groupBy("cuisine").agg(
        F.count("*").alias("restaurants"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("wet", "dry", "matched")])
    totals = compared.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("wet_days", "dry_days")])
    return sums.join(F.broadcast(totals)).select(  # one row
        "cuisine", "restaurants", "wet_days", "dry_days", F.try_divide("wet", "wet_days").alias("mean_wet"),
        F.try_divide("dry", "dry_days").alias("mean_dry"),
        F.try_divide(F.col("wet") - F.col("matched"), F.col("wet_days")).alias("rain_effect"))
