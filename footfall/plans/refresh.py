"""Daily demand kept up to date as further deliveries of the exports arrive.

``DemandStore`` holds what earlier deliveries brought: the restaurants, the
earliest dated record of every review, and daily counts as a sum of changes. A
delivery works out which reviews it can affect and which restaurants those
belong to; nothing else is counted again, and only new rows are written. Whole
history matters in two cases, and both are covered: a restaurant first listed
now brings its earlier reviews into play, and one that reaches the activity
threshold now appears with all its days.

The result always equals the cleaning of all deliveries at once. Delivering the
same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT, StudyConfig
from footfall.functions.calendar import try_to_day, year_window
from footfall.operators.cleaning import keep_first
from footfall.plans import prep
from footfall.session import store, table_dir
from footfall.sources import tables
from footfall.sources.business import parse_business_records
from footfall.sources.deliveries import Ledger
from footfall.sources.files import new_version

SCHEMAS = {
    "restaurants": "line_no bigint, business_id string, name string, latitude double, longitude double, stars double, "
                   "review_count int, categories string",
    "reviews": "review_id string, business_id string, date date, file_pos bigint",
    "daily_changes": "business_id string, date date, change bigint",
    "demand_changes": "business_id string, date date, count_before bigint, count_after bigint, change bigint",
}


class DemandStore:
    """Restaurants, reviews and daily demand of all deliveries so far, under one folder."""

    def __init__(self, spark: SparkSession, path: str, config: StudyConfig = DEFAULT):
        self.ledger, self.cfg = Ledger(spark, path, SCHEMAS), config

    def daily_demand(self) -> DataFrame:
        """Review counts per active restaurant and day, as published by the deliveries so far."""
        changes = self.ledger.read("demand_changes").groupBy("business_id", "date")
        return changes.agg(F.sum("change").alias("daily_review_count")).where("daily_review_count > 0")

    def deliver(self, business_lines: DataFrame, review_feed: DataFrame) -> DataFrame:
        """Take in a delivery of both exports; returns the counts it changed.

        Columns business_id, date, count_before, count_after and change; a day
        without reviews counts 0.
        """
        ledger, delivery = self.ledger, self.ledger.begin()
        known_places, known_reviews = ledger.read("restaurants"), ledger.read("reviews")
        listed = prep.candidate_restaurants(parse_business_records(business_lines), self.cfg)
        unknown = listed.join(known_places, "business_id", "left_anti")
        new_places = ledger.append("restaurants", keep_first(unknown, ["business_id"], ["line_no"]), delivery)
        new_reviews = ledger.append("reviews", self._news(review_feed, known_reviews), delivery)

        touched = store(self._moves(known_places, new_places, known_reviews, new_reviews))
        ledger.append("daily_changes", touched, delivery)
        changed = ledger.append("demand_changes", self._demand_changes(ledger.read("daily_changes"), touched), delivery)
        ledger.commit(delivery)
        return changed

    def _news(self, feed: DataFrame, known: DataFrame) -> DataFrame:
        """Earliest record of each review and business in the delivery, where it is earlier than the stored one.

        A date that does not parse is kept as null, to be refused if the review ever counts.
        """
        complete = feed.where("review_id is not null and business_id is not null and date is not null")
        dated = complete.select("review_id", "business_id", try_to_day("date").alias("date"), "file_pos")
        in_years = dated.where(F.col("date").isNull() | year_window("date", self.cfg.first_year, self.cfg.last_year))
        key = ["review_id", "business_id"]
        first = in_years.groupBy(*key).agg(F.min_by("date", "file_pos").alias("date"), F.min("file_pos").alias("file_pos"))
        stored = known.groupBy(*key).agg(F.min("file_pos").alias("stored_pos"))
        return (first.join(stored, key, "left").where("stored_pos is null or file_pos < stored_pos")
                .select(*key, "date", "file_pos"))

    def _moves(self, known_places: DataFrame, new_places: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
        """Changes of the daily counts before the activity threshold: business_id, date, change."""
        affected = (new.select("review_id")
                    .unionByName(known.join(new_places, "business_id", "left_semi").select("review_id")).distinct())
        records = (known.withColumn("new", F.lit(False)).join(affected, "review_id", "left_semi")
                   .unionByName(new.withColumn("new", F.lit(True))))
        places = (known_places.select("business_id", F.lit(False).alias("new_place"))
                  .unionByName(new_places.select("business_id", F.lit(True).alias("new_place"))))
        counting = store(records.join(places, "business_id"))
        if not counting.where("date is null").isEmpty():
            raise ValueError("a review date of a listed restaurant does not parse")
        chosen = F.struct("business_id", "date")
        old = ~F.col("new") & ~F.col("new_place")
        sides = counting.groupBy("review_id").agg(
            F.min_by(F.when(old, chosen), F.when(old, F.col("file_pos"))).alias("before"),
            F.min_by(chosen, "file_pos").alias("after")).where("not (before <=> after)")
        moves = F.explode(F.array(F.struct(F.col("before").alias("at"), F.lit(-1).alias("step")),
                                  F.struct(F.col("after").alias("at"), F.lit(1).alias("step")))).alias("move")
        return (sides.select(moves).where("move.at is not null").groupBy("move.at.business_id", "move.at.date")
                .agg(F.sum("move.step").alias("change")).where("change <> 0"))

    def _demand_changes(self, stored: DataFrame, touched: DataFrame) -> DataFrame:
        """Counts of active restaurants before and after the delivery, where they differ."""
        history = (stored.join(touched, "business_id", "left_semi").withColumn("new", F.lit(0))
                   .unionByName(touched.withColumn("new", F.lit(1))))
        days = history.groupBy("business_id", "date").agg(
            F.sum(F.when(F.col("new") == 0, F.col("change")).otherwise(0)).alias("old"), F.sum("change").alias("now"))
        totals = days.groupBy("business_id").agg(F.sum("old").alias("old_total"), F.sum("now").alias("total"))

        def active(count: str, total: str):
            return F.when(F.col(total) >= self.cfg.min_reviews, F.col(count)).otherwise(F.lit(0)).cast("bigint")

        return (days.join(totals, "business_id")
                .select("business_id", "date", active("old", "old_total").alias("count_before"), active("now", "total").alias("count_after"))
                .withColumn("change", F.col("count_after") - F.col("count_before")).where("change <> 0"))


def split_at_midpoint(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows up to the middle of a column's range, and the others."""
    middle = rows.agg((F.min(column) + F.max(column)) / 2).first()[0]
    early = F.coalesce(F.col(column) <= F.lit(middle), F.lit(False))
    return rows.where(early), rows.where(~early)


def demand_refresh_job(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """What the second half of both exports changes in the daily demand stored from the first half.

    The store is kept under the shared folder, new for every run, and can take
    further deliveries.
    """
    lines = split_at_midpoint(tables.business_lines(spark, data_dir), "line_no")
    feed = split_at_midpoint(tables.review_feed(spark, data_dir), "file_pos")
    demand = DemandStore(spark, table_dir(spark, data_dir, "demand_store", new_version()), config)
    demand.deliver(lines[0], feed[0])
    return demand.deliver(lines[1], feed[1])
