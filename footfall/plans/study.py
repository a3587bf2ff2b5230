"""One study: the raw inputs under a folder, a configuration, and every table derived from them.

Tables are built on first use and shared by every report. The tables that
many reports read (parsed business lines, cleaned reviews, restaurants,
weather, daily features, weekly roll-up) are stored once in the shared
checkpoint folder, which cuts their lineage and keeps their partitioning;
the rest stay lazy. The models are fitted only once. ``Study.of`` returns the
same study for the same session, folder and configuration.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.config import DEFAULT, StudyConfig
from footfall.plans import features as feat
from footfall.plans import modeling, prep, weekly
from footfall.sources import tables
from footfall.session import materialize
from footfall.sources.business import parse_business_lines, valid_records
from footfall.sources.weather import parse_weather_lines

_STUDIES: dict = {}


class Study:
    """The raw inputs of one folder, a configuration, and every table derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = config

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> Study:
        key = (id(spark), spark.sparkContext.applicationId, data_dir.rstrip("/"), config)
        study = _STUDIES.get(key)
        if study is None:
            study = _STUDIES[key] = cls(spark, data_dir, config)
        return study

    # Raw inputs -------------------------------------------------------------
    @cached_property
    def business_lines(self) -> DataFrame:
        return tables.business_lines(self.spark, self.data_dir)

    @cached_property
    def review_feed(self) -> DataFrame:
        return tables.review_feed(self.spark, self.data_dir)

    @cached_property
    def weather_lines(self) -> DataFrame:
        return tables.weather_lines(self.spark, self.data_dir)

    # Businesses -------------------------------------------------------------
    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every business line with its kind and typed fields, parsed once and stored."""
        return materialize(parse_business_lines(self.business_lines))

    @cached_property
    def business_records(self) -> DataFrame:
        return valid_records(self.parsed_lines)

    @cached_property
    def restaurant_records(self) -> DataFrame:
        return prep.restaurant_records(self.business_records, self.cfg)

    @cached_property
    def candidate_restaurants(self) -> DataFrame:
        return prep.candidate_restaurants(self.business_records, self.cfg)

    # Reviews ----------------------------------------------------------------
    @cached_property
    def _date_check(self) -> Observation:
        # One name per study, so two studies in a session never share a metric.
        return Observation(f"review_dates_{uuid.uuid4().hex[:12]}")

    @cached_property
    def review_stages(self) -> dict[str, DataFrame]:
        return prep.review_cleaning_stages(self.review_feed, self.candidate_restaurants, self.cfg, self._date_check)

    @cached_property
    def cleaned_reviews(self) -> DataFrame:
        """Cleaned reviews, stored; fails when a kept review's date does not parse."""
        cleaned = materialize(self.review_stages["cleaned"])
        prep.assert_dates_parse(self._date_check, self.review_stages["complete"])
        return cleaned

    @cached_property
    def active_restaurants(self) -> DataFrame:
        return materialize(prep.active_restaurants(self.candidate_restaurants, self.cleaned_reviews))

    @cached_property
    def daily_review_counts(self) -> DataFrame:
        return prep.review_counts(self.cleaned_reviews)

    # Weather ----------------------------------------------------------------
    @cached_property
    def weather_rows(self) -> DataFrame:
        return parse_weather_lines(self.weather_lines)

    @cached_property
    def weather_stages(self) -> dict[str, DataFrame]:
        return prep.weather_stages(self.weather_rows)

    @cached_property
    def daily_weather(self) -> DataFrame:
        return materialize(self.weather_stages["daily"])

    # Features ---------------------------------------------------------------
    @cached_property
    def observed_calendar(self) -> DataFrame:
        return feat.observed_calendar(self.daily_review_counts)

    @cached_property
    def competition_stats(self) -> DataFrame:
        return feat.competition_stats(self.active_restaurants, self.cfg)

    @cached_property
    def daily_features(self) -> DataFrame:
        return materialize(
            feat.daily_features(
                self.daily_review_counts, self.daily_weather, self.active_restaurants, self.competition_stats, self.cfg
            )
        )

    @cached_property
    def weekly_rollup(self) -> DataFrame:
        return materialize(weekly.weekly_rollup(self.daily_features))

    @cached_property
    def weekly_frame(self) -> DataFrame:
        return weekly.drop_incomplete(self.weekly_rollup)

    # Models -----------------------------------------------------------------
    @cached_property
    def model_inputs(self) -> DataFrame:
        return modeling.model_input_rows(self.weekly_frame, self.cfg)

    @cached_property
    def model_run(self) -> modeling.ModelRun:
        return modeling.fit_models(self.model_inputs, self.cfg)

    @cached_property
    def model_metrics(self) -> DataFrame:
        run = self.model_run
        metrics = modeling.regression_metrics(run.all_scored())
        best = (
            metrics.withColumn("__order", modeling.model_order_col())
            .orderBy(F.desc("r2"), F.col("__order"))
            .select("model")
            .first()
        )
        winner = best["model"] if best else None
        return metrics.select(
            "model",
            F.lit(run.train_rows).cast("bigint").alias("train_rows"),
            F.col("test_rows").cast("bigint").alias("test_rows"),
            "mae",
            "rmse",
            "r2",
            (F.col("model") == F.lit(winner)).alias("is_winner"),
        )

    def importances(self, name: str) -> DataFrame:
        return modeling.importance_frame(self.spark, self.model_run, name)
