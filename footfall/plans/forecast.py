"""Forecasting weekly demand from what is known before the week begins.

Unlike the weekly roll-up of the feature table, which has a row only where
somebody wrote a review and whose inputs reach into the week itself, this frame
holds every restaurant and week from the one after its first review on, weeks
without reviews included, and counts past demand up to the day before the week.
Weather and holidays of the week stand for a forecast of them.

The weeks of a study are a few hundred rows, fixed by its years; they are built
once with their weather and holidays and broadcast. Past demand comes from
sums over calendar days: the days with reviews and the beginnings of weeks are
sorted together per restaurant, so days without reviews need no rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.config import StudyConfig
from footfall.functions.calendar import is_holiday, iso_week, iso_year
from footfall.functions.flags import CUISINE_COLUMNS
from footfall.plans.features import restaurant_cuisine_flags
from footfall.plans.modeling import estimators, place_rows
from footfall.plans.study import Study
from footfall.session import materialize, store

LOOK_BACK = (7, 14, 30)  # calendar days of past demand before a week
BACKTEST_YEARS = 3
LAST_WEEK = "last_week"  # the baseline: as many reviews as in the week before
MODELS = (LAST_WEEK, "linear", "forest", "boosted")

PAST = tuple(f"reviews_prev_{n}_days" for n in LOOK_BACK)
WEEK_COLUMNS = ("temp_avg", "precipitation", "wet_days", "holiday_days")
FRAME_COLUMNS = ("business_id", "week_start", "year", "week", "review_count", *PAST, *WEEK_COLUMNS)
ROW_KEY = ("business_id", "week_start")
SCORES = ("test_year int, model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, "
          "beats_last_week boolean")
INPUTS = ("week", *PAST, *WEEK_COLUMNS, *CUISINE_COLUMNS)


def whole_weeks(cfg: StudyConfig) -> tuple[date, date]:
    """First and last Monday of the weeks that lie wholly inside the study's years."""
    first, end = date(cfg.first_year, 1, 1), date(cfg.last_year + 1, 1, 1)
    return first + timedelta(-first.weekday() % 7), end - timedelta(end.weekday() + 7 if end.weekday() else 7)


def week_calendar(spark: SparkSession, weather: DataFrame, first: date, last: date) -> DataFrame:
    """One row per week from ``first`` to ``last``: ISO year and week, weather (null without any) and holidays."""
    week = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))).alias("week_start")
    holidays = reduce(lambda a, b: a + b, [is_holiday(F.date_add("week_start", day)) for day in range(7)])
    weeks = spark.range(1).select(week).select(
        "week_start", iso_year("week_start").alias("year"), iso_week("week_start").alias("week"), holidays.alias("holiday_days"))
    measured = weather.groupBy(F.trunc("weather_date", "week").alias("week_start")).agg(
        F.avg("temp_avg").alias("temp_avg"), F.sum("precipitation").alias("precipitation"),
        F.count_if(F.col("precipitation") > 0).alias("wet_days"))
    return weeks.join(measured, "week_start", "left")


def weekly_demand(daily: DataFrame, weeks: DataFrame) -> DataFrame:
    """Reviews in each listed week (business_id, week_start), and in the calendar days before it."""
    days = daily.select("business_id", F.unix_date("date").alias("day"), F.col("daily_review_count").alias("n"),
                        F.lit(None).cast("date").alias("week_start"))
    starts = weeks.select("business_id", F.unix_date("week_start").alias("day"), F.lit(0).cast("bigint").alias("n"), "week_start")
    by_day = Window.partitionBy("business_id").orderBy("day")

    def within(first: int, last: int):
        return F.coalesce(F.sum("n").over(by_day.rangeBetween(first, last)), F.lit(0).cast("bigint"))

    return days.unionByName(starts).select(
        "business_id", "week_start", within(0, 6).alias("review_count"),
        *[within(-n, -1).alias(name) for n, name in zip(LOOK_BACK, PAST)]).where("week_start is not null")


def forecast_frame(study: Study) -> DataFrame:
    """One row per restaurant and whole week after the week of its first review."""
    first, last = whole_weeks(study.cfg)
    daily = study.daily_review_counts
    began = daily.groupBy("business_id").agg(F.trunc(F.min("date"), "week").alias("began")).where(F.col("began") < F.lit(last))
    weeks = began.select("business_id", F.explode(
        F.sequence(F.date_add("began", 7), F.lit(last), F.expr("interval 7 days"))).alias("week_start"))
    calendar = F.broadcast(week_calendar(study.spark, study.daily_weather, first, last))
    return weekly_demand(daily, weeks).join(calendar, "week_start").select(*FRAME_COLUMNS)


def model_rows(study: Study, frame: DataFrame) -> DataFrame:
    """Weeks without a null, with the model inputs as one vector, in a place that depends on the row only."""
    flags = restaurant_cuisine_flags(study.active_restaurants).drop("categories")
    rows = frame.na.drop().join(flags, "business_id")
    vectors = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(rows)
    known = vectors.select("business_id", "week_start", "year", PAST[0], F.col("review_count").cast("double").alias("label"), "features")
    return place_rows(known, study.cfg, *ROW_KEY)


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with the column ``prediction``; without a fitted model, last week's count."""
    return rows.withColumn("prediction", F.col(PAST[0]).cast("double")) if model is None else model.transform(rows)


def _scores(predicted: DataFrame) -> DataFrame:
    """Errors per model over rows of model, label and prediction; r2 is null where all labels are equal."""
    error = F.col("prediction") - F.col("label")
    spread = F.regr_syy("label", F.lit(1.0))
    return predicted.groupBy("model").agg(
        F.count("*").alias("test_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(F.min("label") < F.max("label"), 1 - F.sum(error * error) / spread).alias("r2"))


def backtest(study: Study, rows: DataFrame, year: int) -> DataFrame:
    """Each model fitted on the years before a test year and scored on it; no rows if either side has none."""
    train, test = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
    known = train.count()
    if not known or test.isEmpty():
        return study.spark.createDataFrame([], SCORES)
    fitted = {LAST_WEEK: None} | {name: model.fit(train) for name, model in estimators(study.cfg, *ROW_KEY).items()}
    predicted = reduce(DataFrame.unionByName, [
        predict(model, test).select(F.lit(name).alias("model"), "label", "prediction") for name, model in fitted.items()])
    baseline = F.max(F.when(F.col("model") == LAST_WEEK, F.col("mae"))).over(Window.partitionBy("test_year"))
    scores = _scores(predicted).select(F.lit(year).alias("test_year"), "model", F.lit(known).cast("bigint").alias("train_rows"),
                                       "test_rows", "mae", "rmse", "r2")
    return store(scores.withColumn("beats_last_week", F.col("mae") < baseline))


def best_model(scores: DataFrame, year: int) -> str:
    """The model of least mean error in a test year; the simpler one on a tie, and the baseline without scores."""
    errors = {row.model: row.mae for row in scores.where(F.col("test_year") == year).collect()}
    return min((name for name in MODELS if name in errors), key=errors.get, default=LAST_WEEK)


class Forecast:
    """The forecast frame of a study and what is fitted on it, each computed once."""

    def __init__(self, study: Study):
        self.study = study
        self.frame = store(forecast_frame(study))
        self._rows, self._scores = None, {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Forecast:
        study = Study.of(spark, data_dir)
        if not hasattr(study, "forecast"):
            study.forecast = cls(study)
        return study.forecast

    @property
    def rows(self) -> DataFrame:
        self._rows = self._rows or materialize(model_rows(self.study, self.frame))
        return self._rows

    def scores_of(self, year: int) -> DataFrame:
        if year not in self._scores:
            self._scores[year] = backtest(self.study, self.rows, year)
        return self._scores[year]

    @property
    def scores(self) -> DataFrame:
        """The scores of the study's last years."""
        last = self.study.cfg.test_year
        return reduce(DataFrame.unionByName, map(self.scores_of, range(last - BACKTEST_YEARS + 1, last + 1)))

    def next_week(self) -> DataFrame:
        """Expected reviews of every active restaurant in the week after the frame's last one."""
        study, week = self.study, whole_weeks(self.study.cfg)[1] + timedelta(7)
        name = best_model(self.scores_of(study.cfg.test_year), study.cfg.test_year)
        restaurants = study.active_restaurants.select("business_id", F.lit(week).alias("week_start"))
        calendar = F.broadcast(week_calendar(study.spark, study.daily_weather, week, week))
        coming = weekly_demand(study.daily_review_counts, restaurants).join(calendar, "week_start").select(*FRAME_COLUMNS)
        model = None if name == LAST_WEEK else estimators(study.cfg, *ROW_KEY)[name].fit(self.rows)
        if model is None:
            predicted = predict(None, coming)
        else:
            known = predict(model, model_rows(study, coming)).select("business_id", "prediction")
            predicted = coming.join(known, "business_id", "left")
        return predicted.select("business_id", "week_start", PAST[0], F.lit(name).alias("model"), F.col("prediction").alias("predicted"))


def forecast_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant and week, with past demand as known the day before the week."""
    return Forecast.of(spark, data_dir).frame


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the models beat repeating last week's count, over three test years."""
    return Forecast.of(spark, data_dir).scores


def next_week_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's expected reviews in the first week after the study."""
    return Forecast.of(spark, data_dir).next_week()
