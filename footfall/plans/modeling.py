"""Stage three, second half: fit and compare three regressors of weekly demand.

The design matrix is the complete weekly frame with the season one-hot
encoded (``fall``, the alphabetically first level, dropped). ISO years before
the test year train; the test year scores; later weeks are in neither set.

Models are MLlib estimators trained on the cluster:

- linear: ordinary least squares with an intercept and no penalty;
- forest: 100 regression trees, depth 5, at least 50 rows per leaf, every
  input considered at each split, seed 42;
- boosted: 100 rounds of depth-3 trees under squared error at rate 0.05, each
  on 0.8 of the rows and inputs, seed 42 (see ``boosting``).

The assembled training rows are checkpointed once and reused by all three
fits; each model is fitted once per study, when a report first asks for it, and
reused by every other one. The rows lie in as many partitions as their number
asks for, placed by their key, so a cluster of any size fits the same models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import StudyConfig
from footfall.functions.encoding import one_hot
from footfall.functions.flags import CUISINE_COLUMNS
from footfall.plans.boosting import Boosting
from footfall.session import materialize

SEASON_LEVELS = ("fall", "spring", "summer", "winter")
SEASON_DUMMIES = tuple(f"season_{s}" for s in SEASON_LEVELS[1:])

WEEKLY_INPUTS = (
    "week", "month", "year",
    "prev_week_review_count", "moving_avg_14_day", "moving_avg_30_day",
    "temp_max", "temp_avg", "temp_min", "weather_code", "precipitation",
    "has_precipitation", "heavy_precipitation", "is_freezing",
    "is_holiday", "num_holiday_days",
    "restaurant_stars", "total_review_count",
    "nearby_restaurant_count", "avg_nearby_stars",
    *CUISINE_COLUMNS,
)

MODEL_INPUTS = (*WEEKLY_INPUTS, *SEASON_DUMMIES)

ROW_KEY = ("business_id", "year", "week")

MODEL_ORDER = ("linear", "forest", "boosted")

PREDICTION_COLUMNS = ("business_id", "year", "week", "actual", "predicted")


def split_label(year_col: str, test_year: int):
    """train before the test year, test in it, neither after it (ISO years)."""
    y = F.col(year_col)
    return F.when(y < test_year, F.lit("train")).when(y == test_year, F.lit("test")).otherwise(F.lit("neither"))


def model_input_rows(weekly: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Encoded inputs, label and split for every weekly row up to the test year."""
    rows = weekly.where(F.col("year") <= cfg.test_year)
    return rows.withColumns(one_hot("season", SEASON_LEVELS)).select(
        "business_id",
        split_label("year", cfg.test_year).alias("split"),
        F.col("weekly_review_count").cast("double").alias("label"),
        *MODEL_INPUTS,
    )


def place_rows(rows: DataFrame, cfg: StudyConfig, *key: str) -> DataFrame:
    """The same rows in the same places, whatever the input's layout and the cluster's size."""
    parts = rows.count() // cfg.fit_partition_rows + 1
    return rows.repartition(parts, *key).sortWithinPartitions(*key)


def estimators(cfg: StudyConfig, *key: str) -> dict:
    """The unfitted models by name, set up as the study says; ``key`` names the columns that tell rows apart."""
    common = {"featuresCol": "features", "labelCol": "label", "predictionCol": "prediction"}
    return {
        "linear": LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal", **common),
        "forest": RandomForestRegressor(
            numTrees=cfg.forest_trees,
            maxDepth=cfg.forest_depth,
            minInstancesPerNode=cfg.forest_min_leaf,
            featureSubsetStrategy="all",
            maxBins=256,
            seed=cfg.seed,
            **common,
        ),
        "boosted": Boosting(
            key=key,
            rounds=cfg.boosted_rounds,
            depth=cfg.boosted_depth,
            rate=cfg.boosted_rate,
            row_share=cfg.boosted_row_sample,
            input_share=cfg.boosted_column_sample,
            seed=cfg.seed,
        ),
    }


class Fits(dict):
    """Models by name, each fitted when it is first looked up."""

    def __init__(self, train: DataFrame, unfitted: dict):
        super().__init__()
        self.train, self.unfitted = train, unfitted

    def __missing__(self, name: str):
        self[name] = self.unfitted[name].fit(self.train)
        return self[name]


@dataclass
class ModelRun:
    """The models and the tables derived from them."""

    design: DataFrame
    test: DataFrame
    models: Fits
    train_rows: int = 0
    test_rows: int = 0

    def scored(self, name: str) -> DataFrame:
        """Test rows with ``actual``, ``predicted`` and the report columns."""
        out = self.models[name].transform(self.test)
        return out.select(
            "business_id", "year", "week", "month", "has_precipitation",
            F.col("label").cast("bigint").alias("actual"),
            F.col("prediction").alias("predicted"),
        )

    def predictions(self, name: str) -> DataFrame:
        return self.scored(name).select(*PREDICTION_COLUMNS)

    def all_scored(self) -> DataFrame:
        parts = [self.scored(m).withColumn("model", F.lit(m)) for m in MODEL_ORDER]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def importances(self, name: str) -> list[tuple[str, float]]:
        shares = self.models[name].featureImportances  # inputs after the last one in use may be missing
        known = dict(zip(shares.indices.tolist(), shares.values.tolist()))
        return [(feat, known.get(i, 0.0)) for i, feat in enumerate(MODEL_INPUTS)]


def fit_models(design: DataFrame, cfg: StudyConfig) -> ModelRun:
    """Store the design matrix once; the three models are fitted on its training weeks as they are needed."""
    assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")
    rows = design.where(F.col("split").isin("train", "test"))
    assembled = assembler.transform(rows).select(*ROW_KEY, "split", "label", "month", "has_precipitation", "features")
    assembled = materialize(place_rows(assembled, cfg, *ROW_KEY))
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    counts = {r["split"]: r["n"] for r in assembled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return ModelRun(design=assembled, test=test, models=Fits(train, estimators(cfg, *ROW_KEY)),
                    train_rows=counts.get("train", 0), test_rows=counts.get("test", 0))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and R-squared (1 - SSE/SST, possibly negative) per model."""
    e = F.col("predicted") - F.col("actual")
    y = F.col("actual").cast("double")
    m = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("__mse"),
        F.var_pop(y).alias("__var"),
    )
    # A constant actual makes SST zero: R-squared is then 1 for a perfect fit and 0 otherwise.
    r2 = (
        F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__mse") / F.col("__var"))
        .when(F.col("__mse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return m.select("model", "test_rows", "mae", F.sqrt("__mse").alias("rmse"), r2.alias("r2"))


def model_order_col():
    """1, 2, 3 for linear, forest and boosted."""
    expr = None
    for i, name in enumerate(MODEL_ORDER, start=1):
        expr = (F.when if expr is None else expr.when)(F.col("model") == F.lit(name), F.lit(i))
    return expr.cast("int")


def importance_frame(spark: SparkSession, run: ModelRun, name: str) -> DataFrame:
    """One row per model input with its importance in the named tree model."""
    return spark.createDataFrame(run.importances(name), "feature string, importance double")
