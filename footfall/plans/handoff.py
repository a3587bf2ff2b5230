"""Handing tables from stage to stage as CSV files, with proof that they arrive.

Every export is written with a header row, in an order that means something:
where a key repeats, the first row of the file is the one that counts. Loading
uses the files alone. Rows that repeat a key, or that refer to a row which was
not loaded, are rejected and counted, and a digest of every loaded row is looked
up among those of the exported rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from footfall.operators.cleaning import keep_first, keep_matching
from footfall.plans import prep
from footfall.plans.study import Study
from footfall.session import materialize, store, table_dir
from footfall.sources.files import load_table, new_version, read_csv, write_csv


def row_digest(df: DataFrame):
    """Digest of a row's values. Null and empty text are the same: a CSV file does not tell them apart."""
    values = [F.coalesce(F.col(f.name), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema]
    return F.xxhash64(*values, *[F.col(f.name).isNull() for f in df.schema if not isinstance(f.dataType, StringType)])


def load_keyed(spark: SparkSession, path: str, schema: StructType, key: str) -> tuple[DataFrame, int]:
    """Load a CSV by position, the first row of each key in file order; returns the rows and how many were read."""
    rows = materialize(load_table(spark, path, schema).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.monotonically_increasing_id().alias("__row")))
    return keep_first(rows, [key], ["__file", "__row"]).select(*schema.names), rows.count()


def altered_rows(loaded: DataFrame, exported: DataFrame) -> int:
    """Loaded rows that are not among the exported ones."""
    known = exported.select(row_digest(exported).alias("digest"))
    return loaded.select(row_digest(loaded).alias("digest")).join(known, "digest", "left_anti").count()


def file_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables as CSV, load them from the files and report what arrived: one row per table."""
    s = Study.of(spark, data_dir)
    folder = table_dir(spark, data_dir, "handoff", new_version())
    complete = s.weather_stages["complete"]
    reviewed = keep_matching(s.candidate_restaurants, s.cleaned_reviews.select("business_id").distinct(), "business_id")
    places, weather = list(prep.RESTAURANT_COLUMNS), list(prep.WEATHER_COLUMNS)
    exports = {
        "restaurants": store(reviewed).orderBy("line_no").select(*places),
        "reviews": s.cleaned_reviews,
        "daily_demand": s.daily_review_counts,
        "weather": store(complete).orderBy("file_name", "line_no").select(*weather),
        "features": s.daily_features,
    }
    for name, table in exports.items():
        write_csv(table, f"{folder}/{name}")

    # What a file's first rows per key must be, from the tables before they were written.
    first = {"restaurants": keep_first(reviewed, ["business_id"], ["line_no"]).select(*places),
             "weather": keep_first(complete, ["weather_date"], ["file_name", "line_no"]).select(*weather)}
    loaded, read = {}, {}
    for name, key in (("restaurants", "business_id"), ("reviews", "review_id"), ("weather", "weather_date")):
        loaded[name], read[name] = load_keyed(spark, f"{folder}/{name}", exports[name].schema, key)
    loaded["reviews"] = store(keep_matching(loaded["reviews"], loaded["restaurants"], "business_id").select(*exports["reviews"].columns))
    loaded["daily_demand"] = prep.review_counts(loaded["reviews"])
    loaded["features"] = read_csv(spark, f"{folder}/features", exports["features"].schema)

    report = []
    for name, table in exports.items():
        arrived = loaded[name].count()
        report.append((name, table.count(), arrived, read.get(name, arrived) - arrived, altered_rows(loaded[name], first.get(name, table))))
    return spark.createDataFrame(report, "table_name string, exported_rows bigint, loaded_rows bigint, rejected_rows bigint, altered_rows bigint")
