"""Streaming count of valid, blank and malformed business export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import table_dir
from footfall.sources.business import BLANK, MALFORMED, VALID, classify_lines
from footfall.streaming.sources import file_stream, read_batches, run_to_completion, write_batch

LINES_GLOB = "business_lines*.parquet"
TOTALS_SCHEMA = "valid_lines bigint, blank_lines bigint, malformed_lines bigint"


def stream_line_kinds(spark: SparkSession, folder: str, out_dir: str, max_files: int = 16) -> DataFrame:
    """Running totals of line kinds; each micro-batch appends a snapshot and the latest one is returned."""
    lines = file_stream(spark, folder, LINES_GLOB, max_files).select("line_no", "line")
    kind = F.col("line_kind")
    totals = classify_lines(lines).agg(
        F.count_if(kind == F.lit(VALID)).alias("valid_lines"),
        F.count_if(kind == F.lit(BLANK)).alias("blank_lines"),
        F.count_if(kind == F.lit(MALFORMED)).alias("malformed_lines"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/totals", batch_id)

    run_to_completion(totals.writeStream.foreachBatch(write).outputMode("complete"), f"{out_dir}/checkpoint")
    snapshots = read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA)
    last = snapshots.agg(F.max("batch_id").alias("b")).first()["b"]
    return snapshots.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def streaming_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-kind totals of the business export read as a stream."""
    return stream_line_kinds(spark, data_dir, table_dir(spark, data_dir, "stream", "line_kinds"))
