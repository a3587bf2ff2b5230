"""Readers for the raw exports as files, before they are tables.

``read_line_table`` turns JSON-lines files into the (line_no, line) table the
tolerant business reader takes; ``read_numbered_lines`` turns small text files
(one per weather year) into (file_name, line_no, line); ``read_jsonl`` is the
strict reader for exports that must be valid JSON lines, failing on a bad one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as raw bytes, numbered in file order.

    The text source splits on line breaks without decoding, so invalid UTF-8
    survives as bytes for the tolerant reader to repair. ``line_no`` grows in
    file order (within a file and across files in listing order) but is not
    dense.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").cast("binary").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for small text files, line_no 1-based per file.

    Each file is read whole, so keep this for files of bounded size, such as
    one year of daily rows.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.regexp_replace(F.col("value"), "\r?\n$", "").alias("value"),
    )
    numbered = files.select("file_name", F.posexplode(F.split(F.col("value"), "\r?\n", -1)).alias("pos", "line"))
    return numbered.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Strict JSON-lines read with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
