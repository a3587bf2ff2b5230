"""Streaming jobs fed a landing folder of several files, with a restart in between."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from footfall.plans import jobs
from footfall.streaming.line_stream import stream_line_kinds
from tests.fixtures import review

COLS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "file_pos"]
TYPES = [pa.string(), pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.string(),
         pa.string(), pa.int64()]


def _write_feed(path, rows):
    pq.write_table(pa.table({c: pa.array([r[c] for r in rows], t) for c, t in zip(COLS, TYPES)}), path)


def _feed():
    # Made-up deliveries: repeats within and across files, a changed re-delivery, null ids.
    rows, pos = [], 0
    for i in range(30):
        pos += 1
        rows.append(review(f"r{i}", "p" if i % 3 else "q", f"2016-0{1 + i % 9}-1{i % 10} 10:00:00", pos))
    rows.append(review("r1", "p", "2016-05-05 10:00:00", 40, useful=7))
    rows.append(review("r1", "p", "2016-05-05 10:00:00", 40, useful=7))
    rows.append(review(None, "p", "2016-05-05 10:00:00", 41))
    rows.append(review("r2", "p", "2012-05-05 10:00:00", 42))
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.select("business_id", "date", "daily_review_count").collect())


def test_line_kinds_stream(spark, data_root):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = stream_line_kinds(spark, folder, out, max_files=1).first().asDict()
    batch = jobs.malformed_business_lines(spark, folder).first().asDict()
    assert streamed == batch
    assert sum(batch.values()) == spark.read.parquet(f"{folder}/business_lines.parquet").count()
