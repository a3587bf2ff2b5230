"""Raw-file readers round-trip with the table readers."""

import pytest

from footfall.sources.business import parse_business_records
from footfall.sources.raw_files import read_jsonl, read_line_table, read_numbered_lines
from footfall.sources.weather import parse_weather_lines
from tests.fixtures import WEATHER_HEADER


def test_tolerant_jsonl_file(spark, scratch_dir):
    # Made-up export with a blank line, a bad byte inside a name and a truncated record.
    content = b'{"business_id":"a","name":"x\xffy"}\n\n{"business_id":"b",\n{"business_id":"c"}\r\n'
    with open(f"{scratch_dir}/export.json", "wb") as fh:
        fh.write(content)
    recs = parse_business_records(read_line_table(spark, f"{scratch_dir}/export.json")).orderBy("line_no").collect()
    assert [(r.business_id, r.name) for r in recs] == [("a", "x�y"), ("c", None)]


def test_weather_files(spark, scratch_dir):
    # Made-up yearly files with columns in different orders.
    with open(f"{scratch_dir}/wx_2019.csv", "w") as fh:
        fh.write("meta\nmeta\n\n" + WEATHER_HEADER + "\n2019-01-01,40,30,20,3,0.1\n\n,,,,,\n")
    with open(f"{scratch_dir}/wx_2020.csv", "w") as fh:
        fh.write("meta\nmeta\n# note\ntime,precipitation_sum (inch),temperature_2m_mean\n2020-01-01,0.2,NaN\n")
    rows = parse_weather_lines(read_numbered_lines(spark, f"{scratch_dir}/wx_*.csv"))
    got = sorted((r.file_name, r.line_no, str(r.time), r.temperature_2m_mean, r.precipitation_sum) for r in rows.collect())
    assert got == [("wx_2019.csv", 5, "2019-01-01", 30.0, 0.1), ("wx_2019.csv", 7, "None", None, None),
                   ("wx_2020.csv", 5, "2020-01-01", None, 0.2)]


def test_strict_jsonl_fails_on_bad_line(spark, scratch_dir):
    with open(f"{scratch_dir}/r.json", "w") as fh:
        fh.write('{"review_id":"r1","stars":4}\n{"review_id":\n')
    with pytest.raises(Exception):
        read_jsonl(spark, f"{scratch_dir}/r.json", "review_id string, stars double").collect()
