"""Reading daily-weather CSV files that arrive as numbered text lines.

Each file starts with a preamble (three lines by default), then a header, then
one comma-separated record per line. Columns are matched by header name, so
files whose columns come in another order, or carry extra columns, read the
same. Each record is joined to its own file's header (one small row per file),
and every field is picked by the position of its name in that header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names read from each file, the column each becomes, and its type.
WEATHER_FIELDS = (
    ("time", "time", "date"),
    ("temperature_2m_max", "temperature_2m_max", "double"),
    ("temperature_2m_mean", "temperature_2m_mean", "double"),
    ("temperature_2m_min", "temperature_2m_min", "double"),
    ("weather_code (wmo code)", "weather_code", "int"),
    ("precipitation_sum (inch)", "precipitation_sum", "double"),
)

# Field texts that stand for a missing value.
NULL_MARKERS = ("", "NaN", "nan", "NA", "N/A", "NULL", "null", "None")

# Canonical names of the cleaned daily weather table.
WEATHER_RENAMES = {
    "time": "weather_date",
    "temperature_2m_max": "temp_max",
    "temperature_2m_mean": "temp_avg",
    "temperature_2m_min": "temp_min",
    "weather_code": "weather_code",
    "precipitation_sum": "precipitation",
}


def _typed(raw: Column, kind: str) -> Column:
    value = F.when(~raw.isin(*NULL_MARKERS), raw)
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    return value.try_cast(kind)


def parse_weather_lines(
    lines: DataFrame,
    preamble: int = 3,
    fields=WEATHER_FIELDS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """One typed row per non-empty line after each file's header line."""
    header_no = preamble + 1
    headers = lines.where(F.col(line_no_col) == header_no).select(
        F.col(file_col), F.split(F.col(line_col), ",", -1).alias("__header")
    )
    records = lines.where((F.col(line_no_col) > header_no) & (F.col(line_col) != F.lit(""))).select(
        file_col, line_no_col, F.split(F.col(line_col), ",", -1).alias("__fields")
    )
    joined = records.join(headers, file_col, "left")
    out = [F.col(file_col), F.col(line_no_col).cast("int").alias(line_no_col)]
    for header_name, name, kind in fields:
        pos = F.array_position(F.col("__header"), F.lit(header_name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        out.append(_typed(raw, kind).alias(name))
    return joined.select(*out)
