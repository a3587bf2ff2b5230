"""Calendar columns derived from a date.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and can be evaluated on any row without a join to a date
dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed holiday dates as (month, day): New Year's Day, Valentine's Day,
# November 23-26 (a fixed stand-in for Thanksgiving) and December 25-26.
HOLIDAYS = ((1, 1), (2, 14), (11, 23), (11, 24), (11, 25), (11, 26), (12, 25), (12, 26))

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}

REVIEW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_day(col: Column | str, fmt: str = REVIEW_TIME_FORMAT) -> Column:
    """Calendar date of a local timestamp text; raises on text that does not parse."""
    return F.to_date(F.to_timestamp(_c(col), fmt))


def try_to_day(col: Column | str, fmt: str = REVIEW_TIME_FORMAT) -> Column:
    """Calendar date of a local timestamp text, or null when it does not parse."""
    return F.to_date(F.try_to_timestamp(_c(col), F.lit(fmt)))


def day_of_week(d: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_c(d)) - 1).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.dayofweek(_c(d)).isin(1, 7).cast("int")


def season(d: Column | str) -> Column:
    """Meteorological season name of a date (winter, spring, summer, fall)."""
    m = F.month(_c(d))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(m.isin(*months), F.lit(name))
    return expr


def is_holiday(d: Column | str, holidays=HOLIDAYS) -> Column:
    """1 on the fixed holiday dates, else 0."""
    key = F.month(_c(d)) * 100 + F.dayofmonth(_c(d))
    return key.isin(*[m * 100 + day for m, day in holidays]).cast("int")


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year (2018-12-31 belongs to 2019)."""
    return F.extract(F.lit("YEAROFWEEK"), _c(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(_c(d)).cast("int")


def calendar_columns(d: Column | str, holidays=HOLIDAYS) -> dict[str, Column]:
    """The eight calendar attributes of a date, in dimension-table order."""
    d = _c(d)
    return {
        "day_of_week": day_of_week(d),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_name": day_name(d),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": is_weekend(d),
        "season": season(d),
        "is_holiday": is_holiday(d, holidays),
    }


def year_window(d: Column | str, first_year: int, last_year: int) -> Column:
    """Inclusive calendar-year range as a date range, which Parquet can prune on."""
    d = _c(d)
    return (d >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) & (
        d < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1))
    )


def round3(col: Column | str) -> Column:
    """Round half away from zero to three places."""
    return F.round(_c(col), 3)


def label_values(col: Column | str, mapping: dict) -> Column:
    """Map listed values to labels; any other value gives null."""
    col = _c(col)
    expr = None
    for value, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(value), F.lit(label))
    return expr
