"""The review feed: one row per delivered review record, in export order.

``file_pos`` gives file order; a record delivered twice keeps its position, so
rows equal in ``file_pos`` are copies. ``date`` is local time as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import REVIEW_TIME_FORMAT

REVIEW_FEED_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "date",
    "file_pos",
)

# Columns of a cleaned review, in table order.
REVIEW_COLUMNS = ("review_id", "business_id", "user_id", "stars", "date", "useful", "funny", "cool")


def unparseable_dates(feed: DataFrame, fmt: str = REVIEW_TIME_FORMAT) -> DataFrame:
    """Rows whose non-null date text is not a valid local date-time of ``fmt``."""
    parsed = F.try_to_timestamp(F.col("date"), F.lit(fmt))
    return feed.where(F.col("date").isNotNull() & parsed.isNull()).select("file_pos", "review_id", "date")
