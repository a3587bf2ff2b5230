"""Column expressions for white space and words, shared by the text operators.

White space is the ASCII kind only: space, tab, line feed, vertical tab, form
feed and carriage return. A word is a longest run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
BATCH_TEXTS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def whole_text(text: Column) -> Column:
    """The text, or an empty string for null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted; null counts as empty."""
    out = whole_text(text)
    for white in WHITE:
        out = F.replace(out, F.lit(white), F.lit(""))
    return out


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("long")


def send_few_texts(spark: SparkSession) -> None:
    """Let Python workers of this session receive ``BATCH_TEXTS`` rows at a time, unless it is set to fewer.

    Spark's 10,000 rows are meant for numbers. So many texts fill an executor's
    memory several times over: as buffers, as columns and as Python strings.
    """
    if int(spark.conf.get(_BATCH_ROWS)) > BATCH_TEXTS or int(spark.conf.get(_BATCH_ROWS)) <= 0:
        spark.conf.set(_BATCH_ROWS, str(BATCH_TEXTS))
