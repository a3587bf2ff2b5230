"""Tolerant reading of a JSON-lines business export.

A line is decoded as UTF-8 with every invalid byte sequence replaced by
U+FFFD, then trimmed of white space. An empty result is a blank line. Any
other line must hold exactly one strict JSON object; anything else
(single-quoted pseudo-JSON, truncated text, text after the closing brace, two
objects on one line, a leading byte-order mark) is malformed and dropped.

Validation is done JVM-side: the trimmed text is wrapped in ``[...]`` and
parsed as a VARIANT. The brackets turn trailing text or a second object into
a parse error or a second array element, so "valid" means "parses, and the
array holds exactly one object". Fields are then read by name with a JSON type
check, so a number written as a string (``"39"``) reads as null instead of
being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed from both ends of a line: the characters Python's
# str.strip() removes. The byte-order mark U+FEFF is deliberately absent.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Record fields and the JSON kinds accepted for each.
BUSINESS_FIELDS = (
    ("business_id", "string"),
    ("name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("stars", "double"),
    ("review_count", "int"),
    ("categories", "string"),
)

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

VALID, BLANK, MALFORMED = "valid", "blank", "malformed"


def _allow_duplicate_keys(df: DataFrame) -> None:
    # A repeated name in one object keeps its last value, as a JSON object
    # decoded into a dict does. The VARIANT parser rejects duplicates unless
    # this is enabled.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decoded_text(line: Column) -> Column:
    """Raw bytes to trimmed text, invalid UTF-8 replaced by U+FFFD."""
    return F.trim(F.make_valid_utf8(line.cast("string")), F.lit(WHITESPACE))


def typed_field(doc: Column, name: str, kind: str) -> Column:
    """Field ``name`` of the single object in ``doc`` (a one-element array variant).

    Null when missing, JSON null, or of the wrong JSON type; integers are valid
    doubles, and an int field accepts integral literals only.
    """
    node = F.variant_get(doc, f"$[0].{name}", "variant")
    jtype = F.schema_of_variant(node)
    if kind == "string":
        ok = jtype == F.lit("STRING")
        value = F.try_variant_get(node, "$", "string")
    elif kind == "double":
        ok = jtype.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | jtype.startswith("DECIMAL")
        value = F.try_variant_get(node, "$", "double")
    elif kind == "int":
        ok = jtype.isin(*_INTEGRAL)
        value = F.try_variant_get(node, "$", "int")
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return F.when(ok, value)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``__text``, ``__doc`` (parsed variant) and ``line_kind`` to each line."""
    _allow_duplicate_keys(lines)
    text = decoded_text(F.col(line_col))
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("__text"), F.lit("]")))
    is_one_object = (F.array_size(F.try_variant_get(F.col("__doc"), "$", "array<variant>")) == 1) & F.schema_of_variant(
        F.variant_get(F.col("__doc"), "$[0]", "variant")
    ).startswith("OBJECT")
    # A "]" after the object would close the array early and hide what follows.
    # Such text cannot close an object as well, so it must parse inside one too.
    may_close = F.col("__text").rlike(r"\}\s*\]")
    inside_object = F.try_parse_json(F.concat(F.lit('{"line":'), F.col("__text"), F.lit("}"))).isNotNull()
    whole = F.when(may_close, inside_object).otherwise(F.lit(True))
    return (
        lines.withColumn("__text", text)
        .withColumn("__doc", F.when((F.col("__text") != F.lit("")) & whole, doc))
        .withColumn(
            "line_kind",
            F.when(F.col("__text") == F.lit(""), F.lit(BLANK))
            .when(F.col("__doc").isNotNull() & F.coalesce(is_one_object, F.lit(False)), F.lit(VALID))
            .otherwise(F.lit(MALFORMED)),
        )
    )


def parse_business_lines(lines: DataFrame, line_col: str = "line", keep=("line_no",)) -> DataFrame:
    """Every line with its ``line_kind`` and typed fields (null unless the line is valid).

    Nothing is filtered here. Filtering this result lazily would let the
    optimizer push the filter under the parse and repeat the parse inside it,
    so callers that filter should store this table first (see
    ``footfall.session.materialize``) or accept the repeated work.
    """
    classified = classify_lines(lines, line_col)
    doc = F.col("__doc")
    valid = F.col("line_kind") == F.lit(VALID)
    return classified.select(
        *[F.col(c) for c in keep],
        F.col("line_kind"),
        *[F.when(valid, typed_field(doc, name, kind)).alias(name) for name, kind in BUSINESS_FIELDS],
    )


def valid_records(parsed: DataFrame, keep=("line_no",)) -> DataFrame:
    """The records of valid lines from ``parse_business_lines`` output."""
    return parsed.where(F.col("line_kind") == F.lit(VALID)).select(
        *[F.col(c) for c in keep], *[F.col(name) for name, _ in BUSINESS_FIELDS]
    )


def parse_business_records(lines: DataFrame, line_col: str = "line", keep=("line_no",)) -> DataFrame:
    """One typed record per valid line: the ``keep`` columns then the business fields."""
    return valid_records(parse_business_lines(lines, line_col, keep), keep)


def kind_counts(parsed: DataFrame) -> DataFrame:
    """One row of valid, blank and malformed line counts from classified lines."""
    kind = F.col("line_kind")
    return parsed.agg(
        F.count_if(kind == F.lit(VALID)).alias("valid_lines"),
        F.count_if(kind == F.lit(BLANK)).alias("blank_lines"),
        F.count_if(kind == F.lit(MALFORMED)).alias("malformed_lines"),
    )


def line_kind_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: valid_lines, blank_lines and malformed_lines."""
    return kind_counts(classify_lines(lines.select(line_col), line_col))
