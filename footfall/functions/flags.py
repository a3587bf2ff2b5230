"""0/1 indicator columns for weather and cuisine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cuisine keywords matched as case-insensitive substrings of the categories
# text, with the column name each one produces.
CUISINE_KEYWORDS = (
    ("cuisine_pizza", "Pizza"),
    ("cuisine_chinese", "Chinese"),
    ("cuisine_italian", "Italian"),
    ("cuisine_mexican", "Mexican"),
    ("cuisine_american", "American"),
    ("cuisine_asian", "Asian"),
    ("cuisine_japanese", "Japanese"),
    ("cuisine_indian", "Indian"),
    ("cuisine_thai", "Thai"),
    ("cuisine_vietnamese", "Vietnamese"),
    ("cuisine_korean", "Korean"),
    ("cuisine_spanish", "Spanish"),
    ("cuisine_french", "French"),
    ("cuisine_middle_eastern", "Middle"),
    ("cuisine_burger", "Burger"),
    ("cuisine_seafood", "Seafood"),
    ("cuisine_vegetarian", "Vegetarian"),
    ("cuisine_vegan", "Vegan"),
    ("cuisine_cafe", "Cafe"),
    ("cuisine_deli", "Deli"),
)

CUISINE_COLUMNS = tuple(name for name, _ in CUISINE_KEYWORDS)

HEAVY_PRECIPITATION_INCHES = 0.1
FREEZING_FAHRENHEIT = 32.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def weather_flags(
    precipitation: Column | str = "precipitation",
    temp_avg: Column | str = "temp_avg",
    heavy: float = HEAVY_PRECIPITATION_INCHES,
    freezing: float = FREEZING_FAHRENHEIT,
) -> dict[str, Column]:
    """Any precipitation, heavy precipitation and freezing flags; a null input gives 0."""
    p, t = _c(precipitation), _c(temp_avg)
    return {
        "has_precipitation": flag(p > F.lit(0.0)),
        "heavy_precipitation": flag(p > F.lit(heavy)),
        "is_freezing": flag(t < F.lit(freezing)),
    }


def _ascii_lower(col: Column) -> Column:
    # Fold only ASCII letters, as a byte-wise LIKE does.
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keyword_flags(text: Column | str = "categories", keywords=CUISINE_KEYWORDS) -> dict[str, Column]:
    """One flag per keyword: 1 when ``text`` contains it, ASCII case ignored."""
    folded = _ascii_lower(_c(text))
    return {name: flag(folded.contains(word.lower())) for name, word in keywords}
