"""Plain-SQL statements of what some queries return.

Each ``<query>.sql`` file beside the plan modules states one query's result in
standard SQL over views named after the raw inputs (``business_lines``,
``review_feed``, ``weather_lines``). They serve as independent checks: an
engine such as DuckDB can run them over the same Parquet tables and the
results must match the Spark query's.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Query name to its SQL text, for every ``.sql`` file of this package."""
    folder = resources.files(__package__)
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
