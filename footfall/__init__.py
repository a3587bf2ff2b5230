"""footfall: restaurant-demand analytics on Spark.

The package turns three raw exports (a business JSON-lines dump, a review feed
and yearly daily-weather CSV files) into cleaned dimension tables, a daily
demand panel with calendar, weather, cuisine and competition features, a
weekly model frame, and fitted regressors with their reports. Every stage is a
DataFrame-to-DataFrame function, so Catalyst plans each job as a whole.

Subpackages:

- ``sources``: tolerant and strict readers for the raw inputs, and table sinks.
- ``functions``: column expressions (calendar parts, weather and cuisine flags).
- ``operators``: reusable relational steps (cleaning, spatial join, panel
  windows and roll-ups, ordering, data-quality audits).
- ``plans``: the end-to-end jobs and the named queries built on them.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``catalog``: every named query by name; ``python -m footfall`` runs one.
"""

from footfall.config import StudyConfig

__all__ = ["StudyConfig"]
