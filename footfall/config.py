"""Study parameters shared by every job.

The defaults describe one study: restaurants of Philadelphia, PA,
reviewed in calendar years 2013 to 2019, at least ten cleaned reviews per
restaurant, a competition box of 0.00724 degrees, and 2019 as the held-out
year. Every job takes a ``StudyConfig`` so that another city or period is a
parameter change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Locality, period, thresholds and model settings of one study."""

    # Business selection: case-sensitive tag, exact city and state.
    category: str = "Restaurants"
    city: str = "Philadelphia"
    state: str = "PA"
    # Inclusive calendar-year window applied to review dates.
    first_year: int = 2013
    last_year: int = 2019
    # A restaurant needs at least this many cleaned reviews to be modelled.
    min_reviews: int = 10
    # Half-width of the competition box, in degrees of latitude and longitude.
    half_width: float = 0.00724
    # Trailing-mean frame sizes, counted in observed rows.
    trailing_sizes: tuple[int, ...] = (7, 14, 30)
    # ISO year held out for testing; earlier ISO years train.
    test_year: int = 2019
    # Model settings.
    forest_trees: int = 100
    forest_depth: int = 5
    forest_min_leaf: int = 50
    boosted_rounds: int = 100
    boosted_depth: int = 3
    boosted_rate: float = 0.05
    boosted_row_sample: float = 0.8
    boosted_column_sample: float = 0.8
    seed: int = 42
    # Training rows in a partition. Only the data decides on their number, since
    # the forest draws its samples per partition.
    fit_partition_rows: int = 100_000


DEFAULT = StudyConfig()
