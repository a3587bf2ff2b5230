"""All named queries of the package, by name.

Every entry is a function of (spark, data folder) returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import audits, forecast, handoff, jobs, localities, market, refresh, reports
from footfall.streaming import line_stream

Query = Callable[[SparkSession, str], DataFrame]


def _public(module, names: list[str]) -> dict[str, Query]:
    return {name: getattr(module, name) for name in names}


QUERIES: dict[str, Query] = {
    **_public(jobs, [
        "business_records", "malformed_business_lines", "candidate_restaurants", "cleaned_reviews",
        "active_restaurants", "weather_rows", "daily_weather", "daily_review_counts", "first_reviews_prefix",
        "observed_calendar", "trailing_demand_features", "competition_stats", "box_neighbor_pairs",
        "restaurant_cuisine_flags", "weather_day_flags", "weekly_rollup_before_drop", "model_input_rows",
        "all_locality_daily_demand", "all_restaurant_neighbor_stats", "demand_prep_job", "daily_features_job",
        "weekly_frame_job", "model_comparison_job", "linear_test_predictions", "forest_test_predictions",
        "boosted_test_predictions", "winning_model", "boosted_feature_importances", "forest_feature_importances",
        "restaurant_dimension_merge",
    ]),
    **_public(reports, [
        "reviews_per_year", "top_localities", "split_sizes", "weekday_demand_profile", "holiday_demand_comparison",
        "weather_condition_demand", "cuisine_weekly_demand", "monthly_demand_trend", "restaurant_review_leaders",
        "weekly_drop_profile", "weekly_label_summary", "approx_weekly_label_quartiles",
        "approx_feature_restaurant_count", "actual_vs_predicted", "model_r2_comparison", "boosted_mean_by_month",
        "boosted_mean_by_weather", "mean_by_week_per_model", "top_boosted_features", "top_importance_features",
        "reviewer_concentration", "restaurant_test_errors", "competition_demand_profile", "late_delivery_profile",
    ]),
    **_public(audits, [
        "stage_row_counts", "review_duplicate_count", "source_date_ranges", "weather_null_profile",
        "business_null_profile", "business_key_violations", "review_key_violations", "weather_key_violations",
        "feature_sanity_report", "unparseable_review_dates", "review_orphans",
    ]),
    **_public(forecast, ["forecast_frame_job", "forecast_backtest_job", "next_week_forecast_job"]),
    **_public(market, ["competitor_audience_overlap", "weather_effect_by_cuisine"]),
    **_public(handoff, ["file_handoff_job"]),
    **_public(localities, ["all_locality_features_job"]),
    **_public(refresh, ["demand_refresh_job"]),
    **_public(line_stream, ["streaming_malformed_lines"]),
}
