"""Jobs whose inputs hold nothing to keep give empty tables, not errors."""

import pytest

from footfall.config import StudyConfig
from footfall.plans import jobs
from footfall.plans.study import Study
from tests.fixtures import business_line, review, write_inputs


def test_no_business_in_the_city(spark, scratch_dir):
    write_inputs(scratch_dir, [business_line("p")], [review("a", "p", "2016-01-01 10:00:00", 1)])
    nowhere = StudyConfig(city="Nowhere")
    assert Study.of(spark, scratch_dir, nowhere).daily_review_counts.count() == 0
    assert jobs.demand_prep_job(spark, scratch_dir, nowhere).count() == 0


def test_no_complete_week(spark, scratch_dir):
    write_inputs(scratch_dir, [business_line("p")], [review("a", "p", "2016-01-01 10:00:00", 1)])
    assert jobs.weekly_frame_job(spark, scratch_dir).count() == 0


def test_first_batch_without_restaurant(spark, scratch_dir):
    lines = [business_line(f"b{i}", city="Camden") for i in range(20)] + [business_line("p")]
    write_inputs(scratch_dir, lines, [])
    assert [r.business_id for r in jobs.restaurant_dimension_merge(spark, scratch_dir).collect()] == ["p"]


def test_bad_date_fails_although_nothing_is_kept(spark, scratch_dir):
    # "2016-02-30" is corrupted on purpose; one review is too few for an active restaurant.
    write_inputs(scratch_dir, [business_line("p")], [review("a", "p", "2016-02-30 10:00:00", 1)])
    for job in (jobs.cleaned_reviews, jobs.all_locality_daily_demand):
        with pytest.raises(ValueError, match="does not parse"):
            job(spark, scratch_dir)
