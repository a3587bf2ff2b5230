"""Writing jobs: re-runs give the same tables; the keyed merge does not depend on batching."""

import pytest

from footfall.plans import jobs
from footfall.plans.study import Study


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_features_job_matches_study(spark, folder):
    written = jobs.daily_features_job(spark, folder)
    assert written.columns == Study.of(spark, folder).daily_features.columns
    assert _rows(written) == _rows(Study.of(spark, folder).daily_features)


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_dimension_merge_independent_of_batches(spark, folder, scratch_dir, batches):
    s = Study.of(spark, folder)
    merged = jobs.merge_business_batches(spark, s.business_lines, f"{scratch_dir}/dim", batches=batches)
    expected = jobs.prep.first_line_per_business(s.candidate_restaurants)
    assert _rows(merged) == _rows(expected.select(*merged.columns))
