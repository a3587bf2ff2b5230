"""Physical-plan properties of the core jobs."""

import pytest

from footfall.plans import jobs, prep
from footfall.plans.study import Study

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_cleaning_prunes_text_and_pushes_filters(spark, folder):
    s = Study.of(spark, folder)
    plan = _plan(prep.review_cleaning_stages(s.review_feed, s.candidate_restaurants, s.cfg)["cleaned"])
    scans = [line for line in plan.splitlines() if "review_feed" in line and "FileScan" in line]
    assert scans and all("text" not in line.split("ReadSchema")[-1] for line in scans)
    assert any("IsNotNull(business_id)" in line for line in scans)


@pytest.mark.parametrize("name", ["daily_review_counts", "competition_stats", "box_neighbor_pairs",
                                  "weekly_rollup_before_drop", "all_locality_daily_demand", "first_reviews_prefix"])
def test_no_python_and_no_nested_loops(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
