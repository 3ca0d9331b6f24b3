"""Plan shape: filters reach the scans, no Python row functions, no pair products."""

import pytest

from helpers import sf
from shopsight.plans import marketplace

ROOT = sf("sf0.001")
JOBS = [
    marketplace.unified_searches,
    marketplace.funnel_rollup,
    marketplace.order_history,
    marketplace.user_segments,
    marketplace.cohort_counts,
    marketplace.cohort_top_searches,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairs(spark, job):
    plan = _plan(job(spark, ROOT))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_window_filters_are_pushed_to_the_scans(spark):
    plan = _plan(marketplace.user_segments(spark, ROOT))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2022-09-01)" in plan
    assert "GreaterThanOrEqual(searched_at,2022-09-01T00:00)" in plan
    assert "LessThanOrEqual(date,2022-10-31)" in plan


def test_segment_scan_prunes_columns(spark):
    plan = _plan(marketplace.user_segments(spark, ROOT))
    users_scans = [line for line in plan.splitlines() if "users.parquet" in line]
    assert users_scans == []
    funnel = [line for line in plan.splitlines() if "funnel.parquet" in line and "ReadSchema" in line]
    assert funnel and all("tribe" in line for line in funnel)


def test_top_searches_limits_before_the_shuffle(spark):
    df = marketplace.cohort_top_searches(spark, ROOT)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)
