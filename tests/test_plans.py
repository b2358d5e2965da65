"""Physical plan checks: pushdown into the scan, no Cartesian products, no Python in batch plans."""

from __future__ import annotations

import pytest

from strata.plans import graph_jobs, hierarchy, reports, snapshots, sync, traversal


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(sync.incremental_extract(spark, sf001))
    assert "PushedFilters: [Or(" in plan


def test_projection_prunes_scan_columns(spark, sf001):
    plan = _plan(reports.daily_activity(spark, sf001))
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "meta" not in scan and "writing" not in scan


@pytest.mark.parametrize("fn", [
    graph_jobs.region_attempts_students, graph_jobs.edges_has_tag, snapshots.snapshot_users_questions,
    reports.paper_score_ranking, hierarchy.hierarchy_closure, traversal.co_attempt_pairs,
    traversal.student_tag_profile,
])
def test_no_cartesian_product_or_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
