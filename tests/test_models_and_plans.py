"""Models on held-out rows, and the shape of the physical plans."""

from __future__ import annotations
from staffscope.plans import attrition, engagement, findings, performance, quality, workforce


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_stay_in_the_jvm_and_never_cross_join(spark, sf_small):
    jobs = [attrition.run_attrition_by_department, attrition.run_level_hotspot,
            engagement.run_attrition_by_responder, engagement.run_engagement_trend_by_department,
            performance.run_attrition_by_rating, workforce.run_kpi_by_department,
            workforce.run_tenure_histogram, quality.run_orphan_rows_by_table,
            findings.run_cohort_rate_difference_test, findings.run_level_hotspot_fisher_test]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, (job.__name__, node)


def test_scans_read_only_the_columns_they_need(spark, sf_small):
    df = attrition.run_attrition_by_department(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<department:string,status:string>" in plan
