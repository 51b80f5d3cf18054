"""A hand-sized workforce with expected figures worked out by hand.

Eight employees, three exits (one for an unknown id), ten survey rows and
nine reviews, chosen so that every null, tie and orphan rule shows. The
people and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from staffscope.operators import aggregates as agg
from staffscope.operators.distributions import box_summary, histogram
from staffscope.operators.enrich import enrich_employees, flag_low_responders, latest_review
from staffscope.operators.joins import scope_workforce
from staffscope.operators.quality import reconcile_departures
from staffscope.plans.attrition import attrition_by, attrition_by_role_level
from staffscope.plans.engagement import attrition_by_responder, responder_risk_ratio
from staffscope.plans.pay import hipo_pay_compression
from staffscope.plans.performance import attrition_by_rating
from staffscope.sources.tables import HrTables
from tests.rows import employee, exit_row, frame, review, survey

D = dt.date


@pytest.fixture(scope="module")
def wf(spark):
    emp = [
        employee(1, "Risk & Compliance", "departed", cohort="Entity_B", level=4, tenure=12,
                 compa=0.90, hipo=True),
        employee(2, "Risk & Compliance", "active", cohort="Origin", level=4, tenure=24,
                 compa=1.00, hipo=False),
        employee(3, "Risk & Compliance", "active", cohort="Origin", level=2, tenure=36,
                 compa=1.02, hipo=False),
        employee(4, "Sales", "departed", cohort="Entity_B", level=1, tenure=48, compa=0.94,
                 hipo=True),
        employee(5, "Sales", "departed", cohort="Origin", level=2, tenure=60, compa=0.98,
                 hipo=False),
        employee(6, "Sales", None, cohort="Origin", level=3, tenure=72, compa=1.60, hipo=False),
        employee(7, "Tech", "active", cohort="Entity_B", level=3, tenure=None, compa=None,
                 hipo=True),
        employee(8, None, "active", cohort="Origin", level=5, tenure=132, compa=1.04,
                 hipo=False),
    ]
    log = [exit_row(1, "voluntary", "pull", True), exit_row(4, "involuntary", None, False),
           exit_row(99, "voluntary", "push", True)]

    def s(v):
        return (v,) * 8

    eng = [survey(1, 1, True, s(2.0), 1), survey(1, 2, False, s(None), 2),
           survey(1, 3, False, s(None), 3), survey(2, 1, True, s(4.0), 4),
           survey(2, 2, False, s(1.0), 5), survey(3, 1, False, s(None), 6),
           survey(4, 1, True, s(3.0), 7), survey(4, 2, True, s(5.0), 8),
           survey(6, 2, True, s(None), 9), survey(99, 1, True, s(1.0), 10)]
    perf = [review(1, D(2024, 1, 1), "Meets Expectations", 1),
            review(1, D(2024, 7, 1), "Outstanding", 2),
            review(2, D(2024, 7, 1), "Below Expectations", 3),
            review(2, D(2024, 7, 1), "High Performer", 4),
            review(3, None, "Meets Expectations", 5),
            review(3, D(2024, 7, 1), "Outstanding", 6),
            review(4, D(2024, 1, 1), "High Performer", 7),
            review(4, D(2024, 7, 1), None, 8),
            review(5, D(2024, 7, 1), "Meets Expectations", 9)]
    return HrTables(frame(spark, "employees", emp), frame(spark, "attrition_log", log),
                    frame(spark, "engagement", eng), frame(spark, "performance", perf))


def _approx(a, b):
    return a == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_attrition_rates(wf):
    assert agg.overall_attrition_rate(wf.employees).first().attrition_pct == 37.5
    by_dept = {r.department: (r.attrition_pct, r.overall_pct)
               for r in attrition_by(wf.employees, "department").collect()}
    assert set(by_dept) == {"Sales", "Risk & Compliance", "Tech"}
    assert _approx(by_dept["Sales"][0], 200 / 3) and _approx(by_dept["Risk & Compliance"][0], 100 / 3)
    assert by_dept["Tech"] == (0.0, 37.5)
    by_cohort = {r.legacy_entity_code: r.attrition_pct
                 for r in attrition_by(wf.employees, "legacy_entity_code").collect()}
    assert _approx(by_cohort["Entity_B"], 200 / 3) and by_cohort["Origin"] == 20.0
    levels = [(r.role_level, r.attrition_pct, r.n_employees)
              for r in attrition_by_role_level(wf.employees).collect()]
    assert levels == [(2, 0.0, 1), (4, 50.0, 2)]


def test_responders_and_ratings(wf):
    low = {r.employee_id for r in flag_low_responders(wf.employees, wf.engagement).collect()
           if r.low_responder}
    assert low == {1, 3}
    enriched = enrich_employees(wf.employees, wf.engagement, wf.performance)
    rates = {r.low_responder: r.attrition_pct for r in attrition_by_responder(enriched).collect()}
    assert rates[True] == 50.0 and _approx(rates[False], 100 / 3)
    assert _approx(responder_risk_ratio(enriched).first().ratio, 1.5)
    latest = {r.employee_id: r.performance_rating for r in latest_review(wf.performance).collect()}
    assert latest == {1: "Outstanding", 2: "High Performer", 3: "Meets Expectations", 4: None,
                      5: "Meets Expectations"}
    by_rating = [r.attrition_pct for r in attrition_by_rating(enriched).collect()]
    assert by_rating == [None, None, 50.0, 0.0, 100.0]


def test_scoping_and_headline_figures(wf):
    scoped = scope_workforce(wf, [])
    assert [df.count() for df in scoped.as_dict().values()] == [8, 2, 9, 9]
    k = agg.kpi_summary(scoped.employees, scoped.attrition_log).first()
    assert (k.active_headcount, k.attrition_pct, k.regrettable_pct) == (4, 37.5, 50.0)
    assert _approx(k.avg_tenure_years, 32 / 7) and _approx(k.avg_compa_ratio, 7.48 / 7)
    tech = scope_workforce(wf, ["Tech"])
    t = agg.kpi_summary(tech.employees, tech.attrition_log).first()
    assert (t.active_headcount, t.attrition_pct, t.avg_tenure_years, t.regrettable_pct,
            t.avg_compa_ratio) == (1, 0.0, None, 0.0, None)


def test_engagement_trend_scoped_and_not(wf):
    scoped = {r.wave_number: r.recognition
              for r in agg.engagement_trend(scope_workforce(wf, []).engagement).collect()}
    assert scoped == {1: 3.0, 2: 5.0}
    unscoped = {r.wave_number: r.recognition for r in agg.engagement_trend(wf.engagement).collect()}
    assert unscoped[1] == 2.5


def test_exits_and_reconciliation(wf):
    scoped = scope_workforce(wf, [])
    got = sorted(tuple(r) for r in agg.exit_characteristics(scoped.attrition_log).collect())
    assert got == [("exit_type", "involuntary", 1), ("exit_type", "voluntary", 1),
                   ("pathway", "nan", 1), ("pathway", "pull", 1),
                   ("regrettable_flag", "False", 1), ("regrettable_flag", "True", 1)]
    r = reconcile_departures(wf.employees, wf.attrition_log).first()
    assert (r.n_departed, r.n_log_rows) == (3, 3) and _approx(r.matched_share, 2 / 3)


def test_tenure_bins(wf):
    counts = {r.bin: r.n for r in histogram(wf.employees, "tenure_months", 30, 12.0).collect()}
    assert {b for b, n in counts.items() if n} == {0, 3, 6, 9, 12, 15, 29}
    assert all(n == 1 for n in counts.values() if n)


@pytest.mark.parametrize("method,quartiles,whiskers", [
    ("linear", (1.00, 1.02, 1.04), (0.98, 1.04)),
    ("hazen", (0.995, 1.02, 1.18), (0.98, 1.18)),
])
def test_pay_box_statistics(wf, method, quartiles, whiskers):
    rows = {r.hipo_flag: r for r in
            box_summary(wf.employees, "hipo_flag", "compa_ratio", method).collect()}
    rest = rows[False]
    assert all(_approx(a, b) for a, b in zip((rest.q1, rest.median, rest.q3), quartiles))
    assert _approx(rest.whisker_low, whiskers[0]) and _approx(rest.whisker_high, whiskers[1])
    assert rest.n_outliers == 1 and _approx(rest.mean, 1.128)
    pay = hipo_pay_compression(wf.employees).first()
    assert _approx(pay.hipo_avg, 0.92) and _approx(pay.others_avg, 1.128)


def test_default_selection_drops_the_employee_without_department(wf, tmp_path):
    from staffscope.plans.reports import department_dashboard_bundle
    root = str(tmp_path / "bundle")
    written = {r.table_name for r in department_dashboard_bundle(wf, None, root).collect()}
    assert len(written) == 12
    spark = wf.employees.sparkSession
    kpi = spark.read.parquet(f"{root}/kpi_summary").first()
    assert kpi.active_headcount == 3 and _approx(kpi.attrition_pct, 300 / 7)
    depts = {r.department for r in spark.read.parquet(f"{root}/headcount_by_department").collect()}
    assert depts == {"Risk & Compliance", "Sales", "Tech"}
