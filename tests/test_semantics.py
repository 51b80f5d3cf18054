"""Null handling, tie-breaking and fan-out rules of the core operators."""

from __future__ import annotations

import datetime as dt

from staffscope import schema as S
from staffscope.operators import aggregates as agg
from staffscope.operators.enrich import (
    enrich_employees, flag_low_responders, latest_review,
)
from staffscope.operators.joins import mark_logged_exits, scope_workforce
from staffscope.plans.attrition import attrition_by, cohort_comparison, level_hotspot
from staffscope.plans.engagement import engagement_change_by_cohort, responder_risk_ratio, responders
from staffscope.plans.performance import attrition_by_rating
from staffscope.sources.tables import HrTables
from tests.rows import employee, exit_row, frame, review, survey


def test_null_status_stays_in_denominator(spark):
    emp = frame(spark, "employees", [employee(1, status="departed"), employee(2),
                                     employee(3, status=None), employee(4, status="Departed")])
    row = agg.overall_attrition_rate(emp).first()
    assert row.attrition_pct == 25.0
    grouped = attrition_by(emp, "department").first()
    assert (grouped.n_employees, grouped.n_departed) == (4, 1)


def test_empty_employees_give_zero_overall_rate(spark):
    emp = frame(spark, "employees", [])
    assert agg.overall_attrition_rate(emp).first().attrition_pct == 0.0


def test_null_group_keys_leave_groups_but_not_baseline(spark):
    emp = frame(spark, "employees", [employee(1, department=None, status="departed"),
                                     employee(2, department="Legal")])
    rows = attrition_by(emp, "department").collect()
    assert [(r.department, r.attrition_pct, r.overall_pct) for r in rows] == [
        ("Legal", 0.0, 50.0)]


def test_never_surveyed_and_exactly_half_are_regular(spark):
    emp = frame(spark, "employees", [employee(1), employee(2), employee(3)])
    eng = frame(spark, "engagement", [
        survey(2, 1, True), survey(2, 2, False),           # exactly 0.5
        survey(3, 1, False), survey(3, 2, None),            # 0.0, null flag skipped
    ])
    flags = {r.employee_id: (r.survey_response_rate, r.low_responder)
             for r in flag_low_responders(emp, eng).collect()}
    assert flags == {1: (None, False), 2: (0.5, False), 3: (0.0, True)}


def test_undated_review_is_latest_then_highest_seq(spark):
    perf = frame(spark, "performance", [
        review(1, dt.date(2025, 6, 30), "Outstanding", 10),
        review(1, None, None, 3),                            # undated wins, rating NULL
        review(2, dt.date(2024, 6, 30), "Outstanding", 1),
        review(2, dt.date(2025, 6, 30), "Meets Expectations", 5),
        review(2, dt.date(2025, 6, 30), "High Performer", 7),   # same day, later entry
        review(None, dt.date(2025, 6, 30), "Outstanding", 9),
    ])
    latest = {r.employee_id: (r.performance_rating, r.review_seq)
              for r in latest_review(perf).collect()}
    assert latest == {1: (None, 3), 2: ("High Performer", 7)}


def test_enrichment_keeps_every_employee_row_once(spark):
    emp = frame(spark, "employees", [employee(1), employee(1), employee(2), employee(3)])
    eng = frame(spark, "engagement", [survey(1, w, w % 2 == 0) for w in range(1, 9)]
                + [survey(0, 1, True)] * 5)
    perf = frame(spark, "performance", [review(1, dt.date(2024, 6, 30), "Outstanding", s)
                                        for s in range(5)])
    out = enrich_employees(emp, eng, perf)
    assert out.count() == 4
    assert out.columns[-3:] == ["survey_response_rate", "low_responder", "performance_rating"]


def test_scoping_drops_orphans_matches_null_ids_and_is_idempotent(spark):
    tables = HrTables(
        frame(spark, "employees", [employee(1, "Sales"), employee(2, "Legal"),
                                   employee(None, "Sales")]),
        frame(spark, "attrition_log", [exit_row(1), exit_row(2), exit_row(9), exit_row(None)]),
        frame(spark, "engagement", [survey(1, 1, True), survey(0, 1, True)]),
        frame(spark, "performance", [review(2, dt.date(2024, 6, 30), "Outstanding", 1)]))
    once = scope_workforce(tables, ["Sales"])
    twice = scope_workforce(once, ["Sales"])
    counts = [df.count() for df in once.as_dict().values()]
    assert counts == [2, 2, 1, 0]
    assert [df.count() for df in twice.as_dict().values()] == counts
    everyone = scope_workforce(tables, [])
    assert everyone.attrition_log.count() == 3       # orphan 9 leaves even unfiltered


def test_mark_logged_exits_does_not_fan_out(spark):
    emp = frame(spark, "employees", [employee(1, status="departed"),
                                     employee(2, status="departed"), employee(3)])
    log = frame(spark, "attrition_log", [exit_row(1)] * 4)
    out = sorted((r.employee_id, r.in_log) for r in mark_logged_exits(emp, log).collect())
    assert out == [(1, True), (2, False)]


def test_findings_are_null_for_empty_groups(spark):
    emp = frame(spark, "employees", [employee(1, "Sales", cohort="Entity_A")])
    cc = cohort_comparison(emp).first()
    assert (cc.cohort_pct, cc.baseline_pct) == (None, None)
    lh = level_hotspot(emp).first()
    assert (lh.level_pct, lh.department_pct, lh.n_at_level) == (None, None, 0)


def test_responder_ratio_is_null_on_zero_base(spark):
    emp = frame(spark, "employees", [employee(1, status="departed"), employee(2)])
    eng = frame(spark, "engagement", [survey(1, 1, False), survey(2, 1, True)])
    row = responder_risk_ratio(responders(emp, eng)).first()
    assert (row.low_pct, row.regular_pct, row.ratio) == (100.0, 0.0, None)


def test_rating_order_has_five_rows_with_empty_ratings_null(spark):
    emp = frame(spark, "employees", [employee(1, status="departed"), employee(2)])
    perf = frame(spark, "performance", [review(1, dt.date(2024, 6, 30), "Outstanding", 1),
                                        review(2, dt.date(2024, 6, 30), "N/A", 2)])
    rated = enrich_employees(emp, frame(spark, "engagement", []), perf)
    rows = attrition_by_rating(rated).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert rows[4].attrition_pct == 100.0 and rows[0].attrition_pct is None
    assert rows[0].n_employees == 0


def test_regrettable_share_rules(spark):
    empty = frame(spark, "attrition_log", [])
    assert agg.regrettable_share(empty).first().regrettable_pct == 0.0
    unflagged = frame(spark, "attrition_log", [exit_row(1, regrettable=None)])
    assert agg.regrettable_share(unflagged).first().regrettable_pct is None
    mixed = frame(spark, "attrition_log", [exit_row(1, regrettable=True),
                                           exit_row(2, regrettable=False),
                                           exit_row(3, regrettable=None)])
    assert agg.regrettable_share(mixed).first().regrettable_pct == 50.0


def test_exit_characteristics_labels(spark):
    log = frame(spark, "attrition_log", [exit_row(1, " voluntary", None, None),
                                         exit_row(2, "voluntary", "push", False)])
    got = sorted(tuple(r) for r in agg.exit_characteristics(log).collect())
    assert got == [("exit_type", " voluntary", 1), ("exit_type", "voluntary", 1),
                   ("pathway", "nan", 1), ("pathway", "push", 1),
                   ("regrettable_flag", "False", 1), ("regrettable_flag", "nan", 1)]


def test_department_list_sorts_by_code_point(spark):
    emp = frame(spark, "employees", [employee(1, "sales"), employee(2, "Sales"),
                                     employee(3, "SSales"), employee(4, " Sales"),
                                     employee(5, None)])
    got = [r.department for r in agg.distinct_values(emp, "department").orderBy("position")
           .collect()]
    assert got == sorted(["sales", "Sales", "SSales", " Sales"])


def test_engagement_trend_drops_null_and_false_flags(spark):
    eng = frame(spark, "engagement", [
        survey(1, 1, True, (1.0,) * 8), survey(2, 1, None, (5.0,) * 8),
        survey(3, 1, False, (5.0,) * 8), survey(4, 2, True, (None,) * 8)])
    rows = {r.wave_number: r for r in agg.engagement_trend(eng).collect()}
    assert rows[1].wellbeing == 1.0 and rows[2].wellbeing is None


def test_kpi_summary_matches_hand_count(spark):
    emp = frame(spark, "employees", [employee(1, status="departed", tenure=12, compa=0.8),
                                     employee(2, tenure=None, compa=None),
                                     employee(3, status=" active", tenure=36, compa=1.2)])
    log = frame(spark, "attrition_log", [exit_row(1, regrettable=True),
                                         exit_row(1, regrettable=True)])
    k = agg.kpi_summary(emp, log).first()
    assert k.active_headcount == 1
    assert abs(k.attrition_pct - 100 / 3) < 1e-12
    assert k.avg_tenure_years == 2.0 and k.avg_compa_ratio == 1.0 and k.regrettable_pct == 100.0


def test_repartitioning_changes_nothing(spark, sf_small):
    from staffscope.sources.tables import read_table
    emp = read_table(spark, sf_small, "employees")
    a = sorted(tuple(r) for r in attrition_by(emp, "department").collect())
    b = sorted(tuple(r) for r in attrition_by(emp.repartition(13, "employee_id"),
                                              "department").collect())
    assert a == b


def test_cohort_change_compares_first_and_latest_wave(spark):
    def scores(*values):
        return (*values, *(3.0,) * (8 - len(values)))

    staff = [employee(i) for i in (1, 1, 2, 3, 4, 5)] + [employee(1, cohort="Acquired"), employee(6, cohort=None)]
    answers = [survey(1, 2, True, scores(1.0, 2.0)), survey(1, 2, True, scores(2.0, None)),  # repeats are averaged
               survey(1, 5, True, scores(9.0, 9.0)), survey(1, 9, True, scores(4.0, None)),
               survey(1, 1, False, scores(5.0, 5.0)), survey(1, 10, None, scores(5.0, 5.0)),
               survey(2, 4, True), survey(2, 4, True),                                       # one wave
               survey(3, 3, True, scores(5.0)), survey(3, None, True, scores(1.0)),          # and one without number
               survey(4, None, True), survey(4, None, True),
               survey(5, 1, True, scores(None, 4.0)), survey(5, 2, True, scores(1.0, 3.0)),
               survey(6, 1, True), survey(6, 2, True), survey(None, 1, True), survey(None, 2, True),
               survey(0, 1, True), survey(0, 2, True)]
    change = engagement_change_by_cohort(frame(spark, "engagement", answers), frame(spark, "employees", staff))
    first, second, third = S.SCORE_COLUMNS[:3]
    assert sorted(change.select("legacy_entity_code", "n_employees", first, second, third).collect()) == [
        ("Acquired", 1, 2.5, None, 0.0), ("Origin", 3, 1.25, -0.5, 0.0)]


def test_cohort_change_sends_each_wave_of_an_employee_once(spark):
    answers = [survey(i, wave, True) for i in range(40) for wave in range(1, 21)]
    change = engagement_change_by_cohort(frame(spark, "engagement", answers),
                                         frame(spark, "employees", [employee(i) for i in range(40)]))
    plan = change._jdf.queryExecution().executedPlan().toString().splitlines()
    picks = [i for i, line in enumerate(plan) if "min_by(" in line]
    assert picks and not any("Exchange" in line for line in plan[picks[0]:picks[-1]])
    assert change.first().n_employees == 40
