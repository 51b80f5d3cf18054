"""State at exit, like-for-like gaps and hidden groups on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from staffscope import schema as S
from staffscope.operators.disclosure import hidden_counts
from staffscope.plans import cohorts, exit_state, findings, ingest, reports, sharing, workforce
from staffscope.sources.tables import HrTables
from tests.rows import TS, employee, frame, review, survey


def follows(hidden: np.ndarray, equations: np.ndarray) -> np.ndarray:
    """Which unknown counts the shown ones determine, by floating-point rank."""
    unknown = equations[:, hidden].astype(float)
    rank = np.linalg.matrix_rank(unknown)
    return np.array([np.linalg.matrix_rank(np.vstack([unknown, row])) == rank for row in np.eye(hidden.sum())])


@pytest.mark.parametrize("seed", range(6))
def test_hidden_groups_cannot_be_worked_out(seed):
    rng = np.random.default_rng(seed)
    people = pd.DataFrame({"department": rng.choice(list("abcd"), 150, p=(.5, .3, .17, .03)),
                           "x": rng.choice(["1", "2", "3", None], 150, p=(.5, .3, .15, .05)),
                           "y": rng.choice(["True", "False"], 150)})
    rows = []
    for scope, group in [(None, people), *people.groupby("department")]:
        rows.append((scope, None, None, len(group)))
        rows += [(scope, f, None if pd.isna(v) else v, n)
                 for f in "xy" for v, n in group[f].value_counts(dropna=False).items()]
    table = pd.DataFrame(rows, columns=["department", "field", "value", "n"], dtype=object)
    counts, equations = table["n"].to_numpy(np.int64), sharing.report_equations(table)
    assert not (equations @ counts).any()
    hidden = hidden_counts(counts, equations, 10)
    assert hidden[counts < 10].all() and not hidden.all()
    assert not follows(hidden, equations).any()
    for i in np.flatnonzero(hidden & (counts >= 10)):
        fewer = hidden.copy()
        fewer[i] = False
        assert follows(fewer, equations).any(), "a group is hidden needlessly"


def test_shared_report_counts_people_once(spark, sf_small):
    rows = sharing.run_shareable_attrition_report(spark, sf_small).collect()
    keys = [(r.department, r.field, r.value) for r in rows]
    assert len(set(keys)) == len(keys)
    whole = next(r for r in rows if r.department is None and r.field is None)
    assert whole.n_employees >= 10 and all(r.n_employees is None or r.n_employees >= 10 for r in rows)
    assert all((r.n_employees is None) == (r.attrition_pct is None) == (r.n_departed is None) for r in rows)


def test_later_events_do_not_change_the_state_at_exit(spark):
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(days=n)
    log = [(1, day(0), "voluntary", None, None, None, TS), (1, day(0), "voluntary", None, None, None, TS),
           (1, None, None, None, None, None, TS), (None, day(0), None, None, None, None, TS)]
    reviews = [review(1, day(0), "Outstanding", 1), review(1, day(0), None, 2), review(1, None, "Outstanding", 9)]
    answers = [survey(1, 1, True, (2.0,) * 8, 5), survey(1, 2, False, (5.0,) * 8, 6)]
    staff = [employee(1, compa=0.9, extracted=TS), employee(1, compa=1.1, extracted=TS + dt.timedelta(days=1))]

    def state(reviews, answers):
        tables = HrTables(*(frame(spark, name, rows) for name, rows in zip(S.HR_TABLES, (staff, log, answers, reviews))))
        return sorted(map(tuple, exit_state.leaver_state_at_exit(tables).collect()), key=repr)

    got = state(reviews, answers)
    assert len(got) == 3 and all(r[6:] == (None,) * 13 for r in got if r[0] is None or r[1] is None)
    assert next(r for r in got if r[0] and r[1])[6:12] == (day(0), None, 0.9, 50000.0, dt.date(2024, 3, 31), 2.0)
    later = (1, day(1), 3, True, *(1.0,) * 8, None, TS, 99)
    assert state([*reviews, review(1, day(1), "Unsatisfactory", 50)], [*answers, later]) == got


def test_gap_from_another_mix_alone_is_zero(spark):
    # Both cohorts lose half of Sales and a tenth of Legal; only their mix differs.
    sizes = {("Origin", "Sales"): (20, 10), ("Origin", "Legal"): (100, 10),
             ("Entity_A", "Sales"): (80, 40), ("Entity_A", "Legal"): (20, 2), ("Entity_B", "Risk"): (3, 1)}
    people = [(cohort, department, i < gone) for (cohort, department), (n, gone) in sizes.items() for i in range(n)]
    table = frame(spark, "employees", [
        employee(i, department, "departed" if gone else "active", cohort=cohort)
        for i, (cohort, department, gone) in enumerate(people)])
    got = {r.legacy_entity_code: r for r in cohorts.cohort_gap_like_for_like(table).collect()}
    a, b = got["Entity_A"], got["Entity_B"]
    assert a.raw_gap == pytest.approx(42 - 100 * 20 / 120)
    assert a.like_for_like_gap == pytest.approx(0) and a.z == pytest.approx(0) and a.n_compared == 100
    assert (b.n_compared, b.compared_pct, b.expected_pct, b.like_for_like_gap, b.z) == (0, None, None, None, None)


def test_missing_findings_keep_their_unit(spark):
    nobody = frame(spark, "employees", []).selectExpr("*", "false AS low_responder")
    shown = {r.metric: r.display for r in findings.takeaways(nobody).collect()}
    assert shown == {"cohort_pct": "nan%", "baseline_pct": "nan%", "level_pct": "nan%", "department_pct": "nan%",
                     "n_at_level": "0", "low_pct": "nan%", "regular_pct": "nan%", "ratio": "nanx",
                     "hipo_avg": "nan", "others_avg": "nan"}


@pytest.mark.parametrize("table", S.HR_TABLES)
def test_corrected_delivery_leaves_no_old_rows(spark, scratch_dir, table):
    # One good and one bad line at first, then only the one, then only the other.
    def deliver(*ids):
        lines = ["employee_id", *ids]
        rows = [(f"{drop}/{table}.csv", i + 1, line) for drop in ("may 1", "june") for i, line in enumerate(
            lines if drop == "may 1" else ["employee_id", "7", "x"])]
        ingest.ingest_drop(frame(spark, "raw_csv_lines", rows), scratch_dir)
        read = lambda name: spark.read.parquet(os.path.join(scratch_dir, f"{name}.parquet")).where("drop = 'may 1'")
        return [r.employee_id for r in read(table).collect()], read("quarantine").count()

    assert deliver("1", "wrong") == ([1], 1)
    assert deliver("2") == ([2], 0)
    assert deliver("wrong") == ([], 1)


def test_any_report_runs_on_a_stored_selection(spark, sf_small):
    folder = reports.store_selection(spark, sf_small, ["Sales", "Legal"])
    found = {r.department for r in workforce.run_headcount_by_department(spark, folder).collect()}
    assert found == {"Sales", "Legal"}
    kpi = workforce.run_kpi_summary(spark, folder).first()
    active = spark.read.parquet(os.path.join(sf_small, "employees.parquet")).where(
        "department IN ('Sales', 'Legal') AND status = 'active'").count()
    assert kpi.active_headcount == active
