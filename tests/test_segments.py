"""Ranked segments, history, corrections and teams on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from staffscope.plans import cleaning, history, segments
from staffscope.plans.teams import reporting_pairs, whole_teams
from tests.rows import TS, employee, frame


def test_ranked_segments_match_brute_force(spark, sf_small):
    rows = segments._enriched(spark, sf_small).select("status", *segments.ATTRIBUTES).collect()
    total, gone = len(rows), sum(r.status == "departed" for r in rows)
    want = {}
    for r in rows:
        found = [(a, str(r[a])) for a in segments.ATTRIBUTES if r[a] is not None]
        for key in [(x, (None, None)) for x in found] + list(itertools.combinations(found, 2)):
            n, d = want.get(key, (0, 0))
            want[key] = n + 1, d + (r.status == "departed")
    got = segments.run_rank_attrition_segments(spark, sf_small).orderBy("position").collect()
    assert {((r.attribute_1, r.value_1), (r.attribute_2, r.value_2)): (r.n_employees, r.n_departed)
            for r in got} == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    for r, after in zip(got, got[1:]):
        assert abs(r.excess_leavers - (r.n_departed - r.n_employees * gone / total)) < 1e-9
        assert r.excess_leavers >= after.excess_leavers
    # What holds up are the segments with the largest differences, and not all of them.
    strong = [abs(r.z) for r in got if r.holds_up]
    weak = [abs(r.z) for r in got if r.z is not None and not r.holds_up]
    assert strong and weak and min(strong) > max(weak) > 1.96


def test_selection_figures_follow_from_stored_totals(spark, sf_small, scratch_dir):
    store = os.path.join(scratch_dir, "totals")
    totals = segments.run_department_selection_totals(spark, sf_small, store=store)
    chosen = ["Sales", "Legal"]
    row = segments.selection_figures(totals, chosen).where("field = 'all'").first()
    rows = segments._enriched(spark, sf_small).where(F.col("department").isin(chosen))
    want = rows.agg(F.count("*"), F.count_if(F.col("status") == "departed"),
                    F.avg("tenure_months") / 12, F.avg("compa_ratio")).first()
    assert (row.n_employees, row.n_departed) == want[:2]
    assert abs(row.avg_tenure_years - want[2]) < 1e-9 and abs(row.avg_compa_ratio - want[3]) < 1e-9


def test_history_is_the_same_in_any_order_of_loading(spark, scratch_dir):
    at = lambda day: TS + dt.timedelta(days=day)
    rows = [employee(1, "Sales", extracted=at(0)), employee(1, "Sales", extracted=at(2)),
            employee(1, "Legal", extracted=at(1)), employee(1, "Legal", "departed", extracted=at(5)),
            employee(2, None, extracted=at(3)), employee(2, None, extracted=at(4))]
    table = frame(spark, "employees", rows)
    whole = history.employee_versions(table)
    assert [(r.employee_id, r.department, r.valid_from, r.valid_to, r.is_current)
            for r in whole.orderBy("employee_id", "valid_from").collect()] == [
        (1, "Sales", at(0), at(1), False), (1, "Legal", at(1), at(2), False),
        (1, "Sales", at(2), at(5), False), (1, "Legal", at(5), None, True),
        (2, None, at(3), None, True)]
    store = os.path.join(scratch_dir, "history")
    for part in ([0, 1, 4], [3, 5], [2, 0]):
        stored = history.add_extracts(frame(spark, "employees", [rows[i] for i in part]), store)
    assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect()))


def test_corrections_ignore_case_accents_and_white_space_only(spark):
    stored = ["Sales", " sAlés\t", "Risk &  compliance", "Sale", "Ｓales", "", "Legal "]
    df = spark.createDataFrame([(s,) for s in stored], "department string")
    known = cleaning.KNOWN_VALUES["employees"]["department"]
    once = df.select("department", cleaning.corrected("department", known).alias("clean"))
    assert [r.clean for r in once.collect()] == [
        "Sales", "Sales", "Risk & Compliance", "Sale", "Ｓales", "", "Legal"]


def test_corrected_tables_are_stored_without_copies(spark, sf_small):
    listed = cleaning.run_clean_hr_tables(spark, sf_small).collect()
    wrong = {r.stored_value: r.clean_value for r in listed if r.stored_value != r.clean_value}
    assert wrong["Opérations"] == "Operations" and wrong["OUTSTANDING"] == "Outstanding"
    unknown = {r.stored_value for r in listed if not r.is_known}
    assert unknown == {"on leave", "N/A", "Exceeds Expectations"}


def test_teams_survive_loops_and_second_managers(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(2, 1), (3, 2), (4, 3), (5, 4), (4, 2), (6, 7), (7, 6), (8, 8), (9, None), (2, 1)],
        "employee_id long, manager_id long")
    teams = whole_teams(reporting_pairs(lines), os.path.join(scratch_dir, "teams"))
    assert sorted(map(tuple, teams.collect())) == [
        (1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5), (3, 4), (3, 5), (4, 5),
        (6, 7), (7, 6)]
