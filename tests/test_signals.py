"""Exit risk, engagement breaks, selection quartiles, leavers' phrases and team alerts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.plans import comments, engagement_breaks, exit_risk, selection_quartiles
from staffscope.sources.tables import HrTables, load_hr_tables, read_stored, read_table
from staffscope.streaming import team_exits
from tests.compare import assert_same_rows, duck
from tests.rows import TS, employee, frame, review, survey


# --- engagement breaks -----------------------------------------------------------

def division_cost(waves: list[list[float]], breaks: tuple[int, ...]) -> float:
    values = np.concatenate(waves)
    runs = [np.concatenate(waves[a:b]) for a, b in itertools.pairwise((0, *breaks, len(waves)))]
    return sum(((r - r.mean()) ** 2).sum() + 3 * math.log(len(values)) * values.var() for r in runs)


@pytest.mark.parametrize("seed", range(8))
def test_cheapest_runs_equal_every_division_tried(seed):
    rng = np.random.default_rng(seed)
    waves = [list(rng.integers(1, 6, rng.integers(1, 9)) * 0.25 + 2 * (i > 3)) for i in range(8)]
    ways = [c for k in range(8) for c in itertools.combinations(range(1, 8), k)]
    best = min(ways, key=lambda way: (round(division_cost(waves, way), 9), len(way), way))
    n, total, squares = (np.array([f(np.array(w) - 3) for w in waves]) for f in (len, np.sum, lambda x: (x * x).sum()))
    assert engagement_breaks.cheapest_runs(n, total, squares) == list(itertools.pairwise((0, *best, 8)))


def test_a_planted_shift_is_found_and_constant_scores_have_none(spark):
    staff = [employee(i) for i in range(1, 41)] + [employee(99, department=None)]
    answers = [survey(i, wave, True, (4.0 if wave < 4 else 2.0, *(3.7,) * 6, None), i * 100 + wave)
               for i in range(1, 41) for wave in range(1, 7)]
    answers += answers[:30] + [survey(99, 1, True), survey(0, 1, True), survey(1, 7, False)]
    rows = engagement_breaks.engagement_breaks_by_department(
        frame(spark, S.ENGAGEMENT, answers), frame(spark, S.EMPLOYEES, staff)).collect()
    first, *others = S.SCORE_COLUMNS
    assert sorted(tuple(r) for r in rows if r.score == first) == [
        ("Sales", first, 1, 3, 120, 4.0, None), ("Sales", first, 4, 6, 120, 2.0, -2.0)]
    assert sorted(r.score for r in rows if r.score != first) == sorted(others[:-1])
    assert all(r.change is None and r.mean_score == pytest.approx(3.7) for r in rows if r.score != first)


def test_more_surveys_take_more_tasks_not_larger_ones(spark, monkeypatch):
    surveys = frame(spark, S.ENGAGEMENT, [survey(i % 40, i % 5, True, response_id=i) for i in range(200)])
    staff = frame(spark, S.EMPLOYEES, [employee(i) for i in range(40)])
    whole = sorted(map(tuple, engagement_breaks.wave_sums(surveys, staff).collect()))
    monkeypatch.setattr(engagement_breaks, "TASK_ROWS", 10, raising=False)
    sums = engagement_breaks.wave_sums(surveys, staff)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"hashpartitioning\((response_id|employee_id)#\d+L(?:, wave_number#\d+)?, (\d+)\)", plan)
    assert {("response_id", "21"), ("employee_id", "21")} <= set(grouped)
    assert sorted(map(tuple, sums.collect())) == whole and len(whole) == 5 * len(S.SCORE_COLUMNS)


def test_surveys_of_frequent_ids_spread_over_tasks_and_count_as_before(spark, monkeypatch):
    monkeypatch.setattr(engagement_breaks, "TASK_ROWS", 20)
    departments = {7: "Legal", 8: None} | dict.fromkeys(range(100, 140), "Sales")
    ids = [7] * 100 + [8] * 50 + [0] * 100 + [*departments] + [None]
    # Response ids equal employee ids here and there, which must not mix them up.
    answers = [survey(eid, i % 3, True, (float(i % 5), float("nan"), *(3.0,) * 5, None), i) for i, eid in enumerate(ids)]
    surveys = frame(spark, S.ENGAGEMENT, answers + answers[::7] + [survey(7, 1, None), survey(7, 1, False)])
    staff = frame(spark, S.EMPLOYEES, [employee(i, department=d) for i, d in departments.items()])
    sums = engagement_breaks.wave_sums(surveys, staff)
    first = S.SCORE_COLUMNS[0]
    want = {}
    for i, eid in enumerate(ids):
        if departments.get(eid):
            n, total, squares = want.get((departments[eid], i % 3), (0, 0.0, 0.0))
            want[departments[eid], i % 3] = (n + 1, total + i % 5 - 3, squares + (i % 5 - 3) ** 2)
    rows = sums.collect()
    assert {(r.department, r.wave_number): (r.n, r.total, r.squares) for r in rows if r.score == first} == want
    assert {r.score for r in rows} == {first, *S.SCORE_COLUMNS[2:7]}
    answered = surveys.where("response_flag AND employee_id IS NOT NULL")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = engagement_breaks.with_department(
            answered, staff.select("employee_id", "department"), [7, 8, 0], 20).groupBy(
                F.spark_partition_id().alias("task")).count().collect()
        joined = sorted(map(tuple, sums.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert max(r["count"] for r in placed) < 50
    assert joined == sorted(map(tuple, rows))


def test_scores_move_once_after_copies_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(engagement_breaks, "TASK_ROWS", 10)
    surveys = frame(spark, S.ENGAGEMENT, [survey(i % 40, i % 5, True, response_id=i) for i in range(200)])
    sums = engagement_breaks.wave_sums(surveys, frame(spark, S.EMPLOYEES, [employee(i) for i in range(40)]))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(response_id#\d+L, ", plan)
    assert not re.search(r"hashpartitioning\(employee_id#\d+L, wave_number", plan)
    nothing = frame(spark, S.ENGAGEMENT, [])
    assert engagement_breaks.wave_sums(nothing, frame(spark, S.EMPLOYEES, [employee(1)])).collect() == []


# --- quartiles of selections ---------------------------------------------------------

def within_one_percent(found: float, values: np.ndarray, p: float) -> bool:
    n = len(values)
    rank = math.ceil(p * n)
    low, high = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
    return values[low - 1] <= found <= values[high - 1]


def test_selection_quartiles_keep_their_error(spark, sf_small, scratch_dir):
    staff = read_table(spark, sf_small, S.EMPLOYEES)
    summaries = selection_quartiles.store_department_summaries(staff, os.path.join(scratch_dir, "summaries"))
    people = staff.where("department IS NOT NULL").select("department", "tenure_months", "compa_ratio").toPandas()
    people["tenure_years"] = people["tenure_months"] / 12

    def check(row, chosen):
        values = np.sort(chosen[row.measure].dropna().to_numpy())
        assert row.n_values == len(values)
        for name, p in selection_quartiles.QUARTILES.items():
            assert within_one_percent(row[name], values, p)

    rows = selection_quartiles.quartiles_without_each(summaries).collect()
    assert len({(r.left_out, r.measure) for r in rows}) == len(rows) == 2 + summaries.count()
    for row in rows:
        check(row, people[people["department"] != row.left_out] if row.left_out else people)
    for row in selection_quartiles.selection_quartiles(summaries, ["Sales", "Legal"]).collect():
        check(row, people[people["department"].isin(["Sales", "Legal"])])


def test_one_department_leaves_nothing_without_it(spark):
    summaries = selection_quartiles.department_summaries(frame(spark, S.EMPLOYEES, [employee(1), employee(2, None)]))
    assert {r.left_out for r in selection_quartiles.quartiles_without_each(summaries).collect()} == {None}


# --- exit risk -------------------------------------------------------------------------

def test_periods_know_only_what_came_before(spark):
    day = dt.date(2024, 3, 31)
    later = lambda n: day + dt.timedelta(days=n)
    answer = lambda eid, when, flag, score, key: (eid, when, 1, flag, *(score,) * 8, None, TS, key)
    gone = list(employee(1, status="departed"))
    gone[7] = later(150)
    tables = HrTables(*(frame(spark, name, rows) for name, rows in zip(S.HR_TABLES, (
        [tuple(gone), employee(2), employee(3, status="departed")], [],
        [answer(1, day, True, 2.0, 1), answer(1, later(91), False, None, 2), answer(1, later(160), True, 5.0, 3),
         answer(2, day, None, 5.0, 4), answer(2, later(300), True, 5.0, 5), answer(3, day, True, 1.0, 6),
         answer(0, day, True, 1.0, 7)],
        [review(1, day, "Outstanding", 1), review(1, day, "Unsatisfactory", 2), review(1, later(91), "N/A", 3),
         review(1, None, "Outstanding", 9)]))))
    service = lambda when: (when - dt.date(2020, 1, 1)).days / 365.25
    got = sorted(tuple(r) for r in exit_risk.survey_periods(tables).collect())
    assert got == [(1, day, 0.0, 2.0, 1.0, service(day), False),
                   (1, later(91), 0.5, 2.0, None, service(later(91)), True),
                   (2, later(300), 0.0, 5.0, None, service(later(300)), False)]


def test_risk_equals_a_direct_fit(spark, sf_small):
    periods = exit_risk.survey_periods(load_hr_tables(spark, sf_small)).toPandas()
    x = periods[exit_risk.SIGNALS].astype(float)
    x = np.column_stack([np.ones(len(x)), x.fillna(x.mean())])
    y, b = periods["left"].to_numpy(float), np.zeros(5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b += np.linalg.solve(information, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    for i, row in enumerate(exit_risk.run_exit_risk_over_time(spark, sf_small).collect(), 1):
        assert (row.coefficient, row.std_error) == pytest.approx((b[i], errors[i]), rel=1e-5)
        assert row.odds_ratio == pytest.approx(math.exp(b[i]), rel=1e-5)


@pytest.mark.parametrize("left,finite", [(lambda i: i > 50, False), (lambda i: i % 7 > i / 20, True),
                                         (lambda i: False, False)])
def test_signals_that_separate_leavers_have_no_finite_risk(spark, left, finite):
    periods = spark.createDataFrame(
        [(float(i), 1.0, None, float(i * i % 13), left(i)) for i in range(100)],
        ", ".join(f"{c} double" for c in exit_risk.SIGNALS) + ", left boolean")
    found = {r.signal: r.coefficient is not None for r in exit_risk.risk_of_signals(periods).collect()}
    assert found == {"silent_share": finite, "engagement": False, "rating": False, "service_years": finite}


# --- phrases ------------------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_phrase_shares_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = comments.run_phrases_typical_of_leavers(spark, data_dir).drop("typical")
    assert_same_rows(got.collect(), duck(data_dir, comments.PHRASE_SHARES_SQL))


def test_planted_phrase_is_typical_and_common_words_are_not(spark):
    # The comments are made up for the test.
    staff = [employee(i, status="departed" if i <= 60 else "active") for i in range(1, 201)]
    texts = {i: ("Café  ROTA, unfair!" if i <= 40 else "the canteen") + " again 7" for i in range(1, 201)}
    texts[200] = "café rota"
    answers = [(*survey(i, 1, True)[:12], text, TS, i) for i, text in texts.items()]
    answers += answers[:9] + [(*survey(0, 1, True)[:12], "unknown person", TS, 999), survey(5, 2, True)]
    rows = {r.phrase: r for r in comments.typical_phrases(comments.phrase_counts(
        frame(spark, S.ENGAGEMENT, answers), frame(spark, S.EMPLOYEES, staff))).collect()}
    assert (rows["café rota"].n_leavers, rows["café rota"].n_others) == (40, 1)
    assert rows["café rota unfair"].typical and not rows["again 7"].typical and not rows["the canteen"].typical
    assert "unknown" not in rows and "café rota unfair again" not in rows


def test_typical_phrases_limit_false_finds(spark):
    rng = np.random.default_rng(4)
    counts = [(str(i), int(a), int(b), 300, 900) for i, (a, b) in enumerate(zip(
        rng.binomial(300, 0.13, 400), rng.binomial(900, 0.1, 400)))]
    frame_ = spark.createDataFrame(
        counts, "phrase string, n_leavers long, n_others long, all_leavers long, all_others long")
    rows = comments.typical_phrases(frame_).toPandas()
    p = np.array([math.erfc(abs(z) / math.sqrt(2)) for z in rows["z"]])
    ranked = np.sort(p)
    passed = ranked[ranked <= 0.05 * np.arange(1, len(p) + 1) / len(p)]
    want = (rows["z"] > 0) & (p <= passed.max() * (1 + 1e-9))
    assert want.any() and not want.all() and (rows["typical"] == want).all()


# --- alerts from the exit stream --------------------------------------------------------------

def test_alerts_are_the_same_after_restarts_and_late_rows(spark, sf_small, scratch_dir):
    log = pq.read_table(os.path.join(sf_small, "attrition_log.parquet"))
    order = np.random.default_rng(3).permutation(log.num_rows)
    source, root = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "store")
    os.makedirs(source)
    lines = read_stored(spark, sf_small, "reporting_lines")
    parts = np.array_split(order, 3)
    for i, part in enumerate([*parts, parts[0]]):
        pq.write_table(log.take(part), os.path.join(source, f"attrition_log-{i}.parquet"))
        team_exits.start_team_exit_alerts(spark, source, lines, root, compact_every=2)
    got = team_exits.team_exit_alerts_table(spark, root).collect()
    assert_same_rows(got, duck(sf_small, team_exits.STREAM_TEAM_EXIT_ALERTS_SQL))


def test_an_alert_counts_people_and_ends_with_its_window(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    at = lambda n: dt.datetime(2024, 6, 1) + dt.timedelta(days=n)
    exits = spark.createDataFrame([(1, day(0), at(5)), (1, day(10), at(1)), (2, day(89), at(9)), (3, day(99), at(2)),
                                   (4, day(300), at(0))], team_exits.EXITS)
    teams = spark.createDataFrame([(7, i) for i in (1, 2, 3, 4)], "manager_id long, employee_id long")
    got = sorted(tuple(r) for r in team_exits.team_exit_alerts(exits, teams).collect())
    assert got == [(7, day(89), 2, at(9)), (7, day(99), 3, at(2))]
