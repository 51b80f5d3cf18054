"""Exits that spread in teams, against every way of dealing out the dates."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from staffscope import schema as S
from staffscope.plans import exit_spread
from tests.rows import employee, frame

LINES = "employee_id long, manager_id long"


def leaver(eid, day, department="Sales"):
    row = list(employee(eid, department, "departed"))
    row[S.SCHEMAS[S.EMPLOYEES].names.index("exit_date")] = dt.date(2024, 1, 1) + dt.timedelta(day)
    return tuple(row)


def every_deal(staff, lines, window):
    """(pairs, close, mean over all deals, share of deals at least as close)."""
    teams = {m: {m} | {e for e, k in lines if k == m} for _, m in lines if m is not None}
    day = {r[0]: r[7].toordinal() for r in staff}
    pairs = [p for p in itertools.combinations(sorted(day), 2) if any(set(p) <= t for t in teams.values())]
    close = lambda d: sum(abs(d[a] - d[b]) <= window for a, b in pairs)
    units = [[r[0] for r in staff if r[2] == u] for u in {r[2] for r in staff}]
    deals = [close({e: day[old] for unit, way in zip(units, ways) for e, old in zip(unit, way)})
             for ways in itertools.product(*(itertools.permutations(u) for u in units))]
    return len(pairs), close(day), np.mean(deals), np.mean([d >= close(day) for d in deals])


@pytest.mark.parametrize("team", [exit_spread.TEAM, 2])
def test_figures_equal_all_deals_tried(spark, scratch_dir, team):
    staff = [leaver(1, 0), leaver(2, 20), leaver(3, 45), leaver(4, 300), leaver(5, 10, None),
             leaver(6, 130, None), leaver(7, 400, None), leaver(8, 31, "Legal")]
    # People 2 and 3 share three teams; 1 manages a team and belongs to another.
    lines = [(2, 1), (3, 1), (5, 1), (8, 1), (2, 50), (3, 50), (6, 50), (2, 51), (3, 51), (1, 52), (4, 52), (7, 52),
             (2, 1), (9, None), (None, 1)]
    found = exit_spread.exits_that_spread(
        frame(spark, S.EMPLOYEES, [*staff, staff[0], employee(9)]), spark.createDataFrame(lines, LINES),
        scratch_dir, team=team).collect()
    assert [r.window_days for r in found] == [30, 90, 180]
    for row in found:
        pairs, close, expected, share = every_deal(staff, lines, row.window_days)
        assert (row.n_pairs, row.n_close) == (pairs, close)
        assert row.expected_close == pytest.approx(expected)
        assert row.ratio == pytest.approx(close / expected)
        assert row.p_value == pytest.approx(share, abs=0.02)


def test_planted_clusters_are_found(spark, scratch_dir):
    rng = np.random.default_rng(5)
    starts = rng.integers(0, 1500, 40)
    staff = [leaver(10 * t + i, int(starts[t] + rng.integers(0, 25))) for t in range(40) for i in range(1, 5)]
    lines = spark.createDataFrame([(r[0], 10_000 + r[0] // 10) for r in staff], LINES)
    row = exit_spread.exits_that_spread(frame(spark, S.EMPLOYEES, staff), lines, scratch_dir).first()
    assert row.n_close == row.n_pairs == 240 and row.ratio > 5 and row.p_value == 0


def test_without_pairs_nothing_spreads(spark, scratch_dir):
    rows = exit_spread.exits_that_spread(
        frame(spark, S.EMPLOYEES, []), spark.createDataFrame([], LINES), scratch_dir).collect()
    assert [tuple(r) for r in rows] == [(w, 0, 0, 0.0, None, 1.0) for w in (30, 90, 180)]


def test_a_deal_is_a_permutation_within_each_department():
    calendar = exit_spread.Calendar([("a", day, 1) for day in range(5)] + [("b", day, 1) for day in range(100, 103)])
    deals = calendar.deal(np.arange(8), 3)
    assert (np.sort(deals[:, :5]) == np.arange(5)).all() and (np.sort(deals[:, 5:]) == np.arange(100, 103)).all()
    firsts = np.concatenate([calendar.deal(np.arange(5, 8), b)[:, 0] for b in range(100)])
    assert np.bincount(firsts - 100) / len(firsts) == pytest.approx([1 / 3] * 3, abs=0.02)
