"""Distributions, formats and statistics against brute-force computations."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffscope.operators.distributions import box_summary, histogram
from staffscope.operators.stats import fisher_exact, kaplan_meier
from staffscope.plans.findings import cohort_rate_difference_test
from staffscope.plans.workforce import kpi_display
from staffscope.sources.tables import read_table
from tests.rows import employee, frame


def test_histogram_edges_and_counts(spark):
    months = [0, 10, 20, 30, 300, 299, 150, 10, None]
    emp = frame(spark, "employees", [employee(i, tenure=t) for i, t in enumerate(months)])
    rows = histogram(emp, "tenure_months", bins=30, divisor=12.0).orderBy("bin").collect()
    assert len(rows) == 30
    assert sum(r.n for r in rows) == 8
    assert rows[0].lower_years == 0.0 and rows[-1].upper_years == 25.0
    by_bin = {r.bin: r.n for r in rows}
    assert by_bin[1] == 2 and by_bin[2] == 1 and by_bin[3] == 1   # 10 and 30 sit on edges
    assert by_bin[15] == 1 and by_bin[29] == 2


def test_histogram_constant_column_is_widened(spark):
    emp = frame(spark, "employees", [employee(i, tenure=24) for i in range(3)])
    rows = histogram(emp, "tenure_months", bins=30, divisor=12.0).orderBy("bin").collect()
    assert rows[0].lower_years == 18 / 12 and rows[-1].upper_years == 30 / 12
    assert sum(r.n for r in rows) == 3 and rows[15].n == 3


def test_histogram_of_no_values_is_empty(spark):
    emp = frame(spark, "employees", [employee(1, tenure=None)])
    assert histogram(emp, "tenure_months").count() == 0


def _quantile(xs, p, method):
    xs = sorted(xs)
    n = len(xs)
    h = (n - 1) * p + 1 if method == "linear" else min(max(n * p + 0.5, 1), n)
    lo = math.floor(h)
    hi = min(lo + 1, n)
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def _box(xs, method):
    q1, med, q3 = (_quantile(xs, p, method) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return (len(xs), q1, med, q3, min(min(x for x in xs if x >= lo), q1),
            max(max(x for x in xs if x <= hi), q3),
            sum(1 for x in xs if x < lo or x > hi), float(np.mean(xs)))


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_box_summary_matches_brute_force(spark, method):
    rng = random.Random(5)
    rows, values = [], {True: [], False: []}
    for i in range(400):
        flag = rng.random() < 0.3
        x = round(rng.choice([rng.gauss(1.0, 0.1), rng.uniform(0.2, 3.2)]), 2)
        if i % 37 == 0:
            x = None
        rows.append(employee(i, hipo=flag, compa=x))
        if x is not None:
            values[flag].append(x)
    rows.append(employee(999, hipo=None, compa=5.0))
    got = {r.hipo_flag: tuple(r)[1:] for r in
           box_summary(frame(spark, "employees", rows), "hipo_flag", "compa_ratio", method)
           .collect()}
    for flag, xs in values.items():
        want = _box(xs, method)
        assert got[flag][0] == want[0] and got[flag][6] == want[6]
        assert np.allclose(got[flag][1:6] + got[flag][7:], want[1:6] + want[7:], rtol=1e-12)


def _fisher_brute(a, b, c, d):
    r1, r2, c1 = a + b, c + d, a + c
    n = r1 + r2

    def p(x):
        return Fraction(math.comb(r1, x) * math.comb(r2, c1 - x), math.comb(n, c1))
    support = range(max(0, c1 - r2), min(r1, c1) + 1)
    obs = p(a)
    return float(sum(p(x) for x in support if p(x) <= obs * (1 + Fraction(1, 10**7))))


def _fisher_in_spark(spark, tables):
    df = spark.createDataFrame(tables, "a long, b long, c long, d long")
    return [(tuple(r[:4]), r.p_value) for r in fisher_exact(df).collect()]


small = st.integers(0, 25)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(small, small, small, small), min_size=1, max_size=40))
def test_fisher_exact_matches_exact_rationals(spark, tables):
    got = _fisher_in_spark(spark, tables)
    assert sorted(t for t, _ in got) == sorted(tables)
    for (a, b, c, d), p in got:
        if min(a + b, c + d, a + c, b + d) == 0:
            assert p == 1.0
        else:
            assert math.isclose(p, _fisher_brute(a, b, c, d), rel_tol=1e-9, abs_tol=1e-15)


def test_fisher_exact_large_table_is_stable(spark):
    ((_, p),) = _fisher_in_spark(spark, [(4000, 96000, 3000, 97000)])
    assert 0.0 <= p < 1e-20


def test_fisher_exact_leaves_out_no_table(spark):
    ((_, p),) = _fisher_in_spark(spark, [(600, 99400, 9500, 9990500)])
    assert math.isclose(p, 3.06e-258, rel_tol=2e-3)


def test_bootstrap_keeps_infinite_ratios(spark):
    from staffscope.operators.stats import bootstrap_ratio_interval
    rows = [("departed", True)] * 5 + [("active", True)] * 5 + [("active", False)] * 10
    few = spark.createDataFrame(rows, "status string, low_responder boolean")
    assert bootstrap_ratio_interval(few, replicates=100).first().ratio_upper == math.inf
    assert bootstrap_ratio_interval(few.limit(0), replicates=100).first().n_replicates == 0


def test_z_test_matches_formula(spark, sf_small):
    emp = read_table(spark, sf_small, "employees")
    r = cohort_rate_difference_test(emp).first()
    p1, p0 = r.d1 / r.n1, r.d0 / r.n0
    p = (r.d1 + r.d0) / (r.n1 + r.n0)
    z = (p1 - p0) / math.sqrt(p * (1 - p) * (1 / r.n1 + 1 / r.n0))
    assert math.isclose(r.z, z, rel_tol=1e-12)
    assert math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-12)


def test_z_test_is_null_for_an_empty_cohort(spark):
    emp = frame(spark, "employees", [employee(1, cohort="Origin", status="departed")])
    r = cohort_rate_difference_test(emp).first()
    assert (r.n1, r.z, r.p_value) == (0, None, None)


def test_kaplan_meier_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [employee(i, cohort=rng.choice(["Origin", "Entity_B", None]),
                     tenure=rng.choice([None] + list(range(0, 40, 3))),
                     status=rng.choice(["departed", "active", None]))
            for i in range(300)]
    got = {(r.legacy_entity_code, r.tenure_months): (r.n_at_risk, r.n_events, r.survival)
           for r in kaplan_meier(frame(spark, "employees", rows), "legacy_entity_code")
           .collect()}
    want = {}
    for cohort in ("Origin", "Entity_B"):
        data = [(r[8], r[5] == "departed") for r in rows if r[3] == cohort and r[8] is not None]
        s = 1.0
        for t in sorted({t for t, e in data if e}):
            at_risk = sum(1 for x, _ in data if x >= t)
            events = sum(1 for x, e in data if x == t and e)
            s *= 1 - events / at_risk
            want[(cohort, t)] = (at_risk, events, s)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], rel_tol=1e-12)


def test_display_rounds_half_to_even_like_python(spark):
    values = [(12345, 6.25, 2.35, 12.5, 0.125), (0, 0.05, 0.15, 0.5, 2.675),
              (1000000, None, None, None, None)]
    df = spark.createDataFrame(values, "active_headcount long, attrition_pct double, "
                                       "avg_tenure_years double, regrettable_pct double, "
                                       "avg_compa_ratio double")
    got = [tuple(r) for r in kpi_display(df).collect()]

    def fmt(v, spec, unit=""):
        return ("nan" if v is None else format(v, spec)) + unit
    want = [(f"{h:,}", fmt(a, ".1f", "%"), fmt(t, ".1f", " yrs"), fmt(r, ".0f", "% of leavers"),
             fmt(c, ".2f")) for h, a, t, r, c in values]
    assert got == want


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark, sf_small):
    from staffscope.plans.pay import run_approx_compa_quartiles_by_department
    emp = read_table(spark, sf_small, "employees")
    got = {r.department: r for r in run_approx_compa_quartiles_by_department(spark, sf_small)
           .collect()}
    values = {}
    for r in emp.where(F.col("department").isNotNull() & F.col("compa_ratio").isNotNull()) \
            .select("department", "compa_ratio").collect():
        values.setdefault(r.department, []).append(r.compa_ratio)
    for dept, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[dept].n_values == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = math.ceil(p * n)
            v = getattr(got[dept], name)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_respondents_within_five_percent(spark, sf_small):
    from staffscope.plans.engagement import run_approx_distinct_respondents_by_wave
    got = {r.wave_number: r for r in run_approx_distinct_respondents_by_wave(spark, sf_small)
           .collect()}
    eng = read_table(spark, sf_small, "engagement").where("response_flag")
    exact = {r.wave_number: (r.n, r.d) for r in eng.groupBy("wave_number").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("employee_id").alias("d")).collect()
        if r.wave_number is not None}
    for wave, (n, d) in exact.items():
        assert got[wave].n_rows == n
        assert abs(got[wave].n_respondents_est - d) <= 0.05 * d


def test_bootstrap_interval_brackets_the_ratio_and_is_repeatable(spark, sf_small):
    from staffscope.plans.findings import run_responder_ratio_bootstrap_interval
    a = run_responder_ratio_bootstrap_interval(spark, sf_small, replicates=400).first()
    b = run_responder_ratio_bootstrap_interval(spark, sf_small, replicates=400).first()
    assert a.ratio_lower < a.ratio < a.ratio_upper
    assert (a.ratio_lower, a.ratio_upper) == (b.ratio_lower, b.ratio_upper)
    assert a.n_replicates == 400


@pytest.mark.parametrize("slices,one_in", [(1, 1), (7, 1), (100, 5), (100, 1000)])
def test_running_counts_across_slices(spark, slices, one_in):
    from staffscope.operators.distributions import value_counts_cumulative
    rng = random.Random(slices)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abcde"),
             rng.randint(0, 300) / 100, rng.choice([1, 2])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double, k int")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {(r.g, r.x): (r.c, r.cum, r.n) for r in
               value_counts_cumulative(df, ["g"], "x", slices, one_in).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = {}
    for g in {r[0] for r in rows}:
        xs = sorted(r[1] for r in rows if r[0] == g)
        for x in sorted(set(xs)):
            want[(g, x)] = (xs.count(x), sum(1 for v in xs if v <= x), len(xs))
    assert got == want


def test_round_metric_rounds_halves_to_even(spark):
    from staffscope.functions.columns import round_metric
    df = spark.createDataFrame([(6.25, 0.1255), (6.35, 1.0005), (None, None)], "a double, b double")
    got = [tuple(r) for r in df.select(round_metric("a", 1), round_metric("b", 3)).collect()]
    assert got == [(6.2, 0.126), (6.4, 1.0), (None, None)]


def test_kaplan_meier_reaches_zero_when_everyone_left(spark):
    rows = [employee(1, cohort="Origin", tenure=3, status="departed"),
            employee(2, cohort="Origin", tenure=5, status="departed"),
            employee(3, cohort="Origin", tenure=5, status="departed"),
            employee(4, cohort="Origin", tenure=2, status="active")]
    got = {r.tenure_months: (r.n_at_risk, r.n_events, r.survival)
           for r in kaplan_meier(frame(spark, "employees", rows), "legacy_entity_code").collect()}
    assert got == {3: (3, 1, 2 / 3), 5: (2, 2, 0.0)}
