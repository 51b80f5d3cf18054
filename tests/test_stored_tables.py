"""Stored tables: snapshot laws, enrichment refresh laws, report bundles."""

from __future__ import annotations

import datetime as dt
import os


from staffscope import schema as S
from staffscope.operators.enrich import enrich_employees
from staffscope.operators.incremental import EnrichedStore
from staffscope.plans.reports import (
    department_dashboard_bundle, refresh_snapshot, upsert_snapshot,
)
from staffscope.sources.tables import HrTables, load_hr_tables
from tests.compare import assert_same_rows
from tests.rows import employee, exit_row, frame, review, survey

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 6, 30)


def test_snapshot_newest_extract_wins_in_any_order(spark, tmp_path):
    old = frame(spark, "employees", [employee(1, "Sales", extracted=T1),
                                     employee(2, "Legal", extracted=T1)])
    new = frame(spark, "employees", [employee(1, "Legal", "departed", extracted=T2),
                                     employee(1, "Legal", "departed", extracted=T2)])
    a = str(tmp_path / "a")
    refresh_snapshot(old, a)
    refresh_snapshot(new, a)
    in_order = refresh_snapshot(new, a).collect()         # the same extract again
    b = str(tmp_path / "b")
    refresh_snapshot(new, b)
    reversed_order = refresh_snapshot(old, b).collect()   # an older extract arrives late
    assert_same_rows(in_order, [tuple(r) for r in reversed_order])
    got = {r.employee_id: (r.department, r.status) for r in in_order}
    assert got == {1: ("Legal", "departed"), 2: ("Legal", "active")}
    assert upsert_snapshot(None, new).count() == 1


def test_refresh_in_any_split_equals_rebuild(spark, tmp_path):
    emp = frame(spark, "employees", [employee(i) for i in range(1, 5)] + [employee(1)])
    surveys = [survey(i % 4 + 1, w, (i + w) % 3 != 0, response_id=100 * w + i)
               for i in range(8) for w in range(1, 4)]
    surveys.append(survey(2, 4, None, response_id=999))
    reviews = [review(i % 4 + 1, dt.date(2024 + i % 2, 6, 30), "Outstanding" if i % 2 else
                      "Meets Expectations", i) for i in range(10)]
    reviews.append(review(3, None, None, 50))
    eng, perf = frame(spark, "engagement", surveys), frame(spark, "performance", reviews)
    want = [tuple(r) for r in enrich_employees(emp, eng.dropDuplicates(["response_id"]), perf)
            .collect()]
    store = EnrichedStore(spark, str(tmp_path / "s"))
    store.build(emp, frame(spark, "engagement", surveys[:5]), frame(spark, "performance", []))
    store.refresh(frame(spark, "engagement", surveys[12:]),
                  frame(spark, "performance", reviews[5:]))
    store.refresh(frame(spark, "engagement", surveys[3:14]),    # overlaps both sides
                  frame(spark, "performance", reviews[:6]))
    got = store.refresh(frame(spark, "engagement", surveys[3:14]),
                        frame(spark, "performance", reviews[:6])).enriched.collect()
    assert_same_rows(got, want)


def test_build_and_refresh_read_their_input_once(spark, tmp_path):
    sc = spark.sparkContext

    def counted(table, rows):
        seen = sc.accumulator(0)

        def count(row):
            seen.add(1)
            return row
        return seen, spark.createDataFrame(sc.parallelize(rows, 2).map(count), S.SCHEMAS[table])

    store = EnrichedStore(spark, str(tmp_path / "s"))
    for load in (lambda *new: store.build(frame(spark, "employees", [employee(1), employee(2)]), *new),
                 store.refresh):
        surveys, engagement = counted("engagement", [survey(i % 3, i, True, response_id=i) for i in range(9)])
        reviews, performance = counted("performance", [review(1, None, "Outstanding", i) for i in range(4)])
        load(engagement, performance)
        assert (surveys.value, reviews.value) == (9, 4)


def test_refresh_leaves_employees_outside_the_batch_as_stored(spark, tmp_path):
    staff = [employee(i) for i in (1, 2, 2, 3, 4)] + [employee(None)]
    surveys = [survey(1, 1, True, response_id=1), survey(1, 2, False, response_id=2),
               survey(2, 1, False, response_id=3), survey(3, 1, None, response_id=4),
               survey(None, 1, True, response_id=5)]
    store = EnrichedStore(spark, str(tmp_path / "s"))
    store.build(frame(spark, "employees", staff), frame(spark, "engagement", surveys),
                frame(spark, "performance", [review(1, dt.date(2024, 6, 30), "Outstanding", 1)]))
    batch = [*surveys, survey(2, 2, True, response_id=6), survey(2, 2, True, response_id=6),
             survey(None, 2, False, response_id=7), survey(9, 2, True, response_id=8)]
    reviews = [review(3, None, None, 2), review(None, None, "Outstanding", 3)]
    got = store.refresh(frame(spark, "engagement", batch), frame(spark, "performance", reviews),
                        threshold=0.9).enriched
    assert_same_rows(got.select("employee_id", "survey_response_rate", "low_responder",
                                "performance_rating").collect(),
                     [(1, 0.5, False, "Outstanding"), (2, 0.5, True, None), (2, 0.5, True, None),
                      (3, None, False, None), (4, None, False, None), (None, None, False, None)])


def test_dashboard_bundle_writes_every_table_or_nothing(spark, sf_small, tmp_path):
    tables = load_hr_tables(spark, sf_small)
    root = str(tmp_path / "bundle")
    out = {r.table_name: r.n_rows for r in
           department_dashboard_bundle(tables, ["Legal", "Sales"], root).collect()}
    assert len(out) == 12 and out["attrition_by_rating"] == 5 and out["kpi_summary"] == 1
    for name, n in out.items():
        assert spark.read.parquet(os.path.join(root, name)).count() == n
    depts = {r.department for r in spark.read.parquet(os.path.join(root,
                                                                   "attrition_by_department"))
             .collect()}
    assert depts == {"Legal", "Sales"}
    empty_root = str(tmp_path / "none")
    assert department_dashboard_bundle(tables, ["No Such Department"], empty_root).count() == 0
    assert not os.path.exists(empty_root)


def test_bundle_baseline_is_the_selection(spark, tmp_path):
    tables = HrTables(
        frame(spark, "employees", [employee(1, "Sales", "departed"), employee(2, "Sales"),
                                   employee(3, "Legal", "departed")]),
        frame(spark, "attrition_log", [exit_row(1), exit_row(3)]),
        frame(spark, "engagement", [survey(1, 1, True)]),
        frame(spark, "performance", [review(1, dt.date(2024, 6, 30), "Outstanding", 1)]))
    root = str(tmp_path / "b")
    department_dashboard_bundle(tables, ["Sales"], root)
    row = spark.read.parquet(os.path.join(root, "attrition_by_department")).first()
    assert (row.department, row.attrition_pct, row.overall_pct) == ("Sales", 50.0, 50.0)
    kpi = spark.read.parquet(os.path.join(root, "kpi_summary")).first()
    assert kpi.regrettable_pct == 100.0 and kpi.active_headcount == 1


def test_bundle_figures_equal_row_level_scoping(spark, odd_dir, tmp_path):
    from staffscope.operators import aggregates as agg
    from staffscope.operators.joins import scope_workforce
    tables = load_hr_tables(spark, odd_dir)
    root = str(tmp_path / "odd")
    department_dashboard_bundle(tables, ["Legal", "Sales"], root)
    scoped = scope_workforce(tables, ["Legal", "Sales"])
    expected = {"kpi_summary": agg.kpi_summary(scoped.employees, scoped.attrition_log),
                "exit_characteristics": agg.exit_characteristics(scoped.attrition_log),
                "engagement_trend": agg.engagement_trend(scoped.engagement)}
    for name, df in expected.items():
        assert_same_rows(spark.read.parquet(os.path.join(root, name)).collect(),
                         [tuple(r) for r in df.collect()])


def test_enriched_store_resumes_from_storage(spark, tmp_path):
    emp = frame(spark, "employees", [employee(1), employee(2)])
    root = str(tmp_path / "store")
    first = EnrichedStore(spark, root)
    first.build(emp, frame(spark, "engagement", [survey(1, 1, True, response_id=1)]),
                frame(spark, "performance", []))
    again = EnrichedStore(spark, root)          # a new driver finds version 0
    assert again.version == 0
    state = again.refresh(frame(spark, "engagement", [survey(1, 2, False, response_id=2)]),
                          frame(spark, "performance", []))
    rates = {r.employee_id: r.survey_response_rate for r in state.enriched.collect()}
    assert rates == {1: 0.5, 2: None}


def test_load_workforce_reuses_a_stored_enrichment(spark, sf_small, tmp_path):
    from staffscope.plans.reports import load_workforce
    wf = load_workforce(spark, sf_small, str(tmp_path / "employees"))
    assert wf.employees.columns[-3:] == ["survey_response_rate", "low_responder",
                                         "performance_rating"]
    assert wf.employees.count() == load_hr_tables(spark, sf_small).employees.count()
    assert "FileScan parquet" in wf.employees._jdf.queryExecution().executedPlan().toString()
    again = load_workforce(spark, sf_small, str(tmp_path / "employees"))
    assert again.employees.inputFiles() == wf.employees.inputFiles()


def test_quality_reports_cover_columns_that_are_not_declared(spark, tmp_path):
    from pyspark.sql import functions as F

    from staffscope import schema as S
    from staffscope.plans.quality import run_hr_data_quality_report, run_table_shapes
    for table in S.HR_TABLES:
        rows = [employee(1)] if table == "employees" else []
        (frame(spark, table, rows).withColumn("extra", F.lit(None).cast("string"))
         .write.parquet(str(tmp_path / f"{table}.parquet")))
    shapes = {r.table_name: r.n_columns for r in run_table_shapes(spark, str(tmp_path)).collect()}
    assert shapes["employees"] == len(S.EMPLOYEE_FIELDS) + 1
    report = run_hr_data_quality_report(spark, str(tmp_path))
    assert report.where("check = 'nulls' AND column_name = 'extra' AND value = 1").count() == 1
