"""The CSV drop reader against Python's csv module on the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from staffscope import schema as S
from staffscope.plans.ingest import ingest_drop
from staffscope.sources import csv_drop
from staffscope.sources.tables import read_table
from tests.compare import assert_same_rows

NULLS = set(S.NULL_TOKENS)


def _convert(text, dtype):
    if text is None or text in NULLS:
        return True, None
    name = dtype.simpleString()
    if name in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text):
            return False, None
        return True, int(text.split(".")[0])
    if name == "double":
        try:
            return True, float(text)
        except ValueError:
            return False, None
    if name == "boolean":
        if text.lower() in ("true", "false"):
            return True, text.lower() == "true"
        return False, None
    if name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    return True, text


def brute_force(lines: list[tuple[str, int, str]], table: str):
    """Typed good rows and per-file counts, parsed line by line with csv."""
    files = {}
    for name, no, line in lines:
        files.setdefault(name, {})[no] = line
    rows, counts = [], {}
    for name, by_no in files.items():
        kind = name.rsplit("/", 1)[-1]
        header = next(csv.reader([by_no[1].lstrip("﻿")])) if 1 in by_no else []
        n_data = sum(1 for no in by_no if no > 1)
        loaded = 0
        for no in sorted(k for k in by_no if k > 1):
            line = by_no[no]
            fields = next(csv.reader([line])) if line else [""]
            quoted_ok = all('"' not in f or re.fullmatch(r'"(?:[^"]|"")*"', f)
                            for f in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line))
            if len(fields) != len(header) or not quoted_ok:
                continue
            if kind != f"{table}.csv":
                continue
            values, ok = [], True
            for col in S.CSV_DROP_COLUMNS[table]:
                text = fields[header.index(col)] if col in header else None
                good, value = _convert(text, S.field_type(table, col))
                ok &= good
                values.append(value)
            if ok:
                rows.append(tuple(values))
                loaded += 1
        if kind == f"{table}.csv":
            counts[name] = (n_data, loaded)
    return rows, counts


# Made-up lines for the test: names, ids and values are invented.
HANDMADE = [
    ("d1/employees.csv", 1, "﻿status,employee_id,department,role_level,full_name,extra,"
                            "hire_date,hipo_flag,compa_ratio,tenure_months"),
    ("d1/employees.csv", 2, 'active,7,Sales,4.0,"Doe, Jane",x,2021-02-03,TRUE,0.9,12.0'),
    ("d1/employees.csv", 3, 'departed,8,Legal,3,"Quote ""Q"" Person",y,NA,false,n/a,7'),
    ("d1/employees.csv", 4, "active,9,Sales,2,Short"),                       # truncated
    ("d1/employees.csv", 5, ""),                                             # empty line
    ("d1/employees.csv", 6, "active,10,Sales,2,P,x,2024-02-30,True,1.0,3"),   # bad date
    ("d1/employees.csv", 7, "active,11,Sales,2,P,x,31/12/2023,True,1.0,3"),   # bad date
    ("d1/employees.csv", 8, "active,12,Sales,2.5,P,x,2020-01-01,True,1.0,3"),  # bad int
    ("d1/employees.csv", 9, "active,13,Sales,2,P,x,2020-01-01,True,1.0,3,9"),  # extra field
    ("d1/employees.csv", 10, 'active,14, Sales ,2,"un"closed,x,2020-01-01,maybe,1.0,3'),
    ("d1/employees.csv", 11, "None,,#N/A,<NA>,NULL,,,nan,NaN,-nan"),
    ("d2/employees.csv", 1, "employee_id,full_name"),
    ("d2/employees.csv", 2, "21,Only Name"),
    ("d2/performance.csv", 1, "performance_rating,employee_id,review_date,promotion_flag"),
    ("d2/performance.csv", 2, "Outstanding,21,2025-06-30,False"),
]


def test_handmade_lines_match_brute_force(spark):
    raw = spark.createDataFrame(HANDMADE, S.SCHEMAS[S.RAW_CSV_LINES])
    for table in (S.EMPLOYEES, S.PERFORMANCE):
        want, _ = brute_force(HANDMADE, table)
        got = csv_drop.scan_table(raw, table).collect()
        assert_same_rows(got, want)
    names = {r.full_name for r in csv_drop.scan_table(raw, S.EMPLOYEES).collect()}
    assert names == {"Doe, Jane", 'Quote "Q" Person', None, "Only Name"}


@pytest.mark.parametrize("table", list(S.HR_TABLES))
def test_delivered_drops_match_brute_force(spark, sf_small, odd_dir, table):
    for folder in (sf_small, odd_dir):
        raw = read_table(spark, folder, S.RAW_CSV_LINES)
        lines = [tuple(r) for r in raw.collect()]
        want, _ = brute_force(lines, table)
        assert_same_rows(csv_drop.scan_table(raw, table).collect(), want)


def test_ingest_counts_and_rerun_replaces(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, S.RAW_CSV_LINES)
    lines = [tuple(r) for r in raw.collect()]
    target = str(tmp_path / "ingest")
    first = {r.file_name: tuple(r)[1:] for r in ingest_drop(raw, target).collect()}
    for table in S.HR_TABLES:
        _, counts = brute_force(lines, table)
        for name, (n_data, loaded) in counts.items():
            assert first[name] == (n_data, loaded, n_data - loaded)
    before = {t: spark.read.parquet(f"{target}/{t}.parquet").count() for t in S.HR_TABLES}
    ingest_drop(raw, target)
    after = {t: spark.read.parquet(f"{target}/{t}.parquet").count() for t in S.HR_TABLES}
    assert before == after
    bad = spark.read.parquet(f"{target}/quarantine.parquet")
    assert bad.count() == sum(v[2] for v in first.values())
    assert bad.where("reason IS NULL").count() == 0


def test_csv_folder_round_trip_and_reports(spark, sf_small, tmp_path):
    """Lines written out as CSV files read back exactly, and reports run on the load."""
    from staffscope.plans.attrition import run_attrition_by_department
    from staffscope.plans.ingest import ingest_csv_folders
    from staffscope.sources.csv_files import read_csv_lines
    raw = read_table(spark, sf_small, S.RAW_CSV_LINES)
    rows = [tuple(r) for r in raw.collect()]
    folders = set()
    for name in {r[0] for r in rows}:
        drop, file = name.rsplit("/", 1)
        folder = tmp_path / "drops" / drop
        folder.mkdir(parents=True, exist_ok=True)
        folders.add(str(folder))
        lines = [r[2] for r in sorted((r for r in rows if r[0] == name), key=lambda r: r[1])]
        (folder / file).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = read_csv_lines(spark, sorted(folders)).collect()
    # The text reader drops a byte-order mark at the start of a file.
    want = [(n, no, line[1:] if no == 1 and line.startswith("\ufeff") else line)
            for n, no, line in rows]
    assert_same_rows(got, want)
    target = str(tmp_path / "tables")
    ingest_csv_folders(spark, sorted(folders), target)
    report = run_attrition_by_department(spark, target).collect()
    assert report and all(0 <= r.attrition_pct <= 100 for r in report)


def test_line_numbers_hold_when_a_file_spans_many_tasks(spark, tmp_path):
    from staffscope.sources.csv_files import read_csv_lines
    folder = tmp_path / "d1"
    folder.mkdir()
    lines = ["employee_id,full_name"] + [f"{i},{'x' * (i % 37)}" for i in range(5000)]
    (folder / "employees.csv").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_csv_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {r.line_no: r.line for r in rows}
    assert got == {i + 1: line for i, line in enumerate(lines)}
    assert {r.file_name for r in rows} == {"d1/employees.csv"}
