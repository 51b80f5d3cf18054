"""Small hand-built HR tables for the behavioural tests.

The names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from staffscope import schema as S

D = dt.date
TS = dt.datetime(2025, 6, 30, 12, 0, 0)


def employee(eid, department="Sales", status="active", *, cohort="Origin", level=2,
             tenure=24, compa=1.0, hipo=False, extracted=TS, name="Test Person"):
    return (eid, name, department, cohort, level, status, D(2020, 1, 1), None, tenure,
            compa, hipo, 50000.0, extracted)


def survey(eid, wave, answered, scores=(3.0,) * 8, response_id=None):
    return (eid, D(2024, 3, 31), wave, answered, *scores, None, TS,
            response_id if response_id is not None else hash((eid, wave)) % 10**9)


def review(eid, date, rating, seq, promoted=False):
    return (eid, date, rating, promoted, seq)


def exit_row(eid, exit_type="voluntary", pathway="pull", regrettable=True):
    return (eid, D(2024, 5, 1), exit_type, pathway, regrettable, None, TS)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[table])
