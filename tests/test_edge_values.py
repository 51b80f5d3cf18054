"""Results worked out by hand for values at the edge of what the tables hold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffscope import schema as S
from staffscope.functions.columns import fixed
from staffscope.plans import attrition, engagement
from staffscope.sources.csv_drop import _typed
from staffscope.sources.tables import conform
from staffscope.streaming import jobs


def test_large_ratio_has_no_thousands_separator(spark):
    df = spark.createDataFrame([(1234.56,), (0.25,), (None,)], "v double")
    assert [r[0] for r in df.select(fixed("v", 1, "x")).collect()] == ["1234.6x", "0.2x", "nanx"]


def test_number_with_type_suffix_fails_its_type(spark):
    df = spark.createDataFrame([("0.9f",), ("0.9d",), ("0.9",), ("-1e-3",), (".5",), ("7",)], "v string")
    assert [r[0] for r in df.select(_typed(F.col("v"), T.DoubleType())).collect()] == [
        None, None, 0.9, -0.001, 0.5, 7.0]


def test_negative_tenure_is_under_a_year(spark):
    rows = spark.createDataFrame([(-3, "departed"), (5, "active"), (12, "active"), (None, "active")],
                                 "tenure_months int, status string")
    got = attrition.attrition_by_tenure_band(conform(rows, S.EMPLOYEES)).collect()
    assert [(r.tenure_band, r.n_employees, r.n_departed) for r in got][:2] == [("<1y", 2, 1), ("1-2y", 1, 0)]


def test_unanswered_wave_has_a_row(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 1, True), (2, 1, False), (1, 2, False), (1, 2, None)],
                                 "employee_id long, wave_number int, response_flag boolean")
    conform(rows, S.ENGAGEMENT).write.parquet(os.path.join(scratch_dir, "engagement.parquet"))
    got = engagement.run_approx_distinct_respondents_by_wave(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1.0), (2, 0, 0.0)]


def test_stream_reads_a_folder_that_spark_wrote(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "voluntary"), (2, "voluntary")], "employee_id long, exit_type string")
    conform(rows, S.ATTRITION_LOG).repartition(2).write.parquet(
        os.path.join(scratch_dir, "attrition_log.parquet"))
    got = jobs.run_stream_exit_characteristics(spark, scratch_dir).where("value = 'voluntary'").collect()
    assert [r.asDict()["value"] for r in got] == ["voluntary"] and 2 in tuple(got[0])
