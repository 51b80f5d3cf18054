"""What was known about each leaver on the day they left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_true
from staffscope.sources.tables import HrTables, load_hr_tables

LOG_COLUMNS = ["employee_id", "exit_date", "exit_type", "pathway", "regrettable_flag", "logged_at"]


def latest_as_of(moments: DataFrame, events: DataFrame, at: str, order: Column,
                 columns: list[str]) -> DataFrame:
    """For each (employee_id, exit_date), ``columns`` of the last event on or before that day.

    Events of one day are first reduced to the greatest by ``order``, so an id
    with very many events brings at most one per day to the join. Events
    without an id or a date are never found.
    """
    daily = (events.where(F.col("employee_id").isNotNull() & F.col(at).isNotNull())
             .groupBy("employee_id", at).agg(F.max_by(F.struct(*columns), order).alias("state")))
    return (moments.join(daily, "employee_id").where(F.col(at) <= F.col("exit_date"))
            .groupBy("employee_id", "exit_date").agg(F.max_by("state", at).alias("state"))
            .select("employee_id", "exit_date", "state.*"))


def pay_as_of(moments: DataFrame, employees: DataFrame) -> DataFrame:
    """Pay in the last extract up to each exit date, or in the first one after it."""
    extracts = employees.select("employee_id", "extracted_at", "compa_ratio", "base_salary").dropDuplicates(
        ["employee_id", "extracted_at"])
    in_time = F.to_date("extracted_at") <= F.col("exit_date")
    age = F.unix_micros("extracted_at")
    best = F.max_by(F.struct("compa_ratio", "base_salary"), F.struct(in_time, F.when(in_time, age).otherwise(-age)))
    return (moments.join(extracts, "employee_id").groupBy("employee_id", "exit_date").agg(best.alias("state"))
            .select("employee_id", "exit_date", "state.*"))


def leaver_state_at_exit(tables: HrTables) -> DataFrame:
    """Every logged exit with the leaver's last review, pay and survey answers up to that day.

    Copies of a log row count once. Without an employee id or exit date, or
    where nothing is found, the state is NULL.
    """
    log = tables.attrition_log.distinct().select(*LOG_COLUMNS)
    moments = log.select("employee_id", "exit_date").where(
        F.col("employee_id").isNotNull() & F.col("exit_date").isNotNull()).distinct()
    reviews = latest_as_of(moments, tables.performance, "review_date", F.col("review_seq"),
                           ["review_date", "performance_rating"])
    answers = latest_as_of(moments, tables.engagement.where(is_true("response_flag")), "survey_date",
                           F.col("response_id"), ["survey_date", *S.SCORE_COLUMNS])
    for state in (reviews, pay_as_of(moments, tables.employees), answers):
        log = log.join(state, ["employee_id", "exit_date"], "left")
    return log.select(*LOG_COLUMNS, "review_date", "performance_rating", "compa_ratio", "base_salary",
                      "survey_date", *S.SCORE_COLUMNS)


def run_leaver_state_at_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaver's rating, pay and last survey answers as they stood on the exit date."""
    return leaver_state_at_exit(load_hr_tables(spark, data_dir))


_SCORES = ", ".join(S.SCORE_COLUMNS)
LEAVER_STATE_AT_EXIT_SQL = f"""
WITH log AS (SELECT *, row_number() OVER () AS exit_no FROM (SELECT DISTINCT * FROM attrition_log)),
r AS (SELECT exit_no, review_date, performance_rating, row_number() OVER (
        PARTITION BY exit_no ORDER BY review_date DESC, review_seq DESC) AS rn
      FROM log JOIN performance p ON p.employee_id = log.employee_id AND review_date <= log.exit_date),
p AS (SELECT exit_no, compa_ratio, base_salary, row_number() OVER (
        PARTITION BY exit_no ORDER BY extracted_at::DATE <= log.exit_date DESC,
          CASE WHEN extracted_at::DATE <= log.exit_date THEN -epoch_us(extracted_at) ELSE epoch_us(extracted_at) END) AS rn
      FROM log JOIN employees e ON e.employee_id = log.employee_id WHERE log.exit_date IS NOT NULL),
a AS (SELECT exit_no, survey_date, {_SCORES}, row_number() OVER (
        PARTITION BY exit_no ORDER BY survey_date DESC, response_id DESC) AS rn
      FROM log JOIN engagement g ON g.employee_id = log.employee_id AND survey_date <= log.exit_date
      WHERE response_flag)
SELECT employee_id, exit_date, exit_type, pathway, regrettable_flag, logged_at, review_date,
       performance_rating, compa_ratio, base_salary, survey_date, {_SCORES}
FROM log LEFT JOIN r ON r.exit_no = log.exit_no AND r.rn = 1
LEFT JOIN p ON p.exit_no = log.exit_no AND p.rn = 1
LEFT JOIN a ON a.exit_no = log.exit_no AND a.rn = 1
"""
