"""Whole teams below each manager: who leaves, and how managers are rated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import is_departed, is_true, percent, ratio
from staffscope.operators.enrich import newest_extract
from staffscope.session import job_folder
from staffscope.sources.sinks import write_table
from staffscope.sources.tables import read_stored, read_table


def reporting_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (manager_id, employee_id); nobody reports to themselves."""
    return lines.where(F.col("manager_id") != F.col("employee_id")).select(
        "manager_id", "employee_id").distinct()


def whole_teams(pairs: DataFrame, folder: str) -> DataFrame:
    """(manager_id, employee_id) for everybody below a manager, on any level.

    Every round joins the pairs found so far with themselves, which doubles
    the number of levels covered; loops end when a round adds nothing. Rounds
    are written below ``folder``.
    """
    spark = pairs.sparkSession
    found, before, turn = pairs, -1, 0
    while True:
        found = spark.read.parquet(write_table(found, os.path.join(folder, f"round={turn}")))
        now = found.count()
        if now == before:
            return found.where(F.col("manager_id") != F.col("employee_id"))
        upper = found.select("manager_id", F.col("employee_id").alias("_between"))
        lower = found.select(F.col("manager_id").alias("_between"), "employee_id")
        deeper = upper.join(lower, "_between").select("manager_id", "employee_id")
        found, before, turn = found.unionByName(deeper).distinct(), now, turn + 1


def manager_team_rollup(lines: DataFrame, employees: DataFrame, engagement: DataFrame,
                        folder: str) -> DataFrame:
    """Attrition and manager-effectiveness scores of each manager's whole team.

    Team members are counted once however many lines lead to them. Scores are
    means over answered surveys, of direct reports and of the whole team.
    """
    pairs = reporting_pairs(lines)
    direct = pairs.withColumn("_direct", F.lit(True))
    known = newest_extract(employees.select("employee_id", "extracted_at", "status")).select(
        "employee_id", is_departed().alias("_departed"))
    scores = (engagement.where(is_true("response_flag") & F.col("employee_id").isNotNull())
              .groupBy("employee_id").agg(F.sum("manager_effectiveness").alias("_sum"),
                                          F.count("manager_effectiveness").alias("_n")))
    members = (whole_teams(pairs, folder).join(direct, ["manager_id", "employee_id"], "left")
               .join(known, "employee_id", "left").join(scores, "employee_id", "left"))
    direct_only = lambda c: F.sum(F.when(F.col("_direct"), F.col(c)))
    return (members.groupBy("manager_id")
            .agg(F.count("_direct").alias("n_direct"), F.count(F.lit(1)).alias("n_team"),
                 F.count("_departed").alias("n_known"),
                 F.count_if(is_true("_departed")).alias("n_departed"),
                 ratio(direct_only("_sum"), direct_only("_n")).alias("direct_score"),
                 ratio(F.sum("_sum"), F.sum("_n")).alias("team_score"))
            .select("manager_id", "n_direct", "n_team", "n_known", "n_departed",
                    percent("n_departed", "n_known").alias("attrition_pct"),
                    "direct_score", "team_score"))


def run_manager_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition and manager scores rolled up to every manager's whole team."""
    return manager_team_rollup(
        read_stored(spark, data_dir, "reporting_lines"), read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "engagement"), job_folder(spark, "manager_teams"))


MANAGER_TEAM_ROLLUP_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT manager_id AS m, employee_id AS e FROM reporting_lines
                     WHERE manager_id <> employee_id),
t(m, e) AS (SELECT m, e FROM l UNION SELECT t.m, l.e FROM t JOIN l ON l.m = t.e),
c AS (SELECT employee_id AS e, arg_max(COALESCE(status, ''), extracted_at) = 'departed' AS gone
      FROM employees GROUP BY 1),
s AS (SELECT employee_id AS e, sum(manager_effectiveness) AS total, count(manager_effectiveness) AS n
      FROM engagement WHERE response_flag GROUP BY 1)
SELECT m AS manager_id, count(l.e)::BIGINT AS n_direct, count(*)::BIGINT AS n_team,
       count(gone)::BIGINT AS n_known, count_if(gone)::BIGINT AS n_departed,
       (100 * count_if(gone) / NULLIF(count(gone), 0))::DOUBLE AS attrition_pct,
       sum(total) FILTER (l.e IS NOT NULL) / NULLIF(sum(n) FILTER (l.e IS NOT NULL), 0),
       sum(total) / NULLIF(sum(n), 0)
FROM t LEFT JOIN l USING (m, e) LEFT JOIN c USING (e) LEFT JOIN s USING (e)
WHERE m <> e GROUP BY m
"""
