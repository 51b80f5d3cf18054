"""Exit log reports: what kind of exits, when, and from which departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import as_label, is_true, percent
from staffscope.operators import aggregates as agg
from staffscope.operators.joins import department_membership
from staffscope.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attrition_log")


def run_regrettable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of exit log rows flagged regrettable."""
    return agg.regrettable_share(_log(spark, data_dir))


REGRETTABLE_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100 * count_if(regrettable_flag) / NULLIF(count(regrettable_flag), 0)
       END::DOUBLE AS regrettable_pct
FROM attrition_log
"""


def run_exit_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of exit type, pathway and regrettable flag, 'nan' for missing."""
    return agg.exit_characteristics(_log(spark, data_dir))


EXIT_CHARACTERISTICS_SQL = """
SELECT field, value, count(*)::BIGINT AS n FROM (
  SELECT 'exit_type' AS field, COALESCE(exit_type, 'nan') AS value FROM attrition_log
  UNION ALL
  SELECT 'pathway', COALESCE(pathway, 'nan') FROM attrition_log
  UNION ALL
  SELECT 'regrettable_flag', CASE WHEN regrettable_flag THEN 'True'
                                  WHEN NOT regrettable_flag THEN 'False' ELSE 'nan' END
  FROM attrition_log)
GROUP BY field, value
"""


def exit_type_counts(attrition_log: DataFrame) -> DataFrame:
    """Frequency of each non-null exit type, most frequent first."""
    counts = agg.value_counts(attrition_log, "exit_type")
    return agg.rank_positions(counts, F.col("n").desc(), F.col("exit_type"))


def run_exit_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each exit type, most frequent first."""
    return exit_type_counts(_log(spark, data_dir)).orderBy("position")


EXIT_TYPE_COUNTS_SQL = """
SELECT exit_type, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, exit_type))::INTEGER AS position
FROM attrition_log WHERE exit_type IS NOT NULL GROUP BY exit_type
"""


def run_exits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged exits per calendar month of exit and exit type."""
    log = _log(spark, data_dir)
    return (log.where(F.col("exit_date").isNotNull() & F.col("exit_type").isNotNull())
            .groupBy(F.trunc("exit_date", "month").alias("month"), "exit_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(is_true("regrettable_flag")).alias("n_regrettable")))


EXITS_BY_MONTH_SQL = """
SELECT date_trunc('month', exit_date)::DATE AS month, exit_type, count(*)::BIGINT AS n,
       count_if(regrettable_flag)::BIGINT AS n_regrettable
FROM attrition_log WHERE exit_date IS NOT NULL AND exit_type IS NOT NULL
GROUP BY 1, 2
"""


def exit_mix_by_department(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """Exit type and pathway counts per department ('nan' for missing)."""
    per_id = (attrition_log.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id", as_label("exit_type").alias("exit_type"),
                       as_label("pathway").alias("pathway"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_id.join(department_membership(employees), "employee_id", "inner")
            .groupBy("department", "exit_type", "pathway")
            .agg(F.sum("_rows").cast("long").alias("n")))


def run_exit_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit type and pathway counts per department."""
    return exit_mix_by_department(read_table(spark, data_dir, "employees"),
                                  _log(spark, data_dir))


EXIT_MIX_BY_DEPARTMENT_SQL = """
WITH m AS (SELECT DISTINCT employee_id, department FROM employees
           WHERE employee_id IS NOT NULL AND department IS NOT NULL)
SELECT m.department, COALESCE(a.exit_type, 'nan') AS exit_type,
       COALESCE(a.pathway, 'nan') AS pathway, count(*)::BIGINT AS n
FROM attrition_log a JOIN m ON a.employee_id = m.employee_id
GROUP BY 1, 2, 3
"""


def regrettable_exits_by_cohort(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """Exit log rows, regrettable share and pull share per acquisition cohort.

    Log rows reach a cohort through distinct (employee_id, cohort) pairs;
    they are counted per employee before that join.
    """
    per_id = (attrition_log.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.count("regrettable_flag").alias("_flagged"),
                   F.count_if(is_true("regrettable_flag")).alias("_regrettable"),
                   F.count("pathway").alias("_with_pathway"),
                   F.count_if(F.col("pathway") == "pull").alias("_pull")))
    cohorts = (employees.where(F.col("employee_id").isNotNull()
                               & F.col("legacy_entity_code").isNotNull())
               .select("employee_id", "legacy_entity_code").distinct())
    sums = (per_id.join(cohorts, "employee_id", "inner")
            .groupBy("legacy_entity_code")
            .agg(*[F.sum(c).alias(c) for c in
                   ("_rows", "_flagged", "_regrettable", "_with_pathway", "_pull")]))
    return sums.select(
        "legacy_entity_code", F.col("_rows").cast("long").alias("n_log_rows"),
        percent("_regrettable", "_flagged").alias("regrettable_pct"),
        percent("_pull", "_with_pathway").alias("pull_pct"))


def run_regrettable_exits_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the exits from acquired cohorts the ones the firm regrets?"""
    return regrettable_exits_by_cohort(read_table(spark, data_dir, "employees"),
                                       _log(spark, data_dir))


REGRETTABLE_EXITS_BY_COHORT_SQL = """
WITH m AS (SELECT DISTINCT employee_id, legacy_entity_code FROM employees
           WHERE employee_id IS NOT NULL AND legacy_entity_code IS NOT NULL)
SELECT m.legacy_entity_code, count(*)::BIGINT AS n_log_rows,
       (100 * count_if(a.regrettable_flag) / NULLIF(count(a.regrettable_flag), 0))::DOUBLE
         AS regrettable_pct,
       (100 * count_if(a.pathway = 'pull') / NULLIF(count(a.pathway), 0))::DOUBLE AS pull_pct
FROM attrition_log a JOIN m ON a.employee_id = m.employee_id
GROUP BY 1
"""
