"""Workforce reports: selections, headcount, tenure and the headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import (
    fixed, is_active, is_true, percent, tenure_years, thousands,
)
from staffscope.operators import aggregates as agg
from staffscope.operators.distributions import histogram
from staffscope.operators.filters import (
    filter_departments, filter_segment, non_null_values, segment_is_empty,
)
from staffscope.operators.joins import department_membership
from staffscope.sources.tables import read_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attrition_log")


# --- selections -------------------------------------------------------------

def run_filter_departments(spark: SparkSession, data_dir: str,
                           departments=("Risk & Compliance", "Technology")) -> DataFrame:
    """Employees of a list of departments (exact match); empty keeps all."""
    return filter_departments(_employees(spark, data_dir), list(departments))


FILTER_DEPARTMENTS_SQL = """
SELECT * FROM employees WHERE department IN ('Risk & Compliance', 'Technology')
"""


def run_filter_segment(spark: SparkSession, data_dir: str,
                       department: str = "Risk & Compliance", role_level: int = 4) -> DataFrame:
    """Employees of one department at one role level."""
    return filter_segment(_employees(spark, data_dir),
                          department=department, role_level=role_level)


FILTER_SEGMENT_SQL = """
SELECT * FROM employees WHERE department = 'Risk & Compliance' AND role_level = 4
"""


def run_segment_is_empty(spark: SparkSession, data_dir: str,
                         departments=("Legal",), role_level: int = 6) -> DataFrame:
    """Whether a department selection has any employee at one role level."""
    selection = filter_segment(filter_departments(_employees(spark, data_dir),
                                                  list(departments)),
                               role_level=role_level)
    return segment_is_empty(selection)


SEGMENT_IS_EMPTY_SQL = """
SELECT count(*) = 0 AS is_empty, count(*)::BIGINT AS n_rows
FROM employees WHERE department IN ('Legal') AND role_level = 6
"""


def run_non_null_compa_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compa-ratio values that are present, as fed to the pay distribution."""
    return non_null_values(_employees(spark, data_dir), "compa_ratio")


NON_NULL_COMPA_RATIOS_SQL = """
SELECT compa_ratio FROM employees WHERE compa_ratio IS NOT NULL
"""


# --- headcount and tenure ---------------------------------------------------

def headcount_by_department(employees: DataFrame) -> DataFrame:
    """Rows per non-null department, leavers included; position 1 = smallest."""
    counts = (agg.value_counts(employees, "department")
              .withColumnRenamed("n", "n_employees"))
    return agg.rank_positions(counts, F.col("n_employees"), F.col("department"))


def run_headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per department, leavers included, smallest first."""
    return headcount_by_department(_employees(spark, data_dir)).orderBy("position")


HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT department, count(*)::BIGINT AS n_employees,
       (row_number() OVER (ORDER BY count(*), department))::INTEGER AS position
FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def run_department_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct department names, the choices offered for selection."""
    return agg.distinct_values(_employees(spark, data_dir), "department").orderBy("position")


DEPARTMENT_LIST_SQL = """
SELECT department,
       (row_number() OVER (ORDER BY department COLLATE "binary"))::INTEGER AS position
FROM (SELECT DISTINCT department FROM employees WHERE department IS NOT NULL)
"""


def tenure_histogram(employees: DataFrame, bins: int = 30) -> DataFrame:
    """Tenure in years as equal-width bins from the minimum to the maximum."""
    return histogram(employees, "tenure_months", bins=bins, divisor=12.0)


def run_tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in years as thirty equal-width bins, empty bins kept."""
    return tenure_histogram(_employees(spark, data_dir)).orderBy("bin")


TENURE_HISTOGRAM_SQL = """
WITH v AS (SELECT tenure_months::BIGINT AS x FROM employees WHERE tenure_months IS NOT NULL),
r AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 6 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 6 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
c AS (SELECT least(floor((x - lo) * 30 / (hi - lo)), 29)::INTEGER AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin,
       (lo + g.bin * (hi - lo) / 30) / 12 AS lower_years,
       (lo + (g.bin + 1) * (hi - lo) / 30) / 12 AS upper_years,
       COALESCE(c.n, 0)::BIGINT AS n
FROM b, range(30) AS g(bin) LEFT JOIN c ON c.bin = g.bin
"""


def tenure_by_department(employees: DataFrame) -> DataFrame:
    """Tenure in years as thirty equal-width bins, empty bins kept."""
    return (employees.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 F.count("tenure_months").alias("n_with_tenure"),
                 F.avg(tenure_years()).alias("avg_tenure_years")))


def run_tenure_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean tenure per department, leavers included."""
    return tenure_by_department(_employees(spark, data_dir))


TENURE_BY_DEPARTMENT_SQL = """
SELECT department, count(*)::BIGINT AS n_employees, count(tenure_months)::BIGINT AS n_with_tenure,
       avg(tenure_months / 12) AS avg_tenure_years
FROM employees WHERE department IS NOT NULL GROUP BY department
"""


# --- headline figures -------------------------------------------------------

def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with status exactly 'active' and exactly 'departed'."""
    return agg.status_counts(_employees(spark, data_dir))


STATUS_COUNTS_SQL = """
SELECT count_if(status = 'active')::BIGINT AS n_active,
       count_if(status = 'departed')::BIGINT AS n_departed
FROM employees
"""


def run_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tenure in years and mean compa-ratio over all rows, leavers included."""
    return agg.column_means(_employees(spark, data_dir))


COLUMN_MEANS_SQL = """
SELECT avg(tenure_months / 12) AS avg_tenure_years, avg(compa_ratio) AS avg_compa_ratio
FROM employees
"""


def run_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount, attrition, tenure, regrettable share and compa-ratio."""
    return agg.kpi_summary(_employees(spark, data_dir), _log(spark, data_dir))


KPI_SUMMARY_SQL = """
SELECT count_if(status = 'active')::BIGINT AS active_headcount,
       COALESCE(100 * count_if(status = 'departed') / NULLIF(count(*), 0), 0.0)::DOUBLE
         AS attrition_pct,
       avg(tenure_months / 12) AS avg_tenure_years,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0
                    ELSE 100 * count_if(regrettable_flag) / NULLIF(count(regrettable_flag), 0)
               END::DOUBLE FROM attrition_log) AS regrettable_pct,
       avg(compa_ratio) AS avg_compa_ratio
FROM employees
"""


def kpi_display(summary: DataFrame) -> DataFrame:
    """The headline figures as display text with units."""
    return summary.select(
        thousands("active_headcount").alias("active_headcount_text"),
        fixed("attrition_pct", 1, "%").alias("attrition_text"),
        fixed("avg_tenure_years", 1, " yrs").alias("tenure_text"),
        fixed("regrettable_pct", 0, "% of leavers").alias("regrettable_text"),
        fixed("avg_compa_ratio", 2).alias("compa_text"))


def run_kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures formatted for display with units."""
    return kpi_display(run_kpi_summary(spark, data_dir))


KPI_DISPLAY_SQL = f"""
WITH k AS ({KPI_SUMMARY_SQL})
SELECT format('{{:,}}', active_headcount) AS active_headcount_text,
       COALESCE(printf('%.1f', attrition_pct), 'nan') || '%' AS attrition_text,
       COALESCE(printf('%.1f', avg_tenure_years), 'nan') || ' yrs' AS tenure_text,
       COALESCE(printf('%.0f', regrettable_pct), 'nan') || '% of leavers' AS regrettable_text,
       COALESCE(printf('%.2f', avg_compa_ratio), 'nan') AS compa_text
FROM k
"""


def kpi_by_department(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """The headline figures of every department, as if each were selected alone.

    Exit log rows reach a department through distinct (employee_id,
    department) pairs; they are counted per employee before that join.
    """
    figures = (employees.where(F.col("department").isNotNull())
               .groupBy("department")
               .agg(F.count_if(is_active()).alias("active_headcount"),
                    F.count(F.lit(1)).alias("n_employees"),
                    percent(F.count_if(F.col("status") == "departed"),
                            F.count(F.lit(1))).alias("attrition_pct"),
                    F.avg(tenure_years()).alias("avg_tenure_years"),
                    F.avg("compa_ratio").alias("avg_compa_ratio")))
    per_id = (attrition_log.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.count("regrettable_flag").alias("_flagged"),
                   F.count_if(is_true("regrettable_flag")).alias("_regrettable")))
    regret = (per_id.join(department_membership(employees), "employee_id", "inner")
              .groupBy("department")
              .agg(F.sum("_rows").alias("_rows"), F.sum("_flagged").alias("_flagged"),
                   F.sum("_regrettable").alias("_regrettable")))
    return (figures.join(regret, "department", "left")
            .select("department", "active_headcount", "n_employees", "attrition_pct",
                    "avg_tenure_years", "avg_compa_ratio",
                    F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit(0.0))
                    .otherwise(percent("_regrettable", "_flagged")).alias("regrettable_pct")))


def run_kpi_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of every department, as if each were selected alone."""
    return kpi_by_department(_employees(spark, data_dir), _log(spark, data_dir))


KPI_BY_DEPARTMENT_SQL = """
WITH m AS (SELECT DISTINCT employee_id, department FROM employees
           WHERE employee_id IS NOT NULL AND department IS NOT NULL),
r AS (SELECT m.department, count(*) AS n_log, count(a.regrettable_flag) AS n_flag,
             count_if(a.regrettable_flag) AS n_true
      FROM attrition_log a JOIN m ON a.employee_id = m.employee_id GROUP BY m.department),
e AS (SELECT department, count_if(status = 'active')::BIGINT AS active_headcount,
             count(*)::BIGINT AS n_employees,
             (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct,
             avg(tenure_months / 12) AS avg_tenure_years, avg(compa_ratio) AS avg_compa_ratio
      FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT e.*, CASE WHEN COALESCE(r.n_log, 0) = 0 THEN 0.0
                 ELSE 100 * r.n_true / NULLIF(r.n_flag, 0) END::DOUBLE AS regrettable_pct
FROM e LEFT JOIN r ON e.department = r.department
"""
