"""Attrition reports: where, in which cohort and at which level people leave.

Attrition is the share of employee rows whose status is exactly 'departed';
every row, NULL status included, counts in the denominator. There is no time
window: the tables are one extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.aggregates import (
    attrition_rate, attrition_with_baseline, order_by_key, overall_attrition,
    overall_attrition_rate, rank_positions, segment_rate,
)
from staffscope.operators.joins import align_to_domain
from staffscope.operators.stats import wilson_bounds
from staffscope.sources.tables import read_table

RATE_COLUMNS = ["n_employees", "n_departed", "attrition_pct"]


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


# --- firm-wide -------------------------------------------------------------

def run_overall_attrition_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of employee rows marked departed, in percent (0.0 with no rows)."""
    return overall_attrition_rate(_employees(spark, data_dir))


OVERALL_ATTRITION_RATE_SQL = """
SELECT COALESCE(100 * count_if(status = 'departed') / NULLIF(count(*), 0), 0.0)::DOUBLE
       AS attrition_pct
FROM employees
"""


# --- by one key, beside the firm-wide baseline ------------------------------

def attrition_by(employees: DataFrame, key: str, baseline: bool = True) -> DataFrame:
    """Attrition per non-null ``key``; optionally with the firm-wide ``overall_pct``."""
    if baseline:
        return attrition_with_baseline(employees, key)
    return attrition_rate(employees, key).select(key, *RATE_COLUMNS)


def run_attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per department beside the firm-wide rate."""
    return attrition_by(_employees(spark, data_dir), "department")


def run_attrition_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per acquisition cohort beside the firm-wide rate."""
    return attrition_by(_employees(spark, data_dir), "legacy_entity_code")


def _rate_by_sql(key: str, baseline: bool = True, where: str = "TRUE") -> str:
    base = (", (SELECT 100 * count_if(status = 'departed') / count(*) FROM employees)"
            "::DOUBLE AS overall_pct") if baseline else ""
    return f"""
SELECT {key}, count(*)::BIGINT AS n_employees,
       count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct{base}
FROM employees
WHERE {key} IS NOT NULL AND {where}
GROUP BY {key}
"""


ATTRITION_BY_DEPARTMENT_SQL = _rate_by_sql("department")
ATTRITION_BY_COHORT_SQL = _rate_by_sql("legacy_entity_code")


def attrition_ranked(employees: DataFrame, key: str) -> DataFrame:
    """Attrition per non-null key with position 1 = highest rate."""
    rates = attrition_rate(employees, key).select(key, *RATE_COLUMNS)
    return rank_positions(rates, F.col("attrition_pct").desc(), F.col(key))


def run_attrition_ranked_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ordered by attrition, highest first, with counts."""
    return attrition_ranked(_employees(spark, data_dir), "department").orderBy("position")


def run_attrition_by_role_level_firmwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per role level across the firm, highest first."""
    return attrition_ranked(_employees(spark, data_dir), "role_level").orderBy("position")


def _ranked_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS n_employees,
       count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct,
       (row_number() OVER (ORDER BY 100 * count_if(status = 'departed') / count(*) DESC,
                                    {key}))::INTEGER AS position
FROM employees WHERE {key} IS NOT NULL GROUP BY {key}
"""


ATTRITION_RANKED_BY_DEPARTMENT_SQL = _ranked_sql("department")
ATTRITION_BY_ROLE_LEVEL_FIRMWIDE_SQL = _ranked_sql("role_level")


def attrition_by_role_level(employees: DataFrame,
                            department: str = "Risk & Compliance") -> DataFrame:
    """One department's attrition by role level, in level order."""
    dept = employees.where(F.col("department") == F.lit(department))
    return order_by_key(attrition_rate(dept, "role_level").select("role_level", *RATE_COLUMNS),
                        "role_level")


def run_attrition_by_role_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition by role level within Risk & Compliance, in level order."""
    return attrition_by_role_level(_employees(spark, data_dir))


ATTRITION_BY_ROLE_LEVEL_SQL = _rate_by_sql(
    "role_level", baseline=False, where="department = 'Risk & Compliance'")


def run_attrition_by_department_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition for every department and role level pair."""
    return (attrition_rate(_employees(spark, data_dir), "department", "role_level")
            .select("department", "role_level", *RATE_COLUMNS))


ATTRITION_BY_DEPARTMENT_AND_LEVEL_SQL = """
SELECT department, role_level, count(*)::BIGINT AS n_employees,
       count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct
FROM employees
WHERE department IS NOT NULL AND role_level IS NOT NULL
GROUP BY department, role_level
"""


def run_attrition_by_cohort_and_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition for every cohort within every department."""
    return (attrition_rate(_employees(spark, data_dir), "legacy_entity_code", "department")
            .select("legacy_entity_code", "department", *RATE_COLUMNS))


ATTRITION_BY_COHORT_AND_DEPARTMENT_SQL = """
SELECT legacy_entity_code, department, count(*)::BIGINT AS n_employees,
       count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct
FROM employees
WHERE legacy_entity_code IS NOT NULL AND department IS NOT NULL
GROUP BY legacy_entity_code, department
"""


def run_attrition_by_hire_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per calendar year of hire."""
    emp = _employees(spark, data_dir).withColumn("hire_year", F.year("hire_date"))
    return attrition_rate(emp, "hire_year").select("hire_year", *RATE_COLUMNS)


ATTRITION_BY_HIRE_YEAR_SQL = """
SELECT year(hire_date)::INTEGER AS hire_year, count(*)::BIGINT AS n_employees,
       count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct
FROM employees
WHERE hire_date IS NOT NULL
GROUP BY 1
"""


def run_attrition_intervals_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per department with a 95% Wilson score interval."""
    rates = attrition_rate(_employees(spark, data_dir), "department")
    lower, upper = wilson_bounds(F.col("n_departed"), F.col("n_employees"))
    return rates.select("department", *RATE_COLUMNS,
                        lower.alias("lower_pct"), upper.alias("upper_pct"))


ATTRITION_INTERVALS_BY_DEPARTMENT_SQL = """
WITH g AS (
  SELECT department, count(*)::BIGINT AS n, count_if(status = 'departed')::BIGINT AS d
  FROM employees WHERE department IS NOT NULL GROUP BY department
), q AS (
  SELECT *, d / n AS p, 1.959963984540054 AS z FROM g
)
SELECT department, n AS n_employees, d AS n_departed,
       (100 * d / n)::DOUBLE AS attrition_pct,
       100 * (p + z*z/(2*n) - z * sqrt(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) AS lower_pct,
       100 * (p + z*z/(2*n) + z * sqrt(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) AS upper_pct
FROM q
"""


# --- findings ---------------------------------------------------------------

def cohort_comparison(employees: DataFrame, cohort: str = "Entity_B",
                      baseline: str = "Origin") -> DataFrame:
    """One row with the attrition of two cohorts; NULL for an empty cohort."""
    code = F.col("legacy_entity_code")
    return employees.agg(segment_rate(employees, code == F.lit(cohort)).alias("cohort_pct"),
                         segment_rate(employees, code == F.lit(baseline)).alias("baseline_pct"))


def run_cohort_comparison(spark: SparkSession, data_dir: str, cohort: str = "Entity_B",
                          baseline: str = "Origin") -> DataFrame:
    """Attrition of one acquisition cohort beside another, by default the original one."""
    return cohort_comparison(_employees(spark, data_dir), cohort, baseline)


COHORT_COMPARISON_SQL = """
SELECT (100 * count_if(legacy_entity_code = 'Entity_B' AND status = 'departed')
        / NULLIF(count_if(legacy_entity_code = 'Entity_B'), 0))::DOUBLE AS cohort_pct,
       (100 * count_if(legacy_entity_code = 'Origin' AND status = 'departed')
        / NULLIF(count_if(legacy_entity_code = 'Origin'), 0))::DOUBLE AS baseline_pct
FROM employees
"""


def level_hotspot(employees: DataFrame, department: str = "Risk & Compliance",
                  level: int = 4) -> DataFrame:
    """Attrition at one level of one department against the whole department."""
    in_dept = F.col("department") == F.lit(department)
    at_level = in_dept & (F.col("role_level") == F.lit(level))
    return employees.agg(
        segment_rate(employees, at_level).alias("level_pct"),
        segment_rate(employees, in_dept).alias("department_pct"),
        F.count_if(at_level).alias("n_at_level"))


def run_level_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition at level 4 of Risk & Compliance against the whole department."""
    return level_hotspot(_employees(spark, data_dir))


LEVEL_HOTSPOT_SQL = """
SELECT (100 * count_if(department = 'Risk & Compliance' AND role_level = 4
                       AND status = 'departed')
        / NULLIF(count_if(department = 'Risk & Compliance' AND role_level = 4), 0))::DOUBLE
         AS level_pct,
       (100 * count_if(department = 'Risk & Compliance' AND status = 'departed')
        / NULLIF(count_if(department = 'Risk & Compliance'), 0))::DOUBLE AS department_pct,
       count_if(department = 'Risk & Compliance' AND role_level = 4)::BIGINT AS n_at_level
FROM employees
"""


def selection_baseline(employees: DataFrame) -> DataFrame:
    """Firm-wide counts and rate of a selection, as one row."""
    return overall_attrition(employees)



# Tenure bands in months: label, lower bound (inclusive), upper bound (exclusive).
# A stored tenure below 0 counts as less than a year.
TENURE_BANDS = [("<1y", None, 12), ("1-2y", 12, 24), ("2-5y", 24, 60), ("5-10y", 60, 120),
                ("10y+", 120, None)]


def attrition_by_tenure_band(employees: DataFrame) -> DataFrame:
    """Attrition per tenure band, always one row per band in band order."""
    months = F.col("tenure_months")
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(TENURE_BANDS):
        inside = (months >= lo if hi is None else months < hi if lo is None
                  else (months >= lo) & (months < hi))
        band = F.when(inside, F.lit(label)).otherwise(band)
    rates = attrition_rate(employees.withColumn("tenure_band", band), "tenure_band")
    return (align_to_domain(rates, "tenure_band", [b[0] for b in TENURE_BANDS])
            .select("position", "tenure_band",
                    F.coalesce("n_employees", F.lit(0)).alias("n_employees"),
                    F.coalesce("n_departed", F.lit(0)).alias("n_departed"),
                    "attrition_pct"))


def run_attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition per tenure band: where in the employee life cycle people leave."""
    return attrition_by_tenure_band(_employees(spark, data_dir))


ATTRITION_BY_TENURE_BAND_SQL = """
WITH b AS (SELECT * FROM (VALUES (1, '<1y', NULL, 12), (2, '1-2y', 12, 24), (3, '2-5y', 24, 60),
                                 (4, '5-10y', 60, 120), (5, '10y+', 120, NULL))
           AS t(position, tenure_band, lo, hi))
SELECT b.position::INTEGER AS position, b.tenure_band,
       count(e.tenure_months)::BIGINT AS n_employees,
       count_if(e.status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(e.status = 'departed') / NULLIF(count(e.tenure_months), 0))::DOUBLE
         AS attrition_pct
FROM b LEFT JOIN employees e
  ON (b.lo IS NULL OR e.tenure_months >= b.lo) AND (b.hi IS NULL OR e.tenure_months < b.hi)
GROUP BY 1, 2
"""
