"""Acquired cohorts against comparable employees of the original firm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import attrition_counts, percent
from staffscope.operators.enrich import newest_extract
from staffscope.sources.tables import read_table

#: Employees are comparable when all of these agree.
ALIKE = ["department", "role_level", "hire_year"]


def cohort_gap_like_for_like(employees: DataFrame, baseline: str = "Origin") -> DataFrame:
    """Attrition of every cohort beside what comparable baseline employees lead to expect.

    Employees count once, by their newest extract. Each compared employee is
    set against the baseline employees of the same department, role level and
    hiring year; ``z`` is the Mantel-Haenszel statistic over these groups,
    positive when the cohort loses more. Employees are reduced to one count
    per group and cohort before anything is joined.
    """
    groups = (newest_extract(employees).where(F.col("legacy_entity_code").isNotNull())
              .groupBy("legacy_entity_code", "department", "role_level", F.year("hire_date").alias("hire_year"))
              .agg(*attrition_counts()))
    is_baseline = F.col("legacy_entity_code") == baseline
    base = groups.where(is_baseline)
    overall = base.agg(percent(F.sum("n_departed"), F.sum("n_employees"))).scalar()
    n, d, n0, d0 = (F.col(c).cast("double") for c in ("n_employees", "n_departed", "n0", "d0"))
    total, left = n + n0, d + d0
    compared = n0.isNotNull()
    joined = groups.where(~is_baseline).join(
        base.select(*ALIKE, F.col("n_employees").alias("n0"), F.col("n_departed").alias("d0")), ALIKE, "left")
    sums = joined.groupBy("legacy_entity_code").agg(
        F.sum("n_employees").alias("n_employees"), F.sum("n_departed").alias("n_departed"),
        F.coalesce(F.sum(F.when(compared, F.col("n_employees"))), F.lit(0)).alias("n_compared"),
        F.sum(F.when(compared, d)).alias("d_compared"), F.sum(n * d0 / n0).alias("expected"),
        F.sum(d - n * left / total).alias("excess"),
        F.sum(F.try_divide(n * n0 * left * (total - left), total * total * (total - 1))).alias("variance"))
    raw, seen, expected = (percent(part, whole) for part, whole in (
        ("n_departed", "n_employees"), ("d_compared", "n_compared"), ("expected", "n_compared")))
    return sums.select(
        "legacy_entity_code", "n_employees", (raw - overall).alias("raw_gap"), "n_compared",
        seen.alias("compared_pct"), expected.alias("expected_pct"), (seen - expected).alias("like_for_like_gap"),
        F.when(F.col("variance") > 0, F.col("excess") / F.sqrt("variance")).alias("z"))


def run_cohort_gap_like_for_like(spark: SparkSession, data_dir: str,
                                 baseline: str = "Origin") -> DataFrame:
    """Attrition gap of each acquired cohort to comparable original employees."""
    return cohort_gap_like_for_like(read_table(spark, data_dir, S.EMPLOYEES), baseline)


COHORT_GAP_LIKE_FOR_LIKE_SQL = """
WITH e AS (SELECT *, COALESCE(status = 'departed', false)::INT AS gone, year(hire_date) AS hired
           FROM employees QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1),
b AS (SELECT department, role_level, hired, count(*) AS n0, sum(gone) AS d0 FROM e
      WHERE legacy_entity_code = 'Origin' AND department IS NOT NULL AND role_level IS NOT NULL
        AND hired IS NOT NULL GROUP BY ALL),
c AS (SELECT e.*, n0, d0 FROM e LEFT JOIN b USING (department, role_level, hired)
      WHERE legacy_entity_code <> 'Origin'),
g AS (SELECT legacy_entity_code, count(*) AS n, sum(gone) AS d, any_value(n0) AS n0, any_value(d0) AS d0
      FROM c WHERE n0 IS NOT NULL GROUP BY legacy_entity_code, department, role_level, hired),
z AS (SELECT legacy_entity_code, sum(d - n * (d + d0) / (n + n0)) / NULLIF(sqrt(sum(CASE WHEN n + n0 > 1 THEN
        n * n0 * (d + d0) * (n + n0 - d - d0) / ((n + n0) * (n + n0) * (n + n0 - 1.0)) END)), 0) AS z
      FROM g GROUP BY 1)
SELECT legacy_entity_code, count(*)::BIGINT AS n_employees,
       100 * avg(gone) - (SELECT 100 * avg(gone) FROM e WHERE legacy_entity_code = 'Origin') AS raw_gap,
       count(n0)::BIGINT AS n_compared, 100 * avg(gone) FILTER (WHERE n0 IS NOT NULL) AS compared_pct,
       100 * avg(d0 / n0) AS expected_pct,
       100 * avg(gone) FILTER (WHERE n0 IS NOT NULL) - 100 * avg(d0 / n0) AS like_for_like_gap, any_value(z) AS z
FROM c LEFT JOIN z USING (legacy_entity_code) GROUP BY legacy_entity_code
"""
