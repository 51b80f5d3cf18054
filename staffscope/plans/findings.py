"""Findings: the headline comparisons and the statistics that test them."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import fixed, is_departed
from staffscope.operators.aggregates import segment_rate
from staffscope.operators.stats import (
    bootstrap_ratio_interval, fisher_exact, kaplan_meier, two_proportion_z_test,
)
from staffscope.plans.engagement import responders
from staffscope.sources.tables import read_table


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _eng(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement")


# --- takeaways ------------------------------------------------------------

def takeaways(flagged: DataFrame, cohort: str = "Entity_B", baseline: str = "Origin",
              department: str = "Risk & Compliance", level: int = 4) -> DataFrame:
    """The computed findings as (finding, metric, value, display).

    ``flagged`` holds employee rows with their low_responder flag. All four
    findings come from one aggregation over it.
    """
    code = F.col("legacy_entity_code")
    in_dept = F.col("department") == F.lit(department)
    at_level = in_dept & (F.col("role_level") == F.lit(level))
    low = F.col("low_responder")
    hipo = F.col("hipo_flag")
    wide = flagged.agg(
        segment_rate(flagged, code == F.lit(cohort)).alias("cohort_pct"),
        segment_rate(flagged, code == F.lit(baseline)).alias("baseline_pct"),
        segment_rate(flagged, at_level).alias("level_pct"),
        segment_rate(flagged, in_dept).alias("department_pct"),
        F.count_if(at_level).cast("double").alias("n_at_level"),
        segment_rate(flagged, low).alias("low_pct"),
        segment_rate(flagged, ~low).alias("regular_pct"),
        F.avg(F.when(hipo, F.col("compa_ratio"))).alias("hipo_avg"),
        F.avg(F.when(~hipo, F.col("compa_ratio"))).alias("others_avg"),
    ).withColumn("ratio", F.try_divide(F.col("low_pct"),
                                       F.when(F.col("regular_pct") != 0, F.col("regular_pct"))))
    layout = [
        ("cohort", "cohort_pct", lambda v: fixed(v, 0, "%")),
        ("cohort", "baseline_pct", lambda v: fixed(v, 0, "%")),
        ("hotspot", "level_pct", lambda v: fixed(v, 0, "%")),
        ("hotspot", "department_pct", lambda v: fixed(v, 0, "%")),
        ("hotspot", "n_at_level", lambda v: v.cast("long").cast("string")),
        ("responders", "low_pct", lambda v: fixed(v, 1, "%")),
        ("responders", "regular_pct", lambda v: fixed(v, 1, "%")),
        ("responders", "ratio", lambda v: fixed(v, 1, "x")),
        ("pay", "hipo_avg", lambda v: fixed(v, 2)),
        ("pay", "others_avg", lambda v: fixed(v, 2)),
    ]
    entries = [F.struct(F.lit(f).alias("finding"), F.lit(m).alias("metric"),
                        F.col(m).cast("double").alias("value"),
                        fmt(F.col(m)).alias("display"))
               for f, m, fmt in layout]
    return wide.select(F.explode(F.array(*entries)).alias("t")).select("t.*")


def run_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline findings as finding, metric, value and display text."""
    emp = _emp(spark, data_dir)
    flagged = responders(emp.select("employee_id", "department", "role_level",
                                    "legacy_entity_code", "hipo_flag", "compa_ratio",
                                    "status"), _eng(spark, data_dir))
    return takeaways(flagged)


TAKEAWAYS_SQL = """
WITH r AS (SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS rate
           FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id),
f AS (SELECT e.*, COALESCE(r.rate < 0.5, false) AS low
      FROM employees e LEFT JOIN r ON e.employee_id = r.employee_id),
w AS (SELECT
  (100 * count_if(legacy_entity_code = 'Entity_B' AND status = 'departed')
   / NULLIF(count_if(legacy_entity_code = 'Entity_B'), 0))::DOUBLE AS cohort_pct,
  (100 * count_if(legacy_entity_code = 'Origin' AND status = 'departed')
   / NULLIF(count_if(legacy_entity_code = 'Origin'), 0))::DOUBLE AS baseline_pct,
  (100 * count_if(department = 'Risk & Compliance' AND role_level = 4 AND status = 'departed')
   / NULLIF(count_if(department = 'Risk & Compliance' AND role_level = 4), 0))::DOUBLE
    AS level_pct,
  (100 * count_if(department = 'Risk & Compliance' AND status = 'departed')
   / NULLIF(count_if(department = 'Risk & Compliance'), 0))::DOUBLE AS department_pct,
  count_if(department = 'Risk & Compliance' AND role_level = 4)::DOUBLE AS n_at_level,
  (100 * count_if(low AND status = 'departed') / NULLIF(count_if(low), 0))::DOUBLE AS low_pct,
  (100 * count_if(NOT low AND status = 'departed') / NULLIF(count_if(NOT low), 0))::DOUBLE
    AS regular_pct,
  avg(compa_ratio) FILTER (WHERE hipo_flag) AS hipo_avg,
  avg(compa_ratio) FILTER (WHERE NOT hipo_flag) AS others_avg
  FROM f),
v AS (SELECT *, low_pct / NULLIF(regular_pct, 0) AS ratio FROM w)
SELECT finding, metric, value,
       CASE WHEN value IS NULL THEN 'nan' || unit
            WHEN fmt = 'int' THEN printf('%d', value::BIGINT)
            ELSE printf(fmt, value) || unit END AS display
FROM (
  SELECT 'cohort' AS finding, 'cohort_pct' AS metric, cohort_pct AS value, '%.0f' AS fmt,
         '%' AS unit FROM v
  UNION ALL SELECT 'cohort', 'baseline_pct', baseline_pct, '%.0f', '%' FROM v
  UNION ALL SELECT 'hotspot', 'level_pct', level_pct, '%.0f', '%' FROM v
  UNION ALL SELECT 'hotspot', 'department_pct', department_pct, '%.0f', '%' FROM v
  UNION ALL SELECT 'hotspot', 'n_at_level', n_at_level, 'int', '' FROM v
  UNION ALL SELECT 'responders', 'low_pct', low_pct, '%.1f', '%' FROM v
  UNION ALL SELECT 'responders', 'regular_pct', regular_pct, '%.1f', '%' FROM v
  UNION ALL SELECT 'responders', 'ratio', ratio, '%.1f', 'x' FROM v
  UNION ALL SELECT 'pay', 'hipo_avg', hipo_avg, '%.2f', '' FROM v
  UNION ALL SELECT 'pay', 'others_avg', others_avg, '%.2f', '' FROM v)
"""


# --- significance ----------------------------------------------------------

def cohort_rate_difference_test(employees: DataFrame, cohort: str = "Entity_B",
                                baseline: str = "Origin") -> DataFrame:
    """Two-proportion z test of a cohort's attrition against the baseline cohort."""
    code = F.col("legacy_entity_code")

    def counts(value: str, prefix: str) -> list[Column]:
        inside = F.coalesce(code == F.lit(value), F.lit(False))
        return [F.count_if(inside).alias(f"n{prefix}"),
                F.count_if(inside & is_departed()).alias(f"d{prefix}")]

    cells = employees.agg(*counts(cohort, "1"), *counts(baseline, "0"))
    return cells.select("n1", "d1", "n0", "d0",
                        *two_proportion_z_test(F.col("n1"), F.col("d1"),
                                               F.col("n0"), F.col("d0")))


def run_cohort_rate_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z test of Entity_B attrition against Origin."""
    return cohort_rate_difference_test(_emp(spark, data_dir))


def level_hotspot_fisher_test(employees: DataFrame, department: str = "Risk & Compliance",
                              level: int = 4) -> DataFrame:
    """Fisher's exact test: attrition at one level against the rest of the department."""
    dept = employees.where((F.col("department") == F.lit(department))
                           & F.col("role_level").isNotNull())
    at = F.col("role_level") == F.lit(level)
    gone = is_departed()
    cells = dept.agg(F.count_if(at & gone).alias("a"), F.count_if(at & ~gone).alias("b"),
                     F.count_if(~at & gone).alias("c"), F.count_if(~at & ~gone).alias("d"))
    return fisher_exact(cells)


def run_level_hotspot_fisher_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher's exact test of attrition at level 4 of Risk & Compliance."""
    return level_hotspot_fisher_test(_emp(spark, data_dir))


def run_tenure_survival_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier retention over tenure months per acquisition cohort."""
    return kaplan_meier(_emp(spark, data_dir), "legacy_entity_code", "tenure_months")


TENURE_SURVIVAL_BY_COHORT_SQL = """
WITH t AS (SELECT legacy_entity_code, tenure_months, count(*) AS n_rows,
                  count_if(status = 'departed') AS n_events
           FROM employees WHERE legacy_entity_code IS NOT NULL AND tenure_months IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, sum(n_rows) OVER (PARTITION BY legacy_entity_code ORDER BY tenure_months DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at_risk
      FROM t),
e AS (SELECT *, 1 - n_events / n_at_risk AS f FROM r WHERE n_events > 0)
SELECT legacy_entity_code, tenure_months, n_at_risk::BIGINT AS n_at_risk,
       n_events::BIGINT AS n_events,
       CASE WHEN min(f) OVER w = 0 THEN 0.0 ELSE exp(sum(ln(f)) OVER w) END AS survival
FROM e
WINDOW w AS (PARTITION BY legacy_entity_code ORDER BY tenure_months
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def run_responder_ratio_bootstrap_interval(spark: SparkSession, data_dir: str,
                                           replicates: int = 2000) -> DataFrame:
    """Bootstrap interval of the low-responder attrition ratio."""
    flagged = responders(_emp(spark, data_dir), _eng(spark, data_dir))
    return bootstrap_ratio_interval(flagged, replicates=replicates)


