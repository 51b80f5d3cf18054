"""Pay reports: compa-ratio by potential, level and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators import aggregates as agg
from staffscope.operators.distributions import (
    approx_quantiles, box_summary, exact_quantiles, value_counts_cumulative,
)
from staffscope.sources.tables import read_table


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def run_compa_mean_by_hipo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean compa-ratio of high potentials and of the rest."""
    return agg.group_mean(_emp(spark, data_dir), "hipo_flag", "compa_ratio")


COMPA_MEAN_BY_HIPO_SQL = """
SELECT hipo_flag, count(compa_ratio)::BIGINT AS n_values, avg(compa_ratio) AS avg_compa_ratio
FROM employees WHERE hipo_flag IS NOT NULL GROUP BY hipo_flag
"""


def hipo_pay_compression(employees: DataFrame) -> DataFrame:
    """One row: mean compa-ratio of high potentials and of everyone else."""
    hipo = F.col("hipo_flag")
    return employees.agg(F.avg(F.when(hipo, F.col("compa_ratio"))).alias("hipo_avg"),
                         F.avg(F.when(~hipo, F.col("compa_ratio"))).alias("others_avg"))


def run_hipo_pay_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean compa-ratio of high potentials against everyone else."""
    return hipo_pay_compression(_emp(spark, data_dir))


HIPO_PAY_COMPRESSION_SQL = """
SELECT avg(compa_ratio) FILTER (WHERE hipo_flag) AS hipo_avg,
       avg(compa_ratio) FILTER (WHERE NOT hipo_flag) AS others_avg
FROM employees
"""


def run_compa_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of compa-ratio by potential, linear quantiles."""
    return box_summary(_emp(spark, data_dir), "hipo_flag", "compa_ratio", "linear")


def run_compa_box_summary_hazen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of compa-ratio by potential, midpoint (Hazen) quantiles."""
    return box_summary(_emp(spark, data_dir), "hipo_flag", "compa_ratio", "hazen")


def _box_sql(rank_expr: str) -> str:
    return f"""
WITH v AS (SELECT hipo_flag, list_sort(list(compa_ratio)) AS xs, count(*) AS n,
                  avg(compa_ratio) AS mean
           FROM employees WHERE hipo_flag IS NOT NULL AND compa_ratio IS NOT NULL
           GROUP BY hipo_flag),
h AS (SELECT *, {rank_expr.format(p=0.25)} AS h1, {rank_expr.format(p=0.5)} AS h2,
             {rank_expr.format(p=0.75)} AS h3 FROM v),
q AS (SELECT *,
        xs[floor(h1)::BIGINT] + (h1 - floor(h1)) * (xs[least(floor(h1) + 1, n)::BIGINT] - xs[floor(h1)::BIGINT]) AS q1,
        xs[floor(h2)::BIGINT] + (h2 - floor(h2)) * (xs[least(floor(h2) + 1, n)::BIGINT] - xs[floor(h2)::BIGINT]) AS median,
        xs[floor(h3)::BIGINT] + (h3 - floor(h3)) * (xs[least(floor(h3) + 1, n)::BIGINT] - xs[floor(h3)::BIGINT]) AS q3
      FROM h)
SELECT hipo_flag, n::BIGINT AS n, q1, median, q3,
       least(list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1))), q1) AS whisker_low,
       greatest(list_max(list_filter(xs, lambda x: x <= q3 + 1.5 * (q3 - q1))), q3) AS whisker_high,
       len(list_filter(xs, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)))::BIGINT
         AS n_outliers,
       mean
FROM q
"""


COMPA_BOX_SUMMARY_SQL = _box_sql("((n - 1) * {p} + 1)")
COMPA_BOX_SUMMARY_HAZEN_SQL = _box_sql("least(greatest(n * {p} + 0.5, 1), n)")


def compa_summary_by_department_level(employees: DataFrame) -> DataFrame:
    """Compa-ratio count, mean, min, max and median per department and level."""
    keys = ["department", "role_level"]
    base = employees.where(agg.not_null(*keys, "compa_ratio"))
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("compa_ratio").alias("mean"),
        F.min("compa_ratio").alias("min"), F.max("compa_ratio").alias("max"))
    med = exact_quantiles(value_counts_cumulative(base, keys, "compa_ratio"), keys,
                          "compa_ratio", {"median": 0.5}, "linear")
    return stats.join(med.select(*keys, "median"), keys, "inner") \
        .select(*keys, "n_values", "mean", "min", "max", "median")


def run_compa_summary_by_department_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compa-ratio count, mean, range and median per department and level."""
    return compa_summary_by_department_level(_emp(spark, data_dir))


COMPA_SUMMARY_BY_DEPARTMENT_LEVEL_SQL = """
SELECT department, role_level, count(*)::BIGINT AS n_values, avg(compa_ratio) AS mean,
       min(compa_ratio) AS min, max(compa_ratio) AS max,
       quantile_cont(compa_ratio, 0.5) AS median
FROM employees
WHERE department IS NOT NULL AND role_level IS NOT NULL AND compa_ratio IS NOT NULL
GROUP BY department, role_level
"""


def run_approx_compa_quartiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate compa-ratio quartiles per department, one sketch per group."""
    return approx_quantiles(_emp(spark, data_dir), ["department"], "compa_ratio",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75})


def run_approx_median_tenure_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median tenure in months per cohort and status."""
    out = approx_quantiles(_emp(spark, data_dir), ["legacy_entity_code", "status"],
                           "tenure_months", {"median_months": 0.5})
    return out.withColumn("median_months", F.col("median_months").cast("int"))


def pay_position_by_cohort(employees: DataFrame) -> DataFrame:
    """Exact compa-ratio quartiles per acquisition cohort and role level.

    Shows whether acquired cohorts sit lower in their pay ranges than the
    origin cohort at the same level.
    """
    keys = ["legacy_entity_code", "role_level"]
    base = employees.where(agg.not_null(*keys, "compa_ratio"))
    quartiles = exact_quantiles(value_counts_cumulative(base, keys, "compa_ratio"), keys,
                                "compa_ratio", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                                "linear")
    means = base.groupBy(*keys).agg(F.avg("compa_ratio").alias("mean"))
    return (quartiles.join(means, keys)
            .select(*keys, F.col("n").cast("long").alias("n_values"), "q1", "median", "q3",
                    "mean"))


def run_pay_position_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compa-ratio quartiles per acquisition cohort and role level."""
    return pay_position_by_cohort(_emp(spark, data_dir))


PAY_POSITION_BY_COHORT_SQL = """
SELECT legacy_entity_code, role_level, count(*)::BIGINT AS n_values,
       quantile_cont(compa_ratio, 0.25) AS q1, quantile_cont(compa_ratio, 0.5) AS median,
       quantile_cont(compa_ratio, 0.75) AS q3, avg(compa_ratio) AS mean
FROM employees
WHERE legacy_entity_code IS NOT NULL AND role_level IS NOT NULL AND compa_ratio IS NOT NULL
GROUP BY legacy_entity_code, role_level
"""
