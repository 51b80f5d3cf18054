"""Turnover over time: yearly rates, first-year retention and what exits cost.

An employee is described by the newest extract; the day of the newest extract
of all is the last day that the data covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import is_departed, is_true, percent
from staffscope.operators.enrich import newest_extract
from staffscope.sources.tables import read_stored, read_table


def last_covered_day(employees: DataFrame) -> Column:
    """The date of the newest extract, as a scalar."""
    return employees.agg(F.to_date(F.max("extracted_at"))).scalar()


def _hires(employees: DataFrame) -> DataFrame:
    """department, hire_date, exit_date and as_of of every usable employee, counted.

    Only leavers have an exit date. Employees without a department or hire
    date, and leavers without an exit date, are left out. Equal careers are
    one row with their number ``n``.
    """
    current = newest_extract(employees.select(
        "employee_id", "extracted_at", "department", "status", "hire_date", "exit_date"))
    usable = current.where(F.col("department").isNotNull() & F.col("hire_date").isNotNull()
                           & (~is_departed() | F.col("exit_date").isNotNull()))
    return (usable.groupBy("department", "hire_date",
                           F.when(is_departed(), F.col("exit_date")).alias("exit_date"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("as_of", last_covered_day(employees)))


def yearly_turnover(employees: DataFrame) -> DataFrame:
    """Exits in a calendar year over the average headcount, per department.

    The headcount is averaged over the days of the year that the data covers.
    Employees count from their hire date to the day before they leave.
    """
    spans = _hires(employees).withColumn(
        "until", F.least("exit_date", F.date_add("as_of", 1)))
    start_of = lambda year: F.make_date(year, F.lit(1), F.lit(1))
    year = F.col("year")
    worked = (spans.where(F.col("hire_date") < F.col("until"))
              .select("*", F.explode(F.sequence(
                  F.year("hire_date"), F.year(F.date_sub("until", 1)))).alias("year"))
              .select("department", "year", "as_of", F.lit(0).cast("long").alias("exits"),
                      (F.col("n") * F.datediff(F.least("until", start_of(year + 1)),
                                               F.greatest("hire_date", start_of(year))))
                      .alias("days")))
    left = (spans.where(F.col("exit_date") <= F.col("as_of"))
            .select("department", F.year("exit_date").alias("year"), "as_of",
                    F.col("n").alias("exits"), F.lit(0).cast("long").alias("days")))
    sums = (worked.unionByName(left).groupBy("department", "year")
            .agg(F.sum("exits").alias("n_exits"), F.sum("days").alias("_days"),
                 F.max("as_of").alias("as_of")))
    n_days = F.datediff(F.least(start_of(year + 1), F.date_add("as_of", 1)), start_of(year))
    return (sums.select("department", "year", n_days.alias("n_days"), "n_exits",
                        (F.col("_days") / n_days).alias("avg_headcount"))
            .withColumn("turnover_pct", percent("n_exits", "avg_headcount")))


def run_yearly_turnover_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per year over the year's average headcount, per department."""
    return yearly_turnover(read_table(spark, data_dir, "employees"))


_CURRENT = """
c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn
        FROM employees WHERE employee_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT max(extracted_at)::DATE AS as_of FROM employees),
h AS (SELECT department, hire_date, CASE WHEN status = 'departed' THEN exit_date END AS exit_date
      FROM c WHERE department IS NOT NULL AND hire_date IS NOT NULL
        AND NOT (COALESCE(status = 'departed', false) AND exit_date IS NULL))"""

# Counts every day of every career singly.
YEARLY_TURNOVER_BY_DEPARTMENT_SQL = f"""
WITH {_CURRENT},
d AS (SELECT department, unnest(generate_series(hire_date::TIMESTAMP,
        LEAST(COALESCE(exit_date - 1, as_of), as_of)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
      FROM h, a),
w AS (SELECT department, year(day) AS year, count(*) AS days FROM d GROUP BY 1, 2),
x AS (SELECT department, year(exit_date) AS year, count(*) AS n FROM h, a
      WHERE exit_date <= as_of GROUP BY 1, 2),
j AS (SELECT department, year, COALESCE(days, 0) AS days, COALESCE(n, 0) AS n,
             LEAST(make_date(year + 1, 1, 1), as_of + 1) - make_date(year, 1, 1) AS n_days
      FROM w FULL JOIN x USING (department, year), a)
SELECT department, year::INTEGER AS year, n_days::INTEGER AS n_days, n::BIGINT AS n_exits,
       days / n_days AS avg_headcount,
       CASE WHEN days > 0 THEN 100 * n / (days / n_days) END AS turnover_pct
FROM j
"""


def new_hire_retention(employees: DataFrame, days: int = 365) -> DataFrame:
    """Share of each year's hires that stayed for their first ``days`` days.

    Only hires whose first ``days`` days are over are counted.
    """
    hires = _hires(employees).where(F.date_add("hire_date", days) <= F.col("as_of"))
    early = F.coalesce(F.datediff("exit_date", "hire_date") < days, F.lit(False))
    return (hires.groupBy(F.year("hire_date").alias("hire_year"), "department")
            .agg(F.sum("n").alias("n_hires"),
                 F.sum(F.when(early, F.col("n")).otherwise(0)).alias("n_early_exits"))
            .withColumn("retained_pct", percent(F.col("n_hires") - F.col("n_early_exits"),
                                                "n_hires")))


def run_new_hire_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New hires who stay for their first year, per hiring year and department."""
    return new_hire_retention(read_table(spark, data_dir, "employees"))


NEW_HIRE_RETENTION_SQL = f"""
WITH {_CURRENT}
SELECT year(hire_date)::INTEGER AS hire_year, department, count(*)::BIGINT AS n_hires,
       count(*) FILTER (exit_date < hire_date + 365)::BIGINT AS n_early_exits,
       (100 - 100 * count(*) FILTER (exit_date < hire_date + 365) / count(*))::DOUBLE
FROM h, a WHERE hire_date + 365 <= as_of GROUP BY 1, 2
"""


def attrition_cost(attrition_log: DataFrame, employees: DataFrame,
                   cost_multiple: float = 1.0) -> DataFrame:
    """Cost of replacing leavers per exit year and department.

    An exit costs ``cost_multiple`` times the leaver's annual salary. Copied
    log rows count once; exits without a known salary are counted apart.
    """
    exits = (attrition_log.distinct()
             .groupBy("employee_id", F.year("exit_date").alias("exit_year"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(is_true("regrettable_flag")).alias("regretted")))
    pay = newest_extract(employees.select(
        "employee_id", "extracted_at", "department", "base_salary"))
    salary = F.col("base_salary")
    cost = lambda n: F.coalesce(F.sum(F.col(n) * salary) * F.lit(cost_multiple), F.lit(0.0))
    return (exits.join(pay, "employee_id", "left").groupBy("exit_year", "department")
            .agg(F.sum("n").alias("n_exits"),
                 F.sum(F.when(salary.isNull(), F.col("n")).otherwise(0)).alias("n_unpriced"),
                 cost("n").alias("exit_cost"), F.sum("regretted").alias("n_regrettable"),
                 cost("regretted").alias("regrettable_cost")))


def run_attrition_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exits cost per year and department, in all and for regrettable ones."""
    return attrition_cost(read_stored(spark, data_dir, "attrition_log"),
                          read_table(spark, data_dir, "employees"))


ATTRITION_COST_BY_YEAR_SQL = f"""
WITH {_CURRENT}
SELECT year(l.exit_date)::INTEGER AS exit_year, c.department, count(*)::BIGINT AS n_exits,
       count_if(base_salary IS NULL)::BIGINT AS n_unpriced,
       COALESCE(sum(base_salary), 0)::DOUBLE AS exit_cost,
       count_if(regrettable_flag)::BIGINT AS n_regrettable,
       COALESCE(sum(base_salary) FILTER (regrettable_flag), 0)::DOUBLE AS regrettable_cost
FROM (SELECT DISTINCT * FROM attrition_log) l LEFT JOIN c USING (employee_id) GROUP BY 1, 2
"""
