"""Performance reports built on each employee's latest review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_true, latest_review_key, percent, ratio
from staffscope.operators import aggregates as agg
from staffscope.operators.enrich import latest_review, with_latest_rating
from staffscope.operators.joins import align_to_domain, department_membership
from staffscope.sources.tables import read_table


def _perf(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "performance")


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


RATING_LIST_SQL = ", ".join(f"('{r}', {i + 1})" for i, r in enumerate(S.RATING_ORDER))

_LATEST_CTE = f"""
WITH lr AS (
  SELECT employee_id, review_date, performance_rating, review_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
      ORDER BY review_date IS NULL DESC, review_date DESC, review_seq DESC) AS rn
    FROM performance WHERE employee_id IS NOT NULL) WHERE rn = 1),
ro AS (SELECT * FROM (VALUES {RATING_LIST_SQL}) AS t(performance_rating, position))
"""


def run_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's latest review; an undated review counts as the latest."""
    return latest_review(_perf(spark, data_dir))


LATEST_REVIEW_SQL = _LATEST_CTE + "SELECT * FROM lr"


def run_with_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows plus the rating of their latest review."""
    return with_latest_rating(_emp(spark, data_dir), _perf(spark, data_dir))


WITH_LATEST_RATING_SQL = _LATEST_CTE + """
SELECT e.*, lr.performance_rating FROM employees e LEFT JOIN lr ON e.employee_id = lr.employee_id
"""


def latest_rating_in_order(performance: DataFrame) -> DataFrame:
    """Employees per latest rating, five rows from worst to best."""
    counts = (latest_review(performance)
              .where(F.col("performance_rating").isNotNull())
              .groupBy("performance_rating")
              .agg(F.count(F.lit(1)).alias("n_employees")))
    return align_to_domain(counts, "performance_rating", S.RATING_ORDER) \
        .select("position", "performance_rating", "n_employees")


def run_latest_rating_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per latest rating, always five rows from worst to best."""
    return latest_rating_in_order(_perf(spark, data_dir))


LATEST_RATING_IN_ORDER_SQL = _LATEST_CTE + """
SELECT ro.position::INTEGER AS position, ro.performance_rating, c.n::BIGINT AS n_employees
FROM ro LEFT JOIN (SELECT performance_rating, count(*) AS n FROM lr GROUP BY 1) c
  ON c.performance_rating = ro.performance_rating
"""


def attrition_by_rating(rated: DataFrame) -> DataFrame:
    """Attrition by latest rating, five rows from worst to best.

    ``rated`` holds employee rows with their latest ``performance_rating``.
    """
    rates = agg.attrition_rate(rated, "performance_rating")
    return (align_to_domain(rates, "performance_rating", S.RATING_ORDER)
            .select("position", "performance_rating",
                    F.coalesce("n_employees", F.lit(0)).alias("n_employees"),
                    F.coalesce("n_departed", F.lit(0)).alias("n_departed"),
                    "attrition_pct"))


def run_attrition_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition by latest performance rating, always five rows from worst to best."""
    emp = _emp(spark, data_dir).select("employee_id", "status")
    return attrition_by_rating(with_latest_rating(emp, _perf(spark, data_dir)))


ATTRITION_BY_RATING_SQL = _LATEST_CTE + """
, f AS (SELECT e.status, lr.performance_rating FROM employees e
        LEFT JOIN lr ON e.employee_id = lr.employee_id),
c AS (SELECT performance_rating, count(*) AS n, count_if(status = 'departed') AS d
      FROM f WHERE performance_rating IS NOT NULL GROUP BY 1)
SELECT ro.position::INTEGER AS position, ro.performance_rating,
       COALESCE(c.n, 0)::BIGINT AS n_employees, COALESCE(c.d, 0)::BIGINT AS n_departed,
       (100 * c.d / c.n)::DOUBLE AS attrition_pct
FROM ro LEFT JOIN c ON c.performance_rating = ro.performance_rating
"""


def latest_rating_distribution_by_department(rated: DataFrame) -> DataFrame:
    """Per department, employees by latest rating and their share (five rows each)."""
    in_dept = rated.where(F.col("department").isNotNull())
    counts = (in_dept.where(F.col("performance_rating").isin(S.RATING_ORDER))
              .groupBy("department", "performance_rating")
              .agg(F.count(F.lit(1)).alias("_n")))
    # Five rows per department from a literal array, not a join.
    grid = (in_dept.select("department").distinct()
            .withColumn("performance_rating",
                        F.explode(F.array(*[F.lit(r) for r in S.RATING_ORDER]))))
    full = grid.join(counts, ["department", "performance_rating"], "left") \
        .withColumn("n_employees", F.coalesce("_n", F.lit(0)).cast("long"))
    totals = full.groupBy("department").agg(F.sum("n_employees").alias("_total"))
    return (full.join(totals, "department")
            .select("department", "performance_rating", "n_employees",
                    ratio("n_employees", F.when(F.col("_total") > 0, F.col("_total")))
                    .alias("share")))


def run_latest_rating_distribution_by_department(spark: SparkSession,
                                                 data_dir: str) -> DataFrame:
    """Employees and their share per latest rating within every department."""
    emp = _emp(spark, data_dir).select("employee_id", "department")
    return latest_rating_distribution_by_department(
        with_latest_rating(emp, _perf(spark, data_dir)))


LATEST_RATING_DISTRIBUTION_BY_DEPARTMENT_SQL = _LATEST_CTE + """
, f AS (SELECT e.department, lr.performance_rating FROM employees e
        LEFT JOIN lr ON e.employee_id = lr.employee_id WHERE e.department IS NOT NULL),
g AS (SELECT d.department, ro.performance_rating
      FROM (SELECT DISTINCT department FROM f) d, ro),
c AS (SELECT g.department, g.performance_rating,
             (SELECT count(*) FROM f WHERE f.department = g.department
                AND f.performance_rating = g.performance_rating)::BIGINT AS n
      FROM g)
SELECT department, performance_rating, n AS n_employees,
       n / NULLIF(sum(n) OVER (PARTITION BY department), 0) AS share
FROM c
"""


def regrettable_share_by_latest_rating(attrition_log: DataFrame,
                                       performance: DataFrame) -> DataFrame:
    """Regrettable share of exits by the leaver's latest rating (five rows)."""
    per_id = (attrition_log.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.count("regrettable_flag").alias("_flagged"),
                   F.count_if(is_true("regrettable_flag")).alias("_true")))
    latest = latest_review(performance).select("employee_id", "performance_rating")
    by_rating = (per_id.join(latest, "employee_id", "inner")
                 .where(F.col("performance_rating").isNotNull())
                 .groupBy("performance_rating")
                 .agg(F.sum("_rows").alias("_rows"), F.sum("_flagged").alias("_flagged"),
                      F.sum("_true").alias("_true")))
    return (align_to_domain(by_rating, "performance_rating", S.RATING_ORDER)
            .select("position", "performance_rating",
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("n_log_rows"),
                    percent("_true", "_flagged").alias("regrettable_pct")))


def run_regrettable_share_by_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrettable share of exits by the leaver's latest rating."""
    return regrettable_share_by_latest_rating(
        read_table(spark, data_dir, "attrition_log"), _perf(spark, data_dir))


REGRETTABLE_SHARE_BY_LATEST_RATING_SQL = _LATEST_CTE + """
, c AS (SELECT lr.performance_rating, count(*) AS n, count(a.regrettable_flag) AS nf,
               count_if(a.regrettable_flag) AS nt
        FROM attrition_log a JOIN lr ON a.employee_id = lr.employee_id
        WHERE lr.performance_rating IS NOT NULL GROUP BY 1)
SELECT ro.position::INTEGER AS position, ro.performance_rating,
       COALESCE(c.n, 0)::BIGINT AS n_log_rows, (100 * c.nt / NULLIF(c.nf, 0))::DOUBLE AS regrettable_pct
FROM ro LEFT JOIN c ON c.performance_rating = ro.performance_rating
"""


# --- promotions ---------------------------------------------------------------------

def promotion_rate_by_department(employees: DataFrame, performance: DataFrame) -> DataFrame:
    """Per department and review cycle: reviews, promotions and the promotion rate.

    Exact repeated review rows (same review_seq) count once. Reviews reach a
    department through distinct (employee_id, department) pairs; they are
    counted per employee and cycle before that join.
    """
    reviews = (performance.where(F.col("employee_id").isNotNull()
                                 & F.col("review_date").isNotNull())
               .dropDuplicates(["review_seq"])
               .groupBy("employee_id", "review_date")
               .agg(F.count(F.lit(1)).alias("_reviews"),
                    F.count_if(is_true("promotion_flag")).alias("_promoted")))
    return (reviews.join(department_membership(employees), "employee_id", "inner")
            .groupBy("department", "review_date")
            .agg(F.sum("_reviews").cast("long").alias("n_reviews"),
                 F.sum("_promoted").cast("long").alias("n_promoted"))
            .withColumn("promotion_pct", percent("n_promoted", "n_reviews")))


def run_promotion_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews with a promotion per department and review cycle."""
    return promotion_rate_by_department(_emp(spark, data_dir), _perf(spark, data_dir))


PROMOTION_RATE_BY_DEPARTMENT_SQL = """
WITH m AS (SELECT DISTINCT employee_id, department FROM employees
           WHERE employee_id IS NOT NULL AND department IS NOT NULL),
r AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_seq) AS rn FROM performance
        WHERE employee_id IS NOT NULL AND review_date IS NOT NULL) WHERE rn = 1)
SELECT m.department, r.review_date, count(*)::BIGINT AS n_reviews,
       count_if(r.promotion_flag)::BIGINT AS n_promoted,
       (100 * count_if(r.promotion_flag) / count(*))::DOUBLE AS promotion_pct
FROM r JOIN m ON r.employee_id = m.employee_id GROUP BY 1, 2
"""


def attrition_by_latest_promotion(employees: DataFrame, performance: DataFrame) -> DataFrame:
    """Attrition of employees promoted in their latest review against the rest."""
    pick = F.max_by(F.col("promotion_flag"), latest_review_key())
    latest = (performance.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id").agg(pick.alias("promoted")))
    rated = employees.join(latest, "employee_id", "left")
    return agg.attrition_rate(rated, "promoted").select(
        "promoted", "n_employees", "n_departed", "attrition_pct")


def run_attrition_by_latest_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition by whether the latest review came with a promotion."""
    return attrition_by_latest_promotion(_emp(spark, data_dir), _perf(spark, data_dir))


ATTRITION_BY_LATEST_PROMOTION_SQL = """
WITH lp AS (
  SELECT employee_id, promotion_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
      ORDER BY review_date IS NULL DESC, review_date DESC, review_seq DESC) AS rn
    FROM performance WHERE employee_id IS NOT NULL) WHERE rn = 1)
SELECT lp.promotion_flag AS promoted, count(*)::BIGINT AS n_employees,
       count_if(e.status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(e.status = 'departed') / count(*))::DOUBLE AS attrition_pct
FROM employees e JOIN lp ON e.employee_id = lp.employee_id
WHERE lp.promotion_flag IS NOT NULL GROUP BY 1
"""
