"""Per-employee survey response rates and latest ratings, joined to employees.

The engagement and performance tables are reduced to one row per employee
before they meet the employees table, so the joins never fan out and a hot
id (such as the survey system's placeholder 0) is collapsed by the partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.columns import is_true, latest_review_key, ratio


def survey_response_counts(engagement: DataFrame) -> DataFrame:
    """Per non-null employee_id: answered rows and rows with a known flag."""
    return (engagement.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count_if(is_true("response_flag")).alias("n_answered"),
                 F.count("response_flag").alias("n_flagged")))


def response_rate_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "employee_id",
        ratio("n_answered", "n_flagged").alias("survey_response_rate"))


def survey_response_rate(engagement: DataFrame) -> DataFrame:
    """Per employee id, the share of its survey rows that were answered.

    NULL flags are skipped; the rate is NULL when every flag is NULL.
    """
    return response_rate_from_counts(survey_response_counts(engagement))


def low_responder(rate="survey_response_rate", threshold: float = 0.5):
    """True when the rate is strictly below the threshold; a missing rate is not low."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(r < F.lit(threshold), F.lit(False))


def latest_review(performance: DataFrame) -> DataFrame:
    """Each employee's latest review.

    Latest means greatest review_date, an undated review counting as later
    than every date, then greatest review_seq. ``max_by`` is a partial
    aggregate, so one row per employee leaves each map task.
    """
    pick = F.max_by(
        F.struct("review_date", "performance_rating", "review_seq"),
        latest_review_key())
    return (performance.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(pick.alias("r"))
            .select("employee_id", "r.review_date", "r.performance_rating",
                    "r.review_seq"))


def newest_extract(employees: DataFrame) -> DataFrame:
    """One row per employee_id: the row with the greatest extracted_at.

    ``max_by`` over a struct of all columns is a partial aggregate, so an
    employee with many extracts costs one row per map task, not a sort.
    """
    cols = [c for c in employees.columns if c != "employee_id"]
    pick = F.max_by(F.struct(*cols), F.col("extracted_at"))
    return (employees.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id").agg(pick.alias("r"))
            .select("employee_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def with_response_rate(employees: DataFrame, engagement: DataFrame) -> DataFrame:
    """Employees plus ``survey_response_rate``; every employee row kept once."""
    return employees.join(survey_response_rate(engagement), "employee_id", "left")


def with_latest_rating(employees: DataFrame, performance: DataFrame) -> DataFrame:
    """Employees plus the ``performance_rating`` of their latest review."""
    latest = latest_review(performance).select("employee_id", "performance_rating")
    return employees.join(latest, "employee_id", "left")


def flag_low_responders(employees: DataFrame, engagement: DataFrame,
                        threshold: float = 0.5) -> DataFrame:
    """One row per distinct employee id with its rate and low-responder flag."""
    ids = employees.select("employee_id").distinct()
    return (ids.join(survey_response_rate(engagement), "employee_id", "left")
            .withColumn("low_responder",
                        low_responder("survey_response_rate", threshold)))


def enrich_employees(employees: DataFrame, engagement: DataFrame,
                     performance: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Employees plus survey_response_rate, low_responder and performance_rating."""
    cols = employees.columns
    rated = with_latest_rating(with_response_rate(employees, engagement), performance)
    return rated.select(
        *cols, "survey_response_rate",
        low_responder("survey_response_rate", threshold).alias("low_responder"),
        "performance_rating")
