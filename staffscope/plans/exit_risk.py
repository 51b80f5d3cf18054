"""What raises the risk that an employee leaves within the next quarter."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_departed, is_true
from staffscope.operators.enrich import newest_extract
from staffscope.session import job_folder
from staffscope.sources.sinks import write_table
from staffscope.sources.tables import HrTables, load_hr_tables

SIGNALS = ["silent_share", "engagement", "rating", "service_years"]

#: Days after a survey in which an exit counts.
HORIZON = 91

#: Standard errors beyond this, per standard deviation, mean that a signal separates the outcomes.
SEPARATED = 100.0


def survey_periods(tables: HrTables, horizon: int = HORIZON) -> DataFrame:
    """One row per employee and survey date: the signals known then, and ``left``.

    Surveys and reviews become one timeline per employee, so each signal is a
    running value and nothing that came later can enter it. Both are first
    reduced to one row per employee and day. Signals without any value so far
    are NULL. Periods after an exit, or too recent for an outcome, are left out.
    """
    given = [F.when(~F.isnan(c), F.col(c)) for c in S.SCORE_COLUMNS]
    answered = is_true("response_flag")
    surveys = (tables.engagement
               .where("employee_id IS NOT NULL AND survey_date IS NOT NULL AND response_flag IS NOT NULL")
               .groupBy("employee_id", F.col("survey_date").alias("day"))
               .agg(F.max(answered).alias("answered"),
                    F.sum(F.when(answered, sum(F.coalesce(c, F.lit(0.0)) for c in given))).alias("total"),
                    F.sum(F.when(answered, sum(c.isNotNull().cast("int") for c in given))).alias("n_scores")))
    position = F.array_position(F.array(*map(F.lit, S.RATING_ORDER)), F.col("performance_rating"))
    reviews = (tables.performance.where("employee_id IS NOT NULL AND review_date IS NOT NULL")
               .groupBy("employee_id", F.col("review_date").alias("day"))
               .agg(F.max_by(F.struct(F.nullif(position, F.lit(0)).alias("rating")), "review_seq").alias("review")))
    so_far = (Window.partitionBy("employee_id").orderBy("day", F.col("answered").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = surveys.unionByName(reviews, allowMissingColumns=True).select(
        "employee_id", F.col("day").alias("survey_date"), "answered",
        F.avg((~F.col("answered")).cast("int")).over(so_far).alias("silent_share"),
        F.last(F.when(F.col("n_scores") > 0, F.col("total") / F.col("n_scores")), True).over(so_far)
        .alias("engagement"),
        F.last("review", True).over(so_far)["rating"].cast("double").alias("rating"))
    staff = newest_extract(tables.employees.select("employee_id", "hire_date", "exit_date", "status", "extracted_at"))
    last_day = tables.employees.agg(F.to_date(F.max("extracted_at"))).scalar()
    outcome = F.date_add("survey_date", horizon)
    here = ~is_departed() | F.coalesce(F.col("exit_date") > F.col("survey_date"), F.lit(False))
    return (timeline.where(F.col("answered").isNotNull()).join(staff, "employee_id")
            .where(here & (outcome <= last_day))
            .select("employee_id", "survey_date", "silent_share", "engagement", "rating",
                    (F.date_diff("survey_date", "hire_date") / 365.25).alias("service_years"),
                    (is_departed() & (F.col("exit_date") <= outcome)).alias("left")))


def risk_of_signals(periods: DataFrame, signals: list[str] = SIGNALS) -> DataFrame:
    """Logistic regression of ``left`` on the signals, without a penalty.

    Missing signals take the mean of the others. Returns signal, coefficient,
    std_error and odds_ratio, NULL for a signal that never varies and for all
    where no finite solution exists.
    """
    spark = periods.sparkSession
    stats = periods.agg(
        F.count_if("left").alias("n_left"), F.count_if(~F.col("left")).alias("n_stayed"),
        *[F.avg(c).alias(f"mean_{c}") for c in signals],
        # Rows at the mean add no variance but count.
        *[F.sqrt(F.var_pop(c) * F.count(c) / F.count(F.lit(1))).alias(f"spread_{c}") for c in signals]).first()
    used = [c for c in signals if (stats[f"spread_{c}"] or 0.0) > 1e-9 * abs(stats[f"mean_{c}"] or 0.0)]
    found = {}
    if used and stats["n_left"] and stats["n_stayed"]:
        scaled = periods.select(F.col("left").cast("double").alias("label"), *[
            F.coalesce((F.col(c) - stats[f"mean_{c}"]) / stats[f"spread_{c}"], F.lit(0.0)).alias(c) for c in used])
        alike = scaled.agg(*[F.avg(F.col(a) * F.col(b)) for a in used for b in used]).first()
        if np.linalg.eigvalsh(np.reshape(alike, (len(used), -1)))[0] > 1e-9:
            model = GeneralizedLinearRegression(family="binomial", link="logit", tol=1e-10, maxIter=100).fit(
                VectorAssembler(inputCols=used, outputCol="features").transform(scaled))
            errors = model.summary.coefficientStandardErrors
            if max(errors) < SEPARATED:
                found = {c: (b / stats[f"spread_{c}"], e / stats[f"spread_{c}"])
                         for c, b, e in zip(used, model.coefficients.tolist(), errors)}
    rows = [(c, *found[c], math.exp(found[c][0])) if c in found else (c, None, None, None) for c in signals]
    return spark.createDataFrame(rows, "signal string, coefficient double, std_error double, odds_ratio double")


def run_exit_risk_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How silence, engagement, rating and service change the risk of leaving soon."""
    periods = write_table(survey_periods(load_hr_tables(spark, data_dir)), job_folder(spark, "survey_periods"))
    return risk_of_signals(spark.read.parquet(periods))
