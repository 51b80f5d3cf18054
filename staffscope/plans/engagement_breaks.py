"""Survey waves at which the scores of a department shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_true
from staffscope.operators.enrich import newest_extract
from staffscope.sources.tables import read_table

#: Sums are taken of the distance to the middle of the scale, which keeps squares small.
MIDDLE = 3.0

#: Survey rows that one task groups. A task keeps a row for each group in memory.
TASK_ROWS = 250_000

#: Share of the answered surveys from which on an id is frequent: at most 100 ids are.
FREQUENT_SHARE = 0.01

_RUNS = ("department string, score string, first_wave int, last_wave int, n_values long, "
         "mean_score double, change double")


def with_department(answers: DataFrame, departments: DataFrame, frequent: list[int],
                    tasks: int) -> DataFrame:
    """Answers with the department of their employee; those without one are left out.

    The surveys of ``frequent`` ids, such as the survey system's placeholder,
    would fill one task of the join. These ids are few, so their departments
    are broadcast, and their surveys are dealt out by response_id instead.
    Dealing the departments out to ``tasks`` makes Spark do the same with the
    answers, unless all departments turn out small enough to broadcast.
    """
    is_frequent = F.col("employee_id").isin(frequent)
    of_frequent = F.broadcast(departments.where(is_frequent)
                              .withColumnRenamed("department", "_of_frequent"))
    key = F.when(is_frequent, F.col("response_id")).otherwise(F.col("employee_id"))
    return (answers.join(of_frequent, "employee_id", "left")
            .where(~is_frequent | F.col("_of_frequent").isNotNull())
            .withColumn("employee_id", key).drop("response_id")
            .join(departments.repartition(tasks, "employee_id"), "employee_id", "left")
            .withColumn("department", F.coalesce("_of_frequent", "department"))
            .where(F.col("department").isNotNull()))


def wave_sums(engagement: DataFrame, employees: DataFrame) -> DataFrame:
    """(department, score, wave_number, n, total, squares) of answered surveys.

    Surveys delivered twice count once. The others meet the department of their
    employee as they are, since sums per employee and wave would be wider.
    The number of tasks follows the number of surveys, which keeps the memory
    of a task the same for any table size.
    """
    tasks = 1 + engagement.count() // TASK_ROWS
    answered = engagement.where(is_true("response_flag") & F.col("employee_id").isNotNull())
    frequent = answered.stat.freqItems(["employee_id"], FREQUENT_SHARE).first()[0]
    answers = (answered.select("response_id", "employee_id", "wave_number", *S.SCORE_COLUMNS)
               .repartition(tasks, "response_id").dropDuplicates(["response_id"]))
    departments = newest_extract(employees.select("employee_id", "department", "extracted_at")).where(
        F.col("department").isNotNull()).select("employee_id", "department")
    sums = []
    for score in S.SCORE_COLUMNS:
        value = F.when(~F.isnan(score), F.col(score) - MIDDLE)
        sums += [F.count(value).alias(f"n_{score}"), F.sum(value).alias(f"total_{score}"),
                 F.sum(value * value).alias(f"squares_{score}")]
    per_wave = (with_department(answers, departments, frequent, tasks)
                .groupBy("department", "wave_number").agg(*sums))
    each = F.explode(F.array(*[
        F.struct(F.lit(score).alias("score"), F.col(f"n_{score}").alias("n"),
                 F.col(f"total_{score}").alias("total"), F.col(f"squares_{score}").alias("squares"))
        for score in S.SCORE_COLUMNS]))
    return per_wave.select("department", "wave_number", each.alias("s")).select(
        "department", "s.score", "wave_number", "s.n", "s.total", "s.squares").where("n > 0")


def cheapest_runs(n: np.ndarray, total: np.ndarray, squares: np.ndarray,
                  weight: float = 3.0) -> list[tuple[int, int]]:
    """Divide successive waves into runs (first, end) at the least cost.

    A run costs the squared distances of its values from their mean, plus
    ``weight`` * ln(values) * variance over all waves. Among equal costs the
    division with fewest runs counts, then the one with the earliest breaks.
    """
    sums = np.vstack([np.zeros(3), np.cumsum(np.column_stack([n, total, squares]), axis=0)])
    count, all_total, all_squares = sums[-1]
    fee = weight * np.log(count) * max(0.0, all_squares - all_total ** 2 / count) / count
    equal = 1e-10 * all_squares
    waves = len(n)
    cost, runs, end = np.zeros(waves + 1), np.zeros(waves + 1, int), np.zeros(waves, int)
    for first in reversed(range(waves)):
        size, part, square = (sums[first + 1:] - sums[first]).T
        costs = np.maximum(0.0, square - part ** 2 / size) + fee + cost[first + 1:]
        tied = np.flatnonzero(costs <= costs.min() + equal)
        best = tied[np.argmin(runs[first + 1:][tied])]
        cost[first], runs[first], end[first] = costs[best], runs[first + 1 + best] + 1, first + 1 + best
    found, first = [], 0
    while first < waves:
        found.append((first, int(end[first])))
        first = int(end[first])
    return found


def _runs_of_group(waves: pd.DataFrame) -> pd.DataFrame:
    waves = waves.sort_values("wave_number", ignore_index=True)
    n, total, squares = (waves[c].to_numpy(float) for c in ("n", "total", "squares"))
    rows, before = [], None
    for first, end in cheapest_runs(n, total, squares):
        size = n[first:end].sum()
        mean = MIDDLE + total[first:end].sum() / size
        rows.append((waves["department"][0], waves["score"][0], waves["wave_number"][first],
                     waves["wave_number"][end - 1], int(size), mean, None if before is None else mean - before))
        before = mean
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _RUNS.split(", ")])


def engagement_breaks_by_department(engagement: DataFrame, employees: DataFrame) -> DataFrame:
    """Runs of waves with a steady mean, for each department and score.

    ``change`` is the step from the run before, NULL for the first. Only sums
    per wave reach the search, so its groups hold one row for each wave.
    """
    return wave_sums(engagement, employees).groupBy("department", "score").applyInPandas(_runs_of_group, _RUNS)


def run_engagement_breaks_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey waves at which a department's engagement scores shifted."""
    return engagement_breaks_by_department(read_table(spark, data_dir, S.ENGAGEMENT),
                                           read_table(spark, data_dir, S.EMPLOYEES))
