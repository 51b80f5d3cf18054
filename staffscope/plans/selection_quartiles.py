"""Quartiles of any department selection from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import tenure_years
from staffscope.session import job_folder
from staffscope.sources.sinks import newest_version, write_version
from staffscope.sources.tables import read_table

#: Size of a summary; with it, ranks are off by about 0.25% of the values at most.
SKETCH_SIZE = 2000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def department_summaries(employees: DataFrame) -> DataFrame:
    """(department, measure, n_values, sketch), from one pass over the employee rows.

    The sketches can be merged in any order without losing precision.
    """
    measures = {"tenure_years": tenure_years(), "compa_ratio": F.when(~F.isnan("compa_ratio"), F.col("compa_ratio"))}
    summaries = employees.where(F.col("department").isNotNull()).groupBy("department").agg(*[
        F.struct(F.lit(name).alias("measure"), F.count(value).alias("n_values"),
                 F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE).alias("sketch")).alias(name)
        for name, value in measures.items()])
    return (summaries.select("department", F.explode(F.array(*measures)).alias("s"))
            .select("department", "s.*").where("n_values > 0"))


def _quartiles(sketch: Column) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(name) for name, p in QUARTILES.items()]


def selection_quartiles(summaries: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """measure, n_values and quartiles of the chosen departments, by default all."""
    chosen = summaries if departments is None else summaries.where(F.col("department").isin(departments))
    return (chosen.groupBy("measure")
            .agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))
            .select("measure", "n_values", *_quartiles(F.col("sketch"))))


def quartiles_without_each(summaries: DataFrame) -> DataFrame:
    """Quartiles of all departments (``left_out`` NULL) and of all but one each.

    The departments before and after the one left out are merged as running
    totals, so the work grows with the number of departments, not its square.
    """
    names = summaries.select("department").distinct()
    measures = summaries.select("measure").distinct()
    before = Window.partitionBy("measure").orderBy("department").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("measure").orderBy(F.desc("department")).rowsBetween(Window.unboundedPreceding, -1)
    merged = F.kll_merge_agg_double("sketch")
    others = (summaries.select(
        F.col("department").alias("left_out"), "measure",
        (F.sum("n_values").over(Window.partitionBy("measure")) - F.col("n_values")).alias("n_values"),
        F.count("sketch").over(before).alias("n_before"), F.count("sketch").over(after).alias("n_after"),
        merged.over(before).alias("lower"), merged.over(after).alias("upper")).where("n_values > 0"))
    sketch = (F.when(F.col("n_before") == 0, F.col("upper")).when(F.col("n_after") == 0, F.col("lower"))
              .otherwise(F.kll_sketch_merge_double("lower", "upper")))
    whole = selection_quartiles(summaries)
    return (whole.select(F.lit(None).cast("string").alias("left_out"), "*")
            .unionByName(others.select("left_out", "measure", "n_values", *_quartiles(sketch))))


def store_department_summaries(employees: DataFrame, path: str) -> DataFrame:
    """Write the summaries as the newest version below ``path`` and read them back."""
    write_version(department_summaries(employees), path)
    return newest_version(employees.sparkSession, path)


def run_department_selection_quartiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Tenure and compa-ratio quartiles of all departments, and without each one."""
    return quartiles_without_each(store_department_summaries(
        read_table(spark, data_dir, S.EMPLOYEES), store or job_folder(spark, "department_summaries")))
