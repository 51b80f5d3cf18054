"""An attrition report that may be shared outside the analysis team."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import attrition_pct
from staffscope.operators.disclosure import hidden_counts
from staffscope.operators.enrich import enrich_employees, newest_extract
from staffscope.plans.segments import ATTRIBUTES, attribute_totals
from staffscope.sources.tables import load_hr_tables

FIGURES = ["n_employees", "n_departed", "attrition_pct"]


def report_equations(rows: pd.DataFrame) -> np.ndarray:
    """How the counts of the report add up; each line of the result sums to zero.

    A missing ``department`` stands for all departments, a missing ``field``
    for a department as a whole.
    """
    everywhere, whole = rows["department"].isna(), rows["field"].isna()
    sums = []
    # The values of each field add up to the department, the departments to the firm.
    for total, parts, by in ((whole, ~whole, ["department", "field"]), (everywhere, ~everywhere, ["field", "value"])):
        same = ["department"] if by[0] == "department" else by
        place = {key: i for i, key in zip(rows.index[total], rows.loc[total, same].itertuples(index=False, name=None))}
        for key, members in rows[parts].groupby(by, dropna=False).groups.items():
            key = tuple(None if pd.isna(x) else x for x in key)
            line = np.zeros(len(rows), np.int64)
            line[members] = 1
            line[place[key[:len(same)]]] = -1
            sums.append(line)
    return np.array(sums)


def shareable_attrition_report(enriched: DataFrame, min_size: int = 10) -> DataFrame:
    """Attrition per department and value of each attribute, with small groups hidden.

    Totals per value, per department and overall are rows with a NULL in the
    other columns. Rows under ``min_size`` employees have NULL figures, and so do
    as many others as it takes to keep them from being worked out.
    ``enriched`` has one row per employee. Only counts reach the one task that
    chooses what to hide.
    """
    fields = ATTRIBUTES[1:]
    none = F.lit(None).cast("string")
    groups = [F.struct(scope.alias("department"), field.alias("field"), value.alias("value"))
              for scope in (F.col("department"), none)
              for field, value in [(none, none), *((F.lit(f), F.col(f)) for f in fields)]]
    counts = (attribute_totals(enriched.where(F.col("department").isNotNull()))
              .select(F.explode(F.array(*groups)).alias("g"), "n_employees", "n_departed").select("g.*", "n_employees", "n_departed")
              .groupBy("department", "field", "value")
              .agg(F.sum("n_employees").alias("n_employees"), F.sum("n_departed").alias("n_departed")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.astype({c: object for c in ("department", "field", "value")})
        rows = rows.where(rows.notna(), None).sort_values(["department", "field", "value"], ignore_index=True)
        hidden = hidden_counts(rows["n_employees"].to_numpy(np.int64), report_equations(rows), min_size)
        return rows.assign(hidden=hidden)

    chosen = counts.groupBy().applyInPandas(
        choose, "department string, field string, value string, n_employees long, n_departed long, hidden boolean")
    return chosen.withColumn("attrition_pct", attrition_pct()).select(
        "department", "field", "value", *(F.when(~F.col("hidden"), F.col(c)).alias(c) for c in FIGURES))


def run_shareable_attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition tables in which no small group is shown or can be worked out."""
    t = load_hr_tables(spark, data_dir)
    return shareable_attrition_report(enrich_employees(newest_extract(t.employees), t.engagement, t.performance))
