"""Reports over every workforce segment, from one count per combination of attributes.

Employee rows are reduced once to counts and sums per combination of their
attributes. Everything below adds up those few rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import (
    attrition_pct, is_active, is_departed, ratio, round_metric,
)
from staffscope.operators.aggregates import rank_positions
from staffscope.operators.enrich import enrich_employees
from staffscope.operators.stats import two_proportion_z_test
from staffscope.plans.reports import BUILD_ENRICHED_EMPLOYEES_SQL
from staffscope.session import job_folder
from staffscope.sources.sinks import newest_version, write_version
from staffscope.sources.tables import load_hr_tables

ATTRIBUTES = ["department", "legacy_entity_code", "role_level", "hipo_flag",
              "low_responder", "performance_rating"]
FLAGS = ("hipo_flag", "low_responder")
TOTALS = ["n_employees", "n_active", "n_departed", "n_tenure", "sum_tenure_months",
          "n_compa", "sum_compa_ratio"]


def attribute_totals(enriched: DataFrame) -> DataFrame:
    """TOTALS per combination of ATTRIBUTES, whose values become text ('True'/'False')."""
    text = [(F.initcap(F.col(a).cast("string")) if a in FLAGS else F.col(a).cast("string"))
            .alias(a) for a in ATTRIBUTES]
    return enriched.groupBy(*text).agg(
        F.count(F.lit(1)).alias("n_employees"), F.count_if(is_active()).alias("n_active"),
        F.count_if(is_departed()).alias("n_departed"),
        F.count("tenure_months").alias("n_tenure"),
        F.coalesce(F.sum("tenure_months"), F.lit(0)).alias("sum_tenure_months"),
        F.count("compa_ratio").alias("n_compa"),
        F.coalesce(F.sum("compa_ratio"), F.lit(0.0)).alias("sum_compa_ratio"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_hr_tables(spark, data_dir)
    return enrich_employees(t.employees, t.engagement, t.performance)


def _sums(names: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in names]


# --- rounded tables -----------------------------------------------------------

def rounded_rate_tables(enriched: DataFrame, department: str = "Risk & Compliance") -> DataFrame:
    """Attrition per attribute to 1 decimal and compa-ratio by potential to 3.

    Columns: table_name, group_value, value. The firm's rate and all ratings
    are always listed; role levels are those of one department.
    """
    totals = attribute_totals(enriched)
    shown = {a: F.col(a) for a in ("department", "legacy_entity_code", "low_responder",
                                   "performance_rating", "hipo_flag")}
    shown["role_level"] = F.when(F.col("department") == department, F.col("role_level"))
    shown["overall"] = F.lit("all")
    entries = [F.struct(F.lit(name).alias("table_name"), value.alias("group_value"))
               for name, value in shown.items()]
    sums = ["n_employees", "n_departed", "n_compa", "sum_compa_ratio"]
    rows = totals.select(F.explode(F.array(*entries)).alias("e"), *sums).select("e.*", *sums)
    always = [("overall", "all"), *(("performance_rating", r) for r in S.RATING_ORDER)]
    listed = enriched.sparkSession.createDataFrame(always, "table_name string, group_value string")
    wanted = (F.col("table_name") != "performance_rating") | F.col("group_value").isin(S.RATING_ORDER)
    grouped = (rows.where(F.col("group_value").isNotNull() & wanted)
               .unionByName(listed, allowMissingColumns=True)
               .groupBy("table_name", "group_value").agg(*_sums(sums)))
    return grouped.select(
        "table_name", "group_value",
        F.when(F.col("table_name") == "hipo_flag",
               round_metric(ratio("sum_compa_ratio", "n_compa"), 3))
        .otherwise(round_metric(attrition_pct(), 1)).alias("value"))


def run_rounded_rate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rates and compa-ratios as printed in reports, in one table."""
    return rounded_rate_tables(_enriched(spark, data_dir))


_RATED = "SELECT '{0}' AS table_name, {1} AS group_value, status, compa_ratio FROM e"
ROUNDED_RATE_TABLES_SQL = f"""
WITH e AS ({BUILD_ENRICHED_EMPLOYEES_SQL}),
g AS ({_RATED.format('overall', "'all'")}
  UNION ALL {_RATED.format('department', 'department')}
  UNION ALL {_RATED.format('legacy_entity_code', 'legacy_entity_code')}
  UNION ALL {_RATED.format('role_level', 'role_level::VARCHAR')} WHERE department = 'Risk & Compliance'
  UNION ALL {_RATED.format('low_responder', "CASE WHEN low_responder THEN 'True' ELSE 'False' END")}
  UNION ALL {_RATED.format('hipo_flag', "CASE hipo_flag WHEN true THEN 'True' WHEN false THEN 'False' END")}),
r AS (SELECT unnest({S.RATING_ORDER!r}) AS group_value)
SELECT table_name, group_value,
       CASE WHEN table_name = 'hipo_flag' THEN round_even(avg(compa_ratio), 3)
            ELSE round_even(100 * count_if(status = 'departed') / count(*), 1) END AS value
FROM g WHERE group_value IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'performance_rating', group_value,
       round_even(100 * count_if(status = 'departed') / NULLIF(count(employee_id), 0), 1)
FROM r LEFT JOIN e ON performance_rating = group_value GROUP BY 1, 2
"""


# --- ranked segments ----------------------------------------------------------

def rank_attrition_segments(enriched: DataFrame, alpha: float = 0.05) -> DataFrame:
    """All values and pairs of values of ATTRIBUTES, by how many leavers they have too many.

    ``excess_leavers`` compares a segment with the firm's rate; ``holds_up``
    tells whether its difference from everyone else is significant at
    ``alpha`` after a correction for the number of segments tested
    (Benjamini-Hochberg).
    """
    totals = attribute_totals(enriched)
    none = F.lit(None).cast("string")

    def segment(a: str, b: str | None = None) -> Column:
        return F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"),
                        (F.lit(b) if b else none).alias("attribute_2"),
                        (F.col(b) if b else none).alias("value_2"))

    segments = [segment(a) for a in ATTRIBUTES]
    segments += [segment(a, b) for a, b in itertools.combinations(ATTRIBUTES, 2)]
    sums = ["n_employees", "n_departed"]
    key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    present = F.col("value_1").isNotNull() & (F.col("attribute_2").isNull()
                                              | F.col("value_2").isNotNull())
    grouped = (totals.select(F.explode(F.array(*segments)).alias("s"), *sums)
               .select("s.*", *sums).where(present).groupBy(*key).agg(*_sums(sums)))
    firm = totals.agg(*_sums(sums))
    n, d = F.col("n_employees"), F.col("n_departed")
    grouped = grouped.select("*", firm.select("n_employees").scalar().alias("_n"),
                             firm.select("n_departed").scalar().alias("_d"))
    tested = grouped.select(
        *key, *sums, attrition_pct().alias("attrition_pct"),
        (d - n * F.col("_d") / F.col("_n")).alias("excess_leavers"),
        *two_proportion_z_test(n, d, F.col("_n") - n, F.col("_d") - d))
    # The windows run over segments, not over employees.
    by_p = Window.orderBy(F.asc_nulls_last("p_value"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    passing = F.col("p_value") <= F.lit(alpha) * F.col("_rank") / F.col("_tests")
    judged = (tested.select("*", F.count("p_value").over(
                  by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_rank"),
                  F.count("p_value").over(everything).alias("_tests"))
              .withColumn("_limit", F.max(F.when(passing, F.col("p_value"))).over(everything))
              .withColumn("holds_up", F.coalesce(F.col("p_value") <= F.col("_limit"), F.lit(False))))
    return rank_positions(judged, F.desc("excess_leavers"), *map(F.col, key)).select(
        "position", *key, *sums, "attrition_pct", "excess_leavers", "z", "holds_up")


def run_rank_attrition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workforce segments ranked by how many more people they lose than expected."""
    return rank_attrition_segments(_enriched(spark, data_dir))


# --- totals for any selection -------------------------------------------------

def department_selection_totals(enriched: DataFrame) -> DataFrame:
    """TOTALS per department and value of every other attribute, and for ``all``.

    They add up over departments, so the figures of any selection follow from
    them without reading employees again.
    """
    fields = {a: F.col(a) for a in ATTRIBUTES[1:]} | {"all": F.lit("all")}
    entries = [F.struct(F.lit(name).alias("field"), value.alias("value"))
               for name, value in fields.items()]
    return (attribute_totals(enriched)
            .select("department", F.explode(F.array(*entries)).alias("e"), *TOTALS)
            .select("department", "e.*", *TOTALS).where(F.col("value").isNotNull())
            .groupBy("department", "field", "value").agg(*_sums(TOTALS)))


def selection_figures(totals: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """Headcount, attrition, mean tenure and pay per field and value of a selection.

    Reads only ``department_selection_totals``; an empty selection keeps all.
    """
    chosen = totals.where(F.col("department").isin(list(departments))) if departments else totals
    return chosen.groupBy("field", "value").agg(*_sums(TOTALS)).select(
        "field", "value", "n_employees", "n_active", "n_departed",
        attrition_pct().alias("attrition_pct"),
        (ratio("sum_tenure_months", "n_tenure") / 12).alias("avg_tenure_years"),
        ratio("sum_compa_ratio", "n_compa").alias("avg_compa_ratio"))


def run_department_selection_totals(spark: SparkSession, data_dir: str,
                                    store: str | None = None) -> DataFrame:
    """Store totals from which the figures of any department selection follow."""
    path = store or job_folder(spark, "selection_totals")
    write_version(department_selection_totals(_enriched(spark, data_dir)), path)
    return newest_version(spark, path)


_TOTALLED = """SELECT department, '{0}' AS field, {1} AS value, count(*)::BIGINT AS n_employees,
  count_if(status = 'active')::BIGINT AS n_active, count_if(status = 'departed')::BIGINT AS n_departed,
  count(tenure_months)::BIGINT AS n_tenure, COALESCE(sum(tenure_months), 0)::BIGINT AS sum_tenure_months,
  count(compa_ratio)::BIGINT AS n_compa, COALESCE(sum(compa_ratio), 0)::DOUBLE AS sum_compa_ratio
FROM e WHERE {1} IS NOT NULL GROUP BY 1, 2, 3"""
DEPARTMENT_SELECTION_TOTALS_SQL = f"WITH e AS ({BUILD_ENRICHED_EMPLOYEES_SQL})\n" + "\nUNION ALL ".join(
    _TOTALLED.format(field, value) for field, value in {
        "all": "'all'", "legacy_entity_code": "legacy_entity_code",
        "role_level": "role_level::VARCHAR", "performance_rating": "performance_rating",
        "hipo_flag": "CASE hipo_flag WHEN true THEN 'True' WHEN false THEN 'False' END",
        "low_responder": "CASE low_responder WHEN true THEN 'True' WHEN false THEN 'False' END",
    }.items())
