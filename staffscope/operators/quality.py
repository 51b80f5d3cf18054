"""Data-quality checks: shapes, missing values, repeats, orphans, reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.columns import is_departed, ratio
from staffscope.operators.joins import department_membership, logged_ids


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and stored column count of each table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()])


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_null) for every column, in one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (wide.unpivot([], df.columns, "column_name", "n_null")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("n_null").cast("long").alias("n_null")))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per table and column, only columns that have any."""
    return _union([null_counts(df, name) for name, df in tables.items()]) \
        .where(F.col("n_null") > 0)


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """n_rows, n_distinct_rows and n_repeated_ids of one table.

    Distinct rows are counted per employee_id with a distinct aggregate,
    which Spark shuffles on (employee_id, row): a hot id is spread over
    tasks by the row values.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    per_id = (df.groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.count_distinct(row).alias("_distinct")))
    return per_id.agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_distinct").cast("long").alias("n_distinct_rows"),
        F.count_if(F.col("employee_id").isNotNull() & (F.col("_distinct") > 1))
        .alias("n_repeated_ids"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
             F.coalesce("n_distinct_rows", F.lit(0)).alias("n_distinct_rows"),
             "n_repeated_ids")


def duplicate_rows_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows(df, name) for name, df in tables.items()])


def orphan_rows(df: DataFrame, employees: DataFrame, table_name: str) -> DataFrame:
    """Rows whose employee_id is missing, or unknown to the employees table.

    Rows are counted per id first, so the anti join sees one row per id.
    """
    per_id = df.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    orphans = per_id.where(F.col("employee_id").isNotNull()).join(known, "employee_id", "left_anti")
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("employee_id").isNull(), F.col("_rows"))),
                   F.lit(0)).cast("long").alias("n_null_id"))
    orphan_totals = orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_orphan_rows"),
        F.count(F.lit(1)).alias("n_orphan_ids"))
    return totals.select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_null_id",
        orphan_totals.select("n_orphan_rows").scalar().alias("n_orphan_rows"),
        orphan_totals.select("n_orphan_ids").scalar().alias("n_orphan_ids"))


def orphan_rows_by_table(employees: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    return _union([orphan_rows(df, employees, name) for name, df in others.items()])


def reconcile_departures(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """One row: n_departed, n_log_rows, matched_share of departed rows in the log."""
    departed = (employees.where(is_departed()).groupBy("employee_id")
                .agg(F.count(F.lit(1)).alias("_rows")))
    marked = departed.join(logged_ids(attrition_log), "employee_id", "left")
    counts = marked.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_departed"),
                        F.coalesce(F.sum(F.when(F.col("_in_log"), F.col("_rows"))),
                                   F.lit(0)).alias("_matched"))
    n_log = attrition_log.agg(F.count(F.lit(1)).alias("n_log_rows"))
    return counts.select(
        "n_departed",
        n_log.scalar().alias("n_log_rows"),
        ratio("_matched", "n_departed").alias("matched_share"))


def unlogged_departures_by_department(employees: DataFrame,
                                      attrition_log: DataFrame) -> DataFrame:
    """Per department: departed rows, those absent from the log, and log rows
    of the department's employees that no employees row marks departed."""
    depts = employees.where(F.col("department").isNotNull())
    # Departed rows are counted per (department, employee) first, so repeated
    # rows of one employee reach the join as a single row.
    departed = (depts.where(is_departed()).groupBy("department", "employee_id")
                .agg(F.count(F.lit(1)).alias("_rows"))
                .join(logged_ids(attrition_log), "employee_id", "left")
                .groupBy("department")
                .agg(F.sum("_rows").alias("n_departed"),
                     F.sum(F.when(F.col("_in_log").isNull(), F.col("_rows"))
                           .otherwise(F.lit(0))).alias("n_unlogged")))
    ever_departed = (employees.where(F.col("employee_id").isNotNull())
                     .groupBy("employee_id")
                     .agg(F.max(is_departed()).alias("_ever_departed")))
    log_rows = (attrition_log.where(F.col("employee_id").isNotNull())
                .groupBy("employee_id").agg(F.count(F.lit(1)).alias("_log_rows")))
    not_departed_log = (log_rows.join(ever_departed, "employee_id", "inner")
                        .where(~F.col("_ever_departed"))
                        .join(department_membership(employees), "employee_id", "inner")
                        .groupBy("department")
                        .agg(F.sum("_log_rows").alias("n_log_not_departed")))
    all_depts = depts.select("department").distinct()
    return (all_depts.join(departed, "department", "left")
            .join(not_departed_log, "department", "left")
            .select("department",
                    F.coalesce("n_departed", F.lit(0)).cast("long").alias("n_departed"),
                    F.coalesce("n_unlogged", F.lit(0)).cast("long").alias("n_unlogged"),
                    F.coalesce("n_log_not_departed", F.lit(0)).cast("long")
                    .alias("n_log_not_departed")))


def _profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns and null counts of one table as checks, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])

    def check(kind: str, column: str | None, value) -> Column:
        return F.struct(F.lit(kind).alias("check"), F.lit(name).alias("table_name"),
                        F.lit(column).cast("string").alias("column_name"),
                        value.cast("double").alias("value"))

    checks = [check("rows", None, F.col("_rows")), check("columns", None, F.lit(len(df.columns)))]
    checks += [check("nulls", c, F.col(f"_{i}")) for i, c in enumerate(df.columns)]
    return (counts.select(F.explode(F.array(*checks)).alias("r")).select("r.*")
            .where((F.col("check") != "nulls") | (F.col("value") > 0)))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Shapes, null counts and the departure reconciliation as one long table.

    Columns: check, table_name, column_name, value (double).
    """
    profiles = _union([_profile(df, name) for name, df in tables.items()])
    rec = reconcile_departures(tables["employees"], tables["attrition_log"])
    recon = rec.select(F.array(
        F.struct(F.lit("departed").alias("check"), F.lit("employees").alias("table_name"),
                 F.col("n_departed").cast("double").alias("value")),
        F.struct(F.lit("log_rows").alias("check"), F.lit("attrition_log").alias("table_name"),
                 F.col("n_log_rows").cast("double").alias("value")),
        F.struct(F.lit("matched_share").alias("check"), F.lit("employees").alias("table_name"),
                 F.col("matched_share").alias("value")),
    ).alias("r")).select(F.explode("r").alias("r")).select(
        "r.check", "r.table_name", F.lit(None).cast("string").alias("column_name"),
        "r.value")
    return profiles.unionByName(recon)
