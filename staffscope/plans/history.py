"""History of employees from repeated extracts: what changed, and when."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.session import job_folder
from staffscope.sources.sinks import newest_version, write_table, write_version
from staffscope.sources.tables import read_table


def employee_versions(extracts: DataFrame) -> DataFrame:
    """One row per version of an employee, with the time in which it held.

    A version starts with the first extract and with every one that differs
    from the extract before it. The last version of an employee is current.
    """
    values = [c for c in extracts.columns if c not in ("employee_id", "extracted_at")]
    in_order = Window.partitionBy("employee_id").orderBy("extracted_at")
    row = F.struct(*values)
    starts = (extracts.dropDuplicates(["employee_id", "extracted_at"])
              .withColumn("_same", row.eqNullSafe(F.lag(row).over(in_order)))
              .where(~F.col("_same")).drop("_same"))
    return (starts.withColumn("valid_to", F.lead("extracted_at").over(in_order))
            .select("employee_id", *values, F.col("extracted_at").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def add_extracts(employees: DataFrame, path: str) -> DataFrame:
    """Add extracts to the history stored below ``path`` and return it.

    All extracts are kept, since a late one can fall between two others that
    looked alike. Loading in any order, or again, gives the same history.
    """
    spark = employees.sparkSession
    extracts = os.path.join(path, "extracts")
    known = newest_version(spark, os.path.join(path, "history"))
    fresh = employees if known is None else employees.join(
        spark.read.parquet(extracts).select("employee_id", "extracted_at").distinct(),
        ["employee_id", "extracted_at"], "left_anti").select(*employees.columns)
    write_table(fresh, extracts, mode="append")
    history = employee_versions(spark.read.parquet(extracts))
    return spark.read.parquet(write_version(history, os.path.join(path, "history")))


def run_build_employee_history(spark: SparkSession, data_dir: str,
                               store: str | None = None) -> DataFrame:
    """Versions of every employee, to report on the workforce as of any date."""
    return add_extracts(read_table(spark, data_dir, "employees"),
                        store or job_folder(spark, "employee_history"))


BUILD_EMPLOYEE_HISTORY_SQL = """
WITH x AS (SELECT DISTINCT ON (employee_id, extracted_at) * FROM employees),
p AS (SELECT *, row(*COLUMNS(* EXCLUDE (employee_id, extracted_at)))::VARCHAR AS v FROM x),
s AS (SELECT *, lag(v) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS before FROM p)
SELECT * EXCLUDE (extracted_at, v, before), extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM s WHERE v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY employee_id ORDER BY extracted_at)
"""
