"""Stored tables and report bundles: enrichment, scoping, snapshots, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_true, percent
from staffscope.operators import aggregates as agg
from staffscope.operators.distributions import box_summary
from staffscope.operators.enrich import enrich_employees, newest_extract
from staffscope.operators.filters import filter_departments
from staffscope.operators.joins import scope_workforce
from staffscope.plans import attrition, engagement, performance, workforce
from staffscope.plans.findings import takeaways
from staffscope.session import job_folder
from staffscope.sources.sinks import newest_version, write_tables, write_version
from staffscope.sources.tables import HrTables, load_hr_tables, read_table


# --- enriched employees -------------------------------------------------------

def store_enriched_employees(tables: HrTables, path: str, threshold: float = 0.5) -> DataFrame:
    """Employees plus survey_response_rate, low_responder and latest rating, stored.

    The newest version below ``path`` is written and read back, so reports
    built on it scan one table instead of repeating two aggregations and joins.
    """
    write_version(enrich_employees(tables.employees, tables.engagement, tables.performance,
                                   threshold), path)
    return newest_version(tables.employees.sparkSession, path)


def load_workforce(spark: SparkSession, data_dir: str, store_path: str | None = None,
                   threshold: float = 0.5) -> HrTables:
    """The four tables, with employees replaced by the stored enriched table.

    The table that ``run_build_enriched_employees`` last stored below
    ``store_path`` is reused; if there is none, it is built first.
    """
    tables = load_hr_tables(spark, data_dir)
    path = store_path or job_folder(spark, "workforce")
    enriched = newest_version(spark, path)
    if enriched is None:
        enriched = store_enriched_employees(tables, path, threshold)
    return HrTables(enriched, tables.attrition_log, tables.engagement, tables.performance)


def run_build_enriched_employees(spark: SparkSession, data_dir: str, store: str | None = None,
                                 threshold: float = 0.5) -> DataFrame:
    """Store employees with response rate, low-responder flag and latest rating."""
    return store_enriched_employees(load_hr_tables(spark, data_dir),
                                    store or job_folder(spark, "enriched_employees"), threshold)


BUILD_ENRICHED_EMPLOYEES_SQL = """
WITH r AS (SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS rate
           FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id),
lr AS (SELECT employee_id, performance_rating FROM (
         SELECT *, row_number() OVER (PARTITION BY employee_id
           ORDER BY review_date IS NULL DESC, review_date DESC, review_seq DESC) AS rn
         FROM performance WHERE employee_id IS NOT NULL) WHERE rn = 1)
SELECT e.*, r.rate AS survey_response_rate, COALESCE(r.rate < 0.5, false) AS low_responder,
       lr.performance_rating
FROM employees e LEFT JOIN r ON e.employee_id = r.employee_id
LEFT JOIN lr ON e.employee_id = lr.employee_id
"""


# --- scoping ------------------------------------------------------------------

def scoped_row_counts(scoped: HrTables) -> DataFrame:
    """One row per table with its scoped row count."""
    frames = [df.agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in scoped.as_dict().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_scope_workforce(spark: SparkSession, data_dir: str,
                        departments=("Risk & Compliance", "Sales")) -> DataFrame:
    """Restrict the four tables to a department selection; rows per table."""
    return scoped_row_counts(scope_workforce(load_hr_tables(spark, data_dir),
                                             list(departments)))


SCOPE_WORKFORCE_SQL = """
WITH e AS (SELECT * FROM employees WHERE department IN ('Risk & Compliance', 'Sales'))
SELECT 'employees' AS table_name, count(*)::BIGINT AS n_rows FROM e
UNION ALL SELECT 'attrition_log', count(*)::BIGINT FROM attrition_log
  WHERE employee_id IN (SELECT employee_id FROM e)
     OR (employee_id IS NULL AND EXISTS (SELECT 1 FROM e WHERE employee_id IS NULL))
UNION ALL SELECT 'engagement', count(*)::BIGINT FROM engagement
  WHERE employee_id IN (SELECT employee_id FROM e)
     OR (employee_id IS NULL AND EXISTS (SELECT 1 FROM e WHERE employee_id IS NULL))
UNION ALL SELECT 'performance', count(*)::BIGINT FROM performance
  WHERE employee_id IN (SELECT employee_id FROM e)
     OR (employee_id IS NULL AND EXISTS (SELECT 1 FROM e WHERE employee_id IS NULL))
"""


def store_selection(spark: SparkSession, data_dir: str, departments: list[str]) -> str:
    """Write the four tables of a department selection; returns their folder.

    Any report on that folder is a report on the selection.
    """
    folder = job_folder(spark, "selection")
    scoped = scope_workforce(load_hr_tables(spark, data_dir), departments).as_dict()
    write_tables({f"{name}.parquet": df for name, df in scoped.items()}, folder)
    return folder


# --- current snapshot -----------------------------------------------------------

def upsert_snapshot(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge an extract into the current table; an older row never wins.

    The merge is a union of both sides reduced by newest_extract, so loading
    the same extract twice, or extracts in any order, gives the same table.
    """
    both = incoming if current is None else current.unionByName(incoming)
    return newest_extract(both)


def refresh_snapshot(employees: DataFrame, path: str) -> DataFrame:
    """Upsert ``employees`` into the stored snapshot at ``path`` (a new version).

    Each refresh writes a new version folder and never rewrites the one it
    reads, so a failed run leaves the previous version intact.
    """
    spark = employees.sparkSession
    merged = upsert_snapshot(newest_version(spark, path), employees)
    return spark.read.parquet(write_version(merged, path))


def run_current_employee_snapshot(spark: SparkSession, data_dir: str,
                                  store: str | None = None) -> DataFrame:
    """One current row per employee, the newest extract winning."""
    return refresh_snapshot(read_table(spark, data_dir, S.EMPLOYEES),
                            store or job_folder(spark, "current_employees"))


CURRENT_EMPLOYEE_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS rn
  FROM employees WHERE employee_id IS NOT NULL) WHERE rn = 1
"""


# --- report bundles ---------------------------------------------------------------

def _scoped_per_id(per_id: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a per-employee aggregate whose id is selected (NULL matches NULL).

    ``per_id`` holds at most one row per id (and key), so the join has no
    hot key whatever the skew of the table it was aggregated from.
    """
    return per_id.join(ids, per_id["employee_id"].eqNullSafe(ids["_selected_id"]),
                       "left_semi")


def selection_tables(tables: HrTables, employees: DataFrame) -> dict[str, DataFrame]:
    """Survey and exit figures of a selection of employees, from per-employee sums.

    Scoping keeps every row of a selected id and no row of any other id, so
    summing per employee first and scoping the sums gives the same figures
    as scoping the rows, without shuffling a single survey or exit row.
    """
    ids = employees.select(F.col("employee_id").alias("_selected_id")).distinct()
    answered = tables.engagement.where(F.col("response_flag")
                                       & F.col("wave_number").isNotNull())
    wave_sums = answered.groupBy("employee_id", "wave_number").agg(
        *agg.score_sums(["employee_id", "wave_number"]))
    trend = (_scoped_per_id(wave_sums, ids).groupBy("wave_number")
             .agg(*agg.means_from_sums(["wave_number"]))
             .select("wave_number", *S.SCORE_COLUMNS).orderBy("wave_number"))
    labelled = tables.attrition_log.select(
        "employee_id", "regrettable_flag",
        *[label.alias(f"_{name}") for name, label in agg.exit_labels().items()])
    log_sums = (labelled.groupBy("employee_id", *[f"_{n}" for n in agg.EXIT_FIELDS])
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count("regrettable_flag").alias("_flagged"),
                     F.count_if(is_true("regrettable_flag")).alias("_regrettable")))
    scoped_log = _scoped_per_id(log_sums, ids)
    regret = scoped_log.agg(
        F.when(F.coalesce(F.sum("_rows"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(percent(F.sum("_regrettable"), F.sum("_flagged")))
        .alias("regrettable_pct"))
    exits = (scoped_log.select("_rows", *[F.col(f"_{n}").alias(n) for n in agg.EXIT_FIELDS])
             .unpivot(["_rows"], agg.EXIT_FIELDS, "field", "value")
             .groupBy("field", "value").agg(F.sum("_rows").cast("long").alias("n")))
    kpi = (employees.agg(*agg.kpi_aggregates())
           .withColumn("regrettable_pct", regret.scalar())
           .select("active_headcount", "attrition_pct", "avg_tenure_years",
                   "regrettable_pct", "avg_compa_ratio"))
    return {"engagement_trend": trend, "exit_characteristics": exits, "kpi_summary": kpi}


def dashboard_tables(tables: HrTables, employees: DataFrame,
                     enriched: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table over one selection of employees."""
    emp = employees
    selection = selection_tables(tables, emp)
    return {
        "kpi_summary": selection["kpi_summary"],
        "headcount_by_department": workforce.headcount_by_department(emp),
        "tenure_histogram": workforce.tenure_histogram(emp),
        "attrition_by_department": attrition.attrition_by(emp, "department"),
        "attrition_by_cohort": attrition.attrition_by(emp, "legacy_entity_code"),
        "attrition_by_role_level": attrition.attrition_by_role_level(emp),
        "exit_characteristics": selection["exit_characteristics"],
        "engagement_trend": selection["engagement_trend"],
        "attrition_by_responder": engagement.attrition_by_responder(enriched),
        "compa_box_summary_hazen": box_summary(emp, "hipo_flag", "compa_ratio", "hazen"),
        "attrition_by_rating": performance.attrition_by_rating(enriched),
        "takeaways": takeaways(enriched),
    }


def write_report_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to its own folder below ``root``; one row per table
    with its row count, read back from what was written."""
    spark = next(iter(tables.values())).sparkSession
    paths = write_tables(tables, root)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for name, path in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def department_dashboard_bundle(tables: HrTables, departments: list[str] | None,
                                root: str) -> DataFrame:
    """Write every dashboard table of a department selection below ``root``.

    The four tables are scoped to the selection (see ``scope_workforce``):
    employee reports read the selected rows, and survey, review and exit
    figures are summed per employee before the selection is applied. The
    default selection is every non-null department, so employees with no
    department leave. With no employee selected nothing is written and the
    result is empty.
    """
    spark = tables.employees.sparkSession
    if departments is None:
        selected = tables.employees.where(F.col("department").isNotNull())
    else:
        selected = filter_departments(tables.employees, departments)
    if selected.isEmpty():
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    # Enrichment joins by id equality and a selected id keeps all its survey
    # and review rows, so the selection's enrichment reads the whole tables.
    selection = HrTables(selected, tables.attrition_log, tables.engagement,
                         tables.performance)
    enriched = store_enriched_employees(selection, job_folder(spark, "enriched_employees"))
    return write_report_tables(dashboard_tables(tables, selected, enriched), root)


def run_department_dashboard_bundle(spark: SparkSession, data_dir: str,
                                    departments: list[str] | None = None) -> DataFrame:
    """Every dashboard table for a selection of departments, by default all."""
    return department_dashboard_bundle(load_hr_tables(spark, data_dir), departments,
                                       job_folder(spark, "dashboard"))


def eda_tables(tables: HrTables, enriched: DataFrame) -> dict[str, DataFrame]:
    """The aggregate behind each exploratory figure, firm-wide and unscoped."""
    emp = tables.employees
    return {
        "headcount_by_department": workforce.headcount_by_department(emp),
        "tenure_histogram": workforce.tenure_histogram(emp),
        "attrition_by_department": attrition.attrition_by(emp, "department"),
        "attrition_by_cohort": attrition.attrition_by(emp, "legacy_entity_code"),
        "attrition_by_role_level": attrition.attrition_by_role_level(emp),
        "exit_counts": agg.exit_characteristics(tables.attrition_log, keep_nulls=False),
        "engagement_trend": agg.engagement_trend(tables.engagement),
        "attrition_by_responder": engagement.attrition_by_responder(enriched),
        "compa_box_summary": box_summary(emp, "hipo_flag", "compa_ratio", "linear"),
        "attrition_by_rating": performance.attrition_by_rating(enriched),
    }


def export_eda_tables(tables: HrTables, root: str) -> DataFrame:
    """Write every exploratory aggregate to its own folder below ``root``."""
    enriched = store_enriched_employees(
        tables, job_folder(tables.employees.sparkSession, "enriched_employees"))
    return write_report_tables(eda_tables(tables, enriched), root)


def run_export_eda_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten exploratory aggregates, firm-wide, each to its own folder."""
    return export_eda_tables(load_hr_tables(spark, data_dir), job_folder(spark, "eda"))
