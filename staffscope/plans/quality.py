"""Data-quality reports over the four HR tables as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope import schema as S
from staffscope.operators import quality as q
from staffscope.operators.joins import mark_logged_exits
from staffscope.sources.tables import load_hr_tables, read_stored, read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_hr_tables(spark, data_dir).as_dict()


def _as_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, data_dir, name) for name in S.HR_TABLES}


def run_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each HR table."""
    return q.table_shapes(_as_stored(spark, data_dir))


def _per_table(select: str) -> str:
    return "\nUNION ALL\n".join(select.format(t=t) for t in S.HR_TABLES)


TABLE_SHAPES_SQL = _per_table(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    "(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER "
    "AS n_columns")


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per table and column, only columns that have any."""
    return q.null_profile(_as_stored(spark, data_dir))


NULL_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, column_name, n_null::BIGINT AS n_null FROM "
    f"(UNPIVOT (SELECT {', '.join(f'count_if({c} IS NULL) AS {c}' for c in S.SCHEMAS[t].names)} "
    f"FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE n_null)"
    for t in S.HR_TABLES) + ") WHERE n_null > 0"


def run_duplicate_rows_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated ids in each HR table."""
    return q.duplicate_rows_by_table(_as_stored(spark, data_dir))


DUPLICATE_ROWS_BY_TABLE_SQL = _per_table(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS n_distinct_rows, "
    "(SELECT count(*) FROM (SELECT employee_id FROM (SELECT DISTINCT * FROM {t}) "
    "WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1))::BIGINT "
    "AS n_repeated_ids")


def run_orphan_rows_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit, survey and review rows whose employee is missing or unknown."""
    t = _tables(spark, data_dir)
    return q.orphan_rows_by_table(t[S.EMPLOYEES], {n: t[n] for n in S.HR_TABLES[1:]})


ORPHAN_ROWS_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
    f"count_if(employee_id IS NULL)::BIGINT AS n_null_id, "
    f"count_if(employee_id IS NOT NULL AND employee_id NOT IN "
    f"(SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))::BIGINT AS n_orphan_rows, "
    f"count(DISTINCT CASE WHEN employee_id NOT IN "
    f"(SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) THEN employee_id END)::BIGINT "
    f"AS n_orphan_ids FROM {t}"
    for t in S.HR_TABLES[1:])


def run_reconcile_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed employee rows against the exit log."""
    t = _tables(spark, data_dir)
    return q.reconcile_departures(t[S.EMPLOYEES], t[S.ATTRITION_LOG])


RECONCILE_DEPARTURES_SQL = """
SELECT count(*)::BIGINT AS n_departed, (SELECT count(*) FROM attrition_log)::BIGINT AS n_log_rows,
       (count_if(employee_id IN (SELECT employee_id FROM attrition_log WHERE employee_id IS NOT NULL))
        / NULLIF(count(*), 0))::DOUBLE AS matched_share
FROM employees WHERE status = 'departed'
"""


def run_mark_logged_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed employee rows flagged by whether the exit log holds them."""
    return mark_logged_exits(read_table(spark, data_dir, S.EMPLOYEES),
                             read_table(spark, data_dir, S.ATTRITION_LOG))


MARK_LOGGED_EXITS_SQL = """
SELECT employee_id,
       COALESCE(employee_id IN (SELECT employee_id FROM attrition_log WHERE employee_id IS NOT NULL),
                false) AS in_log
FROM employees WHERE status = 'departed'
"""


def run_unlogged_departures_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed rows missing from the log, and log rows of non-departed employees."""
    t = _tables(spark, data_dir)
    return q.unlogged_departures_by_department(t[S.EMPLOYEES], t[S.ATTRITION_LOG])


UNLOGGED_DEPARTURES_BY_DEPARTMENT_SQL = """
WITH logged AS (SELECT DISTINCT employee_id FROM attrition_log WHERE employee_id IS NOT NULL),
departed_ids AS (SELECT DISTINCT employee_id FROM employees WHERE status = 'departed'),
m AS (SELECT DISTINCT employee_id, department FROM employees
      WHERE employee_id IS NOT NULL AND department IS NOT NULL),
nl AS (SELECT m.department, count(*) AS n FROM attrition_log a JOIN m ON a.employee_id = m.employee_id
       WHERE a.employee_id NOT IN (SELECT employee_id FROM departed_ids) GROUP BY 1),
d AS (SELECT department, count_if(status = 'departed') AS n_departed,
             count_if(status = 'departed' AND (employee_id IS NULL OR employee_id NOT IN
                      (SELECT employee_id FROM logged))) AS n_unlogged
      FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT d.department, d.n_departed::BIGINT AS n_departed, d.n_unlogged::BIGINT AS n_unlogged,
       COALESCE(nl.n, 0)::BIGINT AS n_log_not_departed
FROM d LEFT JOIN nl ON d.department = nl.department
"""


def run_hr_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes, null counts and the departure reconciliation as one long table."""
    return q.data_quality_report(_as_stored(spark, data_dir))


HR_DATA_QUALITY_REPORT_SQL = f"""
WITH shapes AS ({TABLE_SHAPES_SQL}),
nulls AS ({NULL_PROFILE_SQL}),
rec AS ({RECONCILE_DEPARTURES_SQL})
SELECT 'rows' AS "check", table_name, NULL::VARCHAR AS column_name, n_rows::DOUBLE AS value
FROM shapes
UNION ALL SELECT 'columns', table_name, NULL, n_columns::DOUBLE FROM shapes
UNION ALL SELECT 'nulls', table_name, column_name, n_null::DOUBLE FROM nulls
UNION ALL SELECT 'departed', 'employees', NULL, n_departed::DOUBLE FROM rec
UNION ALL SELECT 'log_rows', 'attrition_log', NULL, n_log_rows::DOUBLE FROM rec
UNION ALL SELECT 'matched_share', 'employees', NULL, matched_share FROM rec
"""
