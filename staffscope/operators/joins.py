"""Joins between the HR tables: scoping, existence flags, domain alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffscope.functions.columns import is_departed
from staffscope.operators.filters import filter_departments
from staffscope.sources.tables import HrTables


HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df`` (NULL included).

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast. Counting is a partial aggregate.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(share)).select(key)


def skew_safe_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left_semi",
                   null_safe: bool = False, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Join a large table to a lookup with one row per key, hot keys split off.

    Keys holding at least ``share`` of the rows of ``big`` are found with one
    aggregation; there are at most ``1 / share`` of them, so that short list
    is brought to the driver. Rows with a hot key meet the matching lookup
    rows (a filtered, equally short table) through a broadcast join and never
    shuffle; all other rows take the ordinary shuffle join, where no key can
    hold more than ``share`` of them. ``how`` is ``left_semi`` or ``inner``.
    """
    hot = [r[0] for r in hot_keys(big, key, share).collect()]
    values = [v for v in hot if v is not None]
    is_hot = F.col(key).isin(values) if values else F.lit(False)
    if null_safe and any(v is None for v in hot):
        is_hot = is_hot | F.col(key).isNull()
    is_hot = F.coalesce(is_hot, F.lit(False))

    def join(rows: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed(key, "_lookup_key")
        cond = (rows[key].eqNullSafe(r["_lookup_key"]) if null_safe
                else rows[key] == r["_lookup_key"])
        out = rows.join(r, cond, how)
        return out.drop("_lookup_key") if how != "left_semi" else out

    if not hot:
        return join(big, lookup)
    hot_rows = big.where(is_hot)
    cold_rows = big.where(~is_hot)
    hot_lookup = F.broadcast(lookup.where(is_hot))
    return join(hot_rows, hot_lookup).unionByName(join(cold_rows, lookup))


def semi_join_ids(df: DataFrame, ids: DataFrame, null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose employee_id occurs in ``ids``; never multiplied.

    With ``null_safe`` a NULL id matches a NULL id. A hot id (the survey
    system's placeholder, or any id holding a large share of rows) is joined
    by broadcast instead of landing in one shuffle partition.
    """
    right = ids.select("employee_id").distinct()
    return skew_safe_join(df, right, "employee_id", "left_semi", null_safe)


def scope_workforce(tables: HrTables, departments: list[str] | None) -> HrTables:
    """Restrict all four tables to the employees of a department selection.

    Employees are filtered by department (an empty selection keeps all);
    the other tables keep rows whose employee_id belongs to a kept employee,
    a NULL id matching a NULL id, so orphan rows leave in every case.
    """
    return scope_to_employees(tables, filter_departments(tables.employees, departments))


def scope_to_employees(tables: HrTables, emp: DataFrame) -> HrTables:
    """The four tables restricted to the given employee rows and their ids."""
    return HrTables(
        employees=emp,
        attrition_log=semi_join_ids(tables.attrition_log, emp),
        engagement=semi_join_ids(tables.engagement, emp),
        performance=semi_join_ids(tables.performance, emp),
    )


def logged_ids(attrition_log: DataFrame) -> DataFrame:
    """Distinct non-null employee ids of the exit log with a marker column."""
    return (attrition_log.where(F.col("employee_id").isNotNull())
            .select("employee_id").distinct()
            .withColumn("_in_log", F.lit(True)))


def mark_logged_exits(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """Departed employee rows with ``in_log``: whether the log holds the id.

    The log side is reduced to distinct ids first, so repeated log rows do
    not repeat employee rows.
    """
    departed = employees.where(is_departed()).select("employee_id")
    return (departed.join(logged_ids(attrition_log), "employee_id", "left")
            .select("employee_id",
                    F.coalesce(F.col("_in_log"), F.lit(False)).alias("in_log")))


def domain_frame(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """A fixed list as rows of (position, value), position from 1."""
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField(name, T.StringType(), False)])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def align_to_domain(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per listed value in list order; absent values get NULLs.

    The domain is a fixed, short list, so it is the broadcast side of the
    join whatever the size of ``df``.
    """
    domain = domain_frame(df.sparkSession, key, values)
    return (F.broadcast(domain).join(df, key, "left")
            .orderBy("position"))


def department_membership(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, department) pairs with both present.

    Rows of other tables belong to a department through these pairs, so
    repeated employee rows do not multiply them, and an id restated in two
    departments counts in both.
    """
    return (employees.where(F.col("employee_id").isNotNull()
                            & F.col("department").isNotNull())
            .select("employee_id", "department").distinct())


def status_membership(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, status) pairs with both present."""
    return (employees.where(F.col("employee_id").isNotNull()
                            & F.col("status").isNotNull())
            .select("employee_id", "status").distinct())


