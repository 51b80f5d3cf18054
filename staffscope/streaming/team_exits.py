"""Alerts for teams that lose several people within a short time.

The exit log arrives as a stream. Two tables are kept: the first report of
every exit, and the alerts. A batch recomputes the alerts of the teams that
its exits touch, from all exits known by then; a late row therefore corrects
earlier alerts, and a repeated batch writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.session import job_folder
from staffscope.sources.tables import read_stored
from staffscope.streaming.jobs import run_query, table_stream, use_rocksdb
from staffscope.streaming.keyed_table import batch_writer, read_current

EXIT_KEY = ["employee_id", "exit_date"]
ALERT_KEY = ["manager_id", "exit_date"]
EXITS = "employee_id long, exit_date date, logged_at timestamp"
ALERTS = "manager_id long, exit_date date, n_exits long, known_at timestamp"


def first_reports(log: DataFrame) -> DataFrame:
    """When each exit was first logged; rows without an id or a date say nothing."""
    return (log.where(F.col("employee_id").isNotNull() & F.col("exit_date").isNotNull())
            .groupBy(*EXIT_KEY).agg(F.min("logged_at").alias("logged_at")))


def teams_with_managers(lines: DataFrame) -> DataFrame:
    """Distinct (manager_id, employee_id) of each manager's reports and the manager."""
    named = lines.where(F.col("manager_id").isNotNull())
    return (named.select("manager_id", "employee_id")
            .unionByName(named.select("manager_id", F.col("manager_id").alias("employee_id"))).distinct())


def team_exit_alerts(exits: DataFrame, teams: DataFrame, window_days: int = 90, min_exits: int = 2) -> DataFrame:
    """One row per team and exit date with ``min_exits`` leavers in the days up to it.

    Someone counts from an exit date until the window has passed or their next
    exit date takes over, so leavers are running totals. ``known_at`` needs
    only the ``min_exits`` first reports of each day. Teams are reduced to a
    row per day before days are compared, whatever their size.
    """
    following = F.lead("exit_date").over(Window.partitionBy("employee_id").orderBy("exit_date"))
    until = F.least(F.date_add("exit_date", window_days), following)
    members = exits.withColumn("until", until).join(teams, "employee_id")
    first = Window.partitionBy(*ALERT_KEY).orderBy("logged_at", "employee_id")
    report = F.struct("logged_at", "employee_id")
    comes = members.withColumn("place", F.row_number().over(first)).groupBy(*ALERT_KEY).agg(
        F.count(F.lit(1)).alias("change"),
        F.collect_list(F.when(F.col("place") <= min_exits, report)).alias("reports"))
    goes = members.groupBy("manager_id", F.col("until").alias("exit_date")).agg((-F.count(F.lit(1))).alias("change"))
    days = comes.unionByName(goes, allowMissingColumns=True).groupBy(*ALERT_KEY).agg(
        F.sum("change").alias("change"), F.first("reports", True).alias("reports"))
    by_day = Window.partitionBy("manager_id").orderBy(F.unix_date("exit_date"))
    recent = F.array_sort(F.flatten(F.collect_list("reports").over(by_day.rangeBetween(1 - window_days, 0))))
    people = F.transform("recent", lambda r: r["employee_id"])
    # Of several reports about one person, the first counts.
    distinct = F.filter("recent", lambda r, i: F.array_position(people, r["employee_id"]) == i + 1)
    return (days.select(*ALERT_KEY, "reports", F.sum("change").over(by_day).alias("n_exits"), recent.alias("recent"))
            .where(F.col("reports").isNotNull() & (F.col("n_exits") >= min_exits))
            .select(*ALERT_KEY, "n_exits", F.get(distinct, F.lit(min_exits - 1))["logged_at"].alias("known_at")))


def start_team_exit_alerts(spark: SparkSession, source: str, lines: DataFrame, root: str, once: bool = True,
                           compact_every: int = 50, max_files_per_trigger: int | None = None,
                           window_days: int = 90, min_exits: int = 2):
    """Keep the alerts below ``root`` current; started again, it carries on there."""
    use_rocksdb(spark)
    exits, alerts = os.path.join(root, "exits"), os.path.join(root, "alerts")
    keep_exits = batch_writer(exits, EXIT_KEY, compact_every)
    keep_alerts = batch_writer(alerts, ALERT_KEY, compact_every)
    teams = teams_with_managers(lines)

    def update(batch: DataFrame, batch_id: int) -> None:
        keep_exits(batch, batch_id)
        session = batch.sparkSession
        changed = (session.read.schema(f"{EXITS}, batch_id long").parquet(exits)
                   .where(F.col("batch_id") == batch_id).select("employee_id").distinct())
        touched = teams.join(changed, "employee_id", "left_semi").select("manager_id").distinct()
        known = read_current(session, exits, EXIT_KEY, batch_id, batch.schema)
        keep_alerts(team_exit_alerts(known, teams.join(touched, "manager_id", "left_semi"),
                                     window_days, min_exits), batch_id)

    reports = first_reports(table_stream(spark, source, S.ATTRITION_LOG, max_files_per_trigger))
    return run_query(reports.writeStream.outputMode("update")
                     .option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(update), once)


def team_exit_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """The current alerts below ``root``."""
    schema = spark.createDataFrame([], ALERTS).schema
    return read_current(spark, os.path.join(root, "alerts"), ALERT_KEY, schema=schema)


def run_stream_team_exit_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Teams that lost a second person within 90 days, from the exit log as a stream."""
    root = store or job_folder(spark, "stream_team_exit_alerts")
    start_team_exit_alerts(spark, data_dir, read_stored(spark, data_dir, "reporting_lines"), root)
    return team_exit_alerts_table(spark, root)


STREAM_TEAM_EXIT_ALERTS_SQL = """
WITH t AS (SELECT manager_id, employee_id FROM reporting_lines WHERE manager_id IS NOT NULL
           UNION SELECT manager_id, manager_id FROM reporting_lines WHERE manager_id IS NOT NULL),
x AS (SELECT manager_id, employee_id, exit_date, min(logged_at) AS logged_at
      FROM attrition_log JOIN t USING (employee_id) WHERE exit_date IS NOT NULL GROUP BY ALL),
p AS (SELECT d.manager_id, d.exit_date, x.employee_id, min(x.logged_at) AS logged_at
      FROM (SELECT DISTINCT manager_id, exit_date FROM x) d
      JOIN x ON x.manager_id = d.manager_id AND x.exit_date BETWEEN d.exit_date - 89 AND d.exit_date GROUP BY ALL)
SELECT manager_id, exit_date, count(*) AS n_exits, list_sort(list(logged_at))[2] AS known_at
FROM p GROUP BY ALL HAVING count(*) >= 2
"""
