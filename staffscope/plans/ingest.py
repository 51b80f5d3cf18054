"""Loading HR CSV drops into typed tables, with a quarantine for bad lines."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.session import job_folder
from staffscope.sources import csv_drop
from staffscope.sources.csv_files import read_csv_lines
from staffscope.sources.sinks import empty_partitions, write_table
from staffscope.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.RAW_CSV_LINES)


def run_scan_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows from every delivered employees.csv."""
    return csv_drop.scan_table(_raw(spark, data_dir), S.EMPLOYEES)


def run_scan_attrition_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exit rows from every delivered attrition_log.csv."""
    return csv_drop.scan_table(_raw(spark, data_dir), S.ATTRITION_LOG)


def run_scan_engagement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey rows from every delivered engagement.csv."""
    return csv_drop.scan_table(_raw(spark, data_dir), S.ENGAGEMENT)


def run_scan_performance_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows from every delivered performance.csv."""
    return csv_drop.scan_table(_raw(spark, data_dir), S.PERFORMANCE)


def ingest_drop(raw: DataFrame, target: str) -> DataFrame:
    """Load CSV drop lines into typed tables below ``target``.

    Writes ``<target>/<table>.parquet`` for the four kinds and
    ``<target>/quarantine.parquet``, all partitioned by drop folder; with
    dynamic partition overwrite a rerun of a drop replaces that drop's rows,
    also where it has none any more, and leaves other drops alone. ``target`` can then be passed as the data
    folder of every report job. The parsed lines are written once and read
    back, so each output reads a short lineage. Returns the per-file counts.
    """
    spark = raw.sparkSession
    parsed_path = os.path.join(target, "_parsed_lines")
    write_table(csv_drop.parse_lines(raw), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    bound = [csv_drop.bind_table(parsed, t).persist(StorageLevel.MEMORY_AND_DISK)
             for t in S.HR_TABLES]
    bad = bound[0].transform(csv_drop.quarantine)
    for b in bound[1:]:
        bad = bad.unionByName(csv_drop.quarantine(b))
    bad = bad.unionByName(parsed.where(~F.col("table").isin(*S.HR_TABLES)).select(
        "drop", "file_name", "line_no", F.lit("unknown kind of file").alias("reason")))
    outputs = {t: csv_drop.good_rows(b, ["drop", "file_name", "line_no",
                                         *S.CSV_DROP_COLUMNS[t]])
               for t, b in zip(S.HR_TABLES, bound)}
    outputs["quarantine"] = bad

    delivered = {r[0] for r in parsed.select("drop").distinct().collect()}

    def write(item):
        name, df = item
        path = os.path.join(target, f"{name}.parquet")
        write_table(df, path, partition_by=["drop"])
        filled = {r[0] for r in df.select("drop").distinct().collect()}
        empty_partitions(df, path, "drop", sorted(delivered - filled))

    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(write, outputs.items()))
    counts = csv_drop.file_counts(raw, bound)
    counts_path = os.path.join(target, "_file_counts")
    write_table(counts, counts_path)
    for b in bound:
        b.unpersist()
    return spark.read.parquet(counts_path)


def ingest_csv_folders(spark: SparkSession, folders: list[str] | str, target: str) -> DataFrame:
    """Load drop folders of CSV files into typed tables below ``target``."""
    return ingest_drop(read_csv_lines(spark, folders), target)


def run_ingest_hr_csv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered CSV file; report data, loaded and quarantined lines per file."""
    return ingest_drop(_raw(spark, data_dir), job_folder(spark, "hr_csv_drop"))
