"""Streaming versions of the survey and exit reports.

Every job reads its table as a file stream (new Parquet files in a folder
are new rows), keeps running aggregates in Spark's state store, and
publishes results through a checkpointed query, so a stop and restart
neither loses nor double-counts rows. A job that is given the ``store`` of an
earlier run carries on where that one stopped. There is no watermark: a row counts
whenever it arrives, however late its recorded_at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope import schema as S
from staffscope.functions.columns import as_label, bool_label, is_true, ratio
from staffscope.operators.aggregates import EXIT_FIELDS
from staffscope.plans.engagement import ENGAGEMENT_TREND_SQL, SURVEY_RESPONSE_RATE_SQL
from staffscope.plans.exits import EXIT_CHARACTERISTICS_SQL
from staffscope.session import job_folder
from staffscope.streaming.keyed_table import batch_writer, read_current

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``<table>*.parquet`` in ``folder`` as they appear.

    Each match may be one file or a folder of part files, as Spark writes it.
    """
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _result_schema(spark: SparkSession, table: str, report) -> StructType:
    """The columns of a report over the rows of a table."""
    return report(spark.createDataFrame([], S.SCHEMAS[table])).schema


def run_query(query_writer, once: bool):
    writer = query_writer.trigger(availableNow=True) if once else query_writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state lives in RocksDB on local disk, not on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


# --- engagement trend ----------------------------------------------------------

def engagement_trend_sums(stream: DataFrame) -> DataFrame:
    """Running sum and count of each score per wave over answered rows."""
    answered = stream.where(is_true("response_flag") & F.col("wave_number").isNotNull())
    aggs = []
    for c in S.SCORE_COLUMNS:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    return answered.groupBy("wave_number").agg(*aggs)


def trend_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("wave_number",
                       *[F.try_divide(F.col(f"sum_{c}"), F.col(f"n_{c}")).alias(c)
                         for c in S.SCORE_COLUMNS])


def start_engagement_trend(spark: SparkSession, source: str, table: str, checkpoint: str,
                           once: bool = True, compact_every: int = 50,
                           max_files_per_trigger: int | None = None):
    """Keep per-wave sums current in ``table``; each batch upserts the waves it touched."""
    stream = table_stream(spark, source, S.ENGAGEMENT, max_files_per_trigger)
    sums = engagement_trend_sums(stream)
    writer = (sums.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table, ["wave_number"], compact_every)))
    return run_query(writer, once)


def engagement_trend_table(spark: SparkSession, table: str) -> DataFrame:
    return trend_from_sums(read_current(
        spark, table, ["wave_number"],
        schema=_result_schema(spark, S.ENGAGEMENT, engagement_trend_sums)))


# The streamed result equals the batch report over the whole table.
STREAM_ENGAGEMENT_TREND_SQL = ENGAGEMENT_TREND_SQL


def run_stream_engagement_trend(spark: SparkSession, data_dir: str,
                                store: str | None = None) -> DataFrame:
    """Per-wave engagement means kept current from the survey stream."""
    root = store or job_folder(spark, "stream_engagement_trend")
    table = os.path.join(root, "table")
    start_engagement_trend(spark, data_dir, table, os.path.join(root, "checkpoint"))
    return engagement_trend_table(spark, table)


# --- survey response rates ----------------------------------------------------------

def response_counts(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count_if(is_true("response_flag")).alias("n_answered"),
                 F.count("response_flag").alias("n_flagged")))


def start_survey_response_rates(spark: SparkSession, source: str, table: str,
                                checkpoint: str, once: bool = True, compact_every: int = 50,
                                max_files_per_trigger: int | None = None):
    """Keep per-employee answered and flagged counts current in ``table``."""
    use_rocksdb(spark)
    stream = table_stream(spark, source, S.ENGAGEMENT, max_files_per_trigger)
    counts = response_counts(stream)
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table, ["employee_id"], compact_every)))
    return run_query(writer, once)


def survey_response_rates_table(spark: SparkSession, table: str) -> DataFrame:
    current = read_current(
        spark, table, ["employee_id"], schema=_result_schema(spark, S.ENGAGEMENT, response_counts))
    return current.select("employee_id",
                          ratio("n_answered", "n_flagged").alias("survey_response_rate"))


STREAM_SURVEY_RESPONSE_RATES_SQL = SURVEY_RESPONSE_RATE_SQL


def run_stream_survey_response_rates(spark: SparkSession, data_dir: str,
                                     store: str | None = None) -> DataFrame:
    """Each employee's survey response rate kept current from the survey stream."""
    root = store or job_folder(spark, "stream_survey_response_rates")
    table = os.path.join(root, "table")
    start_survey_response_rates(spark, data_dir, table, os.path.join(root, "checkpoint"))
    return survey_response_rates_table(spark, table)


# --- exactly-once survey rows ----------------------------------------------------------

def start_dedupe_survey_responses(spark: SparkSession, source: str, table: str,
                                  checkpoint: str, once: bool = True,
                                  max_files_per_trigger: int | None = None):
    """Append each response_id once to ``table``.

    The state store remembers every response_id seen (no watermark, so a
    copy is caught however late it comes); the file sink and checkpoint
    make the appends exactly-once across restarts.
    """
    use_rocksdb(spark)
    rows = (table_stream(spark, source, S.ENGAGEMENT, max_files_per_trigger)
            .dropDuplicates(["response_id"]))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    return run_query(writer, once)


def run_stream_dedupe_survey_responses(spark: SparkSession, data_dir: str,
                                       store: str | None = None) -> DataFrame:
    """Survey rows delivered once per response_id from a re-sending stream."""
    root = store or job_folder(spark, "stream_dedupe_survey_responses")
    table = os.path.join(root, "table")
    start_dedupe_survey_responses(spark, data_dir, table, os.path.join(root, "checkpoint"))
    return spark.read.schema(S.SCHEMAS[S.ENGAGEMENT]).parquet(table)


STREAM_DEDUPE_SURVEY_RESPONSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY recorded_at) AS rn
  FROM engagement) WHERE rn = 1
"""


# --- exit characteristics ------------------------------------------------------------

def exit_counts(stream: DataFrame) -> DataFrame:
    labelled = stream.select(as_label("exit_type").alias("exit_type"),
                             as_label("pathway").alias("pathway"),
                             bool_label("regrettable_flag").alias("regrettable_flag"))
    return (labelled.unpivot([], EXIT_FIELDS, "field", "value")
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))


def start_exit_characteristics(spark: SparkSession, source: str, table: str,
                               checkpoint: str, once: bool = True, compact_every: int = 50,
                               max_files_per_trigger: int | None = None):
    """Keep exit field counts current in ``table``."""
    stream = table_stream(spark, source, S.ATTRITION_LOG, max_files_per_trigger)
    counts = exit_counts(stream)
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table, ["field", "value"], compact_every)))
    return run_query(writer, once)


STREAM_EXIT_CHARACTERISTICS_SQL = EXIT_CHARACTERISTICS_SQL


def run_stream_exit_characteristics(spark: SparkSession, data_dir: str,
                                    store: str | None = None) -> DataFrame:
    """Exit type, pathway and regrettable counts kept current from the exit stream."""
    root = store or job_folder(spark, "stream_exit_characteristics")
    table = os.path.join(root, "table")
    start_exit_characteristics(spark, data_dir, table, os.path.join(root, "checkpoint"))
    return read_current(spark, table, ["field", "value"],
                        schema=_result_schema(spark, S.ATTRITION_LOG, exit_counts))
