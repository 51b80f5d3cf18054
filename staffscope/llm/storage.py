"""Reading corpus tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.session import job_folder
from staffscope.sources.tables import table_path

#: A word of a text: a run of anything but space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored table; whatever else it holds is not read."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result no longer depends on the plan behind it, so a lost executor
    costs one read instead of a recomputation.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> F.Column:
    """Tells rows apart that share a doc_id; NULL and empty texts differ."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text", F.length("text")))
