"""CSV files on storage as (file_name, line_no, line) rows.

A drop folder holds ``employees.csv``, ``attrition_log.csv``,
``engagement.csv`` and ``performance.csv`` (any subset). Files are read with
the text source, split by byte ranges across tasks. Line numbers come from
the plan itself, without Python: within one split, lines keep their order
and ``monotonically_increasing_id`` counts them; a small table with one row
per split supplies how many lines the earlier splits of the same file hold.
The rows then go through the same parser as lines stored in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_paths(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.isFile() and st.getPath().getName().endswith(".csv"))


def read_csv_lines(spark: SparkSession, folders: list[str] | str) -> DataFrame:
    """Lines of every CSV file in the drop folders, numbered from 1 per file.

    ``file_name`` is '<drop folder>/<file>'. The text reader drops a
    byte-order mark at the start of a file.
    """
    folders = [folders] if isinstance(folders, str) else list(folders)
    paths = [p for folder in folders for p in csv_paths(spark, folder)]
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    # One row per split; at most one per block of input.
    splits = lines.groupBy("_path", "_split").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = (Window.partitionBy("_path").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = lines.join(offsets.select("_path", "_split", "_first", "_before"),
                          ["_path", "_split"])
    return numbered.select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).alias("line_no"),
        "line")
