"""Writers for report and stored tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet to ``path`` and return the path.

    With ``partition_by``, ``overwrite`` is dynamic: it replaces only the
    partitions present in ``df`` and leaves the others as they are.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = (writer.option("partitionOverwriteMode", "dynamic")
                  .partitionBy(*partition_by))
    writer.parquet(path)
    return path


def empty_partitions(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Leave no rows in the named partitions of the table at ``path``.

    Dynamic overwriting only reaches partitions that get rows; these get a file
    without any, with the columns of ``df``. Partitions that do not exist stay so.
    """
    spark, jvm = df.sparkSession, df.sparkSession.sparkContext._jvm
    name = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    nothing = spark.createDataFrame([], df.drop(column).schema)
    for value in values:
        folder = jvm.org.apache.hadoop.fs.Path(path, name(column, value))
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            nothing.write.mode("overwrite").parquet(folder.toString())


def write_tables(tables: dict[str, DataFrame], root: str,
                 max_parallel: int = 4) -> dict[str, str]:
    """Write each named table to its own folder below ``root``.

    The writes are independent Spark jobs; up to ``max_parallel`` are
    submitted at once from driver threads, so small report jobs share the
    executors instead of running one after another.
    """
    def one(item):
        name, df = item
        return name, write_table(df, os.path.join(root, name))

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        return dict(pool.map(one, tables.items()))


def complete_versions(spark, path: str, parts: tuple[str, ...] = ("",)) -> list[tuple[int, str]]:
    """Versions ``<path>/version=<n>`` whose every part finished writing.

    A part is finished when its ``_SUCCESS`` marker exists, so a version
    left half-written by a failed run is ignored. Sorted by version number.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        done = all(fs.exists(hadoop_path(hadoop_path(status.getPath(), part) if part
                                         else status.getPath(), "_SUCCESS"))
                   for part in parts)
        if done:
            out.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(out)


def newest_version(spark, path: str) -> DataFrame | None:
    """The table last written below ``path`` by ``write_version``, if any."""
    versions = complete_versions(spark, path)
    return spark.read.parquet(versions[-1][1]) if versions else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version below ``path``; older ones stay as they are."""
    versions = complete_versions(df.sparkSession, path)
    number = versions[-1][0] + 1 if versions else 0
    return write_table(df, os.path.join(path, f"version={number:06d}"))
