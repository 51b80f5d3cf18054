"""A keyed result table that streaming jobs upsert into.

Each micro-batch appends the rows it updated to ``<path>/batch_id=<n>``;
a key's current row is the one from the greatest batch. A replayed batch
(after a failure) overwrites its own partition, so replays are idempotent,
and no batch ever rewrites rows of another batch.

Every few batches the current rows are folded into a snapshot
``<path>/_snapshots/version=<n>`` covering batches up to ``n``; readers take
the newest complete snapshot and only the batches after it, so a read costs
one snapshot plus a few batches however long the stream has run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staffscope.sources.sinks import complete_versions

SNAPSHOTS = "_snapshots"


def upsert_batch(updated: DataFrame, path: str, batch_id: int) -> None:
    """Record the rows a micro-batch updated, replacing a replay of the same batch."""
    (updated.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (rows.groupBy(*keys).agg(latest.alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in values]))


def read_current(spark: SparkSession, path: str, keys: list[str],
                 upto: int | None = None, schema: StructType | None = None) -> DataFrame:
    """The current row of every key: the row from its latest batch.

    With ``upto`` only batches up to that id are considered. ``schema`` is that
    of the batches; a table whose batches were all empty cannot do without.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("batch_id", LongType())]))
    log = reader.parquet(path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snapshots = [v for v in complete_versions(spark, os.path.join(path, SNAPSHOTS))
                 if upto is None or v[0] <= upto]
    if snapshots:
        covered, snapshot_path = snapshots[-1]
        snapshot = (spark.read.parquet(snapshot_path)
                    .withColumn("batch_id", F.lit(covered).cast("long")))
        log = snapshot.unionByName(log.where(F.col("batch_id") > covered))
    return _latest(log, keys)


def compact(spark: SparkSession, path: str, keys: list[str], upto: int,
            schema: StructType | None = None) -> str:
    """Fold batches up to ``upto`` into a snapshot; returns its folder."""
    target = os.path.join(path, SNAPSHOTS, f"version={upto:012d}")
    read_current(spark, path, keys, upto, schema).write.mode("overwrite").parquet(target)
    return target


def batch_writer(path: str, keys: list[str], compact_every: int = 50):
    """A foreachBatch function: upsert the batch, compact every ``compact_every``."""
    def write(df: DataFrame, batch_id: int) -> None:
        upsert_batch(df, path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, path, keys, batch_id, df.schema)
    return write
