"""Typed access to the stored HR tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Columns are
selected by name and cast to the declared type, so a file with extra columns
or a different column order reads the same. Nothing is scanned until a
report runs; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Bind a frame to the declared schema of ``table`` by column name.

    Missing columns become typed nulls; extra columns are dropped.
    """
    target = S.SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with all the columns that it has."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class HrTables:
    """The four HR tables passed around as one unit."""

    employees: DataFrame
    attrition_log: DataFrame
    engagement: DataFrame
    performance: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            S.EMPLOYEES: self.employees,
            S.ATTRITION_LOG: self.attrition_log,
            S.ENGAGEMENT: self.engagement,
            S.PERFORMANCE: self.performance,
        }


def load_hr_tables(spark: SparkSession, data_dir: str) -> HrTables:
    """Lazily open the four HR tables of ``data_dir``."""
    return HrTables(*(read_table(spark, data_dir, n) for n in S.HR_TABLES))
