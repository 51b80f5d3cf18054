"""Correcting misspelt values of the HR tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.session import job_folder
from staffscope.sources.sinks import write_tables
from staffscope.sources.tables import read_stored

#: The values that each corrected column may take.
KNOWN_VALUES = {
    S.EMPLOYEES: {
        "department": ["Operations", "Technology", "Sales", "Risk & Compliance", "Finance",
                       "Customer Service", "People & Culture", "Legal", "Marketing"],
        "legacy_entity_code": ["Origin", "Entity_A", "Entity_B"],
        "status": [S.ACTIVE, S.DEPARTED],
    },
    S.ATTRITION_LOG: {
        "exit_type": ["voluntary", "involuntary"],
        "pathway": ["push", "pull"],
    },
    S.ENGAGEMENT: {},
    S.PERFORMANCE: {"performance_rating": S.RATING_ORDER},
}

#: White space of any kind.
BLANKS = r"[\s\x{0085}\p{Z}]+"
#: Latin letters with or without accents, combining accents and ASCII signs.
#: Other scripts hold look-alikes that are different letters.
LATIN = r"^[\x{0020}-\x{007E}\x{00C0}-\x{024F}\x{0300}-\x{036F}\x{1E00}-\x{1EFF}]*$"


def corrected(column: str, known: list[str]) -> Column:
    """The known value that a text equals but for case, accents and white space."""
    text = F.trim(F.regexp_replace(column, BLANKS, " "))
    alike = F.collate(text, "UNICODE_CI_AI")
    match = F.coalesce(*[F.when(alike == F.collate(F.lit(k), "UNICODE_CI_AI"), F.lit(k))
                         for k in known])
    return (F.when(F.col(column).isin(known), F.col(column))
            .when(text.rlike(LATIN), F.coalesce(match, F.col(column)))
            .otherwise(F.col(column)))


def clean_table(rows: DataFrame, known: dict[str, list[str]]) -> DataFrame:
    """``rows`` with corrected values and without copied rows, all columns kept."""
    return rows.withColumns({c: corrected(c, v) for c, v in known.items()}).distinct()


def corrections(rows: DataFrame, table: str, known: dict[str, list[str]]) -> DataFrame:
    """Every stored value of the corrected columns, its clean value and its distinct rows."""
    counts = (rows.distinct().select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in known]))
        .alias("e")).select("e.*").where(F.col("stored_value").isNotNull())
        .groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("n_rows")))
    clean, is_known = F.col("stored_value"), F.lit(False)
    for column, values in known.items():
        here = F.col("column_name") == column
        clean = F.when(here, corrected("stored_value", values)).otherwise(clean)
        is_known = is_known | (here & F.col("clean_value").isin(values))
    return counts.withColumn("clean_value", clean).select(
        F.lit(table).alias("table_name"), "column_name", "stored_value", "clean_value",
        is_known.alias("is_known"), "n_rows")


def clean_tables(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the cleaned tables below ``path`` and return all corrections.

    ``path`` can then be the data folder of every report.
    """
    write_tables({f"{name}.parquet": clean_table(df, KNOWN_VALUES[name])
                  for name, df in tables.items()}, path)
    return reduce(DataFrame.unionByName, [
        corrections(df, name, KNOWN_VALUES[name])
        for name, df in tables.items() if KNOWN_VALUES[name]])


def run_clean_hr_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the HR tables with misspelt values corrected; list every correction."""
    return clean_tables({name: read_stored(spark, data_dir, name) for name in S.HR_TABLES},
                        job_folder(spark, "clean_hr_tables"))
