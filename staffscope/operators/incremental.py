"""Incremental upkeep of the enriched employee table.

The stored state keeps, per employee, the counts behind the survey
response rate and the latest review, plus the response_ids already
applied. A refresh reads only the new survey and review rows:

* survey rows are de-duplicated by response_id and anti-joined with the
  applied ids, so a re-sent or re-applied row counts once;
* counts are additive, latest reviews are a maximum, so batches can come
  in any split and order and still end at the full rebuild;
* only employees touched by the batch get new derived columns; all other
  enriched rows are carried over as stored.

The parts are written one after another, each from those stored before it:
responses with the employee and flag of the new ones, then counts, then the
enriched table. ``touched`` marks the employees that the last batch had rows of.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.columns import latest_review_key, ratio
from staffscope.operators.enrich import latest_review, low_responder, survey_response_counts
from staffscope.sources.sinks import complete_versions, write_tables

DERIVED = ["survey_response_rate", "low_responder", "performance_rating"]
PARTS = ("enriched", "response_counts", "latest_reviews", "applied_responses")


@dataclass(frozen=True)
class EnrichedState:
    enriched: DataFrame
    response_counts: DataFrame
    latest_reviews: DataFrame
    applied_responses: DataFrame


def _distinct_responses(engagement: DataFrame) -> DataFrame:
    """One row per response_id; rows sharing it are copies of one answer."""
    return engagement.dropDuplicates(["response_id"]).select(
        "response_id", "employee_id", "response_flag")


def _attach(employees: DataFrame, counts: DataFrame, latest: DataFrame,
            threshold: float) -> DataFrame:
    rates = counts.select("employee_id",
                          ratio("n_answered", "n_flagged").alias("survey_response_rate"))
    ratings = latest.select("employee_id", "performance_rating")
    joined = employees.join(rates, "employee_id", "left").join(ratings, "employee_id", "left")
    return joined.select(*employees.columns, "survey_response_rate",
                         low_responder("survey_response_rate", threshold).alias("low_responder"),
                         "performance_rating")


def _attach_touched(enriched: DataFrame, counts: DataFrame, latest: DataFrame,
                    threshold: float) -> DataFrame:
    """Enriched rows with new derived columns where the batch touched the employee.

    Only the touched employees of ``counts`` and ``latest`` are joined, so a
    small batch meets the stored table without shuffling it.
    """
    rates = counts.where("touched").select(
        "employee_id", F.col("touched").alias("_surveyed"),
        ratio("n_answered", "n_flagged").alias("_rate"))
    ratings = latest.where("touched").select(
        "employee_id", F.col("touched").alias("_reviewed"),
        F.col("performance_rating").alias("_rating"))
    rate = F.when(F.col("_surveyed"), F.col("_rate")).otherwise(F.col("survey_response_rate"))
    low = F.when(F.col("_surveyed") | F.col("_reviewed"), low_responder(rate, threshold))
    rating = F.when(F.col("_reviewed"), F.col("_rating"))
    joined = enriched.join(rates, "employee_id", "left").join(ratings, "employee_id", "left")
    return joined.select(
        *[c for c in enriched.columns if c not in DERIVED],
        rate.alias("survey_response_rate"),
        low.otherwise(F.col("low_responder")).alias("low_responder"),
        rating.otherwise(F.col("performance_rating")).alias("performance_rating"))


def _write_parts(path: str, **parts: DataFrame) -> list[DataFrame]:
    """Write parts of a state below ``path`` and return them read back."""
    written = write_tables(parts, path)
    return [df.sparkSession.read.parquet(written[part]) for part, df in parts.items()]


def write_initial_state(path: str, employees: DataFrame, engagement: DataFrame,
                        performance: DataFrame, threshold: float = 0.5) -> EnrichedState:
    """Write state and enriched table, built from scratch over distinct rows.

    Each part is made from the parts stored before it, so the survey and
    review rows are read once.
    """
    applied, latest = _write_parts(path, applied_responses=_distinct_responses(engagement),
                                   latest_reviews=latest_review(performance))
    counts, = _write_parts(path, response_counts=survey_response_counts(applied))
    enriched, = _write_parts(path, enriched=_attach(employees, counts, latest, threshold))
    return EnrichedState(enriched, counts, latest, applied)


def _with_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows per employee and those of a batch, which are marked ``touched``."""
    return (stored.select(*batch.columns, F.lit(False).alias("touched"))
            .unionByName(batch.withColumn("touched", F.lit(True))))


def write_refreshed_state(path: str, state: EnrichedState, new_engagement: DataFrame,
                          new_performance: DataFrame, threshold: float = 0.5) -> EnrichedState:
    """Apply a batch of survey and review rows to a stored state and write the result.

    Each part is made from the parts stored before it, so the batch is read once.
    """
    earlier = state.applied_responses.select("response_id").where(F.col("response_id").isNotNull())
    fresh = _distinct_responses(new_engagement).join(earlier, "response_id", "left_anti")
    pick = F.max_by(F.struct("review_date", "performance_rating", "review_seq"),
                    latest_review_key())
    latest = (_with_batch(state.latest_reviews, latest_review(new_performance))
              .groupBy("employee_id").agg(pick.alias("r"), F.bool_or("touched").alias("touched"))
              .select("employee_id", "r.review_date", "r.performance_rating", "r.review_seq",
                      "touched"))
    # Earlier responses keep only their id, so the counts below are those of fresh ones.
    applied, latest = _write_parts(
        path, applied_responses=fresh.unionByName(earlier, allowMissingColumns=True),
        latest_reviews=latest)
    counts = (_with_batch(state.response_counts, survey_response_counts(applied))
              .groupBy("employee_id")
              .agg(F.sum("n_answered").alias("n_answered"), F.sum("n_flagged").alias("n_flagged"),
                   F.bool_or("touched").alias("touched")))
    counts, = _write_parts(path, response_counts=counts)
    enriched, = _write_parts(path, enriched=_attach_touched(state.enriched, counts, latest, threshold))
    return EnrichedState(enriched, counts, latest, applied)


def read_state(spark: SparkSession, path: str) -> EnrichedState:
    return EnrichedState(*(spark.read.parquet(os.path.join(path, p)) for p in PARTS))


class EnrichedStore:
    """Versioned folders of the enriched state: each refresh writes a new
    version and never rewrites the one it reads. The current version is the
    newest one whose parts all finished writing, found in storage, so a
    restarted driver picks up where the last complete refresh ended."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        versions = complete_versions(spark, root, PARTS)
        self.version = versions[-1][0] if versions else -1

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"version={version:06d}")

    def build(self, employees: DataFrame, engagement: DataFrame, performance: DataFrame,
              threshold: float = 0.5) -> EnrichedState:
        self.version += 1
        return write_initial_state(self._path(self.version), employees, engagement, performance,
                                   threshold)

    def current(self) -> EnrichedState:
        if self.version < 0:
            raise RuntimeError(f"no complete enriched state below {self.root}")
        return read_state(self.spark, self._path(self.version))

    def refresh(self, new_engagement: DataFrame, new_performance: DataFrame,
                threshold: float = 0.5) -> EnrichedState:
        current = self.current()
        self.version += 1
        return write_refreshed_state(self._path(self.version), current, new_engagement,
                                     new_performance, threshold)
