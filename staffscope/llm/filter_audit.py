"""How filters of a corpus interact, for every order in which they may be applied.

Each document is reduced to the set of filters that it fails. The step at which
an order removes such a set is a min-plus product: of the failed filters'
positions in that order, the smallest. So all orders follow from one count per
set of failures.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.storage import read_columns, stored

#: A: too short, B: repetitive, C: many capitals, D: symbols, E: copy of another text.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: Documents whose doc_id is NULL come after all others.
LAST_ID = (1 << 63) - 1

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """The filters A to D that a text fails, as bits from the lowest up."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * len(text)) << 2
            | (len(data) > len(data.translate(None, SYMBOLS))) << 3)


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part and ``failed`` (bits of all five filters) of every row of ``docs``.

    A text is a copy if a row with a smaller doc_id has the same. NULL texts
    count as empty, NULL sources as the part ''.
    """
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.blake2b(x.encode(), digest_size=16).digest() for x in texts], pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    tested = stored(docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
        .mapInArrow(test, "doc_id long, part string, failed int, digest binary"), "filter-audit")
    # Joined on the id as well, so that a text with very many copies is no hot key.
    first = tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return tested.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.when(F.col("is_first"), F.col("failed"))
        .otherwise(F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"))


def removal_steps(n: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders of ``n`` filters, and the step (from 0) at which each removes each set of failures.

    A set that no filter removes has step ``n``.
    """
    orders = list(itertools.permutations(range(n)))
    position = np.argsort(np.array(orders), axis=1).T
    fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    cost = np.where(fails, 0, n)
    return orders, np.minimum(n, (cost[:, :, None] + position).min(axis=1))


def audit_part(part: str, failed: np.ndarray, weights: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """The audit of one part from its counts per set of failures.

    ``weights`` has a row for each of ``failed``: all, good and toxic documents.
    """
    n = len(filters)
    orders, steps = removal_steps(n)
    counts = np.zeros((1 << n, 3), np.int64)
    np.add.at(counts, failed, weights)
    removed = np.zeros((len(orders), n + 1, 3), np.int64)
    np.add.at(removed, (np.arange(len(orders)), steps), counts[:, None])
    letter = np.array(orders)
    fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    here = removed[:, :n, 0]
    by_filter = np.zeros(n, np.int64)
    np.add.at(by_filter, letter, here)
    names = ["".join(filters[i] for i in order) for order in orders]
    earlier = steps[:, :, None] < np.arange(n)
    redundant = np.einsum("m,mop,mop->op", counts[:, 0], earlier, fails[:, letter])
    return pd.DataFrame({
        "part": part, "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": (counts[:, 0].sum() - here.cumsum(axis=1)).ravel(), "removed": here.ravel(),
        "redundant": redundant.ravel(), "unique_fails": counts[1 << letter, 0].ravel(),
        "good_lost": removed[:, :n, 1].ravel(), "toxic_lost": removed[:, :n, 2].ravel(),
        "shapley": by_filter[letter].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per source.

    ``labels`` has doc_id, quality and toxic; a document with several rows
    there has a label if one of them does. Columns: see RESULT. ``shapley`` is
    what the filter removes in all orders together.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    counts = (document_failures(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        return audit_part(rows["part"].iloc[0], rows["failed"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy())

    return counts.groupBy("part").applyInPandas(audit, RESULT)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five filters on every source, in all 120 orders."""
    return audit_filters(read_columns(spark, data_dir, "documents", "doc_id", "text", "source"),
                         read_columns(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
