"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle fills all bins of a signature; empty bins borrow from
bins that have a value, each in an order of its own. Bands of bins are
buckets, and documents that share one are candidates. A bucket is first tied to
one of its members at a time, which joins most of it in few comparisons; members
that are still apart are then compared with all others, block by block. Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.components import connected_components
from staffscope.llm.hashing import mix, shingles
from staffscope.llm.storage import read_columns, stored, text_key

#: Two documents at a similarity of 0.8 share none of the bands about once in 80,000.
BANDS, ROWS = 48, 7
BINS = BANDS * ROWS

#: Leftover buckets up to this size are compared member by member.
SMALL_BUCKET = 32

#: Shingles in a block of a larger bucket, and what a document counts for at least.
BLOCK, LEAST = 1 << 19, 512

#: Shingles whose occurrences are multiplied at a time.
COLUMNS = 4096

#: Nodes of rows without a doc_id lie above all others.
NO_ID = 1 << 62


@functools.cache
def _borrowing_order() -> np.ndarray:
    """For each bin, the rank in which it asks the others for a value."""
    return np.random.default_rng(7).permuted(
        np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def signature(values: np.ndarray) -> np.ndarray:
    """Band hashes of a sorted set of hashes."""
    bins = np.arange(BINS + 1, dtype=np.uint64) * np.uint64((1 << 64) // BINS)
    at = np.searchsorted(values, bins[:-1])
    found = np.append(values, np.uint64(0))[at]
    filled = np.append(at[1:], len(values)) > at
    empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
    if len(empty):
        found[empty] = found[full[_borrowing_order()[np.ix_(empty, full)].argmin(axis=1)]]
    out = np.arange(BANDS, dtype=np.uint64)
    for row in found.reshape(ROWS, BANDS):
        out = mix(out + row)
    return out.view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found, digest_size=16).digest() if len(found) else None)
                bands.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for the documents that represent ``nodes``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingles(x.as_py(), size).tobytes()
                                            for x in batch.column(1)], pa.binary())],
                ["node", "shingles"])

    texts = (docs.select("doc_id", text_key().alias("text_key"), "text")
             .join(nodes.select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")),
                   F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))))
    return (texts.select("node", "text").mapInArrow(collect, "node long, shingles binary")
            .dropDuplicates(["node"]))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``linked``: whether two sets share ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                total = len(a) + len(b)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    linked.append(False)
                    continue
                both = total - len(np.union1d(a, b))
                linked.append(100 * both >= percent * (total - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                ["a", "b", "linked"])

    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return full.select("a", "b", "set_a", "set_b").mapInArrow(
        compare, "a long, b long, linked boolean")


def joined_components(components: np.ndarray, sets: list[np.ndarray], asks: np.ndarray,
                      percent: int) -> list[tuple[int, int]]:
    """Pairs of components that a link joins; ``asks`` marks the sets to compare with all."""
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], np.repeat(np.arange(len(sets)), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((np.count_nonzero(asks), len(sets)), np.float32)
    for start in range(0, np.count_nonzero(times > 1), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        both += holds[asks] @ holds.T
    joined, label = [], components.copy()
    for i, common in zip(np.flatnonzero(asks), both.astype(np.int64)):
        linked = 100 * common >= percent * (sizes[i] + sizes - common)
        linked[i] = True
        found = np.unique(label[linked])
        if len(found) > 1:
            joined += [(int(found[0]), int(x)) for x in found[1:]]
            label[np.isin(label, found)] = found[0]
    return joined


def _links_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, from all pairs in a bucket that lie in different ones.

    Members outside the largest component of their bucket meet all others. Both
    sides are dealt into blocks of bounded size, the outer members' first, and
    each pair of blocks with an outer one is compared in a task's memory.
    """
    largest = (members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    full = members.join(largest, "bucket").join(sets, "node").select(
        "bucket", "node", "component", "shingles", (F.col("component") != F.col("largest")).alias("outer"))
    weight = F.greatest(F.length("shingles") / 8, F.lit(LEAST))
    blocks = full.groupBy("bucket").agg(*(
        F.ceil(F.sum(F.when(F.col("outer") == side, weight)) / BLOCK).alias(name)
        for name, side in (("n_outer", True), ("n_inner", False))))
    own = F.when(F.col("outer"), F.pmod(F.xxhash64("node"), "n_outer")).otherwise(
        F.col("n_outer") + F.pmod(F.xxhash64("node"), "n_inner"))
    others = F.sequence(F.lit(0).cast("long"), F.col("n_outer") - 1 + F.when(F.col("outer"), F.col("n_inner")).otherwise(0))
    met = (full.join(blocks, "bucket").withColumn("own", own)
           .select("bucket", "component", "shingles", "outer", "own", F.explode(others).alias("other"))
           .where(F.col("own") != F.col("other"))
           .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                   "component", "shingles", "outer"))

    def compare(group: pa.Table) -> pa.Table:
        found = joined_components(
            group["component"].to_numpy(), [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]],
            group["outer"].to_numpy().astype(bool), percent)
        return pa.table({name: pa.array([x[k] for x in found], pa.int64()) for k, name in enumerate("ab")})

    return met.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike.

    Two documents are linked if at least ``percent`` of their joint shingles
    are common. Returns doc_id, text_key, n_shingles, component_id (the
    smallest doc_id reachable over links) and ``kept`` (whether that is the
    row's own). Texts that are NULL or without words are linked with nothing.
    Rows that share a doc_id are one document. Rows without an id have no
    component_id of their own; of a group without any id, one text is kept.
    """
    signed = stored(_signatures(docs, size), "near-duplicates")
    # Equal sets are one node, named after their smallest doc_id.
    nodes = stored(
        signed.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"),
            F.first("bands").alias("bands"))
        .select("set_key", "bands", "first.doc_id", "first.text_key", F.coalesce(
            "first.doc_id", F.lit(NO_ID) + F.pmod(F.xxhash64("set_key"), F.lit(NO_ID - 1))).alias("node")),
        "near-duplicates")

    buckets = nodes.select(F.explode("bands").alias("bucket"), "node")
    shared = (buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("hub"),
                                            F.max("node").alias("_last"))
              .where(F.col("hub") != F.col("_last")).drop("_last"))
    members = stored(buckets.join(shared, "bucket"), "near-duplicates")
    sets = stored(_full_sets(docs, nodes.join(members.select("node").distinct(), "node", "left_semi"),
                             size), "near-duplicates")

    pairs = members.where(F.col("node") != F.col("hub")).select(*_pair("node", "hub")).distinct()
    tested = stored(_confirm(pairs, sets, percent), "near-duplicates")
    turn = 0
    while True:
        components = connected_components(tested.where("linked").select("a", "b"), "near-duplicates")
        # A bucket needs another look only while it spans several components.
        located = members.select("bucket", "hub", "node", "size").join(components, "node", "left").select(
            "bucket", "hub", "node", "size", F.coalesce("component", "node").alias("component"))
        apart = (located.groupBy("bucket").agg(F.min("component").alias("_low"),
                                               F.max("component").alias("_high"))
                 .where(F.col("_low") != F.col("_high")).select("bucket"))
        open_members = stored(located.join(apart, "bucket"), "near-duplicates")
        pairs = _next_pairs(open_members, tested, turn).join(tested, ["a", "b"], "left_anti")
        more = stored(_confirm(pairs, sets, percent), "near-duplicates")
        turn += 1
        if turn > 1 and more.where("linked").isEmpty():
            break
        tested = stored(tested.unionByName(more), "near-duplicates")
    # A family shares most of its buckets; those with the same smallest node are compared once.
    large = (open_members.where(F.col("size") > SMALL_BUCKET)
             .select(F.col("hub").alias("bucket"), "node", "component").distinct())
    if not large.isEmpty():
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(
            links.unionByName(_links_between(large, sets, percent)), "near-duplicates")

    # Only the smallest node of a component has a text that may stand for all of it.
    located = nodes.select("set_key", "node", F.col("text_key").alias("_first")).join(
        components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"),
        F.when(F.col("component").isNull(), F.col("_first")).alias("_first"))
    found = signed.select("doc_id", "text_key", "n_shingles", "set_key").join(
        located, "set_key", "left")
    component = (F.when(F.col("component").isNull(), F.col("doc_id"))
                 .when(F.col("component") < NO_ID, F.col("component")))
    kept = F.when(F.col("component") >= NO_ID, F.col("text_key").eqNullSafe(F.col("_first"))).otherwise(
        F.col("doc_id").eqNullSafe(component))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                        kept.alias("kept"))


def _next_pairs(members: DataFrame, tested: DataFrame, turn: int) -> DataFrame:
    """Pairs to try in buckets that span several components.

    First, small buckets are compared in full; each has a bounded number of
    pairs. Larger ones are tied to another member every time: the one with
    most links so far, then members at random, until that finds no more. What
    is apart then is left to ``_links_between``.
    """
    other = members.select("bucket", F.col("node").alias("other"), F.col("component").alias("_of"))
    if turn == 0:
        small = members.where(F.col("size") <= SMALL_BUCKET)
        pairs = small.join(other, "bucket").where(F.col("node") < F.col("other"))
    else:
        ends = tested.where("linked").select(F.explode(F.array("a", "b")).alias("node"))
        links = ends.groupBy("node").agg(F.count("*").alias("links"))
        large = members.where(F.col("size") > SMALL_BUCKET).join(links, "node", "left")
        rank = F.coalesce("links", F.lit(0)) if turn == 1 else F.xxhash64("node", F.lit(turn))
        hubs = large.groupBy("bucket").agg(
            F.max(F.struct(rank.alias("rank"), "node", "component")).alias("hub"))
        pairs = large.join(hubs.select("bucket", F.col("hub.node").alias("other"),
                                       F.col("hub.component").alias("_of")), "bucket")
    return pairs.where(F.col("component") != F.col("_of")).select(*_pair("node", "other")).distinct()


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, and with repeated rows once."""
    kept = link_documents(docs, size, percent).where("kept").select(
        F.col("doc_id").alias("id"), F.coalesce("text_key", F.lit(0)).alias("key")).distinct()
    # Whole rows travel in one column, so that their columns may have any name.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id",
                       F.coalesce(text_key(), F.lit(0)).alias("text_key")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    once = Window.partitionBy("id", "key").orderBy("id")
    return (rows.select("document", F.row_number().over(once).alias("copy"))
            .where(F.col("copy") == 1).select("document.*"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their two-word shingles."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return link_documents(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept")
