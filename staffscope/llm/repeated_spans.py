"""Removal of long byte strings that occur earlier in the corpus.

Comparing every suffix of every text would shuffle many times the corpus. As
with a difference cover, it is enough to compare a sample of positions if any
two equal strings hold a sampled position at the same offset. Here the sample
is chosen by content: in each string of ``SPAN`` bytes, the ``GRAM``-byte
substring with the smallest hash is its anchor.

1. Strings that share an anchor form a stretch of text. Stretches get names
   (hashes), and sorting by anchor and name puts equal ones side by side: all
   but the first repeat earlier text as a whole.
2. Where one anchor has stretches with different names, the first of each may
   still agree in part. Only there, all strings are named and sorted singly.

A repeat within one batch of rows is settled before anything is shuffled, so
a passage that a large part of the corpus shares sends few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.hashing import BYTE_VALUES, mix, powers
from staffscope.llm.storage import read_columns, stored, text_key

#: Bytes of a string that counts as repeated, and of its anchor.
SPAN = 100
GRAM = 40

#: Texts are hashed in parts of this many strings, which bounds memory.
PART_BITS = 20

#: Stands for a missing doc_id; such rows come after all others.
NO_ID = (1 << 63) - 1

_STRETCHES = "anchor long, name long, doc long, tag long, start long, size long"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def _range_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: ``(sums[b] - sums[a]) * factors[a]`` names bytes a to b."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * powers(len(data)), out=sums[1:])
    return sums, powers(len(data) + 1, inverse=True)


def _parts(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Overlapping parts that together hold each string once."""
    step = 1 << PART_BITS
    for start in range(0, max(0, len(data) - SPAN + 1), step):
        yield start, data[start:start + step + SPAN - 1]


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """(anchor, name, start, size) of the stretches of a text, in order."""
    found = []
    for offset, part in _parts(data):
        sums, factors = _range_hashes(part)
        n = len(part) - GRAM + 1
        grams = mix((sums[GRAM:] - sums[:n]) * factors[:n])
        # The place in the low bits makes the leftmost of equal substrings the anchor.
        low = np.uint64(PART_BITS + 1)
        ranked = (grams >> low << low) | np.arange(n, dtype=np.uint64)
        chosen = _sliding_min(ranked, SPAN - GRAM + 1) & np.uint64((1 << (PART_BITS + 1)) - 1)
        chosen = chosen.astype(np.int64)
        start = np.flatnonzero(np.diff(chosen, prepend=-1))
        stop = np.append(start[1:], len(chosen)) + SPAN - 1
        at = chosen[start]
        shape = ((at - start) * (2 * SPAN) + stop - start).astype(np.uint64)
        name = mix((sums[stop] - sums[start]) * factors[start] + mix(shape))
        found.append((grams[at], name, start + offset, stop - start))
    return tuple(map(np.concatenate, zip(*found))) if found else ()


def strings_within(data: bytes, ranges: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(name, start) of all strings of ``SPAN`` bytes that lie within the given ranges."""
    wanted = np.zeros(len(data) + 1, np.int64)
    for start, size in ranges:
        wanted[start] += 1
        wanted[start + size - SPAN + 1] -= 1
    wanted = np.cumsum(wanted) > 0
    names, starts = [], []
    for offset, part in _parts(data):
        at = np.flatnonzero(wanted[offset:offset + len(part) - SPAN + 1])
        if len(at):
            sums, factors = _range_hashes(part)
            names.append(mix((sums[at + SPAN] - sums[at]) * factors[at]))
            starts.append(at + offset)
    return np.concatenate(names), np.concatenate(starts)


def _settle(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray, size: np.ndarray):
    """Split rows in text order into first occurrences and merged repeated ranges."""
    order = np.lexsort(keys)
    same = np.ones(len(order) - 1, bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = same
    at = np.flatnonzero(repeated)
    stop = start[at] + size[at]
    joins = (doc[at[1:]] == doc[at[:-1]]) & (start[at[1:]] <= stop[:-1])
    head = np.flatnonzero(np.append(True, ~joins)) if len(at) else at
    last = np.append(head[1:], len(at))[:len(head)] - 1
    return ~repeated, doc[at[head]], start[at[head]], stop[last] - start[at[head]]


def _in_text_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([("doc", "ascending"), ("tag", "ascending")])


def _rows(columns: str, first: np.ndarray, keys: list[np.ndarray], ids: np.ndarray,
          doc: np.ndarray, start: np.ndarray, size: np.ndarray, settled: tuple) -> pa.RecordBatch:
    """First occurrences under their keys; settled ranges under a hash of their own, unnamed."""
    of, at, length = settled
    own = mix(mix(ids[of, 0].view(np.uint64) + at.astype(np.uint64)) + ids[of, 1].view(np.uint64))
    data = [np.concatenate([keys[0][first], own]).view(np.int64)]
    unnamed = np.repeat([False, True], [first.sum(), len(of)])
    data.append(pa.array(np.concatenate([keys[-1][first], own]).view(np.int64), mask=unnamed))
    who = np.concatenate([doc[first], of])
    data += [ids[who, 0], ids[who, 1], np.concatenate([start[first], at]),
             np.concatenate([size[first], length])]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in data], [c.split()[0] for c in columns.split(", ")])


def _name_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = _in_text_order(batch)
        found = [(i, x) for i, text in enumerate(batch.column(2))
                 if (x := stretches((text.as_py() or "").encode()))]
        if found:
            doc = np.repeat([i for i, _ in found], [len(x[0]) for _, x in found])
            anchor, name, start, size = (np.concatenate(x) for x in zip(*(x for _, x in found)))
            ids = np.column_stack([batch.column(k).to_numpy() for k in (0, 1)])
            first, *settled = _settle([name, anchor], doc, start, size)
            yield _rows(_STRETCHES, first, [anchor, name], ids, doc, start, size, settled)


def _name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = _in_text_order(batch)
        found = [strings_within(text.as_py().encode(), [(r["start"], r["size"]) for r in ranges.as_py()])
                 for text, ranges in zip(batch.column(2), batch.column(3))]
        if found:
            doc = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
            name, start = (np.concatenate(x) for x in zip(*found))
            ids = np.column_stack([batch.column(k).to_numpy() for k in (0, 1)])
            size = np.full(len(start), SPAN)
            first, *settled = _settle([name], doc, start, size)
            yield _rows(_STRETCHES, first, [name, name], ids, doc, start, size, settled)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc, tag, start, size) of byte ranges that repeat earlier text; they may overlap."""
    in_order = ("name", "doc", "tag", "start")
    everything = (Window.partitionBy("anchor").orderBy(*in_order)
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = Window.partitionBy("anchor").orderBy(*in_order)
    repeats = F.col("name").isNull() | F.coalesce(F.lag("name").over(before) == F.col("name"),
                                                  F.lit(False))
    marked = (docs.mapInArrow(_name_stretches, _STRETCHES)
              .select("*", repeats.alias("repeated"),
                      (F.min("name").over(everything) != F.max("name").over(everything))
                      .alias("contested"))
              .where("repeated or contested").select("doc", "tag", "start", "size", "repeated"))
    marked = stored(marked, "repeated-spans")
    contested = (marked.where(~F.col("repeated")).groupBy("doc", "tag")
                 .agg(F.collect_list(F.struct("start", "size")).alias("ranges")))
    single = (docs.join(contested.hint("shuffle_hash"), ["doc", "tag"])
              .select("doc", "tag", "text", "ranges").mapInArrow(_name_strings, _STRETCHES)
              .select("*", repeats.alias("repeated")).where("repeated"))
    return (marked.where("repeated").select("doc", "tag", "start", "size")
            .unionByName(single.select("doc", "tag", "start", "size")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, ranges in zip(*(batch.column(k) for k in range(3))):
            data = (text.as_py() or "").encode()
            change = np.zeros(len(data) + 1, np.int64)
            if ranges.is_valid:
                flat = ranges.values
                start, size = (flat.field(k).to_numpy() for k in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((doc.as_py(), len(data), int(gone.sum()),
                         int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()), kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows else [pa.array([], k) for k in (*[pa.int64()] * 4, pa.binary())],
            ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a ``SPAN``-byte string found earlier.

    Texts are ordered by doc_id and judged as they came in, not on what is
    left. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    ``kept``, the remaining bytes. NULL texts are empty. Repeated rows are
    one document and get the same result; different texts under one doc_id,
    or without one, are documents of their own, the latter after all others.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    shared = stored(docs.groupBy("doc").count().where("count > 1").select("doc"), "repeated-spans")
    if shared.isEmpty():
        docs = unique = docs.select("doc", F.lit(0).cast("long").alias("tag"), "text")
    else:
        some = docs.join(shared, "doc", "left_semi").select(
            "doc", F.coalesce(text_key(), F.lit(0)).alias("tag"), "text")
        others = docs.join(shared, "doc", "left_anti").select(
            "doc", F.lit(0).cast("long").alias("tag"), "text")
        docs = others.unionByName(some)
        unique = others.unionByName(some.dropDuplicates(["doc", "tag"]))
    ranges = repeated_ranges(unique).groupBy("doc", "tag").agg(
        F.collect_list(F.struct("start", "size")).alias("ranges"))
    return (docs.join(ranges.hint("shuffle_hash"), ["doc", "tag"], "left")
            .select("doc", "text", "ranges")
            .mapInArrow(_cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"),
                    "n_bytes", "n_removed", "n_spans", "kept"))


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once repeated 100-byte strings are cut."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
