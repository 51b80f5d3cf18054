"""Nearest vectors by inner product through collision counting.

Every vector is projected on random directions. A query opens a window around
its own value on each of them and counts for every vector of a block into how
many windows it falls. A vector that falls into enough of them is likely to be
near and is verified with the exact measure. While too few do, the windows widen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.storage import read_columns, stored

PROJECTIONS = 128

#: Windows in which a vector has to lie to be verified.
COLLISIONS = 78

#: Projections are kept as whole steps, so many to their standard deviation, up to ``EDGE``.
STEPS, EDGE = 20, 60

#: Half widths of the windows in steps; the last covers everything.
WIDTHS = (22, 26, 31, 40, 127)

#: A query stops widening once this share of a block, and this many vectors, are verified.
SHARE, LEAST = 0.08, 500

#: Queries whose collisions are counted together, few enough for the processor's cache.
TOGETHER = 16

#: Vectors in a block of the index, and queries that visit it together.
BLOCK, QUERIES = 8192, 1024

_BLOCKS = "dim int, ids binary, vectors binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Usable vectors of one length, packed into blocks of up to ``rows``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def flush(dim: int) -> pa.RecordBatch:
            ids, found = zip(*waiting.pop(dim))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([np.array(found, np.float64).tobytes()])], ["dim", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(*batch.columns):
                if not (vec_id.is_valid and vector.is_valid) or vector.values.null_count:
                    continue
                x = vector.values.to_numpy().astype(np.float64)
                if np.isfinite(x).all() and x.any():
                    waiting.setdefault(len(x), []).append((vec_id.as_py(), x))
                    if len(waiting[len(x)]) == rows:
                        yield flush(len(x))
        for dim in list(waiting):
            yield flush(dim)

    return vectors.mapInArrow(pack, _BLOCKS)


def _project(x: np.ndarray, top: float, query: bool) -> np.ndarray:
    """Projections, in steps, in which a large inner product becomes a small distance.

    One more coordinate lifts all vectors to the largest norm; queries are
    scaled to that norm, which does not change their order of neighbours.
    """
    norm = np.linalg.norm(x, axis=1)
    if query:
        x, extra = x * (top / norm)[:, None], np.zeros(len(x))
    else:
        extra = np.sqrt(np.maximum(0.0, top * top - norm * norm))
    directions = np.random.default_rng(11).standard_normal((x.shape[1] + 1, PROJECTIONS))
    places = np.column_stack([x, extra]) @ directions / top
    return np.clip(np.rint(places * STEPS), -EDGE, EDGE).astype(np.int8).view(np.uint8)


def count_collisions(places: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """In how many windows of each query (row) each vector (column) lies.

    Both arguments have a row for each projection. Bytes wrap around, so one
    comparison tests both ends of a window.
    """
    count = np.zeros((values.shape[1], places.shape[1]), np.uint8)
    distance, inside = np.empty_like(count), np.empty(count.shape, bool)
    for place, low in zip(places, values - np.uint8(width)):
        np.subtract(place, low[:, None], out=distance)
        np.less_equal(distance, np.uint8(2 * width), out=inside)
        np.add(count, inside.view(np.uint8), out=count)
    return count


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, top: float, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of the best ``k`` vectors found in one block for each query."""
    places = np.ascontiguousarray(_project(vectors, top, query=False).T)
    values = np.ascontiguousarray(_project(queries, top, query=True).T)
    enough = max(SHARE * len(ids), LEAST, k)
    for first in range(0, len(queries), TOGETHER):
        waiting = np.arange(first, min(first + TOGETHER, len(queries)))
        for width in WIDTHS:
            near = count_collisions(places, values[:, waiting], width) >= COLLISIONS
            near &= ids != query_ids[waiting, None]
            done = (np.count_nonzero(near, axis=1) >= enough) | (width == WIDTHS[-1])
            for i, found in zip(waiting[done], near[done]):
                yield query_ids[i], *_best(ids, vectors, np.flatnonzero(found), queries[i], k)
            waiting = waiting[~done]
            if not len(waiting):
                break


def _best(ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, query: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    # Summed row by row, equal vectors get equal scores.
    scores = np.einsum("ij,j->i", vectors[near], query)
    if len(near) > k:
        least = np.partition(scores, len(near) - k)[len(near) - k]
        near, scores = near[scores >= least], scores[scores >= least]
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near[best]], scores[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` has vec_id and embedding. Returns query_id, rank, vec_id and
    score, ties going to the smaller vec_id. Vectors that are NULL, zero or
    hold a NULL or non-finite component take no part, nor do rows without an
    id; vectors of different lengths are never compared. Rows that repeat an
    id are found as often as they occur, but never for a query of that id.
    """
    vectors = vectors.select("vec_id", "embedding")
    index = stored(_blocks(vectors, BLOCK), "vector-index")
    queries = stored(_blocks(vectors.where(is_query), QUERIES), "vector-queries")
    norms = index.mapInArrow(_largest_norm, "top double").agg(F.max("top")).first()[0] or 1.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                found = list(search_block(
                    read("ids", np.int64), read("vectors", np.float64).reshape(-1, row["dim"]),
                    read("query_ids", np.int64), read("queries", np.float64).reshape(-1, row["dim"]),
                    norms, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]),
                              pa.int64()),
                     pa.array(np.concatenate([x for _, x, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for _, _, s in found]), pa.float64())],
                    ["query_id", "vec_id", "score"])

    # Each block of the index meets each block of the stated queries once.
    visits = index.join(queries.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}), "dim")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (visits.repartition(F.xxhash64("ids", "query_ids"))
            .mapInArrow(search, "query_id long, vec_id long, score double")
            .select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))


def _largest_norm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            x = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dim"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.linalg.norm(x, axis=1).max()])], ["top"])


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
