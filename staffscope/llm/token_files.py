"""Token files: the ids of a corpus in doc_id order, compressed by range ANS.

A file is a Parquet table whose rows are segments of consecutive documents.
The ids of a segment share one frequency table and are cut into blocks, each
coded on its own; the coder advances all blocks of a segment together. The
state and the stream position of every block are stored as checkpoints, with
a checksum of its ids, so any number of readers can decode in parallel.
Spark's writers commit the files, so a lost executor leaves none half-written.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.byte_bpe import PieceCache
from staffscope.llm.storage import read_columns, stored

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Ids in a segment, unless one document has more, and in a block.
SEGMENT = 1 << 21
BLOCK = 1 << 10

#: A block's state stays in [LOW, LOW << 32); it moves 32 bits at a time.
LOW_BITS = 31
LOW = np.uint64(1 << LOW_BITS)
WORD_BITS = np.uint64(32)

SEGMENT_SCHEMA = ("part int, segment int, doc_ids array<long>, sizes array<long>, n_tokens long, "
                  "bits int, symbols binary, frequencies binary, states binary, lengths binary, "
                  "checksums binary, stream binary")


def frequency_table(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(bits, symbols, frequencies, each id's place among the symbols).

    The frequencies add up to ``2 ** bits`` and none is 0.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[symbols] = np.arange(len(symbols))
    counts = counts[symbols]
    bits = max(16, int(len(symbols)).bit_length() + 2)
    scale = 1 << bits
    spare = scale - len(symbols)
    share = 1 + counts * spare // counts.sum()
    share[counts.argmax()] += scale - share.sum()
    return bits, symbols.astype("<u4"), share.astype("<u4"), place[ids]


def _blocks(values: np.ndarray) -> np.ndarray:
    """One column per block, the last one padded with the first symbol."""
    n = -(-len(values) // BLOCK)
    out = np.zeros(n * BLOCK, np.int64)
    out[:len(values)] = values
    return np.ascontiguousarray(out.reshape(n, BLOCK).T)


def _block_sums(ids: np.ndarray) -> bytes:
    data = ids.astype("<u4")
    return np.array([zlib.crc32(data[a:a + BLOCK]) for a in range(0, len(data), BLOCK)],
                    "<u4").tobytes()


def encode_segment(ids: np.ndarray) -> dict:
    """Code the ids of one segment."""
    bits, symbols, frequencies, places = frequency_table(ids)
    frequency = frequencies.astype(np.uint64)
    first = np.cumsum(frequency) - frequency
    steps = _blocks(places)
    words = np.zeros(steps.shape, "<u4")
    moved = np.zeros(steps.shape, bool)
    state = np.full(steps.shape[1], LOW, np.uint64)
    shift, full = np.uint64(bits), np.uint64(LOW_BITS + 32 - bits)
    # With whole and rest from dividing the state by f, the next state is
    # whole * 2**bits + first + rest, or state + first + whole * (2**bits - f).
    scale = np.uint64(1) << shift
    for t in range(BLOCK - 1, -1, -1):
        f = frequency[steps[t]]
        over = np.greater_equal(state, f << full, out=moved[t])
        words[t] = state
        state >>= over * WORD_BITS
        state += state // f * (scale - f) + first[steps[t]]
    return {"n_tokens": len(ids), "bits": bits, "symbols": symbols.tobytes(),
            "frequencies": frequencies.tobytes(), "states": state.astype("<u8").tobytes(),
            "lengths": moved.sum(axis=0).astype("<u4").tobytes(), "checksums": _block_sums(ids),
            "stream": words.T[moved.T].tobytes()}


def decode_segment(row: dict) -> np.ndarray:
    """The ids of one segment; fails if a block does not match its checksum."""
    symbols = np.frombuffer(row["symbols"], "<u4")
    frequency = np.frombuffer(row["frequencies"], "<u4").astype(np.uint64)
    first = np.cumsum(frequency) - frequency
    of_slot = np.repeat(np.arange(len(symbols)), frequency.astype(np.int64))
    factor, offset = frequency[of_slot], np.arange(len(of_slot), dtype=np.uint64) - first[of_slot]
    lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
    stream = np.append(np.frombuffer(row["stream"], "<u4"), np.uint32(0)).astype(np.uint64)
    state = np.frombuffer(row["states"], "<u8").astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    shift, mask = np.uint64(row["bits"]), np.uint64((1 << row["bits"]) - 1)
    slots = np.empty((BLOCK, len(state)), np.int64)
    for t in range(BLOCK):
        slot = slots[t] = (state & mask).view(np.int64)
        state >>= shift
        state *= factor[slot]
        state += offset[slot]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << WORD_BITS | stream[at[low]]
        at[low] += 1
    ids = symbols[of_slot[slots.T.ravel()[:row["n_tokens"]]]]
    if _block_sums(ids) != row["checksums"]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


@functools.cache
def _encoder(path: str) -> Callable[[str], bytes]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    # The tokenizer never merges across the pieces that it cuts a text into, so its
    # model is asked once for each piece. Texts with added tokens are cut at these first.
    model, symbols = tokenizer.model, byte_symbols()
    pieces = PieceCache(lambda piece: [token.id for token in model.tokenize(
        piece.encode().decode("latin-1").translate(symbols))])

    def encode(text: str) -> bytes:
        if any(token in text for token in added):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return pieces.encode(text)

    return encode


def write_token_files(docs: DataFrame, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write them as token files in ascending doc_id order.

    ``end_id`` follows every document; a NULL or empty text has only that.
    Strings that the vocabulary lists as added tokens get their own ids.
    Rows without an id come first, rows that share one follow each other.
    Returns the written segments.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([end_id], "<u4").tobytes()
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            row = encode_segment(np.frombuffer(b"".join(texts), "<u4"))
            row |= {"part": part, "segment": segment, "doc_ids": doc_ids,
                    "sizes": [len(x) // 4 for x in texts]}
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(encode_text(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield flush()
                    doc_ids, texts, size, segment = [], [], 0, segment + 1
        if texts:
            yield flush()

    binary = {name: pa.binary() for name in (
        "symbols", "frequencies", "states", "lengths", "checksums", "stream")}
    arrow_schema = pa.schema({
        "part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()), "n_tokens": pa.int64(), "bits": pa.int32(), **binary})
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(encode, SEGMENT_SCHEMA), "token-files")


def read_token_files(segments: DataFrame) -> DataFrame:
    """Decode token files: doc_id, start, n_tokens and ids_crc32 per document.

    ``start`` counts the ids of all documents before it.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(row)
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()),
                     pa.array([row["segment"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(decode, "part int, segment int, doc_id long, start long, "
                                       "n_tokens long, ids_crc32 long")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = (segments.select("part", "segment",
                              before(Window.partitionBy("part").orderBy("segment")).alias("in_part"))
              .join(parts, "part"))
    return docs.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("in_part") + F.col("part_start")).alias("start"),
        "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back what each of them holds."""
    return read_token_files(write_token_files(
        read_columns(spark, data_dir, "documents", "doc_id", "text")))
