"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces without a regular expression: its code points are
mapped to classes, and the cuts follow from arrays of neighbouring classes.
Each distinct piece is merged once and then served from a cache. Token
lengths give every token's place in the text, so decoding is one gather over
the bytes of the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffscope.llm.storage import read_columns

RANK_FILE = "byte_bpe_50k.tiktoken"

#: How texts are cut, as the rank files define it; pieces are merged separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Pieces that a worker remembers before it starts anew.
CACHE_SIZE = 1_000_000

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's white space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[list(WHITE_SPACE)] = SPACE
    return table


def cut_points(text: str) -> np.ndarray:
    """Where the pieces of ``text`` begin, and its length at the end.

    Reading a character moves the splitter to a state that depends on that
    character alone. Its transition functions are constant, so the scan that
    would compose them is settled after one step, by comparing neighbours.
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(code)
    if not n:
        return np.zeros(1, np.int64)
    kind = _classes()[code]
    space = kind == SPACE
    cut = np.ones(n + 1, bool)
    before, after = space[:-1], space[1:]
    # A change of class cuts, unless a plain space leads the piece. In a run of
    # white space, the last character is cut off if something follows.
    inner = (kind[1:] != kind[:-1]) & (after | (code[:-1] != 0x20))
    inner[:-1] |= before[:-1] & after[:-1] & ~space[2:]
    cut[1:n] = inner
    for at in np.flatnonzero(code == 0x27).tolist():
        # A contraction holds together if its apostrophe begins a piece.
        if cut[at]:
            ending = text[at + 1:at + 3]
            size = 3 if ending in ("re", "ve", "ll") else 2 if ending[:1] in tuple("stmd") else 0
            if size:
                cut[at + 1:at + size] = False
                cut[at + size] = True
    return np.flatnonzero(cut)


class PieceCache(dict):
    """Token ids of pieces as little-endian unsigned 32-bit integers."""

    def __init__(self, merge, size: int = CACHE_SIZE):
        super().__init__()
        self.merge, self.size = merge, size

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        ids = self[piece] = np.array(self.merge(piece), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of all pieces of a text."""
        cuts = cut_points(text).tolist()
        return b"".join([self[text[a:b]] for a, b in zip(cuts, cuts[1:])])


class ByteBpe:
    """Encodes and decodes with one file of ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        core = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})._core_bpe
        self.pieces = PieceCache(lambda piece: core.encode_single_piece(piece.encode()))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for NULL and an empty text."""
        if not text:
            return b""
        return self.pieces.encode(text)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """First byte of each token in the text, and the text's length at the end."""
        out = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.sizes[ids], out=out[1:])
        return out

    def decode(self, data: bytes) -> bytes:
        """The bytes that the ids stand for."""
        ids = np.frombuffer(data, "<u4")
        offsets = self.offsets(ids)
        source = np.repeat(self.starts[ids] - offsets[:-1], self.sizes[ids])
        source += np.arange(offsets[-1])
        return self.bytes[source].tobytes()


@functools.cache
def load_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process."""
    return ByteBpe(path)


def rank_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode ``text`` and keep the ids: doc_id, n_tokens and ids for each row.

    ``ids`` holds little-endian unsigned 32-bit integers. NULL and empty texts
    have none. Repeated rows are encoded alike; other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(folder))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id and the bytes behind ``ids`` for each row of encoded documents."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(folder))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([bpe.decode(x.as_py()) for x in part.column(1)],
                                              pa.binary())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded binary")


def digest_round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256; an empty text
    has the digests of no bytes.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(folder))
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                sizes.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes per document."""
    return digest_round_trip(read_columns(spark, data_dir, "documents", "doc_id", "text"))
