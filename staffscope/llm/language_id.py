"""Language identification with error-correcting output codes.

Every language has a codeword. A binary classifier per bit, a naive Bayes
model over hashed character n-grams, says which side of the code a text is
on; the language whose codeword costs least against all bits is chosen, so a
few wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.byte_bpe import LETTER, _classes
from staffscope.llm.storage import read_columns

#: Buckets for n-grams of one to three characters.
BUCKETS = 1 << 14

#: About so many labelled rows are used for training, chosen by a hash.
TRAINING_ROWS = 20_000

UNKNOWN = "und"

_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of a text's letters; None if it has no letter."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _classes()[code] == LETTER
    if not letter.any():
        return None
    # Whatever parts words becomes one blank.
    keep = letter | np.append(True, letter[:-1])
    code = np.where(letter, code, np.uint32(32))[keep]
    code = np.concatenate([np.array([32], np.uint32), code, np.array([32], np.uint32)])
    total = np.zeros(BUCKETS, np.int64)
    value = np.zeros(len(code), np.uint32)
    for k, factor in enumerate(_FACTORS):
        value = value[:len(code) - k] + (code[k:] + np.uint32(k + 1)) * factor
        total += np.bincount((value * _FACTORS[0]) >> np.uint32(18), minlength=BUCKETS)
    return total


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to six languages get every way to split them in two; more get seeded
    random splits, enough that codewords differ in many bits.
    """
    if n <= 6:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    bits = 12 * int(np.ceil(np.log2(n)))
    code = np.where(np.random.default_rng(n).random((n, bits)) < 0.5, 1, -1)
    return code[:, np.abs(code.sum(axis=0)) < n]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and per bit the weight of every n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, counts: np.ndarray) -> np.ndarray:
        """Signed confidence of each bit, between -1 and 1."""
        return np.tanh(counts @ self.weights * (8 / np.sqrt(counts.sum() * 30)))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, ambiguous)."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (self.trust * np.exp(-self.margins(counts) * self.code)).sum(axis=1)
        chance = np.exp(4 * (loss.min() - loss))
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        best, second = chance[order[0]], chance[order[1]]
        return self.languages[order[0]], float(best), bool(best < 2 * second)


def _sum_by_language(labelled: DataFrame, width: int, measure) -> dict[str, np.ndarray]:
    """Sum ``measure(lang, text)``, an array of ``width`` numbers or None, per language."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                values = measure(lang.as_py(), text.as_py())
                if values is not None:
                    sums.setdefault(lang.as_py(), np.zeros(width))
                    sums[lang.as_py()] += values
        for lang, values in sums.items():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                 pa.array(values[at], pa.float64())], ["lang", "at", "value"])

    rows = (labelled.select("lang", "text").mapInArrow(collect, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toArrow())
    out: dict[str, np.ndarray] = {}
    for lang in sorted(set(rows["lang"].to_pylist())):
        part = rows.filter(pc.equal(rows["lang"], lang))
        out[lang] = np.zeros(width)
        out[lang][part["at"].to_numpy()] = part["value"].to_numpy()
    return out


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the bit classifiers on about ``rows`` rows of text and non-NULL lang.

    Tasks sum n-gram counts per language, so the driver sees one table of
    counts, however long the texts are. A second pass over the same rows
    measures how far each bit can be trusted for each language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = min(1.0, rows / max(1, labelled.count()))
    # Hashes are spread evenly over 64 bits, so a range of them is a sample of any size.
    labelled = labelled.where(F.xxhash64("text") <= min(int(share * 2**64), 2**64 - 1) - 2**63)
    counts = _sum_by_language(labelled, BUCKETS, lambda _, text: ngram_counts(text))
    languages = list(counts)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, 0)), np.ones(code.shape))
    shares = np.array([(c + 0.5) / (c + 0.5).sum() for c in counts.values()])
    side = lambda sign: np.log(np.array([shares[bit == sign].mean(axis=0) for bit in code.T]))
    weights = (side(1) - side(-1)).T
    model = LanguageModel(languages, code, weights, np.ones(code.shape))

    def hits(lang: str, text: str) -> np.ndarray | None:
        found = ngram_counts(text)
        if found is None:
            return None
        right = model.margins(found) * model.code[model.languages.index(lang)] > 0
        return np.append(right, True)

    right = np.array(list(_sum_by_language(labelled, code.shape[1] + 1, hits).values()))
    trust = right[:, :-1] / right[:, -1:] + 1e-3
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ``ambiguous`` for every text.

    A text that is NULL or has no letter is ``und`` with score 0. Only the
    text is looked at; repeated rows get the same answer.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                    (pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
