"""How far the sources of each language are apart in their words.

The terms that enough documents of a language hold are sorted and built into
minimal transducers. All texts then stream through these, which counts the kept
terms by their place in the order, so strings are neither shuffled nor
compared again. What tasks load at a time has a bounded size; a vocabulary
beyond it takes another pass over the texts.
"""

from __future__ import annotations

import bisect
import collections
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.hashing import LOWER_CASE
from staffscope.llm.storage import read_columns, stored
from staffscope.llm.transducer import Transducer

#: Letters and characters beyond ASCII, in UTF-8 with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")

#: Texts whose terms are found together.
JOINED = 1000

#: Terms in a transducer, bytes of transducers that tasks load at a time, and
#: distinct terms that a task counts before it passes them on.
SHARD, LOADED, HELD = 1 << 18, 64 << 20, 1 << 20

#: Successive terms that are compared across sources together.
BLOCK = 1 << 12

ARRAYS = ("edges", "targets", "skipped", "final")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return TERM.findall((text or "").encode().translate(LOWER_CASE))


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total) in whole numbers, three digits at a time."""
    rest, out = count + 1, 0
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return 1 + out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over the second, rounded down."""
    return (p - q) ** 2 // q


def kept_terms(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """(lang, term) of the terms that at least ``min_docs`` documents of a language hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = collections.defaultdict(collections.Counter), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.string()),
                     pa.array(found.values(), pa.int64())], ["lang", "term", "n_docs"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = seen[lang]
                held -= len(found)
                found.update(set(terms(text.as_py())))
                held += len(found)
                if held > HELD:
                    yield from flush()
                    held = 0
        yield from flush()

    return (docs.select("lang", "text").mapInArrow(count, "lang string, term string, n_docs long")
            .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"))
            .where(F.col("n_docs") >= min_docs).select("lang", "term"))


def build_transducers(kept: DataFrame) -> DataFrame:
    """Transducers over successive ranges of each language's sorted terms.

    ``start`` is the ordinal of a range's first term within its language.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, words = None, []

        def flush() -> Iterator[pa.RecordBatch]:
            if words:
                built = Transducer.build(words)
                arrays = {name: [getattr(built, name).tobytes()] for name in ARRAYS}
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang], "first_term": [words[0]], "n_terms": [len(words)], **arrays}, schema=schema)

        for batch in batches:
            for of, term in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if of != lang or len(words) == SHARD:
                    yield from flush()
                    lang, words = of, []
                words.append(term)
        yield from flush()

    schema = pa.schema({"lang": pa.string(), "first_term": pa.binary(), "n_terms": pa.int64(),
                        **{name: pa.binary() for name in ARRAYS}})
    n_ranges = -(-kept.count() // SHARD) or 1
    shards = (kept.repartitionByRange(n_ranges, "lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        build, "lang string, first_term binary, n_terms long, " + ", ".join(f"{name} binary" for name in ARRAYS)))
    return stored(shards, "transducers")


class Vocabulary:
    """Some ranges of the kept terms, by language."""

    def __init__(self, shards: list) -> None:
        self.of = collections.defaultdict(list)
        for row in shards:
            arrays = (np.frombuffer(row[name], kind) for name, kind in zip(
                ARRAYS, (np.int64, np.int32, np.int32, bool)))
            self.of[row["lang"]].append((bytes(row["first_term"]), row["start"], row["n_terms"], Transducer(*arrays)))

    def ordinals(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Ordinals of sorted words, -1 for those that are not among these ranges."""
        shards = self.of[lang]
        cuts = [bisect.bisect_left(words, first) for first, *_ in shards] + [len(words)]
        found = [np.full(cuts[0], -1, np.int64)]
        for (_, start, _, transducer), low, high in zip(shards, cuts, cuts[1:]):
            places = transducer.ordinals(words[low:high])
            found.append(np.where(places < 0, -1, places + start))
        return np.concatenate(found)

    def term(self, lang: str, ordinal: int) -> str | None:
        """The term with an ordinal, if it is among these ranges."""
        for _, start, n, transducer in self.of[lang]:
            if start <= ordinal < start + n:
                return transducer.word(ordinal - start).decode()
        return None


def load_vocabularies(shards: DataFrame) -> Iterator[Vocabulary]:
    """All transducers, in portions of at most LOADED bytes (or one transducer)."""
    size = sum(F.length(name) for name in ARRAYS)
    sizes = shards.select("lang", "first_term", "n_terms", size.alias("size")).orderBy("lang", "first_term").collect()
    portion, held, start, lang = [], 0, 0, None

    def load() -> Vocabulary:
        wanted = shards.sparkSession.createDataFrame(portion, "lang string, first_term binary, start long")
        rows = shards.join(wanted, ["lang", "first_term"]).orderBy("lang", "first_term").collect()
        return Vocabulary(rows)

    for row in sizes:
        start = start if row["lang"] == lang else 0
        if portion and held + row["size"] > LOADED:
            yield load()
            portion, held = [], 0
        portion.append((row["lang"], row["first_term"], start))
        held, start, lang = held + row["size"], start + row["n_terms"], row["lang"]
    if portion:
        yield load()


def recount(docs: DataFrame, vocabulary: Vocabulary, groups: dict[tuple[str, str], int]) -> DataFrame:
    """(group, ordinal, n): occurrences of the vocabulary's terms in each (lang, source)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = collections.defaultdict(collections.Counter), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang in {lang for lang, _ in seen}:
                of_lang = {groups[key]: found for key, found in seen.items() if key[0] == lang}
                words = sorted(set().union(*of_lang.values()))
                ordinal = dict(zip(words, vocabulary.ordinals(lang, words).tolist()))
                for group, found in of_lang.items():
                    places = np.fromiter(map(ordinal.__getitem__, found), np.int64, len(found))
                    times = np.fromiter(found.values(), np.int64, len(found))
                    kept = places >= 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(kept.sum(), group, np.int32)), pa.array(places[kept]), pa.array(times[kept])],
                        ["group", "ordinal", "n"])
            seen.clear()

        for batch in (batch.slice(i, JOINED) for batch in batches for i in range(0, batch.num_rows, JOINED)):
            texts = collections.defaultdict(list)
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                texts[lang, source].append(text)
            for key, of_group in texts.items():
                found = seen[key]
                held -= len(found)
                found.update(terms("\n".join(of_group)))
                held += len(found)
                if held > HELD:
                    yield from flush()
                    held = 0
        yield from flush()

    of_langs = docs.where(F.col("lang").isin(list(vocabulary.of)))
    return of_langs.select("lang", "source", "text").mapInArrow(count, "group int, ordinal long, n long")


def compare_sources(counts: np.ndarray, totals: np.ndarray, n_terms: int, ranks: int):
    """Divergences of all sources over some terms of their language.

    ``counts`` has a row per term and a column per source, ``totals`` each
    source's count of all ``n_terms`` kept terms. Returns the summed divergence
    of every source (row) from every other, and for each source the (place,
    value) of up to ``ranks`` terms that it uses more than the language does.
    """
    p = scaled_share(counts, totals + n_terms)
    whole = scaled_share(counts.sum(axis=1), totals.sum() + n_terms)
    sums = np.array([divergence(p[:, [i]], p).sum(axis=0) for i in range(p.shape[1])])
    tops = []
    for i in range(p.shape[1]):
        more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > whole))
        value = divergence(p[more, i], whole[more])
        order = np.argsort(-value, kind="stable")[:ranks]
        tops.append((more[order], value[order]))
    return sums, tops


def audit_sources(docs: DataFrame, min_docs: int = 3, ranks: int = 200) -> DataFrame:
    """Compare the word shares of the sources of every language.

    NULL texts, languages and sources count as ''. Rows with part ``pair``
    sum the divergence from each other source over all kept terms; rows with
    part ``term`` name the terms that a source uses most beyond its language, up to
    ``ranks``. Ties go to the first in UTF-8 order. Repeated rows count as often as
    they occur. Returns lang, source, part, item, value, rank.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # The result has a row for each pair of sources, so their list is short.
    listed = sorted(map(tuple, docs.select("lang", "source").distinct().collect()))
    groups = {key: i for i, key in enumerate(listed)}
    names = spark.createDataFrame([(i, *key) for key, i in groups.items()], "group int, lang string, source string")

    shards = build_transducers(stored(kept_terms(docs, min_docs), "kept-terms"))
    sizes = dict(shards.groupBy("lang").agg(F.sum("n_terms")).collect())
    counted = spark.createDataFrame([], "group int, ordinal long, n long")
    for vocabulary in load_vocabularies(shards):
        counted = counted.unionByName(stored(recount(docs, vocabulary, groups), "term-counts"))
    counted = stored(counted.groupBy("group", "ordinal").agg(F.sum("n").alias("n")), "term-counts")
    totals = dict(counted.groupBy("group").agg(F.sum("n")).collect())
    members = collections.defaultdict(list)
    for (lang, _), i in groups.items():
        members[lang].append(i)

    def compare(table: pa.Table) -> pa.Table:
        group, ordinal, n = (table[name].to_numpy() for name in ("group", "ordinal", "n"))
        lang = listed[group[0]][0]
        own, first = members[lang], int(ordinal[0]) // BLOCK * BLOCK
        counts = np.zeros((min(BLOCK, sizes[lang] - first), len(own)), np.int64)
        counts[ordinal - first, group - own[0]] = n
        sums, tops = compare_sources(counts, np.array([totals.get(i, 0) for i in own]), sizes[lang], ranks)
        pairs = [(a, b, None, int(sums[i, j])) for i, a in enumerate(own) for j, b in enumerate(own) if i != j]
        found = [(a, None, int(place) + first, int(value)) for a, top in zip(own, tops) for place, value in zip(*top)]
        return pa.table({name: pa.array(column, kind) for name, kind, column in zip(
            ("group", "other", "ordinal", "value"), (pa.int32(), pa.int32(), pa.int64(), pa.int64()),
            zip(*(pairs + found)) if pairs or found else ((),) * 4)})

    compared = stored(
        counted.join(names.select("group", "lang"), "group")
        .groupBy("lang", F.floor(F.col("ordinal") / BLOCK).alias("block"))
        .applyInArrow(compare, "group int, other int, ordinal long, value long"), "term-divergence")

    ranked = lambda *order: F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), *order))
    others = names.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    sums = compared.where("other IS NOT NULL").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = (names.join(others, "lang").where(F.col("group") != F.col("other"))
             .join(sums, ["group", "other"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked("item").alias("rank")))
    top = stored(compared.where("other IS NULL").select("group", "ordinal", "value", ranked("ordinal").alias("rank"))
                 .where(F.col("rank") <= ranks).join(names, "group"), "term-divergence")

    def spell(vocabulary: Vocabulary) -> DataFrame:
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = [vocabulary.term(*x) for x in zip(*(batch[c].to_pylist() for c in ("lang", "ordinal")))]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"], batch["source"], pa.array(["term"] * len(words)), pa.array(words, pa.string()),
                     batch["value"], batch["rank"]], ["lang", "source", "part", "item", "value", "rank"])

        return top.mapInArrow(name, "lang string, source string, part string, item string, value long, rank int"
                              ).where("item IS NOT NULL")

    for vocabulary in load_vocabularies(shards):
        pairs = pairs.unionByName(spell(vocabulary))
    return pairs


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of every language, and the terms behind them."""
    return audit_sources(read_columns(spark, data_dir, "documents", "lang", "source", "text"))
