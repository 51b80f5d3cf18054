"""Contamination, source and filter audits against brute force.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from staffscope.llm import (
    byte_bpe, contamination, filter_audit, language_id, near_duplicates, nearest_vectors,
    pseudonyms, quality_rules, repeated_spans, source_divergence, source_mixing, token_files, url_filters,
)
from staffscope.llm.transducer import Transducer

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, NULLs, empty texts, repeated rows and columns named like results."""
    rng = random.Random(12)
    words = "the of a É é straße x1 To to in word Haus und 漢字 b-c it's".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.choice((3, 12, 60, 400)))) + rng.choice(("", ".", " #\n")),
             rng.choice(("en", "de", None)), rng.choice(("a", "b", None, ""))) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "c") for i in range(8)]
    rows += [(200, None, "en", "a"), (201, "", None, None), (202, "... ,,", "de", "b"), (203, "LOUD " * 300, "xx", "a")]
    rows += rows[:3]
    return spark.createDataFrame([(*r, "other") for r in rows],
                                 "doc_id long, text string, lang string, source string, item string")


def brute_hits(text, items, window=10):
    """Words of a text, how many are hit, and the items that hit them."""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = find(text), set(), set()
    for item, phrase in items:
        phrase = find(phrase)
        size = min(window, len(phrase))
        windows = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found), bool(hit)


def test_contamination_matches_brute_force(spark, corpus):
    texts = [r.text for r in corpus.orderBy("doc_id").collect()]
    items = [(1, texts[0][:60]), (1, texts[5]), (2, " ".join((texts[9] or "").split()[:14])), (3, "the"), (3, "THE"),
             (4, None), (5, "!"), (None, "haus und"), (6, "words that no document has"), (7, "loud " * 11)]
    got = contamination.mark_contamination(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        ((d.doc_id, *brute_hits(d.text, items)) for d in corpus.collect()), key=repr)


def test_altered_passages_are_found_with_slack(spark):
    item = [f"w{i}" for i in range(30)]
    texts = [item, item[:8] + ["new"] + item[8:16], item[:6] + item[7:14], item[:5] + item[9:], item[::-1]]
    docs = spark.createDataFrame([(i, " ".join(["start", *t, "end"])) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    hit = lambda slack: {r.doc_id for r in contamination.mark_contamination(
        docs, items, slack=slack).where("contaminated").collect()}
    assert hit(0) == {0, 3} and hit(1) == {0, 1, 3}


def test_transducer_numbers_words_in_order():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé漢", k=rng.randrange(1, 9))).encode() for _ in range(3000)})
    built = Transducer.build(words)
    assert built.ordinals(words).tolist() == list(range(len(words)))
    assert [built.word(i) for i in range(0, len(words), 7)] == words[::7]
    missing = [w + b"zz" for w in words[:50]] + [b"", b"q"]
    assert set(built.ordinals(missing).tolist()) == {-1}
    # Equal endings are stored once, so the states are those of the smallest automaton.
    assert len(Transducer.build([a + b"xyz" for a in (b"a", b"b", b"c")]).final) == 5
    assert Transducer.build([]).ordinals([b"a", b""]).tolist() == [-1, -1]


def brute_divergence(docs, ranks=200):
    seen, uses = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for d in docs:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", d.text or "")]
        seen[d.lang or ""].update(set(words))
        uses[d.lang or "", d.source or ""].update(words)
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, documents in seen.items():
        kept = sorted(t for t, n in documents.items() if n >= 3)
        counts = {s: [uses[x, s][t] for t in kept] for x, s in uses if x == lang}
        counts[None] = [sum(column) for column in zip(*counts.values())]
        share = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(-sum(map(gap, share[s], share[o])), o) for o in counts.keys() - {None, s}]
            terms = [(-gap(p, q), t) for t, n, p, q in zip(kept, counts[s], share[s], share[None]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                yield from ((lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(found))


@pytest.mark.parametrize("shard, loaded, block", [(1 << 18, 64 << 20, 1 << 12), (3, 300, 4)])
def test_source_divergence_matches_brute_force(corpus, monkeypatch, shard, loaded, block):
    for name, value in (("SHARD", shard), ("LOADED", loaded), ("BLOCK", block)):
        monkeypatch.setattr(source_divergence, name, value)
    got = source_divergence.audit_sources(corpus, ranks=5)
    assert sorted(map(tuple, got.collect())) == sorted(brute_divergence(corpus.collect(), 5))


def test_shares_are_exact_for_large_counts():
    import numpy as np

    count, total = np.array([0, 7, 10**13, 3 * 10**14]), np.array([1, 10**9 + 7, 3 * 10**13 + 1, 10**15 + 3])
    assert source_divergence.scaled_share(count, total).tolist() == [
        1 + 10**9 * (c + 1) // t for c, t in zip(count.tolist(), total.tolist())]


def test_filter_audit_matches_brute_force(spark, corpus):
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 210, 2)}
    docs, first = corpus.collect(), {}
    for d in docs:
        first[d.text or ""] = min(first.get(d.text or "", d.doc_id), d.doc_id)

    def failed(d):
        text = d.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 first[text] < d.doc_id)
        return {c for c, fails in zip("ABCDE", tests) if fails}

    expected, parts = {}, collections.defaultdict(list)
    for d in docs:
        parts[d.source or ""].append((failed(d), *labels.get(d.doc_id, (0, 0))))
    for part, rows in parts.items():
        total = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            for i, c in enumerate(order):
                here = [r for r in rows if c in r[0] and not r[0] & set(order[:i])]
                total[c] += len(here)
                expected[part, "".join(order), i + 1] = (
                    sum(not r[0] & set(order[:i + 1]) for r in rows), len(here),
                    sum(c in r[0] for r in rows) - len(here), sum(r[0] == {c} for r in rows),
                    sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here))
        for (p, order, i), row in expected.items():
            if p == part:
                expected[p, order, i] = (*row, total[order[i - 1]])
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()],
                                  "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(corpus, table).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
              "embeddings": "vec_id long, embedding array<float>", "pages": "page_id long, url string, html string",
              "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int"}
    for name, columns in tables.items():
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    quality_rules.run_quality_rules, url_filters.run_url_filters, near_duplicates.run_near_duplicates,
    source_mixing.run_source_mixing, repeated_spans.run_repeated_spans, pseudonyms.run_pseudonyms,
    token_files.run_token_files, nearest_vectors.run_nearest_vectors, byte_bpe.run_byte_bpe,
    language_id.run_language_id, contamination.run_contamination, source_divergence.run_source_divergence,
    filter_audit.run_filter_audit], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).agg(F.count("*")).first()[0] == 0
