"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staffscope.llm import (
    byte_bpe, components, language_id, near_duplicates, nearest_vectors, pseudonyms,
    quality_rules, repeated_spans, source_mixing, token_files, url_filters,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words string"
LONG = " ".join(f"word{i % 997} of{i}" for i in range(3000))
PASSAGE = "a passage of more than one hundred bytes that several documents of this little corpus have in common, word by word"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and long texts, repeated rows and ids, a column named like a result."""
    rows = [
        (1, LONG, "en", "a", None), (2, LONG + " end", "en", "a", "x"), (2, LONG + " end", "en", "a", "x"),
        (3, None, None, None, None), (4, "", "en", "b", None), (None, "no id but the text has words", "en", "b", None),
        (5, " \n\t ", "de", "b", None), (6, "One", "de", "c", None), (6, "one", "de", "c", None),
        (7, f"start {PASSAGE} stop", "en", "c", None), (8, f"{PASSAGE} é漢🙂 {PASSAGE}", "en", None, None),
        (9, "same line here\nsame line here\n" * 4, "en", "c", None),
    ]
    return spark.createDataFrame(rows, DOCS)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_quality_counts(docs):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered),
                len(words) < 10 or 100 * len(covered) > 20 * len(words))

    got = quality_rules.judge_quality(docs.select("doc_id", "text"), keep=("doc_id",))
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "base_failed") == sorted(
        ((d.doc_id, *expected(d.text)) for d in docs.collect()), key=repr)


def test_quality_rules_know_their_languages(spark):
    # Words in a made-up order; only their letters and frequency matter.
    def text(words, n=70):
        return " ".join(random.Random(8).choices(words.split(), k=n))

    good = [text("и в не на что он как это по но они мы было человек город время дом"),
            text("και το να του η της με που την από για είναι πόλη σπίτι χρόνος"),
            text("في من على أن إلى هذا التي كان مدينة بيت وقت كتاب رجل"),
            text("w nie się że jest był przez także miasto człowiek żeby książka łąka"),
            text("THE HOUSE OF MY FRIEND IS IN A TOWN THAT LIES BY WATER AND HILLS"),
            "".join(random.Random(8).choices("我们在城市里看书时间朋友房子水山天人", k=300)) + "。"]
    bad = [text("lorem7 zxq buy88 cheap pills click winner casino bonus deal offer"), "我们在", "x" * 400]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    judged = quality_rules.judge_quality(rows)
    assert rows_of(judged, "doc_id", "suitable") == [(i, i < len(good)) for i in range(len(good + bad))]
    # Chinese text has no spaces, hence few words; only ``suitable`` allows for that.
    assert rows_of(judged, "doc_id", "kept") == [(i, i < len(good) - 1) for i in range(len(good + bad))]


def test_url_rules_reach_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/x?q", '<link rel="canonical" href="/y">'),
        (2, "https://A.org/y", '<meta http-equiv="refresh" content="0; url=http://b.net/es/1">'),
        (3, "http://b.net/es/1", None), (4, None, None), (5, "nothing", None),
        (6, "http://q.org/1", "<link rel=canonical href=http://b.net/es/2>"),
        (7, "http://q.org/1", "<link href=http://www.example.com/en/3 rel=canonical>"),
        (8, "http://m.example.com/en/1", None), (9, "http://www.example.com/en/1", None),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, rule_host string, rule_path string")
    assert [tuple(r) for r in url_filters.filter_urls(pages, rules).orderBy("page_id")
            .select("rule", "verdict", "aliased").collect()] == [
        (None, "block", True), (None, "block", True), ("net/es/", "block", False),
        (None, "allow", False), (None, "allow", False), (None, "allow", False),
        (None, "allow", False), ("example.com/en/", "block", False),
        ("www.example.com/en/", "allow", False)]


def test_url_verdicts_match_brute_force(spark):
    rng = random.Random(6)
    hosts = ["example.com", "www.example.com", "a.net", "B.net", "net", "q.org", "r.org"]
    urls = [f"http{rng.choice(('', 's'))}://{rng.choice(hosts)}/{rng.choice(('en', 'es', 'x'))}/{rng.randrange(4)}"
            + rng.choice(("", "?id=1", "?id=2")) for _ in range(90)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(25)]

    def place(url):
        host, _, rest = url.split("://")[1].partition("/")
        return host.lower(), "/" + rest.partition("?")[0], rest.partition("?")[2]

    def rule(host, path, _):
        fits = [(len(h + p), h + p, v) for v, h, p in url_filters.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    group = {place(u): {place(u)} for u in urls}
    for a, b in links:
        both = group[place(a)] | group[place(b)]
        group |= {member: both for member in both}
    expected = []
    for i, url in enumerate(urls):
        name, verdict = rule(*place(url))
        others = {rule(*x)[1] for x in group[place(url)]}
        blocked = verdict is None and "block" in others and "allow" not in others
        expected.append((i, name, verdict or ("block" if blocked else "allow"), blocked))
    assert {True, False} == {x[3] for x in expected}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, rule_host string, rule_path string")
    got = url_filters.filter_urls(pages, rules, spark.createDataFrame(links, "url string, target string"))
    assert [tuple(r) for r in got.orderBy("page_id").select("page_id", "rule", "verdict", "aliased").collect()] == expected


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = ([(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)]
             + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)])
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(got.get(x, x) == root(x) for x in parent)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 90))]
        for _ in range(8):
            texts.append(" ".join(rng.choice(("x", "Y")) if rng.random() < 0.04 else w for w in base))
    texts += ["", None, "single", "SINGLE"]

    def shingle_set(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = list(map(shingle_set, texts))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.link_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2)
    assert rows_of(got, "doc_id", "n_shingles", "component_id", "kept") == sorted(
        ((i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)), key=repr)


def test_pairs_in_a_large_family_are_linked(spark):
    """Copies of one form that are alike only in pairs: 80.2% with the partner, 78.4% with the rest."""
    form = " ".join(f"form{i}" for i in range(400))
    texts = [" ".join([form, *(f"pair{n // 2}of{i}" for i in range(5)), *(f"own{n}of{i}" for i in range(50))])
             for n in range(600)]
    got = near_duplicates.link_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=1)
    assert rows_of(got, "doc_id", "component_id") == sorted(((n, n - n % 2) for n in range(600)), key=repr)


def test_one_of_a_group_without_ids_is_kept(spark):
    copies = [(None, LONG + end) for end in ("", " one", " ONE", " two")]
    rows = [*copies, (None, "alone with these few words"), (None, None), (7, "a b c d e f"), (None, "A b c d e f")]
    kept = rows_of(near_duplicates.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "text")
    assert len(kept) == 4 and len(set(kept) & set(copies)) == 1
    assert {(None, "alone with these few words"), (None, None), (7, "a b c d e f")} < set(kept)


def test_blocks_of_a_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4 * near_duplicates.LEAST)
    sets = [np.arange(n // 2 * 100, n // 2 * 100 + 10, dtype=np.uint64) for n in range(60)]
    members = spark.createDataFrame([(1, n, 60, max(n, 20)) for n in range(60)],
                                    "bucket long, node long, size long, component long")
    stored = spark.createDataFrame([(n, bytearray(x.tobytes())) for n, x in enumerate(sets)],
                                   "node long, shingles binary")
    links = near_duplicates._links_between(members, stored, 80)
    assert {tuple(r) for r in links.collect()} >= {(n, n + 1) for n in range(22, 60, 2)}


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 400)) for i in range(900)]
    plan = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    size = collections.Counter()
    for _, source, n in rows:
        size[source] += n
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, rest, free = {}, 1.5 * sum(size.values()), set(order)
    while True:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > 2 * size[s]}
        if not over:
            break
        target |= {s: 2.0 * size[s] for s in over}
        rest -= sum(target[s] for s in over)
        free -= over
    target |= {s: rest * weight[s] / total for s in free}
    taken = collections.Counter()
    for row in plan:
        assert row.target == pytest.approx(target[row.source]) and 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
    assert len(plan) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_repeated_spans_match_brute_force(docs):
    order = {d: None for d in sorted(
        {(d.doc_id, d.text) for d in docs.collect()}, key=lambda d: (d[0] is None, d[0] or 0))}
    seen, expected = set(), {}
    for key in order:
        data = (key[1] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[key] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = rows_of(repeated_spans.remove_repeated_spans(docs), "doc_id", "n_bytes", "n_removed", "kept")
    assert [(r[0], r[1], r[2], bytes(r[3])) for r in got] == sorted(
        ((d.doc_id, *expected[d.doc_id, d.text]) for d in docs.collect()), key=repr)


def test_pseudonyms_keep_formats(docs):
    text = ("Write to jo.doe7@mail.example.com or +1 (212) 555-0123, card 4111 1111 1111 1111, "
            "born 1980-02-29, from 10.20.30.40, not 4111111111111112 and not 2024-02-30.")
    found, kinds = pseudonyms.pseudonymise(text, b"key")
    assert kinds == ["email", "phone", "card", "date", "address"]
    assert not re.search(r"jo\.doe7|555-0123|4111 1111 1111 1111|1980-02-29|10\.20\.30\.40", found)
    assert "not 4111111111111112 and not 2024-02-30" in found
    card = re.search(r"card ([\d ]+),", found)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise(text, b"key")[0] == found != pseudonyms.pseudonymise(text, b"other")[0]
    assert sorted(pseudonyms.permute(i, 777, b"key") for i in range(777)) == list(range(777))
    kept = pseudonyms.pseudonymise_documents(docs, "key", kinds=None)
    assert rows_of(kept, *docs.columns) == rows_of(docs, *docs.columns)


def test_long_secrets_are_replaced_to_their_end():
    # The token is made up for the test.
    token = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=600))
    found, kinds = pseudonyms.pseudonymise(f"token={token} end", b"key")
    assert kinds == ["secret"] and re.fullmatch(r"token=\w{600} end", found)
    assert not any(token[i:i + 12] in found for i in range(589))


@pytest.mark.parametrize("before, number, after", [
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"),
    ("no 1234 ", "4111 1111 1111 1111", " 12/27"), ("no 12 ", "4111-1111-1111-1111", ""),
    ("", "ES91 2100 0418 4502 0005 1332", " EUR"), ("", "DE89370400440532013000", " PAID BY"),
])
def test_numbers_beside_other_groups_are_replaced(before, number, after):
    # Published sample numbers, not anyone's own.
    found, kinds = pseudonyms.pseudonymise(before + number + after, b"key")
    assert kinds == ["iban" if number[0].isalpha() else "card"]
    assert found.startswith(before) and found.endswith(after) and number not in found
    other = found[len(before):len(found) - len(after)]
    assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", other)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", number))


def test_lists_of_small_numbers_stay():
    text = " ".join(str(i * i % 7) for i in range(17)) + " and 4111 1111 1111 1112 12/27"
    assert pseudonyms.pseudonymise(text, b"key") == (text, [])


def test_bpe_equals_library(docs):
    import tiktoken

    bpe = byte_bpe.load_bpe(byte_bpe.rank_path(None))
    ranks = {bpe.bytes[s:s + n].tobytes(): i for i, (s, n) in enumerate(zip(bpe.starts, bpe.sizes))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = " '  \n\tsstrevemldabZ19½é,!.\x1c\x85\xa0 漢字🙂ñ"
    for text in [LONG, *("".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(4000))]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs))
    assert sorted(bytes(r.decoded) for r in decoded.collect()) == sorted(
        (d.text or "").encode() for d in docs.collect())


def test_token_files_hold_library_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start, expected = 0, []
    for d in sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0, d.text or "")):
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0]
        expected.append((d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.read_token_files(token_files.write_token_files(docs))
    assert [tuple(r) for r in got.orderBy("start").collect()] == expected


def test_added_tokens_keep_their_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    token = next(iter(tokenizer.get_added_tokens_decoder().values())).content
    text = f"end {token} next"
    encode = token_files._encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_damaged_block_is_noticed():
    row = token_files.encode_segment(np.arange(5000, dtype=np.uint32) % 300)
    row["stream"] = b"\xff\xff\xff\xff" + row["stream"][4:]
    with pytest.raises(ValueError):
        token_files.decode_segment(row)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3020, [1.0] * 3), (None, [1.0] * 16)]
    got = nearest_vectors.nearest_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
        F.col("vec_id") % 20 == 0, k=10).collect()
    found = collections.defaultdict(dict)
    for r in got:
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        found[r.query_id][r.vec_id] = r["rank"]
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(found[q]))
    assert hits >= 0.9 * 150 * 10 and set(found) == set(range(0, 3000, 20))


def test_nearest_vectors_verify_a_small_part_of_a_block(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((8192, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    verified, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, x, y: verified.append(len(x)) or einsum(how, x, y))
    ids, hits = np.arange(8192), 0
    for query, found, _ in nearest_vectors.search_block(ids, vectors, ids[:100], vectors[:100], 1.0, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & set(found.tolist()))
    assert hits >= 0.95 * 100 * 20
    assert len(verified) == 100 and np.mean(verified) < 0.35 * 8192


def test_collisions_are_counted_within_the_window():
    places, values = (np.random.default_rng(i).integers(-nearest_vectors.EDGE, nearest_vectors.EDGE + 1, (128, n))
                      for i, n in ((1, 300), (2, 5)))
    for width in nearest_vectors.WIDTHS:
        expected = (abs(places[:, None] - values[:, :, None]) <= width).sum(axis=0)
        count = nearest_vectors.count_collisions(*(x.astype(np.int8).view(np.uint8) for x in (places, values)), width)
        assert (count == expected).all()
    assert (count == 128).all()


def test_language_accuracy_on_held_out_documents(spark, sf_small):
    got = language_id.run_language_id(spark, sf_small).where("held_out")
    truth = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    right = got.join(truth, "doc_id").where("lang is not null and lang_pred != 'und'").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_pipeline_stages_keep_columns(spark, docs, sf_tiny):
    docs = docs.withColumns({name: F.col("n_words") for name in ("_id", "_key", "_of", "_copy", "id", "size", "copy")})
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_tiny).columns == docs.columns
        assert stage(spark, empty, sf_tiny).count() == 0
    assert corpus_pipeline.run(spark, sf_tiny).where("n_tokens > 0").count() > 50
