"""Urls, vectors, archives and packed sequences, on rows made up for these tests."""

from __future__ import annotations

import gzip
import itertools
import os
import tempfile
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm import neighbours, packing, url_trust, warc
from panelkit.llm.jobs import archive_pages, vocabulary

RULES = [url_trust.Rule("org/", True), url_trust.Rule("example.org/es/", False), url_trust.Rule("com/de/", False)]


def test_rules_decide_before_links(spark):
    rows = [(1, "http://A.Example.org/es/1?x", None), (2, "https://example.org/en", ""), (3, "http://b.com/de/1#t", "x"),
            (4, None, None), (5, "no address", "x"), (6, "http://notexample.org", "x"), (7, "http://b.com/de/1#t", "x"),
            (8, "http://c.net/", '<a href="http://b.com/x">b</a>'), (9, "http://d.net/", '<a href="http://e.net/">e</a>')]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, trust string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, RULES).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
        3: ("b.com", "/de/1", "com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notexample.org", "", None, "allow"), 7: ("b.com", "/de/1", "com/de/", "block"),
        8: ("c.net", "/", None, "block"), 9: ("d.net", "/", None, "allow")}
    assert url_trust.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">next</a>') for i in range(12)]
    pages = spark.createDataFrame([*rows, (12, "http://h12.net/", None)], "page_id long, url string, html string")
    got = url_trust.judge_urls(pages, [url_trust.Rule("h12.net/", False)]).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(13))


def test_hosts_are_linked_to_all_parent_domains(spark):
    hosts = [("www.a.example.com", ), ("b.example.com", ), ("10.1.2.3:80", )]
    got = {(r.src, r.dst, r.links) for r in url_trust.host_edges(
        spark.createDataFrame([(*h, None) for h in hosts], "host string, html string")).collect()}
    up = {("www.a.example.com", "a.example.com"), ("a.example.com", "example.com"), ("b.example.com", "example.com")}
    assert got == {(a, b, 1) for a, b in up} | {(b, a, 1) for a, b in up}


@pytest.mark.parametrize("clustered", [False, True])
def test_search_matches_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 100)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 8)) * rng.uniform(0.2, 3, size=(600, 1))
    if clustered:
        x = x * 0.05 + rng.normal(size=(5, 8))[rng.integers(0, 5, 600)] * 4
    x[100:250] = x[100]  # one vector that many rows share
    x[300] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>").select(
        "id", neighbours.integer_vectors().alias("vector"))
    got = neighbours.nearest(vectors.where("id % 20 = 0"), vectors, k=5, pivots=12).collect()
    whole = np.floor(256 * x).astype(int)
    expected = set()
    for q in range(0, 600, 20):
        score = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        expected |= {(q, n, i, int(score[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest(vectors, vectors.limit(0)).count() == 0


def test_search_with_repeated_rows(spark):
    # Made-up vectors: id 50 comes seven times, 100 with two vectors, 7 without components.
    rows = [(50, [2, 1])] * 7 + [(i, [i % 4, 1]) for i in range(51, 60)] + [(100, [1, 1]), (100, [3, 1])] * 2 + [(7, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<int>")
    got = sorted(tuple(r) for r in neighbours.nearest(vectors.where("id % 50 = 0"), vectors, k=5, pivots=3).collect())
    expected = []
    for q, asked in ((50, [2, 1]), (100, [1, 1])):
        scores = {(-sum(a * b for a, b in zip(asked, v)), i) for i, v in map(lambda r: (r[0], tuple(r[1])), rows) if i != q}
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert got == expected


def test_page_archive_has_a_record_for_each_row(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-pages-")
    rows = [(3, "http://a/3", "<p>one</p>"), (3, "http://a/3", "<p>one</p>"), (5, "http://a/5", "<p>one</p>"), (6, None, None), (7, None, "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(os.path.join(folder, "pages.parquet"))
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archive_pages(spark, folder).collect())
    assert got == [(3, 10, "response", None), (3, 10, "response", None), (5, 10, "revisit", 3), (6, 0, "response", None), (7, 0, "revisit", 6)]


def test_shared_domains_join_no_owners(spark):
    hosts = ["spam.co.uk", "innocent.co.uk", "www.innocent.co.uk", "bad.github.io", "good.github.io", "a.example.com", "example.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/", None) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    rules = [url_trust.Rule(r, False) for r in ("spam.co.uk/", "bad.github.io/", "a.example.com/")]
    blocked = {r.host for r in url_trust.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {"spam.co.uk", "bad.github.io", "a.example.com", "example.com"}


def test_archives_give_back_what_was_written(spark):
    payloads = [b"", b"<p>one</p>", "é€\r\n\r\n".encode() * 5000, bytes(range(256)) * 9000]
    rows = [(f"urn:x:{i}", "response", f"http://a/{i}\r\nX: y", None, "ABC", len(p), p) for i, p in enumerate(payloads)]
    rows.append(("urn:x:9", "revisit", None, "urn:x:1", "ABC", 10, None))
    folder = tempfile.mkdtemp(prefix="panelkit-warc-")
    warc.write_archives(spark.createDataFrame(rows, warc.SCHEMA).repartition(2), folder)
    got = {r.id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.payload and bytes(r.payload) for k, r in got.items()} == {r[0]: r[6] for r in rows}
    assert got["urn:x:9"].refers_to == "urn:x:1" and got["urn:x:0"].url == "http://a/0 X: y"
    responses = warc.read_archives(spark, folder, payloads=False).where("type = 'response' and payload_bytes = 10")
    assert [r.id for r in responses.collect()] == ["urn:x:1"]
    # Archives of other writers name no compressed length.
    other = tempfile.mkdtemp(prefix="panelkit-warc-")
    with open(os.path.join(other, "a.warc.gz"), "wb") as out:
        for name in os.listdir(folder):
            if name.endswith(".gz"):
                with gzip.open(os.path.join(folder, name)) as packed:
                    for record in packed.read().split(b"WARC/1.1\r\n")[1:]:
                        out.write(gzip.compress(b"WARC/1.1\r\n" + record))
    assert {r.id: r.payload_bytes for r in warc.read_archives(spark, other, payloads=False).collect()} == {
        r[0]: r[5] for r in rows}


def test_packing_is_an_exact_round_trip(spark):
    texts = [None, "", "One, two!! it's l'été <|endoftext|>x\n\n" * 40, "a", "ǰ J̌ É..., 12a3 ?!x.y" * 30]
    rows = [(i, texts[i % 5] if i % 5 < 4 else f"{i} {texts[4]}", None if i % 7 == 0 else f"s{i % 3}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(docs, vocabulary(), sequence=256).collect()
    tokenizer = Tokenizer.from_file(vocabulary())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    found, sequences = {i: [] for i in ids}, {}
    for p in sorted(pieces, key=lambda p: (p.id, p.start)):
        assert p.start == len(found[p.id]) and p.length > 0 and p.doc_tokens == len(ids[p.id])
        found[p.id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append(p)
    assert found == ids
    total = sum(map(len, ids.values()))
    shares = {s: sum(len(ids[i]) for i, _, x in rows if x == s) / total for s in {r[2] for r in rows}}
    for n, parts in sequences.items():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        if n < max(sequences):
            assert sum(p.length for p in parts) == 256
            assert all(abs(sum(p.length for p in parts if p.source == s) - 256 * share) <= len(shares) for s, share in shares.items())
    assert packing.pack(docs.where(F.lit(False)), vocabulary()).count() == 0


def test_words_have_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)  # so that words are forgotten and met again
    monkeypatch.setattr(packing, "JOINED_WORDS", 3)
    texts = [None, "", "  ", "É. ÀB×c÷d ÿŸß", "l'été d'Évian's", "</w> a</w>b é</w>", "Σας ΣΑΣ İs e\u0301 .\u0338 \0 a\0b", "12a3é!é x.y\n"]
    texts += [f"{a}{b}, {b}{a} {i}" for i, (a, b) in enumerate(itertools.product(["on", "Über", "ñ", "ing"], repeat=2))]
    words, whole = packing.WordTokenizer(vocabulary()), Tokenizer.from_file(vocabulary())
    for at in [*range(0, len(texts), 3)] * 2:
        ids, counts = words.encode(pa.array(texts[at:at + 3], pa.string()))
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts[at:at + 3]]
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_packing_keeps_no_ids_in_memory(spark):
    def memory(batches):
        for batch in batches:
            time.sleep(0.2)  # so that every worker gets a task
            with open("/proc/self/status") as status:
                used = next(int(line.split()[1]) >> 10 for line in status if line.startswith("RssAnon"))
            yield pa.record_batch([pa.array([used])], names=["mb"])

    def most():
        return spark.range(16, numPartitions=16).mapInArrow(memory, "mb long").agg(F.max("mb")).first()[0]

    docs = spark.range(500, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.lit("a "), 100_000).alias("text"))
    before = most()
    # 50 million ids, 200 MB, are cut by one task.
    assert packing.pack(docs, vocabulary()).agg(F.sum("length")).first()[0] == 500 * 100_001
    assert most() < before + 130
