"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from panelkit.llm.spelling import group_spellings, neighbourhoods, symbols_for

SCHEMA = "doc_id long, text string, word string, n int, near string, key string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    rows = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        if form is not None and counts[form] < 5 * n:
            form = None
        rows[word] = (form, n, len(near), counts.get(form))
    return rows


def grouped(spark, texts):
    docs = spark.createDataFrame([(i, t, "own", 1, "own", "own") for i, t in enumerate(texts)], SCHEMA)
    return {r.word: r for r in group_spellings(spark, docs).collect()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choice("aabcdé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    counts = Counter()
    for stem in stems:
        counts[stem] += rng.choice([5, 30, 200])
        for _ in range(6):
            at = rng.randrange(len(stem))
            counts[stem[:at] + rng.choice(["", "a", "z", "ÿ"]) + stem[at + rng.randint(0, 1):]] += rng.choice([1, 5, 6, 40])
    counts.update({"wwwwww": 150, "wwwwwv": 30, "wwwwvv": 6})  # a chain of forms
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "123 -- 456", "B" * 30_000 + " "] + ["c" * 30_000] * 5
    counts["c" * 30_000] = 5
    want = expected({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    got = grouped(spark, texts)
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word
    assert got["wwwwvv"].root == "wwwwww"


def test_upper_case_counts_as_lower_case_only_for_plain_letters(spark):
    got = grouped(spark, ["Strasse STRASSE strasse strasse-strasse", "Éclairs Éclairs éclairs éclairs Éclairs Éclairs Éclairs"])
    assert {w: r.n for w, r in got.items()} == {"strasse": 5, "Éclairs": 5}


def test_neighbourhoods_hold_every_reduced_word_once():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 7))) for _ in range(50)]
    for symbols in (3, 5):
        letters = [chr(ord("a") + i) for i in range(symbols)]
        own, keys, of = neighbourhoods(pa.array(words), symbols)
        for i, word in enumerate(words):
            plain = "".join(letters[(ord(c) - ord("a")) % symbols] for c in word)
            edits = {plain} | {plain[:k] + x + plain[k + d:] for k in range(len(plain) + 1) for d in (0, 1) for x in ["", *letters]
                               if k + d <= len(plain)}
            _, hashes, _ = neighbourhoods(pa.array([e for e in edits if e]), symbols)
            mine = keys[of == i]
            assert len(mine) == len(set(mine)) == len(edits)
            assert own[i] in mine
            known = neighbourhoods(pa.array([e for e in edits if e]), symbols)[0]
            assert set(known) <= set(mine)
    assert symbols_for(0) == 3 and symbols_for(10**8) == 10


def test_no_words(spark):
    assert grouped(spark, []) == {} and grouped(spark, [None, "", "a b c"]) == {}
