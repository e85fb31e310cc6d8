"""Secret scans against plain regular expressions and entropies. All secrets here are made up at random."""

from __future__ import annotations

import math
import random
import re
import string

from pyspark.sql import functions as F

from panelkit.llm.secrets import HEX_BITS, MIXED_BITS, WINDOW, find_secrets, looks_random

SCHEMA = "doc_id long, text string, secrets string, start int, value string"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_form(text):
    """Spans of the three patterns, found one match at a time and then judged by length."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "own", 1, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = find_secrets(docs)
    assert set(rows.columns) == set(docs.columns)
    return [[tuple(s) for s in r.secrets] for r in rows.orderBy("doc_id").collect()]


def test_patterns_match_plain_search(spark):
    rng = random.Random(7)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "é", "😀", "\n", "ab.c", "AKIA",
             "AKIAAKIA", "B7" * 8, "0f" * 12, "0f" * 11, "abcde", "x=y=z", "aaaaaaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["secret=token: abcdefgh", "token==abcde", None, "", " ", "f" * 50_000, "password=abcdef " * 5000]
    for text, found in zip(texts, scan(spark, texts)):
        assert [s for s in found if s[0] != "entropy"] == by_form(text or ""), text


def test_entropy_matches_every_window(spark):
    rng = random.Random(8)
    alphabets = [string.ascii_letters + string.digits, "0123456789abcdef", "0123456789", "abcd12", "aB3_/-xyz9876QRST"]
    values = ["".join(rng.choice(a) for _ in range(rng.randint(1, 60))) for a in alphabets for _ in range(60)]

    def random_window(w):
        bits = -sum(n / WINDOW * math.log2(n / WINDOW) for n in map(w.count, set(w)))
        mixed = re.search("[0-9]", w) and re.search("[A-Za-z]", w) and not re.search("[/_-]", w)
        return bool(mixed) and bits >= (HEX_BITS if re.fullmatch("[0-9A-Fa-f]+", w) else MIXED_BITS) - 1e-12

    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    got = [r[0] for r in rows.orderBy("i").select(looks_random(F.col("value"))).collect()]
    assert got == [any(random_window(v[i:i + WINDOW]) for i in range(len(v) - WINDOW + 1)) for v in values]
    assert 50 < sum(got) < 250


def test_random_strings_are_found_and_ordinary_ones_left_alone(spark):
    rng = random.Random(9)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    texts = [f"Über {key}.", f"see https://example.org/{key} or {key}@example.org",
             "getElementById2FromDocument some-page-about-2015-elections 123e4567-e89b-12d3-a456-426614174000",
             "Donaudampfschifffahrtsgesellschaft 2015/05/28/an-ordinary-title-of-a-page_2 12345678901234567890"]
    assert scan(spark, texts) == [[("entropy", 5, 45)], [], [], []]


def test_no_documents(spark):
    assert scan(spark, []) == []
