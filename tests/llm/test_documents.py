"""Document operators on small texts made up for these tests, odd rows included."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import panelkit
from panelkit.llm import language, licences, line_rules, mixing, quality_model, simhash
from panelkit.llm.licence_templates import TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, part int"


def documents(spark, rows):
    """Documents from (doc_id, text, lang, source); further columns clash with names the operators use."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "own", "own", 7)
                                  for i, t, lang, s in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "?!", "en", None),
       (5, prose(5, 20_000), "en", "a"), (5, prose(5, 20_000), "en", "a"), (6, "ein Wort", "de", "b")]


@pytest.mark.parametrize("rows", [[], ODD])
def test_odd_rows_pass_every_operator(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(5, 1), (6, 0), (6, None)], "doc_id long, quality int")
    assert line_rules.judge_documents(docs).count() == len(rows)
    assert licences.find_licences(docs).where(F.size("licences") > 0).count() == 0
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.part == 7 for r in scored)
    found = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert {r.id for r in found if r.lang == "und"} == ({1, 2, 3, 4} if rows else set())
    groups = simhash.near_duplicates(docs).collect()
    assert sorted((r.id, r.component_id) for r in groups) == ([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (6, 6)] if rows else [])
    assert simhash.drop_near_duplicates(docs).count() == (4 if rows else 0)
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.take_mix(docs).columns == docs.columns


def test_measures_match_plain_counts(spark):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice(["a", "b&", "été", "x|y", ""]) for _ in range(rng.randint(0, 12)))
                       for _ in range(rng.randint(1, 8))) for _ in range(60)]
    got = line_rules.text_measures(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    for row in got:
        text = texts[row.doc_id]
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_lines_that_fail_are_removed(spark):
    good = prose(1, 80)
    rows = documents(spark, [(1, good + "\nhome | news | shop | help\nAll rights reserved.", "en", "a"),
                             (2, "home | news | shop | help\n" * 40 + prose(2, 12), "en", "a")])
    got = {r.doc_id: r for r in line_rules.judge_documents(rows).collect()}
    assert got[1].clean_text == good and got[1].kept
    assert not got[2].enough_left and not got[2].kept


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for i in range(60):
        words = prose(i % 20, 300).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [simhash.fingerprint(t.encode(), 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = simhash.near_duplicates(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.id: r.component_id for r in got} == dict(enumerate(root))
    assert len(set(root)) < len(texts)


def test_fuzzy_keys_meet_for_every_pair_within_four_bits():
    rng = np.random.default_rng(5)
    tables = simhash.golay_tables()
    prints = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    changed = prints.copy()
    for i in range(len(prints)):
        for bit in rng.choice(64, 4, replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [{(r, k) for k, r in zip(*simhash.fuzzy_keys(p, tables))} for p in (prints, changed)]
    assert {r for r, _ in keys[0] & keys[1]} == set(range(len(prints)))


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = [(i, prose(i, 20 + i % 50), "en", "big" if i % 3 else f"s{i % 5}") for i in range(900)]
    got = mixing.mix_sources(documents(spark, rows))
    totals = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                       F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= 70 and r.copies <= 3 for r in totals)
    assert abs(sum(r.target for r in totals) - sum(len(t.split()) for _, t, _, _ in rows)) < 1e-6
    again = mixing.mix_sources(documents(spark, rows[::-1]).repartition(5))
    assert sorted(got.collect()) == sorted(again.collect())


def test_quality_model_tells_marked_texts_apart(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w + "&&&" for w in prose(i, 60).split()), "en", "a") for i in range(300)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored)


def test_chain_matches_sums_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    expected = np.zeros((7, 3))
    for low, high in ((0, 4), (4, 7)):
        part = np.zeros((high - low, 3))
        for code in range(3 ** (high - low)):
            labels = [code // 3**i % 3 for i in range(high - low)]
            weight = np.exp(sum(scores[low + i, y] for i, y in enumerate(labels))
                            + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                part[i, y] += weight
        expected[low:high] = part / part.sum(axis=1, keepdims=True)
    assert np.allclose(language.forward_backward(scores, first, transitions)[0], expected, atol=1e-5)


def test_long_chains_agree_with_short_stretches(monkeypatch):
    rng = np.random.default_rng(4)
    scores, transitions = rng.normal(size=(1000, 4)), rng.normal(size=(4, 4))
    first = rng.random(1000) < 0.01
    long = language.forward_backward(scores, first, transitions)[0]
    monkeypatch.setattr(language, "STRETCH", 7)
    assert np.allclose(long, language.forward_backward(scores, first, transitions)[0], atol=1e-4)


def test_switching_text_is_labelled_in_spans():
    words = {"de": "der und nicht ein wir haben schon das buch gelesen".split(),
             "en": "the and not one we have already read this book".split()}
    rng = random.Random(1)
    texts = [(k, " ".join(rng.choices(words[k], k=50))) for k in ("de", "en") * 40]
    model = language.fit_model(pa.array([t for _, t in texts]), [k for k, _ in texts])
    langs, score, spans = language.label_texts(model, pa.array(["der und nicht ein wir haben " + "the and not one we have already", None]))
    assert langs == ["en", "und"] and 0.4 < score[0] < 0.65 and score[1] == 0
    assert spans.to_pylist() == [[{"lang": "de", "words": 6}, {"lang": "en", "words": 7}], []]


def test_languages_with_long_texts_only_are_learned(spark):
    docs = documents(spark, [(1, "the and of one", "en", None), (2, "der und das ein " * 2000, "de", None)])
    assert language.fit_languages(docs).languages == ["de", "en"]


def test_signs_are_no_language():
    model = language.fit_model(pa.array(["the and of one", "der und das ein"]), ["en", "de"])
    langs, score, spans = language.label_texts(model, pa.array(["12 € 15 € 20 €", "• – • – 😀", "€ € € the and of one"]))
    assert langs == ["und", "und", "en"] and list(score[:2]) == [0, 0] and score[2] > 0
    assert spans.to_pylist()[:2] == [[{"lang": "und", "words": 3}], [{"lang": "und", "words": 5}]]


def test_licence_notices_are_found_by_line(spark):
    docs = documents(spark, [
        (1, prose(1, 30) + "\nreleased under the MIT license\n" + prose(2, 30), None, None),
        (2, "Licensed under the Apache License, Version 2.0.", None, None),
        (3, "The licence of this song is a matter of taste, as the Apache said.", None, None)])
    got = {r.doc_id: [(x.licence, x.dice) for x in r.licences] for r in licences.find_licences(docs).collect()}
    assert got == {1: [("MIT", 1.0)], 2: [("Apache-2.0", 1.0)], 3: []}


def test_licence_notices_are_found_across_lines_and_within_them(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.")
    docs = documents(spark, [
        (1, prose(1, 300) + "\n" + gpl + "\n" + prose(2, 300), None, None),
        (2, "Copyright 2024 Foo. Released under the MIT License. All else is " + prose(3, 50), None, None),
        (3, "Released under the MIT\nLicense. " + prose(4, 9) + " Licensed under CC BY 4.0.", None, None)])
    got = {r.doc_id: [tuple(x) for x in r.licences] for r in licences.find_licences(docs).collect()}
    assert got == {1: [("GPL-3.0", 1.0, gpl[2:])], 2: [("MIT", 1.0, "Released under the MIT License.")],
                   3: [("MIT", 1.0, "Released under the MIT\nLicense."), ("CC-BY-4.0", 1.0, "Licensed under CC BY 4.0.")]}


def test_versions_and_variants_of_licences_are_told_apart(spark):
    def gnu(kind, version):
        return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
                f" Public License as published by the Free Software Foundation, either version {version} of the License, or"
                " (at your option) any later version.")

    texts = {
        "AGPL-3.0": gnu("Affero General", "3"), "GPL-2.0": gnu("General", "2"), "LGPL-2.1": gnu("Lesser General", "2.1"),
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Apache-1.1": "Licensed under the Apache License, Version 1.1."}
    texts |= {path.stem: prose(1, 20) + "\n" + path.read_text() + "\n" + prose(2, 20) for path in TEXTS.glob("*.txt")
              if path.stem not in texts}
    names = sorted(texts)
    docs = documents(spark, [(i, texts[name], None, None) for i, name in enumerate(names)])
    got = {names[r.doc_id]: max(r.licences, key=lambda x: len(x.passage)).licence if r.licences else None
           for r in licences.find_licences(docs).collect()}
    assert got == {name: name for name in names}


def test_held_out_fold_follows_the_id(spark):
    from panelkit.llm.common import held_out

    got = spark.range(50).select("id", held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)


def test_sentences_with_a_stock_phrase_stay(spark):
    lines = ["Children who read more do better at school.", "Please sign in at the desk when you arrive.",
             "Read more", "© 2015 All rights reserved.", "Sign in | Subscribe now"]
    row = line_rules.clean_lines(documents(spark, [(1, "\n".join(lines), None, None)])).first()
    assert row.clean_text.split("\n") == lines[:2]


def test_long_text_of_different_words_repeats_none(spark):
    docs = spark.createDataFrame([(" ".join(map(str, range(3_000_000))),)], "text string")
    row = line_rules.text_measures(docs).first()
    assert (row.n_words, row.n_repeat_words) == (3_000_000, 0)


def test_languages_are_identified_by_workers_without_this_package(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(panelkit.__file__))!r})
from pyspark.sql import SparkSession
from panelkit.llm import language
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = [(i, t, l) for i in range(20) for t, l in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
found = language.identify_languages(docs, language.fit_languages(docs)).collect()
print(sorted({{r.lang for r in found}}))
""")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "['de', 'en']" in done.stdout, done.stderr[-2000:]
