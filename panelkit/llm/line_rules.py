"""Quality rules for documents, line by line first.

:func:`clean_lines` judges every line on its own (navigation bars, lines made
of symbols or shouting, boilerplate phrases), removes the lines that fail and
rejects a document when too little of its text is left.
:func:`text_measures` adds the whole-text counts that catch very short and
very repetitive documents. Everything is built from SQL functions and needs
no shuffle: a document is judged where it is read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import SPACES

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_TEXT_LEFT = 0.5

MENU_MARKS = "|»›•·→"
ODD_MARKS = "#*$%&<>{}[]=~^_@+\\"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|cookie policy|terms of (use|service)|accept (all )?cookies"
    r"|enable javascript|click here|read more|sign in|log in|subscribe (now|to)|skip to content|lorem ipsum)\b"
)
BOILERPLATE_SHARE = 0.5


def _marks(text: Column, marks: str) -> Column:
    """How many characters of ``text`` are in ``marks``."""
    return F.length(text) - F.length(F.translate(text, marks, ""))


def line_fails(line: Column) -> Column:
    """Whether a line is removed. A blank line never is.

    * navigation: at least three menu separators, one for every four words or more;
    * punctuation: symbols on at least every third word, or an exclamation or
      question mark for every two words in a line of four words or more;
    * boilerplate: stock phrases make up at least half of the line, so a sentence that
      happens to use one stays.
    """
    words = _marks(F.trim(line), " ") + 1
    menus, odd, cries = _marks(line, MENU_MARKS), _marks(line, ODD_MARKS), _marks(line, "!?")
    marked = line.rlike("[" + re.escape(MENU_MARKS + ODD_MARKS + "!?") + "]")
    return (
        marked & (((menus >= 3) & (menus * 4 >= words))
                  | ((odd >= 3) & (odd * 3 >= words))
                  | ((words >= 4) & (cries * 2 >= words)))
    ) | (line.rlike(BOILERPLATE) & (
        F.length(F.regexp_replace(line, BOILERPLATE, "")) <= F.length(F.trim(line)) * F.lit(1 - BOILERPLATE_SHARE)))


def clean_lines(docs: DataFrame, text: str = "text", min_left: float = MIN_TEXT_LEFT) -> DataFrame:
    """``docs`` with ``clean_text`` (``text`` without its failing lines) and
    ``enough_left``: whether at least ``min_left`` of the characters remain.

    A null or empty text has nothing to lose: its clean text equals it and
    ``enough_left`` is true. Columns of ``docs`` with these names are replaced.
    """
    good = F.filter(F.split(F.col(text), "\n", -1), lambda line: ~line_fails(line))
    out = docs.withColumn("clean_text", F.array_join(good, "\n"))
    left = F.length("clean_text") >= F.length(text) * F.lit(min_left)
    return out.withColumn("enough_left", F.coalesce(left, F.lit(True)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text, all 0 for a null text:

    * ``n_words``, ``word_chars`` (characters inside words), ``n_symbols``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words covered by a three-word window that occurs
      at least twice in the text.

    Repeated windows are found by sorting numbers that hold a window's hash in
    the upper bits and its position in the lower ones, as many as the text
    needs. So the cost is n log n also for very long texts. Where hashes agree, the
    words themselves are compared.
    """
    value = F.col(text)
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    keep = [c for c in docs.columns if c not in MEASURES]
    rows = docs.select(
        *keep,
        F.array_remove(F.split(value, SPACES), "").alias("_words"),
        F.when(value.rlike(f"[{SYMBOLS}]"), _marks(value, SYMBOLS)).otherwise(0).alias("n_symbols"),
        lines.alias("_lines"),
    )
    rows = rows.select(
        *keep, "n_symbols", "_words",
        F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_words").alias("n_words"),
        F.length(F.bin(F.size("_words"))).alias("_bits"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
    )
    windows = F.expr("transform(_words, (word, i) -> "
                     "shiftleft(xxhash64(word, get(_words, i + 1), get(_words, i + 2)), _bits) + i)")
    rows = rows.select(
        *keep, "word_chars", "n_symbols", "n_words", "n_dup_lines", "_bits", "_words",
        F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))).alias("_windows"),
    )
    # Neighbours in sort order that differ only in their position bits are the same window.
    place = "cast({0} - shiftleft(shiftright({0}, _bits), _bits) as int)"

    def same(other: str) -> str:
        words = [f"get(_words, {place.format('w')} + {i}) = get(_words, {place.format(other)} + {i})" for i in range(3)]
        return f"(shiftright(w ^ {other}, _bits) = 0 and {' and '.join(words)})"

    rows = rows.withColumn("_starts", F.expr(
        f"sort_array(transform(filter(_windows, (w, i) -> {same('get(_windows, i - 1)')} or {same('get(_windows, i + 1)')}),"
        " w -> w - shiftleft(shiftright(w, _bits), _bits)))"))
    covered = F.expr("aggregate(transform(_starts, (at, i) -> least(3, coalesce(get(_starts, i + 1) - at, 3))),"
                     " 0L, (total, words) -> total + words)")
    rows = rows.withColumn("n_repeat_words", covered)
    return rows.select(*keep, *[F.greatest(F.col(c), F.lit(0)).cast("long").alias(c) for c in MEASURES])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                    max_repeated: float = MAX_REPEATED_SHARE) -> DataFrame:
    """``docs`` with the measures, the cleaned text and two verdicts:
    ``base_failed`` (too few words, or too many in repeated windows) and
    ``kept`` (passed that, and enough text is left after line cleaning)."""
    rows = text_measures(clean_lines(docs, text), text)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeated))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("enough_left"))
