"""Groups spelling variants: rare words that differ by one letter from a much more frequent one.

Pairs at one edit are found without comparing all words. Letters are mapped to a few
symbols, which turns words into reduced words that many share. One edit of a word is
one edit of its reduced word or none, so a word's neighbours are among the words whose
reduced form lies in the full one-edit neighbourhood of its own. That neighbourhood is
small because the alphabet is, and it is joined with the reduced vocabulary. The words
themselves are compared last.

Reduced words travel as 64-bit polynomial hashes. From sums over the letters before and
after a position the hash after any edit there follows in constant time, so also a word
of many thousand letters has its neighbourhood worked out in proportion to its length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_AS_FREQUENT = 5

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
TYPICAL_LETTERS = 8
SLICE_LETTERS = 1 << 16


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, A-Z read as a-z. Only words of
    ``min_letters`` letters and ``min_count`` occurrences or more; a null text has none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(letters), F.lit(0))).alias("run"))
    # Counted as written first: changing the case of every occurrence would cost more.
    written = runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return written.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def symbols_for(words: int) -> int:
    """So many symbols that reduced words of usual length are about as many as the words."""
    return max(3, int(np.ceil(words ** (1 / TYPICAL_LETTERS))))


def reduced_words(words: pa.Array, symbols: int) -> tuple[np.ndarray, ...]:
    """The symbols (1 and up) of all words in a row, their positions in their words, and where each word begins and ends."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) for w in words.to_pylist()], dtype=np.int64)
    begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
    place = np.arange(len(points)) - np.repeat(begins, ends - begins)
    return points % np.uint64(symbols) + np.uint64(1), place, begins, ends


def neighbourhoods(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each reduced word; then the hashes of all reduced words at one edit or none
    from it, each once, and the number of the word that they belong to."""
    symbol, place, begins, ends = reduced_words(words, symbols)
    number = np.repeat(np.arange(len(words)), ends - begins)
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 2, BASE)) * BASE_INVERSE
    power = powers[place]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbol * power)))
    own = sums[ends] - sums[begins]
    before = sums[:-1] - sums[begins][number]
    after = own[number] - before - symbol * power
    first = place == 0
    previous = np.where(first, 0, np.roll(symbol, 1)).astype(np.uint64)

    keys, of = [own], [np.arange(len(words))]
    # Deleting any letter of a run of equal ones gives the same word, so only the first is deleted.
    runs = symbol != previous
    keys.append((before + after * BASE_INVERSE)[runs])
    of.append(number[runs])
    for new in np.arange(1, symbols + 1, dtype=np.uint64):
        other = symbol != new
        keys.append((own[number] + (new - symbol) * power)[other])
        of.append(number[other])
        # Likewise nothing is inserted behind a letter like it.
        fresh = previous != new
        keys.append((before + new * power + (after + symbol * power) * BASE)[fresh])
        of.append(number[fresh])
        full = symbol[ends - 1] != new
        keys.append((own + new * powers[ends - begins])[full])
        of.append(np.flatnonzero(full))
    return own, np.concatenate(keys), np.concatenate(of)


def near_words(words: DataFrame, symbols: int, shortest: int = MIN_LETTERS) -> DataFrame:
    """``id``, ``near`` and ``near_n`` for all pairs of ``words`` (``id``, ``word``, ``n``; of ``shortest``
    letters or more) at exactly one inserted, deleted or replaced letter, once from either side.

    One edit leaves the first half of the shortest word or the last one untouched. Hashes of
    these parts sort out nearly all chance meetings before the words themselves are fetched,
    so a long word isn't copied for each of its keys.
    """
    half = shortest // 2
    marked = words.select("id", "word", "n", F.hash(F.left("word", F.lit(half))).alias("head"),
                          F.hash(F.right("word", F.lit(half))).alias("tail"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = np.cumsum([0, *map(len, batch["word"].to_pylist())])
            cuts = np.unique(begins[:-1] // SLICE_LETTERS, return_index=True)[1]
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                yield batch.slice(a, b - a)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own, _, _ = neighbourhoods(part["word"], symbols)
            yield pa.record_batch([pa.array(own.view(np.int64)), *(part[c] for c in ("word", "n", "head", "tail"))],
                                  names=["key", "near", "near_n", "near_head", "near_tail"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, keys, of = neighbourhoods(part["word"], symbols)
            yield pa.record_batch([pa.array(keys.view(np.int64)), *(part[c].take(pa.array(of)) for c in ("id", "head", "tail"))],
                                  names=["key", "id", "head", "tail"])

    reduced = marked.mapInArrow(reduce, "key long, near string, near_n long, near_head int, near_tail int")
    around = marked.mapInArrow(surround, "key long, id long, head int, tail int")
    met = around.join(reduced, "key").where("head = near_head or tail = near_tail").select("id", "near", "near_n")
    return met.join(words.select("id", "word"), "id").where(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n")


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and the last word ``root`` of its chain of forms. Every pass doubles the length of the
    steps, and a chain is short: each form is several times as frequent as the word before."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                           F.col("_next").isNotNull().alias("_moved"))
        longer = materialize(spark, longer, "word-roots")
        steps = longer.drop("_moved")
        if not longer.where("_moved").head(1):
            return steps


def group_spellings(spark: SparkSession, docs: DataFrame, text: str = "text", times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every word of :func:`count_words` with its usual spelling.

    ``form`` is the most frequent word at one edit (of equally frequent ones the first in
    code-point order) if it occurs at least ``times`` as often as ``word``, else null, and
    ``form_n`` its occurrences. ``root`` is where the forms lead in the end, the word
    itself if it has none. ``n_near`` counts the words at one edit.

    Null and empty texts have no words, repeated rows count again, other columns are
    ignored, and no texts give no rows.
    """
    words = count_words(docs, text).withColumn("id", F.monotonically_increasing_id())
    words = materialize(spark, words, "word-counts")
    near = near_words(words, symbols_for(words.count()))
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "id", "left")
    usual = -F.col("best.n") >= F.col("n") * times
    found = materialize(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = follow(spark, found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
