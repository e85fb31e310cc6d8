"""Language identification for texts that switch between languages.

A linear-chain conditional random field labels every word. A word's own scores
come from its character n-grams, which include its prefixes and suffixes, and
from lexicons of frequent words; learned transitions let neighbours settle
words that several languages share. Forward-backward gives each word's label
probabilities, and a document's language is the one with the largest expected
share of its words.

Only monolingual documents have labels. Training therefore joins pieces of
them to texts that switch languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import map_texts, text_slices, unit_random

SAMPLE_ROWS = 100
SAMPLE_CHARS = 20_000
LONG_ROWS = 3
LEXICON_WORDS = 500
HASH_BITS = 16
PIECE_WORDS = 40
STRETCH = 128
UNKNOWN = "und"

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class LanguageModel:
    """Weights of the field. ``ngrams`` has one row for each hashed n-gram,
    ``lexicon`` the frequent words and ``members`` the languages they belong to."""

    languages: list[str]
    ngrams: np.ndarray
    lexicon: pa.Array
    members: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray


@dataclass
class Words:
    """The words of some texts: ``distinct`` words, which of them each word
    is, and the number of words in each text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-cased runs of letters; every character beyond ASCII counts as one."""
    lower = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    lower = pa.concat_arrays([lower])
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:][:len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[:ends[-1]]
    letter = _LETTER[data]
    opens = letter.copy()
    opens[1:] &= ~letter[:-1]
    text_starts = ends[:-1][ends[:-1] < len(data)]
    opens[text_starts] = letter[text_starts]
    starts = np.flatnonzero(opens)
    place = np.cumsum(letter) - 1  # of each letter among the letters
    offsets = np.append(place[starts], letter.sum()).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.diff(np.searchsorted(starts, ends)))


def ngram_ids(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 2 to 4 bytes, a zero byte marking both ends of a word:
    one row of three ids per position (0 where an n-gram would cross into the
    next word), and the position at which each word begins."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:][:len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets[:-1] - offsets[0] + np.arange(len(words))
    padded = np.zeros(len(data) + len(words) + 4, np.uint32)
    inside = np.ones(len(data) + len(words), bool)
    inside[starts] = False
    padded[:len(inside)][inside] = data
    n = len(inside)
    ids = np.zeros((n, 3), np.int64)
    value, clean = padded[:n].copy(), np.ones(n, bool)
    for size in (2, 3, 4):
        if size > 2:
            clean &= padded[size - 2:n + size - 2] != 0
        value = value * np.uint32(256) + padded[size - 1:n + size - 1]
        mixed = (value * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519)
        ids[:, size - 2] = np.where(clean, mixed >> np.uint32(32 - HASH_BITS), 0)
    return ids, starts


def word_scores(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Score of every language for each distinct word."""
    if not len(words):
        return np.zeros((0, len(model.languages)), np.float32)
    ids, starts = ngram_ids(words)
    sums = model.ngrams[ids[:, 0]] + model.ngrams[ids[:, 1]] + model.ngrams[ids[:, 2]]
    return np.add.reduceat(sums, starts, axis=0) + _members(model.lexicon, model.members, words) @ model.lexicon_weights


def _members(lexicon: pa.Array, members: np.ndarray, words: pa.Array) -> np.ndarray:
    found = pc.fill_null(pc.index_in(words, value_set=lexicon), len(lexicon)).to_numpy()
    return members[found]


def forward_backward(scores: np.ndarray, first: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the forward and backward messages.

    The texts stand behind each other in ``scores``; ``first`` marks where one
    begins, and no message passes there. The words are cut into stretches. One
    pass multiplies up each stretch's transfer matrix, all stretches at once;
    these link the stretches, and a second pass fills in the words. So a very
    long text takes no more steps than many short ones.
    """
    n, k = scores.shape
    rows = max(1, -(-n // STRETCH))
    own = np.ones((rows * STRETCH, k), np.float32)
    own[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
    own = np.ascontiguousarray(own.reshape(rows, STRETCH, k).transpose(1, 0, 2))
    fresh = np.zeros(rows * STRETCH, bool)
    fresh[:n] = first
    fresh[n:n + 1] = True  # what fills the last stretch sends nothing back
    fresh = np.ascontiguousarray(fresh.reshape(rows, STRETCH).T)
    step = np.exp(transitions - transitions.max()).astype(np.float32)

    whole = np.repeat(np.eye(k, dtype=np.float32)[None], rows, axis=0)
    for t in range(STRETCH):
        moved = whole @ step
        moved[fresh[t]] = whole[fresh[t]].sum(axis=2, keepdims=True)
        moved *= own[t][:, None, :]
        whole = moved / moved.sum(axis=(1, 2), keepdims=True)
    left, right = np.full((rows + 1, k), 1 / k, np.float32), np.full((rows + 1, k), 1 / k, np.float32)
    for s in range(rows):
        left[s + 1] = left[s] @ whole[s]
        left[s + 1] /= left[s + 1].sum()
    for s in reversed(range(rows)):
        right[s] = whole[s] @ right[s + 1]
        right[s] /= right[s].sum()

    ahead, back = np.empty_like(own), np.empty_like(own)
    message = left[:-1]
    for t in range(STRETCH):
        message = message @ step
        message[fresh[t]] = 1
        message *= own[t]
        message /= message.sum(axis=1, keepdims=True)
        ahead[t] = message
    message = right[1:]
    for t in reversed(range(STRETCH)):
        back[t] = message
        message = (message * own[t]) @ step.T
        message[fresh[t]] = 1
        message /= message.sum(axis=1, keepdims=True)
    ahead, back = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (ahead, back))
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), ahead, back


def _switching_text(languages: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words that mixes pieces of the texts, and each word's label."""
    label = np.repeat(languages, counts)
    ends = np.cumsum(counts)
    cuts = np.flatnonzero(rng.random(len(label)) < 1 / PIECE_WORDS)
    bounds = np.unique(np.concatenate(([0], ends, cuts)))
    pieces = rng.permutation(len(bounds) - 1)
    sizes = np.diff(bounds)[pieces]
    order = np.repeat(bounds[pieces] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(len(label))
    return order, label[order]


def fit_model(texts: pa.Array, labels: list[str], steps: int = 25, rate: float = 0.5, shrink: float = 1e-6,
              seed: int = 7) -> LanguageModel:
    """Fits the field to texts of one known language each, by adaptive gradient
    ascent on the conditional likelihood of all word labels. Deterministic."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    k = len(languages)
    spoken = np.array([languages.index(x) for x in labels], dtype=np.int64)
    words = split_words(texts)
    table = np.zeros((len(words.distinct), k))
    np.add.at(table, (words.index, np.repeat(spoken, words.counts)), 1)
    share = table / np.maximum(table.sum(axis=0), 1)
    typical = np.zeros((len(table), k), np.float32)
    for j in range(k):
        best = np.lexsort((np.arange(len(table)), -table[:, j]))[:LEXICON_WORDS]
        typical[best[share[best, j] > 1.5 / k * share[best].sum(axis=1)], j] = 1
    known = np.flatnonzero(typical.any(axis=1))
    model = LanguageModel(
        languages, np.zeros((1 << HASH_BITS, k), np.float32), words.distinct.take(pa.array(known)),
        np.vstack([typical[known], np.zeros((1, k), np.float32)]), np.zeros((k, k), np.float32),
        np.zeros((k, k), np.float32))
    if not len(words.index):
        return model

    order, label = _switching_text(spoken, words.counts, rng)
    index = words.index[order]
    first = np.zeros(len(index), bool)
    first[::PIECE_WORDS * 50] = True
    ids, starts = ngram_ids(words.distinct)
    length = np.diff(np.append(starts, len(ids)))
    member = _members(model.lexicon, model.members, words.distinct)
    truth = np.eye(k)[label]
    parts = (model.ngrams, model.lexicon_weights, model.transitions)
    seen = [np.full_like(p, 1e-6) for p in parts]
    for _ in range(steps):
        chance, ahead, back = forward_backward(word_scores(model, words.distinct)[index], first, model.transitions)
        missing = truth - chance
        by_word = np.stack([np.bincount(index, missing[:, j], len(table)) for j in range(k)], axis=1)
        at = np.repeat(by_word, length, axis=0)
        grams = np.stack([sum(np.bincount(ids[:, c], at[:, j], 1 << HASH_BITS) for c in range(3))
                          for j in range(k)], axis=1)
        grams[0] = 0  # the id of n-grams that don't exist
        inner = ~first[1:]
        arrives = (np.exp(word_scores(model, words.distinct)[index]) * back)[1:] if k > 1 else back[1:]
        pairs = ahead[:-1, :, None] * np.exp(model.transitions) * arrives[:, None, :]
        pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True))[inner].sum(axis=0)
        true_pairs = np.bincount((label[:-1] * k + label[1:])[inner], minlength=k * k).reshape(k, k)
        for part, total, slope in zip(parts, seen, (grams, member.T @ by_word, true_pairs - pairs)):
            slope = slope / len(index) - shrink * part
            total += slope**2
            part += (rate * slope / np.sqrt(total)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fits a model to a sample of ``docs`` of about ``rows`` whole texts for each
    language, of at most ``chars`` characters each. A language that has longer texts only
    takes part with its ``LONG_ROWS`` shortest. Rows without text or language take no part."""
    usable = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    short = F.length(text) <= chars
    counts = {r[0]: r[1] for r in usable.groupBy(lang).agg(F.count_if(short)).collect()}
    if not counts:
        return fit_model(pa.array([], pa.string()), [])
    rates = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, rows / max(n, 1)))])
    columns = [F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")]
    parts = [usable.where(short & (unit_random(key, F.lit("language")) < rates[F.col(lang)])).select(columns).toArrow()]
    for name in sorted(name for name, n in counts.items() if not n):
        parts.append(usable.where(F.col(lang) == name).orderBy(F.length(text), key).limit(LONG_ROWS).select(columns).toArrow())
    sample = pa.concat_tables(parts).sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = sample["text"].combine_chunks()
    return fit_model(texts, sample["lang"].to_pylist())


SPANS = "array<struct<lang:string,words:int>>"


def label_texts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, pa.Array]:
    """Of each text its language, that language's expected share of the words,
    and its spans: runs of words with the same most likely language."""
    k = len(model.languages)
    words = split_words(texts)
    ends = np.cumsum(words.counts)
    begins = ends - words.counts
    first = np.zeros(len(words.index), bool)
    first[begins[words.counts > 0]] = True
    names = [*model.languages, UNKNOWN]
    if k and len(first):
        chance, _, _ = forward_backward(word_scores(model, words.distinct)[words.index], first, model.transitions)
    else:
        chance = np.zeros((len(first), k))
    sums = np.vstack([np.zeros((1, k)), np.cumsum(chance, axis=0, dtype=np.float64)])
    shares = (sums[ends] - sums[begins]) / np.maximum(words.counts, 1)[:, None]
    best = np.where(words.counts > 0, shares.argmax(axis=1), k) if k else np.zeros(len(texts), np.int64)
    label = chance.argmax(axis=1) if k and len(first) else np.full(len(first), k)
    for i in np.flatnonzero(words.counts):
        # What looks like words may be signs beyond ASCII, and no letters.
        if not any(map(str.isalpha, texts[i].as_py())):
            best[i] = k
            label[begins[i]:ends[i]] = k
    score = np.where(best < k, np.clip(shares.max(axis=1, initial=0), 0, 1), 0.0)
    turns = np.flatnonzero(first | np.append(True, label[1:] != label[:-1])[:len(first)])
    spans = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.searchsorted(turns, ends)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(names).take(pa.array(label[turns])),
                                    pa.array(np.diff(np.append(turns, len(first))).astype(np.int32))], ["lang", "words"]))
    return [names[i] for i in best], score, spans


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang``, ``score`` and ``spans`` for every row of ``docs``.

    ``score`` is the language's expected share of the words, ``spans`` the text's
    stretches of one language with their number of words. A null text or one
    without letters has ``und``, score 0.
    """
    # As plain values: broadcasts name their classes, which executors without this package can't find.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in text_slices(batches, "text"):
            langs, score, spans = label_texts(known, batch["text"])
            yield pa.record_batch([batch["id"], pa.array(langs, pa.string()), pa.array(score, pa.float64()), spans],
                                  names=["id", "lang", "score", "spans"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_texts(rows, label, f"id long, lang string, score double, spans {SPANS}")
