"""Packing tokenised documents into training sequences of one length, every
sequence with the same mixture of sources.

The documents of a source form a queue of tokens. Deficit round-robin serves the
queues: one round fills one sequence, and in every round a source is given
credit for its share of the sequence. It sends as many whole tokens as its
credit covers and carries the rest, its deficit, to the next round. The credit
of a source after n rounds is a plain formula, so every task can tell where its
documents go from the totals of the sources and the tokens that stand before
them. The deficits thus carry over between tasks as they do between rounds, and
no task has to wait for another one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from panelkit.llm.common import join_lookup, map_texts, text_slices
from panelkit.session import materialize

SEQUENCE = 2048
END = 1
KNOWN_WORDS = 400_000
KNOWN_BYTES = 32 << 20
JOINED_WORDS = 5000

SLICE_BYTES = 1 << 22

# Kinds of bytes: others are 0. A word opens where one kind follows another as listed in OPENS.
SPACE, LETTER, MARK = 1, 2, 3
KINDS = bytes(SPACE if b in b" \t\n\v\f\r" else MARK if b in b".,!?%$&*#;:" else LETTER if b < 128 and chr(b).isalpha() else 0
              for b in range(256))
OPENS = bytes((before == SPACE and after != SPACE) or (before, after) in ((LETTER, MARK), (MARK, LETTER))
              for before in range(4) for after in range(4)).ljust(256)
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# The letters from U+00C0 to U+00FF are this byte and another one; two signs among them are no letters.
LATIN, TIMES, DIVIDED = 0xC3, 0x97, 0xB7
BYTE_SPACE = "\u0120"  # what a space is written as when a text's bytes are turned into characters


def _kinds(data: bytes) -> np.ndarray:
    """The kind of each byte of UTF-8 text."""
    kind = np.frombuffer(bytearray(data.translate(KINDS)), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    first = np.flatnonzero(raw == LATIN)
    first = first[(raw[first + 1] != TIMES) & (raw[first + 1] != DIVIDED)]
    kind[first] = kind[first + 1] = LETTER
    return kind


def _bounds(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts behind each other, and where each begins and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    return memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]].tobytes(), ends - ends[0]


def _binary(data, bounds: np.ndarray) -> pa.Array:
    """Binary values that lie behind each other in ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


class WordTokenizer:
    """Token ids of whole texts for tokenizers that drop white space, never join
    letters with punctuation and have ids of their own for the ends of words.

    Such a tokenizer gives a text the ids of its words one after the other, so
    each different word is encoded once and remembered. Words and ids are kept in flat
    arrays; when there are more than ``KNOWN_WORDS`` or ``KNOWN_BYTES``, the half that was used most stays, and old uses count less.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.whole = Tokenizer.from_file(path)
        # Lower-case letters need no more than this; words of other characters go through all steps.
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), pre_tokenizers.CharDelimiterSplit(BYTE_SPACE)])
        vocabulary, suffix = self.whole.get_vocab(), self.whole.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words = pa.array([], pa.large_string())
        self.sizes, self.used, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The words in another order, their numbers of ids, and the ids behind each other."""
        data, ends = _bounds(words)
        letters = np.append(0, np.cumsum(_kinds(data) == LETTER))[ends]
        plain = (np.diff(letters) == np.diff(ends)) & (np.diff(ends) > 0)
        simple, others = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        joined = [" ".join(simple[i:i + JOINED_WORDS].to_pylist()).lower() for i in range(0, len(simple), JOINED_WORDS)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(
            np.array(e.ids, np.uint32) for e in self.letters.encode_batch_fast(joined, add_special_tokens=False))])
        sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        rest = [e.ids for e in self.whole.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        return (pa.concat_arrays([simple, others]), np.append(sizes, np.fromiter(map(len, rest), np.int64, len(rest))),
                np.append(ids, np.fromiter(chain.from_iterable(rest), np.uint32)))

    def _lookup(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, to which it is added if need be."""
        if len(self.words) > KNOWN_WORDS or self.words.nbytes > KNOWN_BYTES:
            stay = np.zeros(len(self.words), bool)
            stay[np.argsort(self.used, kind="stable")[len(stay) // 2:]] = True
            self.used //= 2
            self.words, self.ids = self.words.filter(pa.array(stay)), self.ids[np.repeat(stay, self.sizes)]
            self.sizes, self.used = self.sizes[stay], self.used[stay]
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null()).unique()
        if len(new):
            new, sizes, ids = self._encode(new)
            at = pc.coalesce(at, pc.add(pc.index_in(words, value_set=new), pa.scalar(len(self.words), pa.int32())))
            self.words, self.ids = pa.concat_arrays([self.words, new]), np.append(self.ids, ids)
            self.sizes, self.used = np.append(self.sizes, sizes), np.append(self.used, np.zeros(len(new), np.int64))
        at = at.to_numpy()
        self.used[at] += 1  # words that differ in white space only count once
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, and the number of ids of each text."""
        data, ends = _bounds(pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")]))
        if not data:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kind = _kinds(data)
        opens = np.ones(len(data), bool)
        opens[1:] = np.frombuffer((kind[:-1] << 2 | kind[1:]).tobytes().translate(OPENS), bool)
        opens[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(opens)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                                  pa.py_buffer(data.translate(BLANKS))).dictionary_encode()

        which = self._lookup(pc.ascii_rtrim(pieces.dictionary, " "))[pieces.indices.to_numpy()]
        counts = self.sizes[which]
        total = np.append(0, np.cumsum(counts))
        first = np.append(0, np.cumsum(self.sizes)[:-1])
        at = np.repeat(first[which] - total[:-1], counts) + np.arange(total[-1])
        return self.ids[at], np.diff(total[np.searchsorted(starts, ends)])


def tokenize(docs: DataFrame, tokenizer: str, end: int = END, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """``id``, ``source``, ``tokens`` (their number) and ``ids`` (little-endian 32-bit, ``end`` last) of
    every row. ``task`` and ``before`` place it in its source's queue: the tokens of
    the same source that the same task had before it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        task, queued = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, counts = words.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end).astype("<u4")
            ends = np.cumsum(counts + 1)
            before = []
            for name, n in zip(batch["source"].to_pylist(), (counts + 1).tolist()):
                before.append(queued.get(name, 0))
                queued[name] = before[-1] + n
            yield pa.record_batch([batch["id"], batch["source"], pa.array(counts + 1), _binary(ids, np.append(0, ends) * 4),
                                   pa.array(np.full(len(counts), task, np.int32)), pa.array(before, pa.int64())],
                                  names=["id", "source", "tokens", "ids", "task", "before"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(source).cast("string").alias("source"),
                       F.col(text).alias("text"))
    return map_texts(rows, encode, "id long, source string, tokens long, ids binary, task int, before long")


class Rounds:
    """The round-robin's schedule for sources with ``totals`` tokens each."""

    def __init__(self, totals: list[int], sequence: int = SEQUENCE):
        self.totals, self.sequence = np.array(totals, np.int64), sequence
        self.count = max(1, -(-int(self.totals.sum()) // sequence))
        self.share = self.totals / max(1, int(self.totals.sum())) * sequence
        self.largest = int(self.share.argmax()) if totals else 0

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each source (in columns) has sent after so many rounds."""
        credit = np.floor(rounds[:, None] * self.share).astype(np.int64)
        if self.share[self.largest] >= len(self.totals):
            # The others' fractions of tokens add up to less than the largest source sends: it fills the gap.
            credit[:, self.largest] += rounds * self.sequence - credit.sum(axis=1)
        return np.where(rounds[:, None] >= self.count, self.totals, np.minimum(credit, self.totals))

    def places(self, source: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens ``start`` to ``end`` of a source's queue are cut into pieces, and
        each piece's place among all tokens sent."""
        low = max(0, int(start / self.share[source]) - 2)
        high = min(self.count, int(end / self.share[source]) + 3)
        sent = self.sent(np.arange(low, high + 1))
        begins, ends = sent[:-1, source], sent[1:, source]
        mine = (np.minimum(ends, end) > np.maximum(begins, start)).nonzero()[0]
        turn = sent[mine].sum(axis=1) + (sent[mine + 1, :source] - sent[mine, :source]).sum(axis=1)
        at = np.maximum(begins[mine], start)
        return at, turn + at - begins[mine]


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END, key: str = "doc_id",
         text: str = "text", source: str = "source") -> DataFrame:
    """The pieces of all documents in sequences of ``sequence`` tokens: ``id``, ``source``, ``start``
    (tokens of the document before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence) and ``ids`` (little-endian 32-bit).

    Every token, with an ``end`` after each document, is in exactly one piece. Each
    source's part of every sequence follows its part of all tokens, up to one
    token for each source. All sequences but the last are full. A null text counts as empty; null
    is a source of its own; repeated rows are packed as often as they occur.

    A mixture has few sources (its schedule is a list in every task), of any size.
    """
    spark = docs.sparkSession
    rows = materialize(spark, tokenize(docs, tokenizer, end, key, text, source), "packing-tokens")
    queue = Window.partitionBy("source").orderBy("task")  # one row for each task
    ahead = F.coalesce(F.sum("tokens").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = materialize(spark, rows.groupBy("source", "task").agg(F.sum("tokens").alias("tokens")).select(
        F.col("source").alias("_source"), F.col("task").alias("_task"), ahead.alias("ahead"), "tokens"), "packing-queues")
    totals = {r[0]: r[1] for r in tasks.groupBy("_source").agg(F.sum("tokens")).collect()}
    names = sorted(totals, key=lambda n: (n is None, n))
    number = {name: i for i, name in enumerate(names)}
    plan = Rounds([totals[n] for n in names], sequence)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            row, start, place = [], [], []
            begins, tokens = batch["begin"].to_numpy(), batch["tokens"].to_numpy()
            for i, name in enumerate(batch["source"].to_pylist()):
                at, where = plan.places(number[name], int(begins[i]), int(begins[i] + tokens[i]))
                row.append(np.full(len(at), i))
                start.append(at - begins[i])
                place.append(where)
            row, start, place = map(np.concatenate, (row, start, place))
            last = np.append(row[1:] != row[:-1], True)
            length = np.where(last, tokens[row], np.append(start[1:], 0)) - start
            # With very many sources, rounds may end some tokens before a sequence does: cut there as well.
            room = sequence - place % sequence
            over = np.flatnonzero(length > room)
            row, start, place = (np.insert(x, over + 1, y) for x, y in (
                (row, row[over]), (start, (start + room)[over]), (place, (place + room)[over])))
            rest = (length - room)[over]
            length[over] = room[over]
            length = np.insert(length, over + 1, rest)
            at = pa.array(row)
            # The pieces follow each other as the ids do, so that only the bounds differ. (Arrow never
            # frees memoryviews that it makes an array of.)
            pieces = _binary(_bounds(batch["ids"].cast(pa.large_binary()))[0], np.append(0, np.cumsum(length)) * 4)
            yield pa.record_batch(
                [batch["id"].take(at), batch["source"].take(at), pa.array(start), pa.array(length),
                 pa.array(tokens[row]), pa.array(place // sequence), pa.array(place % sequence),
                 pieces],
                names=["id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    same_queue = F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task"))
    placed = join_lookup(rows, tasks.drop("tokens"), same_queue, "inner").select(
        "id", "source", "tokens", "ids", (F.col("ahead") + F.col("before")).alias("begin"))
    return map_texts(placed, cut, "id long, source string, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")
