"""Text quality from document statistics, by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (lengths, shares of
character classes, repetition). Good and bad texts each get a normal
distribution with a mean and a covariance of their own. The covariances are
shrunk towards the pooled one and towards a multiple of the identity, so they
stay invertible with few labels or constant statistics. The score is the
probability of a good text by the difference of the two log densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import map_texts, text_slices

GOOD_FROM = 0.3
POOLED_SHARE = 0.1
ROUND_SHARE = 0.02
SLICE = 1 << 18  # bytes of text whose statistics are worked out together
STATISTICS = ("characters", "words", "word_length", "line_length", "upper", "digits", "symbols", "cries", "bars",
              "stops", "different_words", "repeated_pairs")


def _classes() -> np.ndarray:
    """For each byte the column of the character class it counts for."""
    table = np.zeros(256, np.int64)
    for column, characters in enumerate((" \t\v\f\r", "\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                         "#*$%&<>{}[]=~^_@+\\/", "!?", "|", ".,;:"), 1):
        table[[ord(c) for c in characters]] = column
    return table


CLASSES = _classes()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, all over the whole text; a null text counts as empty.

    Lengths enter by their logarithm and shares by their square root, which
    brings the distributions closer to normal.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = CLASSES[data]
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    counts = np.bincount(row * 9 + kind, minlength=len(texts) * 9).reshape(-1, 9).astype(float)

    space = (kind == 1) | (kind == 2)
    opens = ~space
    opens[1:] &= space[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    opens[inner] = ~space[inner]
    starts = np.flatnonzero(opens)
    word_row = row[starts]
    words = np.bincount(word_row, minlength=len(texts))
    # A word's hash is the sum of its bytes, each times an odd power that follows its place in the word.
    if len(starts):
        body = data[starts[0]:].astype(np.uint64)
        place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        powers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
        body = (body + np.uint64(1)) * powers[place % 64] * ~space[starts[0]:]
        hashed = np.add.reduceat(body, starts - starts[0])
    else:
        hashed = np.zeros(0, np.uint64)

    def different(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        mixed = np.unique((keys & np.uint64(0xFFFFFFFFFF)) | (rows.astype(np.uint64) << np.uint64(40)))
        return np.bincount((mixed >> np.uint64(40)).astype(np.int64), minlength=len(texts))

    hashed ^= hashed >> np.uint64(31)
    pairs = hashed[:-1] * np.uint64(0xBF58476D1CE4E5B9) + hashed[1:]
    pairs ^= pairs >> np.uint64(29)
    same_text = word_row[1:] == word_row[:-1]
    n_pairs = np.maximum(words - 1, 0)
    repeated = n_pairs - different(pairs[same_text], word_row[1:][same_text])

    size = np.diff(ends).astype(float)
    filled, many = np.maximum(size, 1), np.maximum(words, 1)
    letters = size - counts[:, 1] - counts[:, 2]
    share = [np.sqrt(counts[:, c] / filled) for c in (3, 4, 5, 6, 7, 8)]
    return np.stack([
        np.log1p(size), np.log1p(words), np.log1p(letters / many), np.log1p(size / (counts[:, 2] + 1)), *share,
        np.log1p(different(hashed, word_row)) - np.log1p(words), np.sqrt(repeated / np.maximum(n_pairs, 1)),
    ], axis=1)


@dataclass
class QualityModel:
    """Means, log shares, Cholesky factors (inverted) and log determinants of the bad and the good class."""

    means: np.ndarray
    log_shares: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        density = []
        for mean, share, whiten, log_det in zip(self.means, self.log_shares, self.whiten, self.log_dets):
            distance = (((statistics - mean) @ whiten.T) ** 2).sum(axis=1)
            density.append(share - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_classes(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = POOLED_SHARE,
                rounded: float = ROUND_SHARE) -> QualityModel:
    """The model from each class's number of rows, sums and sums of products.

    A class without rows takes the other's distribution, so its score is
    decided by the class shares alone.
    """
    n = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / n, sums.sum(axis=0) / max(counts.sum(), 1))
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    together = scatter.sum(axis=0) / max(counts.sum(), 1)
    own = np.where(counts[:, None, None] > 1, scatter / n[:, :, None], together)
    width = means.shape[1]
    shrunk = (1 - pooled) * own + pooled * together
    # Each statistic is shrunk at its own scale: towards its pooled variance, without correlations.
    scale = np.diag(np.diag(together) + 1e-4)
    shrunk = (1 - rounded) * shrunk + rounded * scale
    factors = np.linalg.cholesky(shrunk)
    return QualityModel(means, np.log((counts + 1) / (counts.sum() + 2)),
                        np.linalg.solve(factors, np.broadcast_to(np.eye(width), factors.shape)),
                        2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                quality: str = "quality") -> QualityModel:
    """Fits the model to every row of ``docs`` with a label 0 or 1 in ``labels``.

    Only keys and statistics are shuffled, no texts, and Spark adds up the
    statistics and their products, of which each class has one row in the end.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            values = text_statistics(batch["text"])
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch([batch["key"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                                  names=["key", "statistics"])

    width = len(STATISTICS) + 1
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    known = labels.where(F.col(quality).isin(0, 1)).select(
        F.col(key).cast("string").alias("key"), F.col(quality).cast("int").alias("good"))
    rows = map_texts(rows, measure, "key string, statistics array<double>").join(known, "key")
    values = [F.lit(1.0), *(F.col("statistics")[i] for i in range(width - 1))]
    cells = [(i, j) for i in range(width) for j in range(i, width)]
    sums = rows.groupBy("good").agg(*(F.sum(values[i] * values[j]) for i, j in cells))
    total = np.zeros((2, width, width))
    for good, *products in sums.collect():  # one row for each class
        for (i, j), value in zip(cells, products):
            total[good, i, j] = total[good, j, i] = value
    return fit_classes(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with ``column``: how likely a text is good, from 0 to 1. Every text gets
    one, null and empty ones too. A column of that name is replaced."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE):
            yield batch.append_column(column, pa.array(model.score(text_statistics(batch[text]))))

    rows = docs.drop(column)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_texts(rows, score, f"{fields}, `{column}` double")
