"""Helpers the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import table_path

# A word is a run of characters other than space and the ASCII controls \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

BROADCAST_ROWS = 100_000
SLICE_BYTES = 1 << 20
TEXT_ROWS = 2000
BATCH_BYTES = 4 << 20
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: str) -> Column:
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD + "+")), F.lit(0)).cast("long")


def join_lookup(rows: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Joins a lookup of narrow rows that is cheap to count (a written table).

    It is broadcast when it holds at most ``BROADCAST_ROWS`` rows. A larger
    one is joined by shuffle, where adaptive execution splits hot keys.
    """
    if lookup.count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return rows.join(lookup, on, how)


def unit_random(*keys) -> Column:
    """A reproducible pseudo-random number in [0, 1) drawn from ``keys``."""
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def held_out(key: str = "doc_id") -> Column:
    """Whether a labelled row is kept for judging models and not for fitting them: one in five."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def release_memory() -> None:
    """Gives unused memory back to the system, because Python workers stay for later tasks.

    Freed lists and texts leave the C library's heap only when it is trimmed, which glibc offers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes of ``text``, one row at
    least, so that vectorised work on them needs little memory."""
    for batch in batches:
        taken = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch[text]), 0).cast(pa.int64())).to_numpy()
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(taken.searchsorted((taken[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, end - at)
            at = end
        release_memory()


def map_texts(rows: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` over rows with whole texts, of which Spark then hands over few megabytes at a time."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows.mapInArrow(function, schema)
