"""Near-duplicate documents by SimHash, found with Golay-code fuzzy keys.

A document's 64-bit fingerprint takes the majority of its shingles' hash bits.
Two documents are linked when at most four bits differ, and linked documents
form a group.

Comparing all pairs is avoided by keys that tolerate errors. The perfect Golay
code splits the 23-bit words into balls of radius 3 around 4096 codewords. Two
words that differ in at most two bits always have a codeword within distance 4
in common (the one next to the word between them), and a word has at most six
such codewords. A fingerprint is cut in two halves of three blocks. Of four
differing bits one half has at most two, so one of its blocks is untouched and
the other two, 22 bits at most, differ in at most two. The untouched block
with each nearby codeword of the rest gives the keys: about 32 for a
fingerprint, and every linked pair shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.common import join_lookup, map_texts
from panelkit.llm.components import connect
from panelkit.session import materialize

SEED = 42
MAX_BITS = 4
BLOCKS = ((0, 11), (11, 11), (22, 10), (32, 11), (43, 11), (54, 10))  # first bit and width
GOLAY_POLYNOMIAL = 0b110001110101
SPLIT_ROWS = 4096
SMALL_BUCKET = 6


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text, 0 if it has no word.

    Words are split at ASCII white space and A-Z lower-cased. Shingles are
    ``shingle`` words joined by a space, repeats included; a shorter text is one
    shingle. A bit is set if it is set in more than half the shingles' XXH64.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype=np.uint64, count=count)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, count, 1 << 16):
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed bigint) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch["id"], pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return map_texts(rows, compute, "id long, fingerprint long")


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every 12-bit half word, low half first, and for each of the
    2048 remainders the error patterns of up to four bits that cause it (at most
    six, the first repeated to fill the row)."""
    def remainder(word: int) -> int:
        for bit in range(23, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    halves = np.array([[remainder(w << shift) for w in range(4096)] for shift in (0, 12)])
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns[halves[0][error & 4095] ^ halves[1][error >> 12]].append(error)
    return halves, np.array([p + [p[0]] * (6 - len(p)) for p in patterns])


def nearby_codewords(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For 23-bit words the 12-bit numbers of all codewords within distance 4;
    each row has six, the first repeated where there are fewer."""
    halves, patterns = tables
    errors = patterns[halves[0][words & 4095] ^ halves[1][words >> 12]]
    return (words[:, None] ^ errors) >> 11


def fuzzy_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and for each key the row it belongs to."""
    blocks = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
    keys, rows = [], []
    for exact in range(6):
        first, second = (b for b in range(exact // 3 * 3, exact // 3 * 3 + 3) if b != exact)
        codes = nearby_codewords(blocks[first] << 11 | blocks[second], tables)
        key = (exact << 23 | blocks[exact] << 12)[:, None] | codes
        new = np.ones(codes.shape, dtype=bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :1]
        keys.append(key[new])
        rows.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(rows)


def bucket_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one bucket as all links up to ``bits``
    would. Each one reached searches only those not yet reached, so a dense
    bucket gives one link for each member and not all pairs."""
    while len(prints) > 1:
        found, prints = [prints[0]], prints[1:]
        while found and len(prints):
            near = np.bitwise_count(prints ^ found[-1]) <= bits
            from_here, reached = found.pop(), prints[near]
            if len(reached):
                yield np.full(len(reached), from_here), reached
                found.extend(reached)
                prints = prints[~near]


def sorted_links(bits: int):
    """A ``mapInArrow`` function over rows ``bucket, part, print`` sorted by the
    first two that returns the links ``a > b`` inside each (bucket, part)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
            starts = np.concatenate(([0], np.nonzero(~same)[0] + 1)) if rows.shape[1] else np.zeros(1, dtype=int)
            rest = rows[:, starts[-1]:]  # the last bucket may go on in the next batch
            yield links(rows[2, :starts[-1]], starts)
        yield links(rest[2], np.array([0, rest.shape[1]]))

    def links(prints: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64) if len(prints) else np.empty(0, dtype=np.uint64)
        sizes = np.diff(bounds)
        end = np.repeat(bounds[1:], sizes)
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        at = np.arange(len(prints))
        a, b = [], []
        for step in range(1, SMALL_BUCKET):  # small buckets, all at once
            i = at[small & (at + step < end)]
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= bits]
            a.append(prints[i])
            b.append(prints[i + step])
        for k in np.nonzero(sizes > SMALL_BUCKET)[0]:
            for x, y in bucket_links(np.unique(prints[bounds[k]:bounds[k + 1]]), bits):
                a.append(x)
                b.append(y)
        one, two = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        apart = one != two
        return pa.record_batch([pa.array(np.maximum(one, two)[apart]), pa.array(np.minimum(one, two)[apart])],
                               names=["a", "b"])

    return compute


def near_links(spark: SparkSession, prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a > b`` between distinct fingerprints that connect exactly what all
    links of at most ``bits`` (up to 4) differing bits connect.

    A bucket above ``SPLIT_ROWS`` is split in parts and every two parts meet in a
    task of their own.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 0 to {MAX_BITS}: the keys find no more distant pairs")

    tables = golay_tables()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            keys, rows = fuzzy_keys(own.view(np.uint64), tables)
            yield pa.record_batch([pa.array(keys), pa.array(own[rows])], names=["bucket", "print"])

    keys = materialize(spark, prints.select("fingerprint").mapInArrow(keyed, "bucket long, print long"), "simhash-keys")
    large = keys.groupBy("bucket").count().where(F.col("count") > SPLIT_ROWS)
    large = materialize(spark, large.select("bucket", F.ceil(F.col("count") / SPLIT_ROWS).alias("parts")), "simhash-large")
    rows = join_lookup(keys, large, "bucket")
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own)
    meets = F.transform(others, lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    rows = rows.withColumn("part", F.explode(F.coalesce(meets, F.array(F.lit(0).cast("long")))))
    rows = rows.select("bucket", "part", "print").repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return rows.mapInArrow(sorted_links(bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (smallest id of the group) of every row.

    Exact copies share a fingerprint and count once from there on. A null or
    empty text has fingerprint 0 and is linked like any other. A null id can't
    name a group: a group with null ids only has a null ``component_id``.
    """
    spark = docs.sparkSession
    rows = materialize(spark, with_fingerprints(docs, shingle, key, text), "simhash-prints")
    distinct = materialize(spark, rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connect(spark, near_links(spark, distinct, bits))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = materialize(spark, placed.join(groups, "root").select("fingerprint", "component_id"), "simhash-groups")
    return join_lookup(rows, lookup, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.
    Repeated rows of it count as one; rows with a null id stay."""
    first = near_duplicates(docs, shingle, bits, key, text).where("id = component_id")
    first = first.groupBy(F.col("id").alias("_id")).agg(F.count("*").alias("_rows"))
    # Both sides grow with the documents, so neither is broadcast.
    kept = docs.join(first.hint("merge"), F.col(key) == F.col("_id"))
    once = kept.where("_rows = 1").unionByName(kept.where("_rows > 1").dropDuplicates(["_id"]))
    return once.select(docs.columns).unionByName(docs.where(F.col(key).isNull()))
