"""Exact top-k search by inner product, as a Voronoi kNN join.

Vectors and queries are grouped by their nearest pivot. Summaries of the groups
(how far their members lie from the pivot) give, for every group of queries, a
distance within which at least k neighbours must lie, and the triangle
inequality then tells which vectors can be nearer. Only these are sent to the
group, where blocks of vectors are scored against its queries.

The largest inner products are the smallest distances after one more component
brings all vectors to the same length, so the bounds hold for vectors of any
length. Components are integers; scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.common import unit_random
from panelkit.session import materialize

PIVOTS = 256
GROUP_QUERIES = 4096
SLICE_ROWS = 16_384
BLOCK_QUERIES = 512


def integer_vectors(vector: str = "embedding", scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, computed as double; null if the vector is
    null or a component is null, infinite or not a number."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(F.when(~bad, v).cast("double") * scale).cast("int"))
    return F.when(~bad, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that brings them all to the length ``longest``."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _stretched(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The queries at the length ``longest``, which leaves the order of their neighbours."""
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return np.hstack([vectors * (longest / np.maximum(length, 1e-9)), np.zeros((len(vectors), 1))])


def with_cell(rows: DataFrame, pivots: np.ndarray, longest: float, raise_by) -> DataFrame:
    """Adds ``cell``, the nearest pivot, and ``far``, the distance to it."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            if batch.num_rows:
                v = raise_by(_matrix(batch["vector"]), longest)
                gap = (v**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * v @ centres.T
                cell = gap.argmin(axis=1)
                far = np.sqrt(np.maximum(gap[np.arange(len(v)), cell], 0))
                yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)],
                                      names=["id", "vector", "cell", "far"])

    return rows.mapInArrow(assign, "id long, vector array<int>, cell int, far double")


def neighbour_bounds(queries: dict[int, tuple[int, float]], cells: dict[int, tuple[int, float]],
                     apart: np.ndarray, k: int) -> dict[int, float]:
    """For each cell of queries a distance that none of its queries' k-th neighbours exceeds.

    ``queries`` and ``cells`` hold a cell's number of members and the largest
    distance to its pivot, ``apart`` the distances of the pivots. A member of
    cell j is no farther from a query than the query from its pivot, this
    pivot from j's, and the member from j's, together.
    """
    bounds = {}
    for cell, (_, radius) in queries.items():
        found, bounds[cell] = 0, float("inf")
        for distance, n in sorted((radius + apart[cell, j] + far, n) for j, (n, far) in cells.items()):
            found += n
            if found > k:  # one more than k, as a query may meet itself
                bounds[cell] = distance
                break
    return bounds


def query_parts(sizes: dict[int, int], apart: np.ndarray, most: int = GROUP_QUERIES) -> dict[int, range]:
    """Numbers of the parts that each cell's queries are dealt to.

    Cells are visited from one to the nearest not yet visited and fill parts of
    about ``most`` queries; a larger cell is dealt over parts of its own.
    """
    parts, rest, here, part, filled = {}, set(sizes), min(sizes, default=0), 0, 0
    while rest:
        here = min(rest, key=lambda j: (apart[here, j], j))
        rest.remove(here)
        if filled and filled + sizes[here] > most:
            part, filled = part + 1, 0
        count = -(-sizes[here] // most)
        parts[here] = range(part, part + count)
        part, filled = part + count - 1, filled + sizes[here] if count == 1 else most
    return parts


def _search(k: int):
    """Finds the k best of one slice of vectors for each query of one part."""
    names = ["query_id", "id", "score"]

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("id")
            ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
            x, q = (_matrix(t["vector"].combine_chunks()) for t in (vectors, queries))
            # Scores of one query get different keys, the smaller id's being larger.
            places = 1 << len(ids).bit_length()
            if x.shape[1] * np.abs(x).max() * np.abs(q).max() * places >= 1 << 52:
                x, q = x.astype(np.int64), q.astype(np.int64)
            later = np.arange(len(ids))
            for at in range(0, len(q), BLOCK_QUERIES):
                block = q[at:at + BLOCK_QUERIES]
                keys = block @ x.T * places + (places - 1 - later)
                keys[asked[at:at + BLOCK_QUERIES, None] == ids] = np.iinfo(np.int64).min // 2
                best = np.argpartition(keys, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)):]
                score = np.take_along_axis(keys, best, axis=1).astype(np.int64)
                row = np.repeat(asked[at:at + BLOCK_QUERIES], best.shape[1])
                part = np.stack([row, ids[best.ravel()], score.ravel() // places], axis=1)
                found.append(part[part[:, 0] != part[:, 1]])
        return pa.table(list(np.concatenate(found).T.copy()), names=names)

    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.

    Both inputs have ``id`` (bigint) and ``vector`` (array<int>, within +-2^20); rows
    with a null id or vector take no part, and shorter vectors count as filled up
    with zeros. A query doesn't find its own id. Results are exact whatever the
    pivots are, a sample of about ``pivots`` vectors.

    Equal vectors score alike, so only the k + 1 smallest ids of each kind can
    matter; Spark applies that limit before the shuffle. What a part of the
    queries needs is cut in slices of ``SLICE_ROWS`` vectors, searched apart.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    same = Window.partitionBy("vector").orderBy("id")
    rows = vectors.where(usable).select("id", "vector", F.dense_rank().over(same).alias("_n"),
                                        F.lag("id").over(same).eqNullSafe(F.col("id")).alias("_again"))
    rows = materialize(spark, rows.where((F.col("_n") <= k + 1) & ~F.col("_again")).select("id", "vector"), "search-vectors")
    asked = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    # A query may meet its own id this often among its nearest.
    own = rows.groupBy("id").count().agg(F.max("count")).first()[0] or 1
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x.cast("long") * x)
    total, longest, width = rows.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    width = max(width or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    longest = float(np.sqrt(longest or 1)) or 1.0
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))).alias("vector")
    rows, asked = rows.select("id", filled), asked.select("id", filled)

    chosen = rows.where(unit_random("id", F.lit("pivot")) * F.lit(max(total, 1)) < 2 * pivots)
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()["vector"].combine_chunks()
    centres = _raised(_matrix(chosen), longest) if len(chosen) else np.zeros((1, width + 1))
    apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2))
    rows = materialize(spark, with_cell(rows, centres, longest, _raised), "search-cells")
    asked = materialize(spark, with_cell(asked, centres, longest, _stretched), "search-queries")

    def summary(df: DataFrame) -> dict[int, tuple[int, float]]:  # one row for each pivot at most
        return {r[0]: (r[1], r[2]) for r in df.groupBy("cell").agg(F.count("*"), F.max("far")).collect()}

    query_cells, cells = summary(asked), summary(rows)
    bounds = neighbour_bounds(query_cells, cells, apart, k + own - 1)
    parts = query_parts({c: n for c, (n, _) in query_cells.items()}, apart)
    spare, least = 1e-6 * longest, {}  # for rounding
    for cell, bound in bounds.items():
        for other, (_, radius) in cells.items():
            # Nearer to its pivot than this, a vector is farther from all queries of the cell than the bound.
            edge = apart[cell, other] - query_cells[cell][1] - bound - spare
            for part in parts[cell] if edge <= radius else ():
                least[part, other] = min(edge, least.get((part, other), edge))

    needed = spark.createDataFrame([(p, c, float(e)) for (p, c), e in least.items()], "part int, cell int, least double")
    dealt = spark.createDataFrame([(c, r.start, len(r)) for c, r in parts.items()], "cell int, start int, parts int")
    slices = max(1, -(-total // SLICE_ROWS))
    sent = rows.join(F.broadcast(needed), "cell").where("far >= least").select(
        "part", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), "id", "vector")
    asked = asked.join(F.broadcast(dealt), "cell").select(
        (F.col("start") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "id", "vector")
    found = sent.groupBy("part", "slice").cogroup(asked.groupBy("part", "slice")).applyInArrow(
        _search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
