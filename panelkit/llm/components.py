"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node connects its larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node connects itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connect(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node that isn't a root.

    ``edges`` has bigint columns ``a > b``. Each round is written to the shared
    folder, so a lost executor costs one round. The rounds end when every
    component is a star around its smallest node; their number grows with the
    logarithm of the longest path. Hubs are summed map-side and their joins can
    be split by adaptive execution.
    """
    before = None
    while True:
        edges = materialize(spark, _small_star(_large_star(edges)) if before else edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
