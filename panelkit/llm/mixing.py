"""Mixing sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; the whole part is taken
for certain and the fraction is rounded by pivotal sampling: two documents
duel, one hands words of probability to the other until one of them is decided
(0 or 1), and the undecided one meets the next. A source's total therefore
never moves while documents are decided.

The duels run as a reduction tree. A level deals the undecided documents of a
source to small buckets by hash and plays each bucket out in one SQL fold;
what stays undecided, at most one document a bucket, goes to the next level.
No task ever holds more than a few buckets, however large a source is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.common import join_lookup, unit_random, word_count
from panelkit.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BUCKET = 32


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` (words) to one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. A target stops at ``max_copies`` times the source's
    size and the excess is shared again by weight until no target is above. So
    sources are capped in the order of size over weight, which two running
    sums find directly. The windows see one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = totals.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    rows = rows.withColumn("_level", level)
    rows = rows.withColumn("_capped", F.col("_level") * F.col("_weight") >= F.col("_cap"))
    # The first source that is not capped fixes the words per unit of weight for all that follow.
    shared = F.min(F.when(~F.col("_capped"), F.struct(F.col("_cap") / F.col("_weight"), "_level"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_weight") * shared["_level"])
    return rows.withColumn("target", target).drop("_weight", "_cap", "_level", "_capped")


def _duel(state: Column, other: Column, seed: int) -> Column:
    """One pivotal step between the undecided document of ``state`` and ``other``."""
    a = state["open"]
    gain = F.least(a["words"] * (1 - a["p"]), other["words"] * other["p"])  # words that a could take over
    loss = F.least(a["words"] * a["p"], other["words"] * (1 - other["p"]))  # words that a could hand over
    a_gains = unit_random(a["unit"], other["unit"], F.lit(seed)) * (gain + loss) < loss

    def left(doc: Column, words: Column) -> Column:
        return F.struct(doc["words"].alias("words"), doc["unit"].alias("unit"),
                        F.least(F.greatest(doc["p"] + words / doc["words"], F.lit(0.0)), F.lit(1.0)).alias("p"))

    def decided(doc: Column, up: int, undecided: Column) -> Column:
        done = F.struct(doc["words"].alias("words"), doc["unit"].alias("unit"), F.lit(up).alias("up"))
        return F.struct(undecided.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    return (
        F.when(a["unit"].isNull(), F.struct(other.alias("open"), state["done"].alias("done")))
        .when(a_gains & (a["words"] * (1 - a["p"]) <= other["words"] * other["p"]), decided(a, 1, left(other, -gain)))
        .when(a_gains, decided(other, 0, left(a, gain)))
        .when(a["words"] * a["p"] <= other["words"] * (1 - other["p"]), decided(a, 0, left(other, loss)))
        .otherwise(decided(other, 1, left(a, -loss)))
    )


def round_fractions(spark: SparkSession, units: DataFrame, largest: int, seed: int = 17,
                    bucket: int = BUCKET) -> DataFrame:
    """Decides every unit with a fractional probability: ``unit`` and ``up`` (0 or 1).

    ``units`` has ``source``, ``unit`` (unique), ``words`` above 0, ``p`` strictly
    between 0 and 1, and ``units``, its source's number of units, at most
    ``largest``. In every source the words of the units rounded up come close to
    their expectation: duels keep the sum, the last undecided unit is rounded to
    the nearest, and the words this adds or loses are given back by turning over
    one decided unit of about that size. The same input gives the same result.
    """
    decided, level = [], 0
    while True:
        level += 1
        buckets = F.ceil(F.col("units") / F.lit(float(bucket**level)))
        dealt = units.groupBy("source", "units", F.pmod(F.xxhash64("unit", F.lit(seed + level)), buckets).alias("_b"))
        duellists = F.sort_array(F.collect_list(F.struct("words", "unit", "p")))
        start = F.expr("struct(cast(null as struct<words:double,unit:bigint,p:double>) as open,"
                       " cast(array() as array<struct<words:double,unit:bigint,up:int>>) as done)")
        played = dealt.agg(duellists.alias("_list")).select(
            "source", "units", F.aggregate("_list", start, lambda s, x: _duel(s, x, seed)).alias("_end"))
        played = materialize(spark, played.select("source", "units", "_end.open", "_end.done"), "mixing-level")
        decided.append(played.select("source", F.inline("done")))
        units = played.select("source", "units", "open.*")
        if bucket**level >= largest:
            break
    up = (F.col("p") >= 0.5).cast("int")
    last = units.select("source", "words", "unit", up.alias("up"), (F.col("words") * (up - F.col("p"))).alias("excess"))
    rounded = reduce(DataFrame.unionByName, [*decided, last.drop("excess")])
    excess = last.select(F.col("source").alias("_source"), "excess")
    gap = F.abs(F.col("words") - F.abs("excess"))
    turned = (
        join_lookup(rounded, excess, F.col("source").eqNullSafe(F.col("_source")), "inner")
        .where((F.col("up") == (F.col("excess") > 0).cast("int")) & (gap < F.abs("excess")))
        .groupBy("source").agg(F.min(F.struct(gap, "unit"))["unit"].alias("unit"))
    )
    turned = materialize(spark, turned.select("unit", F.lit(True).alias("turned")), "mixing-turned")
    up = F.when(F.col("turned"), 1 - F.col("up")).otherwise(F.col("up"))
    return join_lookup(rounded, turned, "unit").select("unit", up.alias("up"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``:
    the key, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A null source is a source of its own. Documents without words get the
    copies of the whole part only, which is worth nothing either way. Rows
    equal in key, source and size form one unit and get the same number of
    copies, so repeated rows can't gather in a bucket.
    """
    spark = docs.sparkSession
    sizes = materialize(spark, docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), "mixing-sizes")
    units = sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    targets = materialize(spark, source_targets(totals, weights, max_copies), "mixing-targets")
    largest = targets.agg(F.max("units")).first()[0] or 1

    targets = targets.withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rate = F.coalesce(F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))), F.lit(0.0))
    unit = F.xxhash64("key", "source", "size", F.col("source").isNull(), F.col("key").isNull())

    fractions = (
        join_lookup(units, targets, same_source)
        .select("source", "units", unit.alias("unit"), (F.col("size") * F.col("rows")).cast("double").alias("words"),
                (rate - F.floor(rate)).alias("p"))
        .where((F.col("words") > 0) & (F.col("p") > 0))
    )
    rounded = round_fractions(spark, fractions, largest, seed)
    rows = join_lookup(sizes, targets, same_source).withColumn("unit", unit).withColumn("_whole", F.floor(rate))
    return rows.join(rounded, "unit", "left").select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        (F.col("_whole") + F.coalesce(F.col("up"), F.lit(0))).cast("int").alias("copies"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each as often as it has
    copies, none with 0. Rows with a null key are taken once."""
    key = settings.get("key", "doc_id")
    taken = mix_sources(docs, **settings).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    rows = docs.join(taken, F.col(key) == F.col("_key"), "left")
    copies = F.coalesce("_copies", F.lit(1))
    return rows.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)
