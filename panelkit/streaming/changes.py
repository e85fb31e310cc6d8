"""Product change events and their monthly counts, maintained from a stream.

A late or restated extract row changes the events of its own month and of the
customer's next observed month. Every micro-batch therefore works out the events of
the customers it touches anew, from all of their loads so far. Three tables hold what
the stream knows, each with a folder for every batch:

* ``loads``: the delivered rows, narrowed to customer, month, load time and owned-item mask;
* ``events``: the touched customers' items added and dropped, one row for each month with
  a change. A customer's events are those of the latest batch that lists the customer; a
  row without a month stands for a customer who had events before;
* ``count_deltas``: by how much the batch changes each month's counts.

A batch reads only folders of earlier batches and its own, and overwrites its own. One that
is replayed after a stop therefore neither loses nor counts anything twice. No state is kept
in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.catalog import FLAG_COLUMNS, KEY, LOADED_AT, PERIOD
from panelkit.functions.calendar import parse_date
from panelkit.functions.flags import flag_mask, mask_bit
from panelkit.operators.changes import changed_flags
from panelkit.sources.tables import current_panel

BATCH = "batch_id"
LOADS_SCHEMA = f"{KEY} bigint, {PERIOD} string, {LOADED_AT} timestamp, mask bigint, {BATCH} bigint"
EVENTS_SCHEMA = f"{KEY} bigint, {PERIOD} string, added_mask bigint, dropped_mask bigint, {BATCH} bigint"
COUNTS_SCHEMA = f"{PERIOD} string, variable string, added bigint, dropped bigint, {BATCH} bigint"


def _table(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(out_dir, name))


def _write(rows: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"{BATCH}={batch_id}"))


def _changes(loads: DataFrame) -> DataFrame:
    """Items added and dropped against the customer's previous row, for each month with a change."""
    before = F.lag("mask").over(Window.partitionBy(KEY).orderBy(PERIOD))
    rows = current_panel(loads).withColumn("before", before).where(F.col("mask") != F.col("before"))
    return rows.select(KEY, PERIOD, F.col("mask").bitwiseAND(F.bitwise_not("before")).alias("added_mask"),
                       F.col("before").bitwiseAND(F.bitwise_not("mask")).alias("dropped_mask"))


def _latest(events: DataFrame) -> DataFrame:
    """The events of the latest batch that lists the customer."""
    last = events.withColumn("_last", F.max(BATCH).over(Window.partitionBy(KEY)))
    return last.where((F.col(BATCH) == F.col("_last")) & F.col(PERIOD).isNotNull()).drop("_last", BATCH)


def _monthly_counts(changes: DataFrame, flags: list[str]) -> DataFrame:
    """Sums of ``sign`` over the rows that add and drop each flag, for each month and flag."""
    def total(mask: str, i: int) -> Column:
        return F.sum(mask_bit(F.col(mask), i) * F.col("sign")).cast("bigint")

    sums = changes.groupBy(PERIOD).agg(*[total(f"{side}_mask", i).alias(f"{side}{i}")
                                         for i in range(len(flags)) for side in ("added", "dropped")])
    each = [F.struct(F.lit(f).alias("variable"), F.col(f"added{i}").alias("added"), F.col(f"dropped{i}").alias("dropped"))
            for i, f in enumerate(flags)]
    return sums.select(PERIOD, F.inline(F.array(*each)))


def narrow_loads(rows: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """What the changes need of extract rows: customer, month, load time and owned-item mask."""
    return rows.select(KEY, PERIOD, LOADED_AT, flag_mask(flags).alias("mask"))


def merge_changes(batch: DataFrame, batch_id: int, out_dir: str, flags: list[str] = FLAG_COLUMNS) -> None:
    """Brings the tables in ``out_dir`` up to date with a batch of ``narrow_loads``; doing it again changes nothing."""
    spark = batch.sparkSession
    _write(batch, out_dir, "loads", batch_id)
    loads = _table(spark, out_dir, "loads", LOADS_SCHEMA).where(F.col(BATCH) <= batch_id)
    arrived = loads.where(F.col(BATCH) == batch_id)
    months = arrived.select(PERIOD).distinct().select(
        PERIOD, *[F.lit(0).cast("bigint").alias(c) for c in ("added_mask", "dropped_mask")], F.lit(1).alias("sign"))
    if batch_id == 0:
        _write(_changes(loads.drop(BATCH)), out_dir, "events", batch_id)
        replaced = None
    else:
        touched = arrived.select(KEY).distinct()
        earlier = _table(spark, out_dir, "events", EVENTS_SCHEMA).where(F.col(BATCH) < batch_id)
        replaced = _latest(earlier.join(touched, KEY, "left_semi"))
        events = _changes(loads.drop(BATCH).join(touched, KEY, "left_semi"))
        _write(events.unionByName(replaced.select(KEY).distinct(), allowMissingColumns=True), out_dir, "events", batch_id)
    events = _table(spark, out_dir, "events", EVENTS_SCHEMA).where((F.col(BATCH) == batch_id) & F.col(PERIOD).isNotNull())
    signed = months.unionByName(events.select(PERIOD, "added_mask", "dropped_mask", F.lit(1).alias("sign")))
    if replaced is not None:
        signed = signed.unionByName(replaced.select(PERIOD, "added_mask", "dropped_mask", F.lit(-1).alias("sign")))
    _write(_monthly_counts(signed, flags), out_dir, "count_deltas", batch_id)


def start_change_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                        flags: list[str] = FLAG_COLUMNS) -> StreamingQuery:
    """Maintains the tables ``loads``, ``events`` and ``count_deltas`` in ``out_dir``."""
    # A batch is read with all columns of its stream, so the stream itself is narrowed.
    writer = narrow_loads(stream, flags).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: merge_changes(batch, batch_id, out_dir, flags))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_events(spark: SparkSession, out_dir: str, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Current events: per customer, those of the latest batch that lists the customer."""
    return _latest(_table(spark, out_dir, "events", EVENTS_SCHEMA)).select(
        KEY, parse_date(PERIOD).alias(PERIOD), F.inline(changed_flags(flags)))


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly added and dropped counts per flag, zeros included: the sums of all batches' differences."""
    counts = _table(spark, out_dir, "count_deltas", COUNTS_SCHEMA).groupBy(PERIOD, "variable").agg(
        F.sum("added").alias("added"), F.sum("dropped").alias("dropped"))
    return counts.select(parse_date(PERIOD).alias(PERIOD), "variable", "added", "dropped")
