"""Upserting arriving extract rows into the current panel table.

The table is plain Parquet with exactly one row per (customer, month), partitioned by
month and by a hash bucket of the customer. Each micro-batch is merged into the
partitions that it touches: old and new rows together, the latest load of each key
stays. A repeat changes nothing and an older load never replaces a newer one, so the
result doesn't depend on how rows are dealt to batches, and no state is kept in memory.

A stop at any moment loses nothing. The merged partitions are first written aside, and
only when they are complete do they replace those of the table. A batch that is run
again after a stop finds them there and replaces the partitions again. The first batch
replaces nothing and is written at once; after a stop it is merged with what is there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.catalog import KEY, PANEL_SCHEMA, PERIOD
from panelkit.functions.calendar import parse_date
from panelkit.sources.tables import latest_loads, path_exists

BUCKET = "bucket"
BUCKETS = 8
TABLE_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, merged_dir: str, buckets: int = BUCKETS) -> None:
    """Merges extract rows into the table; doing it again with the same rows changes nothing.

    ``merged_dir`` belongs to the stream's checkpoint and takes the merged partitions of each batch."""
    spark = batch.sparkSession
    merged_dir = os.path.join(merged_dir, str(batch_id))
    if not path_exists(spark, os.path.join(merged_dir, "_SUCCESS")):
        rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))
        first = not path_exists(spark, table_dir)
        if not first:
            # As many rows as the batch touches months and buckets; they prune the table's partitions.
            touched = F.broadcast(rows.select(PERIOD, BUCKET).distinct())
            rows = rows.unionByName(_stored(spark, table_dir).join(touched, [PERIOD, BUCKET], "left_semi"))
        merged = latest_loads(rows, BUCKET, (PERIOD, BUCKET, KEY))
        merged.write.mode("overwrite").partitionBy(PERIOD, BUCKET).parquet(table_dir if first else merged_dir)
        if first:
            return
    # Every file holds one month and bucket, so the rows are copied as they lie.
    merged = _stored(spark, merged_dir)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD, BUCKET).parquet(table_dir)


def start_upsert(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 buckets: int = BUCKETS) -> StreamingQuery:
    """Starts the upsert of ``stream`` into the table at ``table_dir``.

    ``buckets`` says over how many files a month is spread. A table keeps its number for good."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, table_dir, os.path.join(checkpoint_dir, "merged"), buckets))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current panel table with its months as dates."""
    return _stored(spark, table_dir).select(*[parse_date(c).alias(c) if c == PERIOD else F.col(c) for c in PANEL_SCHEMA.fieldNames()])
