"""Reading the monthly panel, the roster month and the lookup tables.

The raw panel is delivered as monthly extracts in load order: a
(customer, month) pair may be delivered several times, as an identical repeat
or as a later restatement. :func:`current_panel` keeps the latest load of
every pair. It partitions by customer only, so every later per-customer window
or aggregate reuses the same hash partitioning instead of shuffling again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.catalog import KEY, LOADED_AT, PANEL_SCHEMA, PERIOD, ROSTER_SCHEMA
from panelkit.functions.calendar import parse_date


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw panel extract with its explicit schema (no inference pass)."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The scoring-month customer list with its explicit schema."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("item_id").cast("int"), "flag_column", "product_name", "family"
    )


def read_provinces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_panel(raw: DataFrame, key: str = KEY, period: str = PERIOD,
                  loaded_at: str = LOADED_AT) -> DataFrame:
    """One row per (key, period): the load with the greatest ``loaded_at``.

    Identical repeats collapse to one row. Rows are hash partitioned by
    ``key`` and sorted by (period, newest load first); the first row of each
    period run survives.
    """
    w = Window.partitionBy(key).orderBy(F.col(period), F.col(loaded_at).desc())
    prev = F.lag(period).over(w)
    return (
        raw.withColumn("_prev_period", prev)
        .where(F.col("_prev_period").isNull() | (F.col("_prev_period") != F.col(period)))
        .drop("_prev_period")
    )


def latest_loads(raw: DataFrame, part: str, order: tuple[str, ...] = (PERIOD, KEY)) -> DataFrame:
    """The current panel of rows dealt out by month and ``part``, a column that follows from the
    customer, and sorted by ``order`` within each task.

    For tables written by month: the exchange and the sort that find the latest loads also
    lay the rows out for the writer."""
    newer = F.lag(PERIOD).over(Window.partitionBy(*order, *{part} - {*order}).orderBy(F.col(LOADED_AT).desc()))
    return raw.repartition(PERIOD, part).withColumn("_newer", newer).where(F.col("_newer").isNull()).drop("_newer")


def with_period_date(df: DataFrame, period: str = PERIOD) -> DataFrame:
    """Replace the snapshot text with a date column of the same name."""
    return df.withColumn(period, parse_date(period))
