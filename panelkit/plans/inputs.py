"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS, KEY, LOADED_AT, PERIOD
from panelkit.functions.flags import flag_mask

from panelkit.sources.tables import (
    current_panel, read_panel, read_products, read_roster, table_path,
)


def raw_panel(spark: SparkSession, data_dir: str, table: str = "panel_months") -> DataFrame:
    return read_panel(spark, table_path(data_dir, table))


def panel(spark: SparkSession, data_dir: str, months: list[str] | None = None,
          where: Column | None = None, table: str = "panel_months") -> DataFrame:
    """The current panel: latest load of every (customer, month) of ``table``.

    ``months`` restricts it to those snapshots and ``where`` to rows passing
    a filter on the snapshot column; both are applied before deduplication
    (which is per customer and month anyway) so they reach the Parquet scan
    instead of waiting behind the customer exchange.
    """
    raw = raw_panel(spark, data_dir, table)
    if months is not None:
        raw = raw.where(F.col(PERIOD).isin(list(months)))
    if where is not None:
        raw = raw.where(where)
    return current_panel(raw)


def masked_panel(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = (),
                 where: Column | None = None, table: str = "panel_months") -> DataFrame:
    """The current panel narrowed to customer, snapshot, ``columns`` and the
    packed ownership ``mask`` of the flag columns.

    The flags are packed into one integer before deduplication, so the
    exchange by customer carries a few narrow columns instead of the 24 flag
    columns; jobs that only look at ownership changes start from this.
    ``where`` (on the snapshot column) is applied to the scan, as in ``panel``.
    """
    raw = raw_panel(spark, data_dir, table)
    if where is not None:
        raw = raw.where(where)
    slim = raw.select(KEY, PERIOD, LOADED_AT, *columns, flag_mask(FLAG_COLUMNS).alias("mask"))
    return current_panel(slim)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_roster(spark, table_path(data_dir, "roster_month"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, table_path(data_dir, "products"))
