"""Product change events: what each customer added or dropped between rows.

A change compares each flag with the customer's previous observed row, across
any calendar gap; a customer's first row has no change. The 24 flags are
labelled on the wide table (one exchange, one sort, one window) and only the
changed (row, flag) pairs are expanded, never all 24 per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS, KEY, PERIOD
from panelkit.functions.calendar import parse_date
from panelkit.functions.flags import mask_bit, mask_items
from panelkit.operators.transitions import with_transitions


def index_periods(df: DataFrame, period: str = PERIOD) -> DataFrame:
    """Numbers the observed periods from 1 in ascending order (absent months are
    skipped) and gives each its successor number.

    The distinct periods are a handful of rows (one per snapshot), so the
    global ordering runs on that small aggregate only.
    """
    periods = df.select(period).distinct()
    w = Window.orderBy(period)
    return periods.select(
        period,
        F.row_number().over(w).cast("int").alias("month_id"),
        (F.row_number().over(w) + 1).cast("int").alias("month_next_id"),
    )


def changed_flags(flags: list[str] = FLAG_COLUMNS) -> Column:
    """(``variable``, ``value``) of every flag in ``added_mask`` ('Added') and ``dropped_mask`` ('Dropped')."""
    names = F.array(*[F.lit(f) for f in flags])

    def listed(mask: str, value: str) -> Column:
        return F.transform(mask_items(F.col(mask), len(flags)),
                           lambda i: F.struct(F.get(names, i).alias("variable"), F.lit(value).alias("value")))

    return F.concat(listed("added_mask", "Added"), listed("dropped_mask", "Dropped"))


def change_events(cur: DataFrame, flags: list[str] = FLAG_COLUMNS, key: str = KEY,
                  period: str = PERIOD) -> DataFrame:
    """One row per (customer, period, flag) that changed against the previous row.

    ``value`` is 'Added' (0 to 1) or 'Dropped' (1 to 0); ``month_id`` and
    ``month_next_id`` number the observed periods.
    """
    tr = with_transitions(cur, flags, key, period).withColumn(period, parse_date(period))
    events = tr.where((F.col("added_mask") != 0) | (F.col("dropped_mask") != 0)).select(
        key, period, F.explode(changed_flags(flags)).alias("ev"),
    )
    months = index_periods(tr.select(period), period)
    return events.join(F.broadcast(months), period).select(
        key, period, "month_id", "month_next_id",
        F.col("ev.variable").alias("variable"), F.col("ev.value").alias("value"),
    )


def monthly_change_counts(cur: DataFrame, flags: list[str] = FLAG_COLUMNS, key: str = KEY,
                          period: str = PERIOD) -> DataFrame:
    """Customers who added and dropped each flag per period, zero counts included.

    One aggregate of 48 conditional sums over the wide rows (map-side partial
    aggregation keeps the shuffle to one row per period and task), then the
    tiny result is turned long.
    """
    tr = with_transitions(cur, flags, key, period)
    aggs = []
    for i in range(len(flags)):
        aggs.append(F.sum(mask_bit(F.col("added_mask"), i)).cast("bigint").alias(f"a{i}"))
        aggs.append(F.sum(mask_bit(F.col("dropped_mask"), i)).cast("bigint").alias(f"d{i}"))
    per_month = tr.groupBy(period).agg(*aggs)
    long = per_month.select(
        parse_date(period).alias(period),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("variable"), F.col(f"a{i}").alias("added"), F.col(f"d{i}").alias("dropped"))
            for i, f in enumerate(flags)
        ])).alias("c"),
    )
    return long.select(period, "c.variable", "c.added", "c.dropped")


def product_holdings_long(cur: DataFrame, products: DataFrame, flags: list[str] = FLAG_COLUMNS,
                          key: str = KEY, period: str = PERIOD) -> DataFrame:
    """Wide flags to one row per (customer, period, product), nulls kept.

    ``item_id`` comes from the product table by column name.
    """
    # The date is parsed before rows are repeated.
    wide = cur.select(key, parse_date(period).alias(period), F.array(*[F.col(f).cast("int") for f in flags]).alias("_owned"))
    long = wide.select(key, period, F.posexplode("_owned").alias("_at", "owned"))
    at = F.array_position(F.array(*[F.lit(f) for f in flags]), F.col("flag_column")).cast("int") - 1
    return long.join(F.broadcast(products.select(at.alias("_at"), "flag_column", "item_id")), "_at").select(
        key, period, F.col("item_id").cast("int"), "flag_column", "owned"
    )


def customer_product_summary(cur: DataFrame, flags: list[str] = FLAG_COLUMNS, key: str = KEY,
                             period: str = PERIOD) -> DataFrame:
    """One row per customer: history span, products held at the end, total
    additions and drops. Aggregates on the customer partitioning of the
    transitions, so no further shuffle is needed."""
    tr = with_transitions(cur, flags, key, period)
    return tr.groupBy(key).agg(
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.bit_count(F.max_by("mask", "t")).cast("int").alias("products_held"),
        F.sum(F.bit_count("added_mask")).cast("int").alias("added"),
        F.sum(F.bit_count("dropped_mask")).cast("int").alias("dropped"),
    ).select(key, parse_date("first_month").alias("first_month"),
             parse_date("last_month").alias("last_month"), "months", "products_held", "added", "dropped")
