"""Jobs over product change events and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS
from panelkit.operators import changes, cleaning
from panelkit.operators.transitions import with_transitions
from panelkit.plans.inputs import masked_panel, panel, products, raw_panel
from panelkit.session import fresh_output_dir, materialize
from panelkit.sources.tables import with_period_date


def change_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product each customer added or dropped against their previous row,
    written as a table partitioned by month."""
    events = changes.change_events(masked_panel(spark, data_dir))
    path = out_dir or fresh_output_dir(spark, "change_events")
    events.write.partitionBy("fecha_dato").parquet(path)
    return spark.read.schema(events.schema).parquet(path).select(events.columns)


def repaired_change_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product a customer added or dropped with the customer's repaired
    attributes of that month, written as a table partitioned by month.

    The repairs take their statistics from the whole current panel, not only
    from rows with a change."""
    cur = panel(spark, data_dir)
    masks = ["added_mask", "dropped_mask"]
    # Changes are marked in the pass that finds the current rows, so that rows needn't be joined with their events.
    cur = materialize(spark, with_transitions(cur).select(*[c for c in cur.columns if c not in FLAG_COLUMNS], *masks))
    stats, provinces = cleaning.fit_cleaning(cur)
    changed = cur.where((F.col("added_mask") != 0) | (F.col("dropped_mask") != 0))
    rows = cleaning.apply_cleaning(changed, stats, provinces, flags=None, keep=masks)
    months = changes.index_periods(with_period_date(cur.select("fecha_dato")))
    attributes = [c for c in rows.columns if c not in ("ncodpers", "fecha_dato", "month", *masks)]
    rows = rows.join(F.broadcast(months), "fecha_dato").select(
        "ncodpers", "fecha_dato", *attributes, "month", "month_id", "month_next_id", F.inline(changes.changed_flags()))
    path = out_dir or fresh_output_dir(spark, "repaired_change_events")
    rows.write.partitionBy("fecha_dato").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def monthly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers adding and dropping each product per month."""
    return changes.monthly_change_counts(masked_panel(spark, data_dir))


def period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed snapshot months numbered from 1 with their successor number."""
    return changes.index_periods(with_period_date(raw_panel(spark, data_dir).select("fecha_dato")))


def product_holdings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer, month and product with the ownership flag."""
    return changes.product_holdings_long(panel(spark, data_dir), products(spark, data_dir))


def customer_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: history span, products held at the end, additions and drops."""
    return changes.customer_product_summary(masked_panel(spark, data_dir))
