"""Jobs that repair customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import cleaning
from panelkit.plans.inputs import panel, roster
from panelkit.session import fresh_output_dir, materialize


def repair_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age as a whole number with out-of-range and missing ages replaced."""
    return cleaning.repair_age(panel(spark, data_dir))


def repair_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure as a non-negative number of months, missing filled with the minimum."""
    return cleaning.repair_tenure(panel(spark, data_dir))


def fill_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join date parsed and filled with the middle date (missing rows counted)."""
    return cleaning.fill_join_date(panel(spark, data_dir))


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income filled by province median, then overall median, flagged."""
    return cleaning.impute_income(materialize(spark, panel(spark, data_dir).select("ncodpers", "fecha_dato", "nomprov", "renta")))


def canonical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-type and relation codes filled and spelled one way."""
    return cleaning.canonical_codes(panel(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current panel with every predictor repaired, written as a table."""
    cleaned = cleaning.clean_panel(materialize(spark, panel(spark, data_dir)))
    path = out_dir or fresh_output_dir(spark, "clean_panel")
    cleaned.write.parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path)


def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring month repaired with statistics fitted on the panel."""
    return cleaning.clean_roster(materialize(spark, panel(spark, data_dir)), roster(spark, data_dir))
