"""Profiling jobs over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import profiling
from panelkit.plans.inputs import panel, raw_panel


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column."""
    return profiling.missing_profile(panel(spark, data_dir))


def string_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every text column that has gaps."""
    return profiling.string_domains(panel(spark, data_dir))


def province_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median income per province."""
    return profiling.province_income_median(panel(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str, at: str = "2015-06-28") -> DataFrame:
    """Typed summary statistics of the numeric columns for one month."""
    return profiling.column_summary(panel(spark, data_dir, [at]), at)


def approx_province_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median income per province from a quantile sketch."""
    return profiling.approx_province_income_median(panel(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month."""
    return profiling.approx_monthly_customers(raw_panel(spark, data_dir))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate income deciles per month."""
    return profiling.approx_income_quantiles(panel(spark, data_dir))
