"""Jobs over product adoption: trends, seasonality, pairs, profiles, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import adoption, households, ranking
from panelkit.operators.features import month_of, snapshot_range_filter
from panelkit.plans.inputs import masked_panel, panel, products, raw_panel, roster
from panelkit.session import materialize


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, month and item: is the product new against the month before."""
    return adoption.new_products(masked_panel(spark, data_dir))


def adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products per month and item, with their share of the month."""
    return adoption.adoption_trend(masked_panel(spark, data_dir))


def seasonal_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's adoption mix differs from that of the other months."""
    return adoption.seasonal_divergence(masked_panel(spark, data_dir))


def adoption_given_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of adopting b given a was owned the month before."""
    return adoption.adoption_given_ownership(masked_panel(spark, data_dir))


def prerequisite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs where b is only adopted with a owned before or adopted along."""
    return adoption.prerequisite_rules(masked_panel(spark, data_dir))


def co_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items adopted together in a customer-month: support, confidence, lift."""
    return adoption.co_adoption(masked_panel(spark, data_dir))


def adopter_profile(spark: SparkSession, data_dir: str, at: str = "2015-06-28") -> DataFrame:
    """Predictor distribution among a month's adopters of each item."""
    return adoption.adopter_profile(panel(spark, data_dir, where=snapshot_range_filter(month_of(at) - 1, month_of(at))), at)


def adoption_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rate per province and product."""
    return adoption.adoption_by_province(masked_panel(spark, data_dir, ("nomprov",)), products(spark, data_dir))


def monthly_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers owning each product per month, with its family."""
    return adoption.monthly_penetration(panel(spark, data_dir), products(spark, data_dir))


def entry_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster customers by month of first appearance in the panel."""
    return adoption.entry_cohorts(raw_panel(spark, data_dir), roster(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer's monthly history is complete to the panel's end."""
    return adoption.history_coverage(raw_panel(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months missing inside each customer's history."""
    return adoption.history_gaps(raw_panel(spark, data_dir))


def product_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers keep a product after taking it up."""
    return adoption.product_retention(masked_panel(spark, data_dir))


def household_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers adopt a product more often when someone in their household has it."""
    cur = materialize(spark, masked_panel(spark, data_dir, ("renta",)), "masked-panel")
    return households.household_adoption(cur, households.infer_households(cur))


def best_training_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's new products foretell those of every later month."""
    return ranking.best_training_month(masked_panel(spark, data_dir))
