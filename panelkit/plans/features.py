"""Point-in-time feature jobs for a target month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import features, households
from panelkit.operators.feature_table import build_feature_table as build
from panelkit.plans.inputs import masked_panel, panel, raw_panel, roster
from panelkit.session import materialize

TARGET = "2015-06-28"
HORIZON = 5


def _months_before(at: str, horizon: int):
    """Scan filter for the snapshots of months T - horizon .. T."""
    T = features.month_of(at)
    return features.snapshot_range_filter(T - horizon, T)


def flank_recency(spark: SparkSession, data_dir: str, at: str = TARGET, horizon: int = HORIZON) -> DataFrame:
    """Months since each product's last two adoptions and drops before T."""
    return features.flank_recency(masked_panel(spark, data_dir, where=_months_before(at, horizon)), at, horizon)


def flank_counts(spark: SparkSession, data_dir: str, at: str = TARGET, horizon: int = HORIZON) -> DataFrame:
    """Adoptions and drops of each product in the window before T."""
    return features.flank_counts(masked_panel(spark, data_dir, where=_months_before(at, horizon)), at, horizon)


def total_flank_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total adoptions and drops at lags 1-6 and 12 for every customer-month."""
    return features.total_flank_lags(masked_panel(spark, data_dir))


def infer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into households by shared exact income."""
    return households.infer_households(panel(spark, data_dir))


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household size and other members' products the month before."""
    cur = panel(spark, data_dir)
    return households.household_features(cur, households.infer_households(cur))


def presence_flag(spark: SparkSession, data_dir: str, months: tuple[str, ...] = ("2015-05-28", "2015-06-28")) -> DataFrame:
    """Customers with data in every listed month."""
    return features.presence_flag(raw_panel(spark, data_dir), list(months))


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and customer type as ordered codes."""
    return features.encode_ordinal(panel(spark, data_dir))


def encode_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, province and country as integer codes fitted on the panel."""
    return features.encode_nominal(panel(spark, data_dir), roster(spark, data_dir))


def attribute_dynamics(spark: SparkSession, data_dir: str, at: str = TARGET, horizon: int = HORIZON) -> DataFrame:
    """How relation, activity, segment and type changed before T."""
    return features.attribute_dynamics(panel(spark, data_dir, where=_months_before(at, horizon)), at, horizon)


def adopter_training_set(spark: SparkSession, data_dir: str, at: str = TARGET) -> DataFrame:
    """Products each customer newly took up at T."""
    return features.adopter_training_set(masked_panel(spark, data_dir, where=_months_before(at, 1)), at)


def build_feature_table(spark: SparkSession, data_dir: str, at: str = TARGET, horizon: int = HORIZON) -> DataFrame:
    """Point-in-time features and the adoption label of every customer and
    product at T."""
    return build(materialize(spark, panel(spark, data_dir, where=_months_before(at, horizon))), at, horizon)
