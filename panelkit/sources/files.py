"""CSV extracts: reading them with chosen column types, and reading the
customer list of a scoring month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.catalog import KEY, LOADED_AT, PANEL_SCHEMA
from panelkit.sources.extracts import read_extracts


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header line, column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """The readable rows of panel extracts in CSV that carry no load time, with the
    panel's own column types; text keeps its spelling."""
    delivered = T.StructType([f for f in PANEL_SCHEMA.fields if f.name != LOADED_AT])
    return read_extracts(spark, path, delivered, [KEY]).rows.drop("file")


def read_roster_ids(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """Only the customer ids of a scoring-month CSV."""
    return spark.read.csv(path, header=True).select(F.col(key).cast("bigint").alias(key))
