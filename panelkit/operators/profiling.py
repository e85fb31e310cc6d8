"""Data profiling of the panel: gaps, domains, summaries and quantiles.

Every profile is a single aggregate pass (wide conditional aggregates turned
long afterwards), so its cost is one scan plus a map-side combined shuffle of
a few rows per task, independent of skew in the grouping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS, KEY, LOADED_AT, PERIOD
from panelkit.functions.calendar import parse_date
from panelkit.operators.stats import exact_median

NUMERIC_SUMMARY_COLUMNS = [KEY, "indrel", "tipodom", "cod_prov", "ind_actividad_cliente", "renta"] + FLAG_COLUMNS
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def missing_profile(cur: DataFrame, exclude: tuple[str, ...] = (LOADED_AT,)) -> DataFrame:
    """Missing-value count of every column, with the row count."""
    cols = [c for c in cur.columns if c not in exclude]
    agg = cur.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(cols)])).alias("p"),
        F.col("_rows").alias("rows"),
    ).select("p.column_name", F.col("p.missing").cast("bigint").alias("missing"), F.col("rows").cast("bigint"))


def string_domains(cur: DataFrame) -> DataFrame:
    """Distinct values (with counts) of every text column that has a gap.

    The text columns are unpivoted and counted in one aggregate; columns with
    no missing value are then removed with a semi join on the same result."""
    text_cols = [f.name for f in cur.schema.fields if f.dataType.simpleString() == "string"]
    long = cur.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols
    ])).alias("v")).select("v.column_name", "v.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    gapped = counts.where(F.col("value").isNull()).select("column_name")
    return counts.join(gapped, "column_name", "left_semi").select("column_name", "value", "rows")


def province_income_median(cur: DataFrame) -> DataFrame:
    """Exact median income per province (null province its own group)."""
    return exact_median(cur, "renta", ["nomprov"]).select("nomprov", "n", F.col("median").alias("renta_median"))


def column_summary(cur: DataFrame, at: str = "2015-06-28", cols: list[str] = NUMERIC_SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns
    over one month, as typed values (not strings)."""
    month = cur.where(F.col(PERIOD) == at)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = month.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")


def approx_province_income_median(cur: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median income per province from a mergeable quantile
    sketch (rank error about n / accuracy), exact non-null count."""
    return cur.groupBy("nomprov").agg(
        F.count("renta").alias("n"),
        F.percentile_approx("renta", 0.5, accuracy).alias("renta_median"),
    ).select("nomprov", F.col("n").cast("bigint"), F.col("renta_median").cast("double"))


def approx_monthly_customers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per snapshot month from a HyperLogLog++ sketch."""
    return raw.groupBy(PERIOD).agg(F.approx_count_distinct(KEY, rsd).alias("customers")).select(
        parse_date(PERIOD).alias(PERIOD), F.col("customers").cast("bigint"))


def approx_income_quantiles(cur: DataFrame, qs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate income deciles per snapshot month (non-decreasing in q)."""
    agg = cur.groupBy(PERIOD).agg(F.percentile_approx("renta", qs, accuracy).alias("qv"))
    return agg.select(
        parse_date(PERIOD).alias(PERIOD),
        # The list is null for a month without any income; its rows stay, with null values.
        "qv", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"),
    ).select(PERIOD, "q", F.get("qv", F.col("i")).cast("double").alias("renta"))
