"""Adoption analytics: which products customers newly take up, when and with what.

A product is *new* for a customer at calendar month t when its flag is 1 at t
and 0 in the customer's row at t - 1 (null flags read as 0); a customer with
no row at t - 1 has nothing new at t. Adoption state is carried as bit masks
(see :mod:`panelkit.operators.transitions`).

Pair statistics (ownership to adoption, prerequisites, co-adoption) are
quadratic in the products of a row. They are computed by first counting
distinct (previous ownership, adoption) mask patterns, a map-side combined
aggregate whose size depends on the variety of product portfolios rather than
on the number of rows, and only then expanding item pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS, KEY, N_ITEMS, PERIOD
from panelkit.functions.calendar import month_date, parse_date
from panelkit.functions.flags import mask_bit, mask_items
from panelkit.functions.text import parse_number
from panelkit.operators.transitions import with_transitions



def _all_items():
    return F.sequence(F.lit(0), F.lit(N_ITEMS - 1))


def new_products(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Per current row and item: 1 new, 0 not new, null when no row at t - 1."""
    # One mask per row, null without a row at t - 1. What stands beside explode is worked out for
    # every repeated row, so dates and masks are made before.
    known = with_transitions(cur, flags).select(
        KEY, parse_date(PERIOD).alias(PERIOD), F.when(F.col("has_prev_month"), F.col("new_mask")).alias("new_mask"))
    items = F.explode(F.array(*[F.lit(i) for i in range(len(flags))])).alias("item_id")
    return known.select(KEY, PERIOD, "new_mask", items).select(
        KEY, PERIOD, "item_id", mask_bit(F.col("new_mask"), F.col("item_id")).alias("new"))


def _monthly_adoption_grid(cur: DataFrame, flags: list[str]) -> DataFrame:
    """(period, item, adoptions) for every observed month but the earliest,
    zero-filled. One aggregate of 24 sums per month; the result has
    months x items rows."""
    tr = with_transitions(cur, flags)
    per_month = tr.groupBy(PERIOD).agg(
        *[F.sum(mask_bit(F.col("new_mask"), i)).cast("bigint").alias(f"a{i}") for i in range(len(flags))]
    )
    first = F.min(PERIOD).over(Window.partitionBy(F.lit(1)))
    grid = per_month.withColumn("_first", first).where(F.col(PERIOD) != F.col("_first"))
    return grid.select(
        parse_date(PERIOD).alias(PERIOD),
        F.posexplode(F.array(*[F.col(f"a{i}") for i in range(len(flags))])).alias("item_id", "adoptions"),
    ).select(PERIOD, F.col("item_id").cast("int"), "adoptions")


def adoption_trend(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """New-product count per month and item, and its share of the month's adoptions."""
    grid = _monthly_adoption_grid(cur, flags)
    month_total = F.sum("adoptions").over(Window.partitionBy(PERIOD))
    return grid.withColumn("share", F.try_divide(F.col("adoptions"), F.nullif(month_total, F.lit(0))).cast("double"))


def seasonal_divergence(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Share of item i among month m's adoptions minus its pooled share in all
    other months. Runs on the months x items grid only."""
    grid = _monthly_adoption_grid(cur, flags)
    a_month = F.sum("adoptions").over(Window.partitionBy(PERIOD))
    a_item = F.sum("adoptions").over(Window.partitionBy("item_id"))
    a_all = F.sum("adoptions").over(Window.partitionBy(F.lit(1)))
    g = grid.withColumns({"A_m": a_month, "a_i": a_item, "A": a_all})
    share = F.col("adoptions") / F.nullif(F.col("A_m"), F.lit(0))
    other = (F.col("a_i") - F.col("adoptions")) / F.nullif(F.col("A") - F.col("A_m"), F.lit(0))
    return g.select(
        PERIOD, "item_id", share.cast("double").alias("share"), other.cast("double").alias("other_share"),
        (share - other).cast("double").alias("divergence"),
    )


def _patterns(cur: DataFrame, flags: list[str], where: F.Column | None = None) -> DataFrame:
    tr = with_transitions(cur, flags).where(F.col("has_prev_month"))
    if where is not None:
        tr = tr.where(where)
    return tr.groupBy("prev_mask", "mask", "new_mask").agg(F.count(F.lit(1)).alias("c"))


def adoption_given_ownership(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """P(adopt b at t | a owned and b not owned at t - 1) for ordered pairs a != b."""
    n = len(flags)
    pats = _patterns(cur, flags)
    pairs = pats.select(
        "c", "mask",
        F.explode(mask_items(F.col("prev_mask"), n)).alias("item_a"),
        F.col("prev_mask"),
    ).select(
        "c", "mask", "item_a",
        F.explode(F.filter(_all_items(), lambda b: mask_bit(F.col("prev_mask"), b) == 0)).alias("item_b"),
    )
    out = pairs.groupBy("item_a", "item_b").agg(
        F.sum("c").cast("bigint").alias("eligible"),
        F.sum(F.col("c") * mask_bit(F.col("mask"), F.col("item_b"))).cast("bigint").alias("adopted"),
    )
    return out.select(
        F.col("item_a").cast("int"), F.col("item_b").cast("int"), "eligible", "adopted",
        (F.col("adopted") / F.col("eligible")).cast("double").alias("probability"),
    )


def prerequisite_rules(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """For adoptions of b: how many had a owned at t - 1 or adopted a with it."""
    n = len(flags)
    pats = _patterns(cur, flags, F.col("new_mask") != 0)
    pairs = pats.select(
        "c", "prev_mask", "new_mask", F.explode(mask_items(F.col("new_mask"), n)).alias("item_b"),
    ).select(
        "c", "prev_mask", "new_mask", "item_b",
        F.explode(F.filter(_all_items(), lambda a: a != F.col("item_b"))).alias("item_a"),
    )
    support = F.greatest(mask_bit(F.col("prev_mask"), F.col("item_a")), mask_bit(F.col("new_mask"), F.col("item_a")))
    out = pairs.groupBy("item_a", "item_b").agg(
        F.sum("c").cast("bigint").alias("adoptions"),
        F.sum(F.col("c") * support).cast("bigint").alias("supported"),
    )
    return out.select(
        F.col("item_a").cast("int"), F.col("item_b").cast("int"), "adoptions", "supported",
        (F.col("adoptions") - F.col("supported")).alias("violations"),
        (F.col("adoptions") == F.col("supported")).alias("is_rule"),
    )


def co_adoption(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Support, confidence and lift of items adopted in the same customer-month."""
    n = len(flags)
    baskets = _patterns(cur, flags, F.col("new_mask") != 0).groupBy("new_mask").agg(F.sum("c").alias("c"))
    singles = baskets.select("c", F.explode(mask_items(F.col("new_mask"), n)).alias("item")) \
        .groupBy("item").agg(F.sum("c").alias("n_item"))
    total = baskets.agg(F.sum("c").alias("N"))
    items = mask_items(F.col("new_mask"), n)
    pairs = baskets.select("c", "new_mask", F.explode(items).alias("item_a")).select(
        "c", "item_a",
        F.explode(F.filter(mask_items(F.col("new_mask"), n), lambda b: b > F.col("item_a"))).alias("item_b"),
    ).groupBy("item_a", "item_b").agg(F.sum("c").alias("both"))
    na = singles.select(F.col("item").alias("item_a"), F.col("n_item").alias("n_a"))
    nb = singles.select(F.col("item").alias("item_b"), F.col("n_item").alias("n_b"))
    # singles and total are bounded by the number of products (and one row).
    out = pairs.join(F.broadcast(na), "item_a").join(F.broadcast(nb), "item_b").crossJoin(F.broadcast(total))
    return out.select(
        F.col("item_a").cast("int"), F.col("item_b").cast("int"),
        F.col("both").cast("bigint"), F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
        (F.col("both") / F.col("N")).cast("double").alias("support"),
        (F.col("both") / F.col("n_a")).cast("double").alias("confidence"),
        # As doubles: products of two counts can exceed a bigint.
        (F.col("both").cast("double") * F.col("N") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


PROFILE_TEXT_COLUMNS = ["sexo", "segmento", "tiprel_1mes", "nomprov"]
INCOME_BAND = 50_000


def adopter_profile(cur: DataFrame, at: str = "2015-06-28", flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Distribution of predictors among month ``at``'s adopters of each item:
    categorical columns as stored, age by decade, income in 50,000 bands."""
    n = len(flags)
    tr = with_transitions(cur, flags)
    adopters = tr.where((F.col(PERIOD) == at) & (F.col("new_mask") != 0))
    age = parse_number("age")
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILE_TEXT_COLUMNS]
    values.append(F.struct(F.lit("age").alias("column_name"),
                           (F.floor(age / 10) * 10).cast("bigint").cast("string").alias("value")))
    values.append(F.struct(F.lit("renta").alias("column_name"),
                           (F.floor(F.col("renta") / INCOME_BAND) * INCOME_BAND).cast("bigint").cast("string").alias("value")))
    long = adopters.select(
        F.explode(mask_items(F.col("new_mask"), n)).alias("item_id"), F.array(*values).alias("vals")
    ).select("item_id", F.explode("vals").alias("v"))
    return long.groupBy(F.col("item_id").cast("int").alias("item_id"), F.col("v.column_name").alias("column_name"),
                        F.col("v.value").alias("value")).agg(F.count(F.lit(1)).alias("adopters"))


def adoption_by_province(cur: DataFrame, products: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Adoption rate per province and item over every month with a prior month.

    A province may hold a large share of rows; the per-province aggregate is
    combined map-side, so a hot province costs no more than a cold one."""
    tr = with_transitions(cur, flags).where(F.col("has_prev_month"))
    agg = tr.groupBy("nomprov").agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.sum(mask_bit(F.col("new_mask"), i)).cast("bigint").alias(f"a{i}") for i in range(len(flags))],
    )
    long = agg.select(
        "nomprov", "observations",
        F.posexplode(F.array(*[F.col(f"a{i}") for i in range(len(flags))])).alias("item_id", "adoptions"),
    )
    return long.join(F.broadcast(products.select("item_id", "product_name")), "item_id").select(
        "nomprov", F.col("item_id").cast("int"), "product_name", "observations", "adoptions",
        (F.col("adoptions") / F.col("observations")).cast("double").alias("rate"),
    )


def monthly_penetration(cur: DataFrame, products: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Share of current rows owning each product per month."""
    agg = cur.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col(f) == 1).alias(f"o{i}") for i, f in enumerate(flags)],
    )
    long = agg.select(
        parse_date(PERIOD).alias(PERIOD), "customers",
        F.posexplode(F.array(*[F.col(f"o{i}") for i in range(len(flags))])).alias("item_id", "owners"),
    )
    return long.join(F.broadcast(products.select("item_id", "product_name", "family")), "item_id").select(
        PERIOD, F.col("item_id").cast("int"), "product_name", "family", "customers",
        F.col("owners").cast("bigint"), (F.col("owners") / F.col("customers")).cast("double").alias("share"),
    )


def entry_cohorts(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster customers counted by the month they first appear in the panel."""
    first = raw.groupBy(KEY).agg(F.min(PERIOD).alias("first_seen"))
    ids = roster.select(KEY).distinct()
    cohorts = ids.join(first, KEY, "left").groupBy(parse_date("first_seen").alias("first_month")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return cohorts.select("first_month", "customers", (F.col("customers") / total).cast("double").alias("share"))


def history_coverage(raw: DataFrame) -> DataFrame:
    """Whether each customer has a row in every month from first appearance to
    the panel's last month."""
    per = raw.select(KEY, parse_date(PERIOD).alias("d")).groupBy(KEY).agg(
        F.min("d").alias("first_month"), F.count_distinct("d").cast("int").alias("months_present"),
    )
    end = raw.agg(F.max(PERIOD).alias("end")).select(parse_date("end").alias("end"))
    expected = (F.year("end") * 12 + F.month("end")) - (F.year("first_month") * 12 + F.month("first_month")) + 1
    return per.crossJoin(F.broadcast(end)).select(
        KEY, "first_month", "months_present", expected.cast("int").alias("expected"),
        (F.col("months_present") == expected).alias("complete"),
    )


def history_gaps(raw: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each customer's history.

    A customer's set of months is bounded by the panel's span, so collecting it
    per customer is safe at any number of customers."""
    t = F.year(parse_date(PERIOD)) * 12 + F.month(parse_date(PERIOD))
    per = raw.select(KEY, t.alias("t")).groupBy(KEY).agg(
        F.collect_set("t").alias("seen"), F.min("t").alias("lo"), F.max("t").alias("hi"),
    ).where(F.col("hi") - F.col("lo") >= 2)
    missing = F.array_except(F.sequence(F.col("lo") + 1, F.col("hi") - 1), F.col("seen"))
    return per.select(KEY, F.explode(missing).alias("t")).select(KEY, month_date(F.col("t")).alias("missing_month"))


def product_retention(cur: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Share of adoptions still held k months after taking the product up, per product.

    An adoption is at risk at k while the customer has rows in all months since and held
    the product up to then; a gap or the panel's end takes it out of the count without
    being a drop. A customer's history has one short entry per month of the panel."""
    entry = F.struct("t", "mask", "new_mask")
    history = with_transitions(cur, flags).groupBy(KEY).agg(F.array_sort(F.collect_list(entry)).alias("hist"), F.bit_or("new_mask").alias("_any"))
    starts = history.where("_any <> 0").select("hist", F.explode(F.filter("hist", lambda h: h["new_mask"] != 0)).alias("start"))
    # How the products taken up at the start fare in each month after it.
    begin = F.struct(F.col("start.t").alias("t"), F.col("start.new_mask").alias("held"),
                     F.array().cast("array<struct<month_held:int,held:bigint,kept:bigint>>").alias("months"))

    def step(state, h):
        held = F.when(h["t"] == state["t"] + 1, state["held"]).otherwise(F.lit(0).cast("bigint"))
        kept = held.bitwiseAND(h["mask"])
        month = F.struct((h["t"] - F.col("start.t")).cast("int").alias("month_held"), held.alias("held"), kept.alias("kept"))
        return F.struct(h["t"].alias("t"), kept.alias("held"),
                        F.when(held != 0, F.concat(state["months"], F.array(month))).otherwise(state["months"]).alias("months"))

    after = F.filter("hist", lambda h: h["t"] > F.col("start.t"))
    months = starts.select(F.inline(F.aggregate(after, begin, step, lambda state: state["months"])))
    patterns = months.groupBy("month_held", "held", "kept").agg(F.count("*").alias("c"))
    risks = patterns.select("month_held", "kept", "c", F.explode(mask_items(F.col("held"), len(flags))).alias("item_id")).groupBy(
        "item_id", "month_held").agg(
        F.sum("c").alias("at_risk"), F.sum(F.col("c") * (1 - mask_bit(F.col("kept"), F.col("item_id")))).alias("dropped"))
    # At most one row per product and month from here on.
    since = Window.partitionBy("item_id").orderBy("month_held")
    kept = F.collect_list(1 - F.col("dropped") / F.col("at_risk")).over(since)
    return risks.select("item_id", "month_held", "at_risk", "dropped",
                        F.aggregate(kept, F.lit(1.0), lambda a, b: a * b).alias("retained"))
