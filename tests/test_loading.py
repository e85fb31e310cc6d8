"""Loading, sampling and approximate profiles: round trips and laws."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from panelkit.operators import profiling
from panelkit.plans.inputs import panel, raw_panel


def test_approximate_profiles_are_close(spark, medium_dir):
    cur = panel(spark, medium_dir)
    exact = {r["nomprov"]: r for r in profiling.province_income_median(cur).collect()}
    vals = {}
    for r in cur.select("nomprov", "renta").where("renta IS NOT NULL").collect():
        vals.setdefault(r["nomprov"], []).append(r["renta"])
    for r in profiling.approx_province_income_median(cur).collect():
        assert r["n"] == exact[r["nomprov"]]["n"]
        if r["n"] == 0:
            assert r["renta_median"] is None
            continue
        ordered = sorted(vals[r["nomprov"]])
        target, slack = math.ceil(r["n"] / 2), math.ceil(0.01 * r["n"])
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r["renta_median"]]
        assert ranks and min(abs(k - target) for k in ranks) <= slack
    raw = raw_panel(spark, medium_dir)
    exact_counts = {r[0]: r[1] for r in raw.groupBy("fecha_dato").agg(F.countDistinct("ncodpers")).collect()}
    for r in profiling.approx_monthly_customers(raw).collect():
        true = exact_counts[r["fecha_dato"].strftime("%Y-%m-%d")]
        assert abs(r["customers"] - true) <= 0.05 * true
    deciles = profiling.approx_income_quantiles(cur).collect()
    by_month = {}
    for r in deciles:
        by_month.setdefault(r["fecha_dato"], []).append((r["q"], r["renta"]))
    for qs in by_month.values():
        qs.sort()
        assert [q for q, _ in qs] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
        assert all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))
