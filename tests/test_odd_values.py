"""Worked examples with values that once gave wrong results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from panelkit.operators import adoption, profiling
from panelkit.plans import changes, cleaning
from tests.rows import panel_rows


def test_month_without_income_keeps_its_quantiles(spark):
    cur = panel_rows(spark, [{"ncodpers": 1, "fecha_dato": "2015-01-28"},
                             {"ncodpers": 1, "fecha_dato": "2015-02-28", "renta": 5.0}])
    got = profiling.approx_income_quantiles(cur, [0.1, 0.5]).collect()
    assert sorted((r.fecha_dato.month, r.q, r.renta) for r in got if r.renta) == [(2, 0.1, 5.0), (2, 0.5, 5.0)]
    assert sorted(r.q for r in got if r.renta is None) == [0.1, 0.5]


def test_lift_of_a_pair(spark):
    a, b = "ind_ahor_fin_ult1", "ind_aval_fin_ult1"
    rows = [{"ncodpers": c, "fecha_dato": "2015-01-28"} for c in range(4)]
    rows += [{"ncodpers": c, "fecha_dato": "2015-02-28", a: int(c < 3), b: int(c in (0, 3))} for c in range(4)]
    (row,) = adoption.co_adoption(panel_rows(spark, rows)).collect()
    assert (row.both, row.n_a, row.n_b, row.support, row.lift) == (1, 3, 2, 0.25, 4 / 6)


def test_written_tables_equal_the_results(spark, small_dir):
    for job, name in ((changes.change_events, "events"), (cleaning.clean_panel, "panel")):
        path = os.path.join(tempfile.mkdtemp(prefix="panelkit-tables-"), name)
        result = job(spark, small_dir, path)
        stored = spark.read.parquet(path).select(result.columns)
        assert stored.count() == result.count() > 0
        assert stored.withColumn("fecha_dato", F.to_date("fecha_dato")).exceptAll(result).count() == 0


def test_repaired_events_are_the_events_with_attributes(spark, small_dir):
    events = changes.change_events(spark, small_dir)
    repaired = changes.repaired_change_events(spark, small_dir)
    key = ["ncodpers", "fecha_dato", "variable", "value"]
    assert repaired.count() == events.count() > 0
    assert repaired.select(key).exceptAll(events.select(key)).count() == 0
    assert repaired.where("age is null or renta is null or antiguedad is null").count() == 0
