"""CSV round trips keep text spellings and types."""

from __future__ import annotations

import os
import tempfile

from panelkit.catalog import PANEL_SCHEMA
from panelkit.plans.inputs import raw_panel, roster
from panelkit.sources import files


def test_panel_csv_round_trip_keeps_text(spark, small_dir):
    raw = raw_panel(spark, small_dir).drop("ingested_at")
    path = os.path.join(tempfile.mkdtemp(prefix="panelkit-csv-"), "panel.csv")
    raw.write.csv(path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = files.read_panel_csv(spark, path)
    assert back.columns == raw.columns
    types = dict(back.dtypes)
    assert types["age"] == "string" and types["ncodpers"] == "bigint" and types["renta"] == "double"
    assert types["ind_cco_fin_ult1"] == "int"
    padded = {r[0] for r in raw.select("age").distinct().collect()}
    assert {r[0] for r in back.select("age").distinct().collect()} == padded
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert files.read_csv(spark, path).count() == raw.count()
    assert [f.name for f in PANEL_SCHEMA.fields][:-1] == back.columns


def test_roster_ids_only(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="panelkit-csv-"), "roster.csv")
    roster(spark, small_dir).write.csv(path, header=True)
    ids = files.read_roster_ids(spark, path)
    assert ids.columns == ["ncodpers"] and ids.count() == roster(spark, small_dir).count()
