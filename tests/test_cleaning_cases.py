"""Hand-worked cases of the repair rules, including odd rows."""

from __future__ import annotations

import random
import statistics
from panelkit.sources.tables import current_panel
from tests.rows import panel_rows


def _by_id(df, col):
    return {r["ncodpers"]: r[col] for r in df.collect()}


def test_current_panel_keeps_latest_load(spark):
    from datetime import datetime

    df = panel_rows(spark, [
        {"ncodpers": 1, "fecha_dato": "2015-06-28", "ingested_at": datetime(2015, 6, 30), "ind_cco_fin_ult1": 0},
        {"ncodpers": 1, "fecha_dato": "2015-06-28", "ingested_at": datetime(2015, 8, 1), "ind_cco_fin_ult1": 1},
        {"ncodpers": 1, "fecha_dato": "2015-06-28", "ingested_at": datetime(2015, 8, 1), "ind_cco_fin_ult1": 1},
        {"ncodpers": 1, "fecha_dato": "2015-07-28", "ingested_at": datetime(2015, 7, 30), "ind_cco_fin_ult1": 0},
    ])
    rows = current_panel(df).collect()
    assert sorted((r["fecha_dato"], r["ind_cco_fin_ult1"]) for r in rows) == [("2015-06-28", 1), ("2015-07-28", 0)]
