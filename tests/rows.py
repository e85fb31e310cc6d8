"""Builders of small, hand-made panel rows for tests."""

from __future__ import annotations

from datetime import datetime

from panelkit.catalog import FLAG_COLUMNS, PANEL_SCHEMA, ROSTER_SCHEMA


def snapshot(t: int) -> str:
    """Snapshot text of calendar month number t (2015-01 is 24181)."""
    return f"{(t - 1) // 12:04d}-{(t - 1) % 12 + 1:02d}-28"


def panel_rows(spark, rows: list[dict]):
    """A raw panel DataFrame; unspecified flags are 0, other fields null."""
    full = []
    for r in rows:
        base = {f.name: None for f in PANEL_SCHEMA.fields}
        base.update({f: 0 for f in FLAG_COLUMNS})
        base["ingested_at"] = datetime(2016, 7, 1)
        base.update(r)
        full.append(tuple(base[f.name] for f in PANEL_SCHEMA.fields))
    return spark.createDataFrame(full, PANEL_SCHEMA)


def roster_rows(spark, rows: list[dict]):
    full = []
    for r in rows:
        base = {f.name: None for f in ROSTER_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in ROSTER_SCHEMA.fields))
    return spark.createDataFrame(full, ROSTER_SCHEMA)
