"""Adoption recommendations, rankings, households and retention: laws and worked examples on made-up rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from panelkit.catalog import FLAG_COLUMNS
from panelkit.operators import adoption
from panelkit.sources.tables import current_panel
from tests.rows import panel_rows, snapshot

T0 = 24181  # January 2015
A, B, C = FLAG_COLUMNS[:3]


def months(customer, start, **flags):
    """One row a month from ``start``, each flag's values given month by month."""
    length = len(next(iter(flags.values())))
    return [{"ncodpers": customer, "fecha_dato": snapshot(start + k), **{f: v[k] for f, v in flags.items()}} for k in range(length)]


def test_retention_counts_two_adoptions_and_no_drop_across_a_gap(spark):
    rows = months(1, T0, **{A: [0, 1, 1, 0, 1, 1]})
    got = adoption.product_retention(current_panel(panel_rows(spark, rows))).orderBy("month_held").collect()
    assert [(r.month_held, r.at_risk, r.dropped, r.retained) for r in got] == [(1, 2, 0, 1.0), (2, 1, 1, 0.0)]
    gap = months(1, T0, **{A: [0, 1]}) + months(1, T0 + 3, **{A: [0]})
    assert adoption.product_retention(current_panel(panel_rows(spark, gap))).count() == 0
