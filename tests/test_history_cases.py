"""Hand-worked cases of calendar lags, flanks, changes and households."""

from __future__ import annotations

from panelkit.catalog import FLAG_COLUMNS
from panelkit.operators import adoption, changes
from panelkit.sources.tables import current_panel
from tests.rows import panel_rows, snapshot

T0 = 24181  # January 2015
FLAG = FLAG_COLUMNS[2]


def _history(spark, months, values, customer=1):
    return panel_rows(spark, [{"ncodpers": customer, "fecha_dato": snapshot(T0 + m - 1), FLAG: v}
                              for m, v in zip(months, values)])


def test_new_products_across_a_gap(spark):
    cur = current_panel(_history(spark, [1, 2, 4, 5], [1, 0, 1, 1]))
    got = sorted((r["fecha_dato"].month, r["new"]) for r in adoption.new_products(cur).where("item_id = 2").collect())
    assert [v for _, v in got] == [None, 0, None, 0]


def test_changes_span_gaps_and_balance(spark):
    cur = current_panel(_history(spark, [1, 2, 4, 5], [1, 0, 1, 1]))
    ev = changes.change_events(cur).collect()
    assert sorted((r["fecha_dato"].month, r["value"]) for r in ev) == [(2, "Dropped"), (4, "Added")]
    added = sum(r["value"] == "Added" for r in ev)
    dropped = sum(r["value"] == "Dropped" for r in ev)
    assert added - dropped == 1 - 1
    assert {(r["month_id"], r["month_next_id"]) for r in ev} == {(2, 3), (3, 4)}


def test_prerequisite_counterexample_breaks_rule(spark):
    a, b = FLAG_COLUMNS[0], FLAG_COLUMNS[1]
    rows = [{"ncodpers": 1, "fecha_dato": snapshot(T0), a: 1, b: 0},
            {"ncodpers": 1, "fecha_dato": snapshot(T0 + 1), a: 1, b: 1}]
    rule = adoption.prerequisite_rules(current_panel(panel_rows(spark, rows))).where("item_a = 0 AND item_b = 1").first()
    assert rule["is_rule"]
    rows += [{"ncodpers": 2, "fecha_dato": snapshot(T0), a: 0, b: 0},
             {"ncodpers": 2, "fecha_dato": snapshot(T0 + 1), a: 0, b: 1}]
    rule = adoption.prerequisite_rules(current_panel(panel_rows(spark, rows))).where("item_a = 0 AND item_b = 1").first()
    assert not rule["is_rule"] and rule["violations"] == 1
