"""Streams over extracts that arrive in pieces, out of order, with restarts,
must end in the same tables as the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from panelkit.operators import changes
from panelkit.plans import streams
from panelkit.plans.inputs import panel, raw_panel
from panelkit.sources.tables import with_period_date
from panelkit.streaming import changes as change_tables
from panelkit.streaming import upsert
from tests.rows import panel_rows


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_survive_restarts_and_disorder(spark, small_dir):
    raw = raw_panel(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="panelkit-stream-")
    data_dir = os.path.join(scratch, "data")
    target = os.path.join(data_dir, "panel_months.parquet")
    piece = F.pmod(F.xxhash64("ncodpers", "fecha_dato", "ingested_at"), F.lit(4))
    for k in (3, 2):
        raw.where(piece == k).write.mode("append").parquet(target)
    out = {name: os.path.join(scratch, name) for name in ("upsert", "events", "counts")}
    streams.stream_panel_upsert(spark, data_dir, out["upsert"], max_files_per_trigger=1)
    streams.stream_change_events(spark, data_dir, out["events"], max_files_per_trigger=1)
    for k in (1, 0):
        raw.where(piece == k).write.mode("append").parquet(target)
    table = streams.stream_panel_upsert(spark, data_dir, out["upsert"], max_files_per_trigger=1)
    events = streams.stream_change_events(spark, data_dir, out["events"], max_files_per_trigger=1)
    counts = streams.stream_change_counts(spark, data_dir, out["counts"], max_files_per_trigger=2)

    stored = spark.read.parquet(os.path.join(out["upsert"], "table"))
    assert stored.count() == stored.select("ncodpers", "fecha_dato").distinct().count() == table.count()
    current = with_period_date(panel(spark, small_dir))
    _same(table, current.select(*table.columns))
    _same(events, changes.change_events(panel(spark, small_dir)).drop("month_id", "month_next_id"))
    _same(counts, changes.monthly_change_counts(panel(spark, small_dir)))


def test_folder_named_by_uri_streams_the_same_rows(spark, small_dir):
    data_dir = tempfile.mkdtemp(prefix="panelkit-stream-")
    raw_panel(spark, small_dir).limit(500).write.parquet(os.path.join(data_dir, "panel_months.parquet"))
    _same(streams.stream_panel_upsert(spark, f"file://{data_dir}"), streams.stream_panel_upsert(spark, data_dir))


def test_interrupted_merge_is_finished_by_the_same_batch(spark, small_dir):
    raw = raw_panel(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="panelkit-merge-")
    table, merged = os.path.join(scratch, "table"), os.path.join(scratch, "merged")
    early, late = raw.where("ncodpers % 3 = 0"), raw.where("ncodpers % 3 <> 0 or fecha_dato < '2015-04-01'")
    upsert.merge_batch(early, 0, table, merged)
    upsert.merge_batch(late, 1, table, merged)
    # As if the second batch had been stopped while it replaced partitions: one is gone.
    first = spark.read.parquet(table).select("fecha_dato", "bucket").first()
    shutil.rmtree(os.path.join(table, f"fecha_dato={first[0]}", f"bucket={first[1]}"))
    upsert.merge_batch(late, 1, table, merged)
    current = with_period_date(panel(spark, small_dir))
    _same(upsert.read_current(spark, table).select(*current.columns), current)


def test_late_load_revises_events_and_a_repeated_batch_counts_once(spark):
    # Made-up history: the second batch restates May, so that April's product is kept and June's drop is the only change.
    out, flag = tempfile.mkdtemp(prefix="panelkit-changes-"), "ind_cco_fin_ult1"
    first = panel_rows(spark, [{"ncodpers": 1, "fecha_dato": f"2015-0{m}-28", flag: v, "ingested_at": datetime(2015, 7, 1)}
                               for m, v in ((4, 1), (5, 0), (6, 0))])
    late = panel_rows(spark, [{"ncodpers": 1, "fecha_dato": "2015-05-28", flag: 1, "ingested_at": datetime(2015, 8, 1)}])
    for number, batch in enumerate((first, late, late)):
        change_tables.merge_changes(change_tables.narrow_loads(batch), min(number, 1), out)
        events = [(str(r.fecha_dato), r.variable, r.value) for r in change_tables.read_events(spark, out).collect()]
        assert events == [(f"2015-0{5 if number == 0 else 6}-28", flag, "Dropped")]
        counts = change_tables.read_counts(spark, out)
        assert counts.count() == 3 * 24
        assert [(str(r.fecha_dato), r.variable, r.dropped) for r in counts.where("added <> 0 or dropped <> 0").collect()] == [
            (events[0][0], flag, 1)]


def test_first_batch_of_an_upsert_is_written_once(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="panelkit-merge-")
    table, merged = os.path.join(scratch, "table"), os.path.join(scratch, "merged")
    upsert.merge_batch(raw_panel(spark, small_dir), 0, table, merged)
    assert not os.path.exists(merged)
    assert upsert.read_current(spark, table).count() == panel(spark, small_dir).count()
