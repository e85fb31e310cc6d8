"""Streaming jobs: run the stream over everything available, then return the
maintained table. A rerun with the same output folder resumes from the
checkpoint and processes only new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.tables import table_path
from panelkit.session import fresh_output_dir
from panelkit.streaming import changes, upsert
from panelkit.streaming.source import panel_stream


def stream_panel_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The current panel table kept up to date from the extract stream."""
    out_dir = out_dir or fresh_output_dir(spark, "panel_upsert")
    stream = panel_stream(spark, table_path(data_dir, "panel_months"), max_files_per_trigger)
    upsert.start_upsert(stream, os.path.join(out_dir, "table"), os.path.join(out_dir, "checkpoint")).awaitTermination()
    return upsert.read_current(spark, os.path.join(out_dir, "table"))


def _run_changes(spark: SparkSession, data_dir: str, out_dir: str | None, max_files_per_trigger: int | None) -> str:
    out_dir = out_dir or fresh_output_dir(spark, "change_stream")
    stream = panel_stream(spark, table_path(data_dir, "panel_months"), max_files_per_trigger)
    changes.start_change_stream(stream, out_dir, os.path.join(out_dir, "checkpoint")).awaitTermination()
    return out_dir


def stream_change_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Added and dropped events maintained under late and restated loads."""
    return changes.read_events(spark, _run_changes(spark, data_dir, out_dir, max_files_per_trigger))


def stream_change_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly added and dropped counts maintained under late and restated loads."""
    return changes.read_counts(spark, _run_changes(spark, data_dir, out_dir, max_files_per_trigger))
