"""The raw panel as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.catalog import PANEL_SCHEMA


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def panel_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the extract files at ``path`` (a folder of Parquet files, or a
    single Parquet file, watched through its folder) with the explicit schema."""
    reader = spark.readStream.schema(PANEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
