"""Session-level settings the jobs read: the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MODEL_RECORD = "source string, path string, saved_at bigint"
_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    the setting gets a folder of its own; on a cluster the setting must be
    present, as a machine-local folder is not shared.
    """
    path = spark.conf.get(CHECKPOINT_SETTING, None) or _LOCAL_DIRS.get(id(spark))
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so its own folder is shared.
        path = _LOCAL_DIRS[id(spark)] = tempfile.mkdtemp(prefix="panelkit-shared-")
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach "
            "(the jobs write models, checkpoints and output tables there)"
        )
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def record_model(spark: SparkSession, kind: str, source: str, path: str) -> None:
    """Notes in the shared folder that ``path`` holds a model of ``kind`` trained on the tables in ``source``."""
    row = spark.createDataFrame([(source, path, time.time_ns())], MODEL_RECORD).coalesce(1)
    row.write.mode("append").parquet(os.path.join(shared_dir(spark), "models", kind))


def latest_model(spark: SparkSession, kind: str, source: str) -> str | None:
    """Where the latest recorded model of ``kind`` for ``source`` is saved, or None."""
    try:
        records = spark.read.schema(MODEL_RECORD).parquet(os.path.join(shared_dir(spark), "models", kind))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.where(F.col("source") == source).agg(F.max_by("path", "saved_at")).first()[0]


def materialize(spark: SparkSession, df, name: str = "table"):
    """Writes ``df`` once as a Parquet table in a new folder under the shared
    folder and returns a DataFrame reading it, cutting the lineage.

    Used where many statistics are taken from the same expensive input (the
    deduplicated panel): its shuffle then runs once instead of once per
    statistic, each statistic reads only the columns it needs, and the files
    survive the loss of any executor."""
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
