"""Spark session defaults and the shared folder for materialised tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for materialised tables: the session's checkpoint directory.

    Jobs write intermediate and published tables below it so that lost executors
    can be recovered from files every node reaches.  A cluster must configure it
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); a session that
    runs on this machine alone gets a fresh temporary folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[[^-]*\])?", context.master):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a directory every executor can reach")
        folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared directory for one written table."""
    return f"{shared_dir(spark)}/ledgerflow/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Checkpoint ``df`` eagerly into the session's checkpoint directory and return it.

    Used where a plan reads one intermediate result from several branches: it is
    computed once, executors lost later recover it from the checkpoint files, and
    the optimizer cannot push branch-specific filters into (and so re-run) it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
