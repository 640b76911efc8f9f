"""Session helpers: shared scratch folders and a session builder for scripts.

Jobs that cut lineage or write result tables need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; the library reads that
setting from the session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir``. Only when the session names none
    is a ``checkpoints`` folder under the session's table warehouse used, which
    the cluster also configures as shared storage.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            conf = f"{warehouse.rstrip('/')}/checkpoints"
        sc.setCheckpointDir(conf)
        path = sc.getCheckpointDir()
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/adresponse/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Where a job writes table ``name``: under ``output_dir`` when given,
    else in a new folder under the shared checkpoint folder."""
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    return scratch_path(spark, name)


def build_session(master: str = "local[*]", app_name: str = "adresponse",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI).

    ``checkpoint_dir`` is applied only when the session does not name one yet.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
