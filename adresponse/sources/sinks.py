"""Result sinks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from adresponse.session import scratch_path

PREDICTION_SCHEMA = "label boolean, prediction boolean"


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``path``, a new folder, as CSV parts of ``label,prediction`` (booleans,
    with a header line). ``single_file`` gathers one part, only for small
    outputs; by default every task writes its own part in parallel."""
    out = df.select("label", "prediction")
    if single_file:
        out = out.repartition(1)
    out.write.option("header", "true").csv(path)


def publish_predictions_csv(df: DataFrame, path: str) -> None:
    """Write predictions as a new release under ``path``, which may hold earlier
    ones. ``published_predictions`` shows the new release from the moment it is
    complete, and the one before until then. Nothing is removed."""
    now = dt.datetime.now(dt.timezone.utc)
    write_predictions_csv(df, f"{path.rstrip('/')}/release={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def published_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete release of the predictions under ``path``."""
    jvm = spark.sparkContext._jvm
    complete = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/release=*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    releases = sorted(str(f.getPath().getParent()) for f in found or [])
    if not releases:
        raise FileNotFoundError(f"no complete release of predictions under {path}")
    return spark.read.schema(PREDICTION_SCHEMA).option("header", "true").csv(releases[-1])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to ``path``, a new folder."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder, for plans that read
    it several times and would otherwise compute it each time."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
