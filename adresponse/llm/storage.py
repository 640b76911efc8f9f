"""Intermediate tables in the session's shared folder.

A written table cuts the lineage of a long job: when an executor is lost,
later steps read the table again instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adresponse.session import scratch_path


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
