"""Parquet tables of a data folder.

A data folder holds one Parquet file or folder per table: ``impressions``,
``impression_json``, ``interest_keywords`` and ``score_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression table."""
    return read_table(spark, data_dir, "impressions")
