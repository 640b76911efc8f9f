"""Class filters, sampling, rebalancing and splits of the impression table.

Random jobs key their draws on the impression, its arrival and the number of
the copy, so a fixed seed picks the same rows however the table is stored, and
repeated rows are drawn independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import IMPRESSION_COLUMNS
from adresponse.operators import sampling as S
from adresponse.sources.tables import read_impressions

KEY = ["impression_id", "received_at"]


def filter_by_label(spark: SparkSession, data_dir: str, value: bool = True):
    """Impressions of one class (clicks by default)."""
    return S.filter_by_label(read_impressions(spark, data_dir), value)


def sample_rows(spark, data_dir, fraction: float = 0.035, seed: int = 0):
    """Bernoulli sample of impression rows."""
    imp = S.with_copy_number(read_impressions(spark, data_dir))
    return S.sample_rows(imp, fraction, seed).select(*IMPRESSION_COLUMNS)


def rebalance_classes(spark, data_dir, negative_fraction: float = 0.035, seed: int = 0):
    """All clicks and a random share of non-clicks."""
    imp = S.with_copy_number(read_impressions(spark, data_dir))
    return S.rebalance_classes(imp, negative_fraction, seed).select(*IMPRESSION_COLUMNS)


def random_split(spark, data_dir, seed: int = 0, train_weight: float = 0.8):
    """Each impression row's part, 'train' or 'test'."""
    imp = S.with_copy_number(read_impressions(spark, data_dir))
    return imp.select(*KEY, S.split_part(seed, train_weight).alias("part"))


def split_counts(spark, data_dir, seed: int = 0, train_weight: float = 0.8):
    """Sizes of the whole table and of both parts of a random split."""
    parts = random_split(spark, data_dir, seed, train_weight)
    return parts.agg(F.count(F.lit(1)).alias("n_total"),
                     F.count_if(F.col("part") == "train").alias("n_train"),
                     F.count_if(F.col("part") == "test").alias("n_test")).select(
        *[F.col(c).cast("long") for c in ["n_total", "n_train", "n_test"]])


def split_by_arrival(impressions: DataFrame, n_train: int, n_test: int) -> DataFrame:
    """The first ``n_train`` and the next ``n_test`` rows by (received_at,
    impression_id)."""
    return S.ordered_split(impressions, [F.col("received_at"), F.col("impression_id")],
                           F.date_trunc("minute", "received_at"), n_train, n_test)


def parts_by_arrival(impressions: DataFrame, n_train: int, n_test: int) -> DataFrame:
    """The rows of ``split_by_arrival`` with their part, but without numbers."""
    return S.ordered_parts(impressions, [F.col("received_at"), F.col("impression_id")],
                           F.date_trunc("minute", "received_at"), n_train, n_test)


def ordered_split(spark, data_dir, n_train: int = 500_000, n_test: int = 500_000):
    """Rows numbered by (received_at, impression_id): the first ``n_train``
    train, the next ``n_test`` test."""
    out = split_by_arrival(read_impressions(spark, data_dir).select(*KEY), n_train, n_test)
    return out.select("row_number", *KEY, "part")


ORDERED_SPLIT_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY received_at, impression_id) AS BIGINT) AS row_number,
         impression_id, received_at,
         CASE WHEN row_number() OVER (ORDER BY received_at, impression_id) <= 500000 THEN 'train' ELSE 'test' END AS part
  FROM impressions)
WHERE row_number <= 1000000
"""

CLICK_ROWS_SQL = "SELECT * FROM impressions WHERE label = true"
