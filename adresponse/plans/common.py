"""Inputs shared by the jobs: impressions, taxonomy, user index, encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import ALL_FEATURES, MODEL_FEATURES
from adresponse.functions.interests import keywords_by_category
from adresponse.operators import features as feat
from adresponse.operators.ranking import apply_user_index, index_users
from adresponse.operators.validation import valid_rows
from adresponse.sources.sinks import kept_table
from adresponse.sources.tables import read_impressions, read_table


def taxonomy(spark: SparkSession, data_dir: str) -> Column:
    """The interest keyword taxonomy of a data folder, as one value."""
    return keywords_by_category(read_table(spark, data_dir, "interest_keywords"))


def encoded_impressions(spark: SparkSession, data_dir: str, only_valid: bool = False,
                        keep: list[str] | None = None, features: list[str] = ALL_FEATURES,
                        impressions: DataFrame | None = None) -> DataFrame:
    """Impressions (by default the whole table, else ``impressions``) with
    their codes; the user index is always fitted on all impression rows."""
    all_rows = read_impressions(spark, data_dir)
    imp = impressions if impressions is not None else all_rows
    rows = valid_rows(imp) if only_valid else imp
    keep = keep if keep is not None else ["impression_id", "received_at"]
    return encoded_with_users(rows, all_rows, taxonomy(spark, data_dir), keep, features)


def encoded_with_users(rows: DataFrame, all_rows: DataFrame, keywords: Column, keep: list[str], features: list[str]) -> DataFrame:
    """The codes of ``rows`` with the user index of ``all_rows``. The other
    fields are encoded first, so that codes and not texts go through the join."""
    if "user" not in features:
        return feat.encode_features(rows, keywords, keep=keep, features=features)
    coded = feat.encode_features(rows.withColumn("_user", F.col("user")), keywords, keep=[*keep, "_user"],
                                 features=[f for f in features if f != "user"])
    indexed = apply_user_index(coded, kept_table(index_users(all_rows), "user_index"), user_col="_user", out_col="_user_code")
    return indexed.select(*keep, *[F.col("_user_code").cast("int").alias("user") if f == "user" else f for f in features], "label")


def assembled(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid impressions as ``keep..., features, label``."""
    enc = encoded_impressions(spark, data_dir, only_valid=True, keep=keep, features=MODEL_FEATURES)
    return feat.assemble_features(enc, keep=keep)

