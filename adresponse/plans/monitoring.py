"""Jobs that watch and enrich the model's inputs over time.

* ``user_history_features``: what was known of an impression's user at its time.
* ``feature_drift_weekly``: how far feature distributions move between weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adresponse.constants import MODEL_FEATURES
from adresponse.operators.dedupe import latest_versions
from adresponse.operators.drift import weekly_drift
from adresponse.operators.history import user_history
from adresponse.plans.common import assembled
from adresponse.session import output_path
from adresponse.sources.sinks import write_table
from adresponse.sources.tables import read_impressions


def user_history_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return, for the latest version of each impression, its user's
    earlier impressions, earlier clicks and last contact as known at its event
    time. A click that was reported late counts only from then on."""
    rows = read_impressions(spark, data_dir)
    path = output_path(spark, output_dir, "user_history")
    asked = latest_versions(rows.select("impression_id", "ts", "received_at", "user"))
    write_table(user_history(asked, rows), path)
    return spark.read.parquet(path)


def feature_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar week and model feature of the valid impressions, how far
    its distribution has moved since the week before."""
    return weekly_drift(assembled(spark, data_dir, keep=["ts"]), MODEL_FEATURES)
