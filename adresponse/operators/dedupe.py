"""Latest version per impression.

Copies of an impression share ``impression_id``; the one with the latest
``received_at`` wins, and copies equal in both are identical. ``max_by`` is a
declarative aggregate, so each task first reduces its own copies (map-side
combine) and a hot impression id never sends all its copies to one reducer.
Most impressions have one copy. Their rows pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.operators.sampling import with_possible_copies


def latest_by(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``. ``df`` is read
    more than once."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    marked = with_possible_copies(df, [key])
    latest = (marked.where("_repeated").groupBy(key)
              .agg(F.max_by(packed, order).alias("_row"))
              .select(key, *[F.col("_row")[c].alias(c) for c in others]))
    return marked.where("NOT _repeated").select(key, *others).unionByName(latest)


def latest_versions(df: DataFrame, key: str = "impression_id", version: str = "received_at") -> DataFrame:
    """Deduplicate copies and revisions: the latest ``version`` per ``key``.

    Rows of equal key and version are identical copies, so which of them stays
    makes no difference. The struct lets a NULL version sort below all others.
    """
    return latest_by(df, key, F.struct(version)).select(*df.columns)
