"""Row validity: which impressions the feature encoders reject.

A row is invalid when a field the model needs cannot be encoded. The rules are
plain predicates, so ``valid_rows`` is a filter Catalyst can push into the scan
(``exchange``, ``user`` and ``label`` NULL tests and the ``appOrSite`` IN list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.functions.encoders import publisher_code


def _rules() -> list[tuple[str, Column]]:
    size = F.col("size")
    return [  # field name, "fails" predicate; names in ascending order
        ("appOrSite", F.coalesce(~F.col("appOrSite").isin("app", "site"), F.lit(True))),
        ("exchange", F.col("exchange").isNull()),
        ("label", F.col("label").isNull()),
        ("publisher", publisher_code("publisher").isNull()),
        ("size", F.coalesce((F.size(size) == 2) & (F.get(size, 0).isNull() | F.get(size, 1).isNull()),
                            F.lit(False))),
        ("user", F.col("user").isNull()),
    ]


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail early when ``df`` lacks a column. Spark resolves an unknown
    ``user`` to the ``current_user()`` function instead of failing, which
    would silently index the session user."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}")


VALIDATED_COLUMNS = ["appOrSite", "exchange", "label", "publisher", "size", "user"]


def is_valid() -> Column:
    """True for rows that every encoder accepts."""
    cond = F.lit(True)
    for _, fails in _rules():
        cond = cond & ~fails
    return cond


def invalid_reasons() -> Column:
    """Sorted array of the names of the fields that fail, empty when valid."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(fails, F.lit(name)) for name, fails in _rules()])))


def valid_rows(df: DataFrame) -> DataFrame:
    require_columns(df, VALIDATED_COLUMNS, "impressions")
    return df.where(is_valid())


def quarantined_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows failing at least one rule, with ``reasons``."""
    keep = keep or ["impression_id", "received_at"]
    require_columns(df, VALIDATED_COLUMNS + keep, "impressions")
    return (df.where(~is_valid())
            .select(*keep, invalid_reasons().alias("reasons")))
