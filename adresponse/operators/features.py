"""Feature tables: the 37 coded features, the pruned 25, and the model vector.

All codes are computed in one projection over the impressions (the per-field
encoders of ``functions.encoders``); the only join is the one that attaches the
user index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.constants import ALL_FEATURES, MODEL_FEATURES
from adresponse.functions import encoders as E
from adresponse.functions.interests import interest_flags, with_interest_categories


def code_columns(corrected_type: bool = False) -> dict[str, Column]:
    """Code expressions of every feature except ``user`` (which needs the
    user index), keyed by feature name, over impressions with their interest
    categories."""
    cols = {
        "appOrSite": E.app_or_site_code("appOrSite"),
        "networkLocation": E.network_location_code("network"),
        "os": E.os_code("os"),
        "exchange": E.exchange_code("exchange"),
        "media": E.media_code("media"),
        "bidfloor": E.bid_floor_value("bidfloor"),
        "publisher": E.publisher_code("publisher"),
    }
    for k, flag in enumerate(interest_flags(), start=1):
        cols[f"i{k}"] = flag
    cols["size"] = E.size_code("size")
    cols["city"] = E.city_code("city")
    cols["type"] = E.type_code("type", corrected=corrected_type)
    return cols


# Codes that are NULL exactly when the encoding rejects the input value.
REJECTING = ["appOrSite", "exchange", "publisher", "user", "size"]


def encode_features(df: DataFrame, taxonomy: Column, user_code: str = "user_code",
                    keep: list[str] | None = None, features: list[str] = ALL_FEATURES,
                    corrected_type: bool = False, on_invalid: str = "null") -> DataFrame:
    """Project ``keep`` columns, the requested feature codes and the numeric
    label. ``user_code`` names a column that already holds the user index.

    ``on_invalid`` decides what a rejected value does: ``'null'`` leaves a
    NULL code, ``'drop'`` removes the row, ``'error'`` fails the job."""
    if on_invalid not in ("null", "drop", "error"):
        raise ValueError(f"on_invalid must be null, drop or error, not {on_invalid!r}")
    keep = keep if keep is not None else ["impression_id", "received_at"]
    codes = code_columns(corrected_type=corrected_type)
    cols = {}
    for f in features:
        cols[f] = F.col(user_code).cast("int") if f == "user" else codes[f]
    cols["label"] = E.label_value("label")
    checked = [f for f in REJECTING if f in features] + ["label"]
    if on_invalid == "error":
        for f in checked:
            cols[f] = F.coalesce(cols[f], F.raise_error(F.lit(f"invalid {f} value")).cast(
                "double" if f == "label" else "int"))
    out = with_interest_categories(df, taxonomy).select(*keep, *[cols[f].alias(f) for f in features], cols["label"].alias("label"))
    if on_invalid == "drop":
        ok = F.lit(True)
        for f in checked:
            ok = ok & F.col(f).isNotNull()
        out = out.where(ok)
    return out


def prune_features(encoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the 25 model features (in vector order) and the label."""
    keep = keep if keep is not None else ["impression_id", "received_at"]
    return encoded.select(*keep, *MODEL_FEATURES, "label")


def features_vector(features: list[str] = MODEL_FEATURES) -> Column:
    """The features as one ``array<double>`` in the given order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble_features(encoded: DataFrame, keep: list[str] | None = None,
                      features: list[str] = MODEL_FEATURES) -> DataFrame:
    keep = keep if keep is not None else ["impression_id", "received_at"]
    return encoded.select(*keep, features_vector(features).alias("features"), "label")


def join_feature_blocks(blocks: list[DataFrame], key: str = "impression_id") -> DataFrame:
    """Put feature blocks side by side with inner equi-joins on ``key``.

    Blocks keyed by the same column are each hash-partitioned on it once; the
    joins then reuse that partitioning instead of re-shuffling per join.
    """
    if not blocks:
        raise ValueError("no feature blocks")
    out = blocks[0]
    for b in blocks[1:]:
        out = out.join(b, key, "inner")
    return out


def select_by_position(df: DataFrame, n: int, skip_first: bool = False) -> DataFrame:
    """The first ``n`` columns by position (``skip_first`` drops column 0, as a
    1-based selection that names index 0 would)."""
    cols = df.columns[1:n] if skip_first else df.columns[:n]
    return df.select(*cols)
