"""How far the distributions of numeric features move from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresponse.operators.evaluation import score_bucket
from adresponse.operators.ranking import running_totals
from adresponse.sources.sinks import kept_table


def weekly_drift(rows: DataFrame, names: list[str]) -> DataFrame:
    """``(week_start, feature, n, drift)`` of ``rows(ts, features)`` for every
    calendar week but the first and every feature.

    ``drift`` is the largest gap between the cumulative distributions of the
    week and of the latest week before it that has rows: 0 for equal
    distributions, 1 where one lies wholly below the other. ``n`` counts the
    week's rows and ``names`` names the features by position. A NULL value
    counts in no share.
    """
    # An inner generator would also filter on the features, below their computation, which then runs many times for each row.
    weekly = rows.select(F.date_trunc("week", "ts").cast("date").alias("week"), F.posexplode_outer("features").alias("position", "value"))
    # Codes have few values, so this shrinks on the map side before anything is shuffled.
    counts = kept_table(weekly.where("value is not null").groupBy("week", "position", "value").agg(F.count(F.lit(1)).alias("n")), "feature_values")
    # Each week is compared with the one before it, and stands as that for the one after it.
    order = Window.partitionBy("position").orderBy("week")
    weeks = counts.groupBy("week", "position").agg(F.sum("n").alias("rows")).select(
        "*", F.lead("week").over(order).alias("next"), F.lag("rows").over(order).alias("rows_before"))
    compared = counts.join(weeks.select("week", "position", "next"), ["week", "position"]).select("position", "value", F.inline(F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next").alias("week_start"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))))
    steps = kept_table(compared.where("week_start is not null").groupBy("week_start", "position", "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")), "feature_steps")
    below = running_totals(steps, score_bucket(F.col("value")), [F.col("value")], {"now_below": "now", "before_below": "before"},
                           ["week_start", "position"])
    known = weeks.where("rows_before is not null").select(F.col("week").alias("week_start"), "position", "rows", "rows_before")
    gap = F.abs((F.col("now_below") + F.col("now")) / F.col("rows") - (F.col("before_below") + F.col("before")) / F.col("rows_before"))
    return below.join(known, ["week_start", "position"]).groupBy("week_start", "position").agg(
        F.any_value("rows").alias("n"), F.max(gap).alias("drift")).select(
        "week_start", F.element_at(F.array(*map(F.lit, names)), F.col("position") + 1).alias("feature"), "n", "drift")
