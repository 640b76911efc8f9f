"""What was known of a key at a moment, without looking ahead.

Facts become known when they are received, which may be long after they
happened. Questions and facts are laid on one time line per user, and running
totals along it answer all questions at once. A user with very many rows is cut
into hours, so it never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresponse.operators.ranking import running_totals
from adresponse.operators.validation import require_columns
from adresponse.sources.sinks import kept_table

#: A user with fewer facts suits one task.
BUSY = 100_000

LATEST = "struct<ts: timestamp_ntz, impression_id: bigint>"


def _outdone(facts: DataFrame) -> DataFrame:
    """``facts`` with ``second``: the older of each fact and the latest one
    before it, unless both are of one impression. The latest ``second`` so far
    is the latest fact that is not of the impression with the latest of all."""
    known = running_totals(facts, F.date_trunc("hour", "at"), [F.col("at")], {}, ["user"], {"before": "latest"})
    other = F.col("before.impression_id") != F.col("latest.impression_id")
    return known.withColumn("second", F.when(other, F.least("before", "latest"))).drop("before")


def user_history(asked: DataFrame, rows: DataFrame, busy: int = BUSY) -> DataFrame:
    """``(impression_id, prior_impressions, prior_clicks, last_ts)`` for each
    row of ``asked(impression_id, ts, user)``, one per impression.

    Known at ``ts`` are the ``rows`` of the same user that were received before,
    other than those of the impression itself: the number of their impressions,
    how many of these had a click reported, and their latest event time. A NULL
    user has no history, and all three are NULL. Only users with ``busy`` facts
    or more are cut into hours.
    """
    require_columns(asked, ["impression_id", "ts", "user"], "questions")
    require_columns(rows, ["impression_id", "ts", "received_at", "user", "label"], "impressions")
    clicked = F.when(F.col("label"), F.col("received_at"))
    # Repeated rows shrink to one per impression and event time on the map side.
    facts = (rows.where(F.col("user").isNotNull()).groupBy("user", "impression_id", "ts")
             .agg(F.min("received_at").alias("at"), F.min(clicked).alias("clicked_at")))
    of_impression = Window.partitionBy("user", "impression_id")
    order = of_impression.orderBy(F.col("at").asc_nulls_last(), "ts")
    facts = kept_table(facts.select("user", "impression_id", "ts", "at", F.min("clicked_at").over(of_impression).alias("clicked_at"),
                                    (F.row_number().over(order) == 1).alias("first")), "user_facts")
    firsts = facts.where("first")
    # An impression counts from its first fact on, and its click mostly does so too.
    at_once = F.col("first") & F.coalesce(F.col("clicked_at") == F.col("at"), F.lit(False))
    later = F.col("first") & F.coalesce(F.col("clicked_at") != F.col("at"), F.lit(False))
    latest = F.struct("ts", "impression_id").cast(LATEST).alias("latest")
    told_now = facts.select("user", "at", (F.col("first") & F.col("at").isNotNull()).cast("int").alias("impressions"),
                            at_once.cast("int").alias("clicks"), latest)
    told_later = facts.where(later).select("user", F.col("clicked_at").alias("at"), F.lit(1).alias("clicks"))
    dated = facts.select("user", "at", latest)

    # A question is answered without its own impression. That was known itself
    # only where clocks disagree: no other question needs the second latest fact.
    named = asked.where(F.col("user").isNotNull()).select("impression_id", "ts", "user")
    own = firsts.select(F.col("user").alias("_user"), F.col("impression_id").alias("_id"), F.col("at").alias("_at"), "clicked_at")
    named = named.join(own, (F.col("user") == F.col("_user")) & (F.col("impression_id") == F.col("_id")), "left").select(
        "impression_id", "ts", "user", F.coalesce(F.col("_at") < F.col("ts"), F.lit(False)).alias("early"),
        F.coalesce(F.col("clicked_at") < F.col("ts"), F.lit(False)).alias("early_click"))
    named = kept_table(named, "user_questions")
    doubted = named.where("early").select("user").distinct()
    seconds = kept_table(_outdone(dated.join(doubted, "user", "left_semi")).select("user", "at", "second"), "user_seconds")

    line = (named.select("user", F.col("ts").alias("at"), F.lit(0).alias("kind"), "impression_id", "early", "early_click")
            .unionByName(told_now.withColumn("kind", F.lit(1)), allowMissingColumns=True)
            .unionByName(told_later.withColumn("kind", F.lit(1)), allowMissingColumns=True)
            .unionByName(seconds.withColumn("kind", F.lit(1)), allowMissingColumns=True))
    crowded = facts.groupBy(F.col("user").alias("_busy")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= busy).select("_busy")
    line = line.join(F.broadcast(crowded), F.col("user") == F.col("_busy"), "left")
    hour = F.when(F.col("_busy").isNotNull(), F.date_trunc("hour", "at"))
    # At the same time questions come first: what is received then is not known yet.
    told = running_totals(line, hour, [F.col("at"), F.col("kind")],
                          {"n": "impressions", "n_clicks": "clicks"}, ["user"], {"last": "latest", "next": "second"}).where("kind = 0")
    is_own = F.col("last.impression_id") == F.col("impression_id")
    answers = told.select(
        "impression_id", (F.col("n") - F.col("early").cast("long")).alias("prior_impressions"),
        (F.col("n_clicks") - F.col("early_click").cast("long")).alias("prior_clicks"),
        F.when(is_own, F.col("next.ts")).otherwise(F.col("last.ts")).alias("last_ts"))
    return answers.unionByName(asked.where(F.col("user").isNull()).select("impression_id"), allowMissingColumns=True)
