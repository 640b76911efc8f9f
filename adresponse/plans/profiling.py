"""Profiles and screening reports over the impression table.

Each is one aggregation with map-side partial aggregation, so hot users,
publishers or media ids are reduced inside every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.constants import ALL_FEATURES
from adresponse.functions.encoders import exchange_code
from adresponse.operators.ranking import top_users
from adresponse.plans.common import encoded_impressions
from adresponse.sources.tables import read_impressions


def profile_impression_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, NULLs, empty strings or arrays, and exact distinct
    non-NULL values (strings compared exactly, arrays element by element).

    The table is unpivoted once into (column, value) pairs, with each value
    in a canonical text form that is exact and injective per column type;
    distinct pairs are then counted per column. One pass, one shuffle of the
    distinct pairs, however many columns there are.
    """
    imp = read_impressions(spark, data_dir)
    parts = []
    for f in imp.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text, empty = c, (c == "")
        elif isinstance(f.dataType, T.ArrayType):
            text, empty = F.to_json(c), (F.size(c) == 0)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            # -0.0 and 0.0 are one value; NaN is one value
            text, empty = F.when(c == 0.0, F.lit("0")).otherwise(c.cast("string")), F.lit(False)
        else:
            text, empty = c.cast("string"), F.lit(False)
        parts.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"),
                              F.coalesce(empty, F.lit(False)).alias("empty")))
    long = imp.select(F.inline(F.array(*parts)))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("empty").cast("int")).alias("empty"))
    out = per_value.groupBy("column_name").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("empty") == 1, F.col("rows")).otherwise(0)).alias("n_empty"),
        F.count("value").alias("n_distinct"))
    return out.select("column_name", *[F.col(c).cast("long") for c in ["n_rows", "n_null", "n_empty", "n_distinct"]])


CATEGORICAL_FEATURES = [f for f in ALL_FEATURES if f not in ("bidfloor", "user")]


def click_rate_by_feature_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate for every code of every categorical
    feature (the 35 codes other than bidfloor and user)."""
    enc = encoded_impressions(spark, data_dir, keep=[], features=CATEGORICAL_FEATURES).where(
        F.col("label").isNotNull())
    # An inner generator would also filter on the codes, below their computation, which then runs many times for each row.
    long = enc.select("label", F.inline_outer(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("code")) for f in CATEGORICAL_FEATURES])))
    agg = (long.where(F.col("code").isNotNull())
           .groupBy("feature", "code")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("clicks")))
    return agg.select("feature", F.col("code").cast("int"), F.col("n").cast("long"),
                      F.col("clicks").cast("long"), (F.col("clicks") / F.col("n")).alias("click_rate"))


def top_users_by_impressions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with most impression rows, with their clicks."""
    return top_users(read_impressions(spark, data_dir), k)


def approx_distinct_users_by_publisher(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct users per publisher."""
    imp = read_impressions(spark, data_dir).where(F.col("publisher").isNotNull())
    return imp.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("user", rsd).alias("users")).select(
        "publisher", F.col("impressions").cast("long"), F.col("users").cast("long"))


def approx_bidfloor_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile bid floor per exchange
    code (rank error at most n / accuracy)."""
    imp = read_impressions(spark, data_dir).where(F.col("bidfloor").isNotNull())
    q = F.percentile_approx("bidfloor", [0.5, 0.9, 0.99], accuracy)
    return (imp.groupBy(exchange_code("exchange").alias("exchange"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(F.col("exchange").cast("int"), F.col("n").cast("long"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


_PROFILE_PARTS = []
for _name, _kind in [("impression_id", "n"), ("ts", "n"), ("received_at", "n"), ("appOrSite", "s"),
                     ("network", "s"), ("os", "s"), ("exchange", "s"), ("media", "s"), ("bidfloor", "n"),
                     ("publisher", "s"), ("user", "s"), ("interests", "s"), ("size", "a"), ("city", "s"),
                     ("type", "s"), ("label", "n")]:
    _empty = {"s": f'count(*) FILTER (WHERE "{_name}" = \'\')', "a": f'count(*) FILTER (WHERE len("{_name}") = 0)',
              "n": "0"}[_kind]
    _PROFILE_PARTS.append(
        f"SELECT '{_name}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f'CAST(count(*) - count("{_name}") AS BIGINT) AS n_null, CAST({_empty} AS BIGINT) AS n_empty, '
        f'CAST(count(DISTINCT "{_name}") AS BIGINT) AS n_distinct FROM impressions')

FIELD_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, "user") AS INTEGER) AS rank, "user", n, clicks,
       CAST(clicks AS DOUBLE) / n AS click_rate
FROM (SELECT "user", CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label) AS BIGINT) AS clicks
      FROM impressions WHERE "user" IS NOT NULL GROUP BY "user")
ORDER BY n DESC, "user" LIMIT 100
"""

_CODE_UNION = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, \"{f}\" AS code, label FROM enc" for f in CATEGORICAL_FEATURES)


def _click_rate_sql() -> str:
    from adresponse.plans.encoding import all_feature_codes_sql
    return f"""
WITH enc AS ({all_feature_codes_sql()}),
long AS ({_CODE_UNION})
SELECT feature, CAST(code AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / count(*) AS click_rate
FROM long WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY feature, code
"""


FEATURE_CODE_CLICK_RATES_SQL = _click_rate_sql()
