"""Encoding jobs: one field at a time, the full coded table, the model vector.

Single-field jobs return ``impression_id, received_at`` and the code for every
impression row, repeated rows included; a value the encoding rejects is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import ALL_FEATURES
from adresponse.functions import encoders as E
from adresponse.functions.interests import (
    corrected_keywords, interest_flags, keywords_by_category, with_interest_categories,
)
from adresponse.operators import features as feat
from adresponse.operators import ranking
from adresponse.plans.common import assembled, encoded_impressions, taxonomy
from adresponse.sources.tables import read_impressions, read_table

KEY = ["impression_id", "received_at"]


def _one(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    return read_impressions(spark, data_dir).select(*KEY, expr.alias(name))


def encode_app_or_site(spark, data_dir):
    """App (1) or web site (2)."""
    return _one(spark, data_dir, "appOrSite", E.app_or_site_code("appOrSite"))


def encode_network_zone(spark, data_dir):
    """World region (1-6, 0 unknown) of the mobile network's country code."""
    return _one(spark, data_dir, "networkZone", E.network_zone_code("network"))


def encode_network_location(spark, data_dir):
    """Home connection (2, no mobile network) or away (1)."""
    return _one(spark, data_dir, "networkLocation", E.network_location_code("network"))


def encode_os(spark, data_dir):
    """Operating system code 0-3, case-sensitive."""
    return _one(spark, data_dir, "os", E.os_code("os"))


def encode_exchange(spark, data_dir):
    """Ad exchange code 1-4 by the first known id fragment."""
    return _one(spark, data_dir, "exchange", E.exchange_code("exchange"))


def encode_media(spark, data_dir):
    """Primary media id (1) or any other (2)."""
    return _one(spark, data_dir, "media", E.media_code("media"))


def impute_bid_floor(spark, data_dir):
    """Bid floor with missing values replaced by 0.0."""
    return _one(spark, data_dir, "bidfloor", E.bid_floor_value("bidfloor"))


def encode_publisher(spark, data_dir):
    """Publisher code 1-16 from the hex value of its id's first character."""
    return _one(spark, data_dir, "publisher", E.publisher_code("publisher"))


def encode_size(spark, data_dir):
    """Ad slot shape class 0-3."""
    return _one(spark, data_dir, "size", E.size_code("size"))


def encode_city(spark, data_dir):
    """Geolocated to a city (2) or not (1)."""
    return _one(spark, data_dir, "city", E.city_code("city"))


def encode_type(spark, data_dir):
    """Placement type 0-5 by exact text; CLICK falls into class 5."""
    return _one(spark, data_dir, "type", E.type_code("type"))


def encode_type_corrected(spark, data_dir):
    """Placement type 0-5 with CLICK in class 1, as documented."""
    return _one(spark, data_dir, "type", E.type_code("type", corrected=True))


def encode_label(spark, data_dir):
    """Click label as 1.0 / 0.0."""
    return _one(spark, data_dir, "label", E.label_value("label"))


def encode_interests(spark, data_dir):
    """Flags i1..i26: 2 when a category keyword occurs in the lower-cased
    interest text, else 1."""
    tax = taxonomy(spark, data_dir)
    return with_interest_categories(read_impressions(spark, data_dir), tax).select(*KEY, *interest_flags())


def encode_interests_corrected(spark, data_dir):
    """Interest flags with whole category codes, category 4's own code and
    fixed keyword spellings."""
    tax = keywords_by_category(corrected_keywords(read_table(spark, data_dir, "interest_keywords")))
    return with_interest_categories(read_impressions(spark, data_dir), tax, whole_codes=True).select(
        *KEY, *interest_flags())


def index_users(spark, data_dir):
    """``user, n, user_index``: most frequent user first, ties by user."""
    return ranking.index_users(read_impressions(spark, data_dir))


# Impressions with ts before this instant fit the user index; the rest get it applied.
INDEX_CUTOFF = "2026-10-26 00:00:00"


def apply_user_index(spark, data_dir, cutoff: str = INDEX_CUTOFF):
    """Fit the user index on impressions before ``cutoff`` and apply it to
    those at or after it; unseen users get the index size."""
    imp = read_impressions(spark, data_dir)
    t = F.lit(cutoff).cast("timestamp_ntz")
    index = ranking.index_users(imp.where(F.col("ts") < t))
    later = imp.where(F.col("ts") >= t).select(*KEY, "user")
    return (ranking.apply_user_index(later, index, user_col="user", out_col="user_index")
            .select(*KEY, F.col("user_index").cast("int")))


def encode_all_features(spark, data_dir):
    """All 37 codes and the numeric label for every impression row."""
    return encoded_impressions(spark, data_dir, keep=KEY, features=ALL_FEATURES)


def prune_features(spark, data_dir):
    """The encoded table cut to the 25 model features."""
    return feat.prune_features(encode_all_features(spark, data_dir), keep=KEY)


def assemble_features(spark, data_dir):
    """Valid impressions as a 25-double feature vector and numeric label."""
    return assembled(spark, data_dir, keep=KEY)


def join_feature_blocks(spark, data_dir):
    """Three separately made blocks (appOrSite, publisher, exchange codes of
    deduplicated impressions) put side by side by inner joins on the key."""
    from adresponse.operators.dedupe import latest_versions

    dedup = latest_versions(read_impressions(spark, data_dir))
    blocks = []
    for name, expr in [("appOrSite", E.app_or_site_code("appOrSite")),
                       ("publisher", E.publisher_code("publisher")),
                       ("exchange", E.exchange_code("exchange"))]:
        blocks.append(dedup.select("impression_id", expr.alias(name)).where(F.col(name).isNotNull()))
    return feat.join_feature_blocks(blocks, "impression_id")


def select_by_position(spark, data_dir, n: int = 35):
    """The first ``n`` columns of the coded analysis table (the 37 features
    and the label) taken by position."""
    enc = encoded_impressions(spark, data_dir, keep=[], features=ALL_FEATURES)
    return feat.select_by_position(enc, n)



# DuckDB statements (tables as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.

_APP_OR_SITE = "CASE appOrSite WHEN 'app' THEN 1 WHEN 'site' THEN 2 END"
_NETWORK_ZONE = ("CASE WHEN network IS NULL OR network = '' THEN NULL "
                 "ELSE instr('234567', left(network, 1)) END")
_NETWORK_LOCATION = "CASE WHEN network IS NULL THEN 2 ELSE 1 END"
_OS = ("CASE WHEN os IS NULL OR os = 'Unknown' THEN 0 WHEN os IN ('Android', 'android') THEN 1 "
       "WHEN os IN ('iOS', 'ios') THEN 2 ELSE 3 END")
_EXCHANGE = ("CASE WHEN exchange IS NULL THEN NULL WHEN contains(exchange, 'f8dd') THEN 1 "
             "WHEN contains(exchange, 'c7a327') THEN 2 WHEN contains(exchange, '46135') THEN 3 ELSE 4 END")
_MEDIA = "CASE WHEN media = '343bc308e60156fb39cd2af57337a958' THEN 1 ELSE 2 END"
_BIDFLOOR = "coalesce(bidfloor, 0.0)"
_PUBLISHER = ("CASE WHEN publisher IS NULL OR publisher = '' "
              "OR instr('0123456789abcdef', left(publisher, 1)) = 0 THEN NULL "
              "ELSE instr('0123456789abcdef', left(publisher, 1)) END")
_SIZE = ("CASE WHEN size IS NULL OR len(size) <> 2 THEN 0 "
         "WHEN size[1] IS NULL OR size[2] IS NULL THEN NULL "
         "WHEN (size[1] = 300 AND size[2] = 250) OR (size[1] = 200 AND size[2] = 200) "
         "OR (size[1] = 250 AND size[2] = 250) OR (size[1] = 336 AND size[2] = 280) "
         "OR (size[1] = 480 AND size[2] = 320) THEN 1 "
         "WHEN size[1] > size[2] THEN 2 ELSE 3 END")
_CITY = "CASE WHEN city IS NULL THEN 1 ELSE 2 END"
_TYPE = ("CASE WHEN type IS NULL OR type = 'null' THEN 0 WHEN type = '0' THEN 1 WHEN type = '1' THEN 2 "
         "WHEN type = '2' THEN 3 WHEN type = '3' THEN 4 ELSE 5 END")
_TYPE_CORRECTED = ("CASE WHEN type IS NULL OR type = 'null' THEN 0 WHEN type IN ('0', 'CLICK') THEN 1 "
                   "WHEN type = '1' THEN 2 WHEN type = '2' THEN 3 WHEN type = '3' THEN 4 ELSE 5 END")
_LABEL = "CAST(label AS DOUBLE)"


def _single(expr: str, name: str) -> str:
    return (f"SELECT impression_id, received_at, CAST({expr} AS INTEGER) AS \"{name}\" "
            "FROM impressions")


APP_OR_SITE_CODES_SQL = _single(_APP_OR_SITE, "appOrSite")
NETWORK_ZONE_CODES_SQL = _single(_NETWORK_ZONE, "networkZone")
NETWORK_LOCATION_CODES_SQL = _single(_NETWORK_LOCATION, "networkLocation")
OS_CODES_SQL = _single(_OS, "os")
EXCHANGE_CODES_SQL = _single(_EXCHANGE, "exchange")
MEDIA_CODES_SQL = _single(_MEDIA, "media")
PUBLISHER_CODES_SQL = _single(_PUBLISHER, "publisher")
SIZE_CODES_SQL = _single(_SIZE, "size")
CITY_CODES_SQL = _single(_CITY, "city")
TYPE_CODES_SQL = _single(_TYPE, "type")
TYPE_CODES_CORRECTED_SQL = _single(_TYPE_CORRECTED, "type")
BID_FLOOR_IMPUTED_SQL = (f"SELECT impression_id, received_at, CAST({_BIDFLOOR} AS DOUBLE) AS bidfloor "
                         "FROM impressions")
LABEL_VALUES_SQL = f"SELECT impression_id, received_at, {_LABEL} AS label FROM impressions"

_KEYWORDS_CORRECTED = ("SELECT category, CASE WHEN category = 4 AND keyword = 'iab3' THEN 'iab4' "
                       "WHEN keyword = 'human ressource' THEN 'human resource' "
                       "WHEN keyword = 'matal' THEN 'metal' ELSE keyword END AS keyword "
                       "FROM interest_keywords")


def _flag(k: int, keywords: str, whole_codes: bool) -> str:
    match = "contains(lower(imp.interests), kw.keyword)"
    if whole_codes:
        match = ("CASE WHEN regexp_full_match(kw.keyword, 'iab[0-9]+') "
                 "THEN regexp_matches(lower(imp.interests), kw.keyword || '([^0-9]|$)') "
                 f"ELSE {match} END")
    return (f"CASE WHEN EXISTS (SELECT 1 FROM ({keywords}) kw WHERE kw.category = {k} AND {match}) "
            f"THEN 2 ELSE 1 END AS i{k}")


def _interest_flags_sql(keywords: str, whole_codes: bool, extra: str = "imp.impression_id, imp.received_at") -> str:
    flags = ", ".join(_flag(k, keywords, whole_codes) for k in range(1, 27))
    return f"SELECT {extra}, {flags} FROM impressions imp"


INTEREST_FLAGS_SQL = _interest_flags_sql("SELECT category, keyword FROM interest_keywords", False)
INTEREST_FLAGS_CORRECTED_SQL = _interest_flags_sql(_KEYWORDS_CORRECTED, True)

USER_INDEX_SQL = """
SELECT "user", count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, "user" ASC) - 1 AS INTEGER) AS user_index
FROM impressions WHERE "user" IS NOT NULL GROUP BY "user"
"""

APPLIED_USER_INDEX_SQL = """
WITH idx AS (
  SELECT "user", CAST(row_number() OVER (ORDER BY count(*) DESC, "user" ASC) - 1 AS INTEGER) AS user_index
  FROM impressions WHERE "user" IS NOT NULL AND ts < TIMESTAMP '2026-10-26 00:00:00' GROUP BY "user"
)
SELECT i.impression_id, i.received_at,
       CAST(CASE WHEN i."user" IS NULL THEN NULL
                 ELSE coalesce(idx.user_index, (SELECT count(*) FROM idx)) END AS INTEGER) AS user_index
FROM impressions i LEFT JOIN idx ON i."user" = idx."user"
WHERE i.ts >= TIMESTAMP '2026-10-26 00:00:00'
"""

_INTEREST_COLS = ", ".join(f"fl.i{k}" for k in range(1, 27))
_FLAGS_BY_ROW = _interest_flags_sql("SELECT category, keyword FROM interest_keywords", False,
                                    extra="imp.rid")

# Rows every encoder accepts, over the impression columns of alias ``imp``.
VALID_IMPRESSION_FILTER = (
    "imp.appOrSite IN ('app', 'site') AND imp.exchange IS NOT NULL AND imp.label IS NOT NULL "
    "AND imp.\"user\" IS NOT NULL AND imp.publisher IS NOT NULL AND imp.publisher <> '' "
    "AND instr('0123456789abcdef', left(imp.publisher, 1)) > 0 "
    "AND NOT coalesce(len(imp.size) = 2 AND (imp.size[1] IS NULL OR imp.size[2] IS NULL), false)")


def all_feature_codes_sql(where: str = "TRUE", keep: str = "imp.impression_id, imp.received_at",
                          source: str = "impressions") -> str:
    """The 37 codes and label of the rows of ``source`` matching ``where``;
    the user index is always counted over all impression rows."""
    return f"""
WITH imp AS (SELECT *, row_number() OVER () AS rid FROM ({source})),
idx AS (
  SELECT "user", CAST(row_number() OVER (ORDER BY count(*) DESC, "user" ASC) - 1 AS INTEGER) AS user_index
  FROM impressions WHERE "user" IS NOT NULL GROUP BY "user"
),
fl AS ({_FLAGS_BY_ROW.replace('FROM impressions imp', 'FROM imp')})
SELECT {keep},
  CAST({_APP_OR_SITE} AS INTEGER) AS appOrSite, CAST({_NETWORK_LOCATION} AS INTEGER) AS networkLocation,
  CAST({_OS} AS INTEGER) AS os, CAST({_EXCHANGE} AS INTEGER) AS exchange,
  CAST({_MEDIA} AS INTEGER) AS media, CAST({_BIDFLOOR} AS DOUBLE) AS bidfloor,
  CAST({_PUBLISHER} AS INTEGER) AS publisher, idx.user_index AS "user",
  {_INTEREST_COLS},
  CAST({_SIZE} AS INTEGER) AS size, CAST({_CITY} AS INTEGER) AS city, CAST({_TYPE} AS INTEGER) AS type,
  {_LABEL} AS label
FROM imp JOIN fl ON imp.rid = fl.rid LEFT JOIN idx ON imp."user" = idx."user"
WHERE {where}
"""


ALL_FEATURE_CODES_SQL = all_feature_codes_sql()

_PRUNED_COLS = ("appOrSite, networkLocation, os, exchange, media, bidfloor, publisher, \"user\", "
                "i1, i2, i3, i5, i6, i8, i10, i12, i13, i15, i19, i21, i22, i25, size, city, type")

PRUNED_FEATURES_SQL = (f"SELECT impression_id, received_at, {_PRUNED_COLS}, label "
                       f"FROM ({ALL_FEATURE_CODES_SQL})")


def assembled_features_sql(where: str = VALID_IMPRESSION_FILTER,
                           keep: str = "imp.impression_id, imp.received_at",
                           out: str = "impression_id, received_at") -> str:
    """Valid impressions as a feature list in model order and the label."""
    return f"""
SELECT {out}, [CAST(x AS DOUBLE) FOR x IN [{_PRUNED_COLS}]] AS features, label
FROM ({all_feature_codes_sql(where, keep)})
"""


ASSEMBLED_FEATURES_SQL = assembled_features_sql()

JOINED_FEATURE_BLOCKS_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY received_at DESC) AS rn
                 FROM impressions) WHERE rn = 1
)
SELECT impression_id, CAST({_APP_OR_SITE} AS INTEGER) AS appOrSite,
       CAST({_PUBLISHER} AS INTEGER) AS publisher, CAST({_EXCHANGE} AS INTEGER) AS exchange
FROM d WHERE ({_APP_OR_SITE}) IS NOT NULL AND ({_PUBLISHER}) IS NOT NULL AND ({_EXCHANGE}) IS NOT NULL
"""

POSITIONAL_COLUMNS_SQL = ("SELECT " + ", ".join(f'"{c}"' for c in ALL_FEATURES[:35])
                          + f" FROM ({ALL_FEATURE_CODES_SQL})")
