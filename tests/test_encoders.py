"""Encoder cases: every branch, every rejected input and the documented quirks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.functions import encoders as E
from adresponse.functions.interests import (
    corrected_keywords, interest_flags, keywords_by_category, with_interest_categories,
)
from adresponse.sources.tables import read_table


def run(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", dtype)]))
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


S = T.StringType()


@pytest.mark.parametrize("fn, cases", [
    (E.app_or_site_code, {"app": 1, "site": 2, "App": None, "site ": None, None: None}),
    (E.network_zone_code, {"208-01": 1, "310": 2, "404": 3, "505": 4, "602": 5, "724": 6, "901": 0,
                           "": None, None: None}),
    (E.network_location_code, {None: 2, "": 1, "208-01": 1}),
    (E.os_code, {None: 0, "Unknown": 0, "Android": 1, "android": 1, "iOS": 2, "ios": 2, "IOS": 3,
                 "unknown": 3}),
    (E.exchange_code, {"xf8ddx": 1, "c7a327f8dd": 1, "0c7a327": 2, "946135e": 3, "F8DD": 4, "": 4,
                       None: None}),
    (E.media_code, {"343bc308e60156fb39cd2af57337a958": 1, "other": 2, None: 2,
                    "343BC308E60156FB39CD2AF57337A958": 2}),
    (E.publisher_code, {"07": 1, "9z": 10, "a1": 11, "f": 16, "A1": None, "g": None, "": None, None: None}),
    (E.city_code, {None: 1, "": 2, "Lyon": 2, " Lyon ": 2}),
    (E.type_code, {None: 0, "null": 0, "0": 1, "1": 2, "2": 3, "3": 4, "4": 5, "CLICK": 5, "1.0": 5}),
])
def test_string_encoders(spark, fn, cases):
    keys = list(cases)
    assert run(spark, keys, S, fn) == [cases[k] for k in keys]


def test_type_corrected(spark):
    cases = {None: 0, "null": 0, "0": 1, "CLICK": 1, "1": 2, "3": 4, "4": 5}
    keys = list(cases)
    assert run(spark, keys, S, lambda c: E.type_code(c, corrected=True)) == [cases[k] for k in keys]


def test_size(spark):
    cases = [(None, 0), ([], 0), ([320], 0), ([1, 2, 3], 0), ([300, 250], 1), ([200, 200], 1),
             ([250, 250], 1), ([336, 280], 1), ([480, 320], 1), ([728, 90], 2), ([320, 480], 3),
             ([100, 100], 3), ([300, None], None), ([None, None], None)]
    got = run(spark, [c for c, _ in cases], T.ArrayType(T.LongType()), E.size_code)
    assert got == [e for _, e in cases]


def test_bid_floor_and_label(spark):
    assert run(spark, [None, 1.25, -2.0, 0.0, 1e12], T.DoubleType(), E.bid_floor_value) == [0.0, 1.25, -2.0, 0.0, 1e12]
    assert run(spark, [True, False, None], T.BooleanType(), E.label_value) == [1.0, 0.0, None]
    assert run(spark, [0.0, 1.0, 0.5, None], T.DoubleType(), E.decode_flag) == [False, True, None, None]


def _flags(spark, taxonomy, text, whole_codes=False):
    df = spark.createDataFrame([(text,)], "interests string")
    row = with_interest_categories(df, taxonomy, whole_codes=whole_codes).select(*interest_flags()).collect()[0]
    return {f"i{k}" for k in range(1, 27) if row[f"i{k}"] == 2}


def test_interest_flags(spark, data_root):
    tax = keywords_by_category(read_table(spark, f"{data_root}/sf0.001", "interest_keywords"))
    assert _flags(spark, tax, None) == set()
    assert _flags(spark, tax, "IAB1-6") == {"i1"}
    assert _flags(spark, tax, "IAB12") == {"i1", "i12"}
    assert _flags(spark, tax, "IAB25,Music") == {"i1", "i2", "i25"}
    assert _flags(spark, tax, "IAB3") == {"i3", "i4"}
    assert _flags(spark, tax, "IAB4") == set()
    assert _flags(spark, tax, "carpet,transport") == {"i16", "i17"}
    assert _flags(spark, tax, "MUSIC") == _flags(spark, tax, "music")


def test_interest_flags_corrected(spark, data_root):
    tax = keywords_by_category(corrected_keywords(read_table(spark, f"{data_root}/sf0.001", "interest_keywords")))
    assert _flags(spark, tax, "IAB12", True) == {"i12"}
    assert _flags(spark, tax, "IAB1-6", True) == {"i1"}
    assert _flags(spark, tax, "IAB4", True) == {"i4"}
    assert _flags(spark, tax, "IAB3", True) == {"i3"}
    assert "i3" in _flags(spark, tax, "Human Resource, metal", True)


def test_interest_flags_with_a_large_taxonomy(spark):
    # keywords made up for the test: more than any fixed limit would allow
    words = spark.range(30_000).selectExpr("CAST(id % 26 + 1 AS INT) AS category", "concat('topic', id, '.') AS keyword")
    assert _flags(spark, keywords_by_category(words), "Topic0., topic29999.") == {"i1", "i22"}
    assert _flags(spark, keywords_by_category(words.limit(0)), "topic0.") == set()


def test_on_invalid_policies(spark, data_root):
    from pyspark.errors import PySparkException

    from adresponse.operators.features import encode_features

    tax = keywords_by_category(read_table(spark, f"{data_root}/sf0.001", "interest_keywords"))
    df = spark.createDataFrame(
        [(1, "app", "f8dd", "a1", 0, [300, 250], True), (2, "App", "f8dd", "a1", 0, [300, 250], False)],
        "impression_id long, appOrSite string, exchange string, publisher string, user_code int, "
        "size array<bigint>, label boolean").selectExpr("*", "CAST(NULL AS STRING) AS interests",
                                                         "CAST(NULL AS STRING) AS network", "'iOS' AS os",
                                                         "'m' AS media", "0.5 AS bidfloor", "'c' AS city",
                                                         "'1' AS type")
    feats = ["appOrSite", "exchange", "publisher", "user", "size"]
    nulls = encode_features(df, tax, keep=["impression_id"], features=feats).orderBy("impression_id").collect()
    assert nulls[1].appOrSite is None and nulls[0].appOrSite == 1
    dropped = encode_features(df, tax, keep=["impression_id"], features=feats, on_invalid="drop")
    assert [r.impression_id for r in dropped.collect()] == [1]
    with pytest.raises(PySparkException):
        encode_features(df, tax, keep=["impression_id"], features=feats, on_invalid="error").collect()
