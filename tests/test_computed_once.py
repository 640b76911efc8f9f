"""Rows that are fanned out over a computed array compute it once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adresponse.operators.drift import weekly_drift
from adresponse.operators.scoring import load_models, model_margins


def counted(spark):
    """A function that returns its number, and the count of its calls."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(x):
        calls.add(1)
        return float(x)

    return value, calls


def test_drift_computes_each_feature_once(spark):
    value, calls = counted(spark)
    rows = spark.createDataFrame([(dt.datetime(2026, 10, 5 + 7 * (i % 2)), i) for i in range(20)], "ts timestamp_ntz, x int")
    drift = weekly_drift(rows.select("ts", F.array(value("x")).alias("features")), ["x"]).collect()
    assert [(r.n, r.drift) for r in drift] == [(10, pytest.approx(0.1))]
    assert calls.value == 20


def test_margins_of_all_models_compute_each_feature_once(spark):
    value, calls = counted(spark)
    weights = spark.createDataFrame([(1, 0, "intercept", 0.5), (1, 1, "a", 2.0), (2, 0, "b", -1.0)],
                                    "model_id int, position int, term string, weight double")
    rows = spark.range(10).select("id", value("id").alias("a"), F.lit(3).alias("b"))
    out = model_margins(rows, load_models(weights, ["a", "b"]), ["a", "b"]).select("id", "model_id", "margin").collect()
    assert sorted(map(tuple, out)) == sorted([(i, 1, 0.5 + 2.0 * i) for i in range(10)] + [(i, 2, -3.0) for i in range(10)])
    assert calls.value == 10
