"""Evaluation operators on a hand-worked case and edge cases."""

import pytest
from pyspark.sql import functions as F

from adresponse.operators import evaluation as ev

CASE = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 1.0), (0.3, 0.0), (0.1, 0.0)]


def scored(spark, rows):
    df = spark.createDataFrame(rows, "score double, label double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def test_hand_worked_case(spark):
    df = scored(spark, CASE)
    c = ev.confusion_counts(df).collect()[0]
    assert (c.tp, c.fp, c.fn, c.tn, c.n) == (2, 1, 1, 2, 6)
    st = ev.confusion_statistics(ev.confusion_counts(df)).collect()[0]
    assert st.accuracy == pytest.approx(2 / 3)
    assert st.kappa == pytest.approx(1 / 3)
    auc = ev.exact_auc(df, "score", "label").collect()[0]
    assert auc.auc == pytest.approx(5 / 6)
    assert ev.binned_auc(df, "score", "label").collect()[0].auc == pytest.approx(5 / 6)
    t = {r.prediction: (r.label_0, r.label_1) for r in ev.confusion_table(df).collect()}
    assert t == {0: (2, 1), 1: (1, 2)}


def test_roc_curve_laws(spark):
    pts = ev.roc_curve(scored(spark, CASE), "score", "label").orderBy(F.desc("score")).collect()
    assert pts[0].score == float("inf") and pts[0].fpr == 0.0 and pts[0].tpr == 0.0
    assert [p.score for p in pts[1:]] == [0.9, 0.8, 0.5, 0.3, 0.1]
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0
    assert [p.tpr for p in pts[1:]] == pytest.approx([1 / 3, 2 / 3, 1.0, 1.0, 1.0])


def test_empty_and_one_class(spark):
    empty = scored(spark, [])
    c = ev.confusion_counts(empty).collect()[0]
    assert all(c[k] == 0 for k in ev.COUNT_COLUMNS)
    r = ev.classification_rates(ev.confusion_counts(empty)).collect()[0]
    assert r.accuracy is None and r.recall is None
    one = scored(spark, [(0.2, 1.0), (0.7, 1.0)])
    assert ev.exact_auc(one, "score", "label").collect()[0].auc is None


def test_all_tied_and_groups(spark):
    tied = scored(spark, [(0.5, 1.0), (0.5, 0.0), (0.5, 0.0), (0.5, 1.0)])
    assert ev.exact_auc(tied, "score", "label").collect()[0].auc == pytest.approx(0.5)
    rows = [(g, s, y) for g in ("a", "b") for s, y in CASE]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: r.auc for r in ev.exact_auc(df, "score", "label", ["g"]).collect()}
    assert got == pytest.approx({"a": 5 / 6, "b": 5 / 6})


def test_negated_scores(spark):
    df = scored(spark, CASE).withColumn("neg", -F.col("score"))
    a = ev.exact_auc(df, "score", "label").collect()[0].auc
    b = ev.exact_auc(df, "neg", "label").collect()[0].auc
    assert a + b == pytest.approx(1.0)


def test_binned_area_is_close_on_skewed_scores(spark):
    """Half of the rows share one score, and clicks crowd above it."""
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 0.3, IF(id % 11 = 0, 0.3 + rand(3) / 1e6, rand(5) * 0.6)) AS score",
        "rand(7) < IF(id % 11 = 0, 0.2, 0.01) AS label").cache()
    exact = ev.exact_auc(df, "score", "label").first()["auc"]
    assert abs(ev.binned_auc(df, "score", "label").first()["auc"] / exact - 1) < 0.005
    few = df.selectExpr("floor(score * 500) AS score", "label")
    assert ev.binned_auc(few, "score", "label").first()["auc"] == pytest.approx(ev.exact_auc(few, "score", "label").first()["auc"])
