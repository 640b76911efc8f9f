"""Laws and bounds of the jobs whose results are random, approximate or
iterative, checked on the smallest tables and, where cheap, the odd copy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresponse.operators import evaluation as ev
from adresponse.plans import encoding, evaluation, inference, profiling, sampling, training


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def imp(spark, sf):
    return spark.read.parquet(f"{sf}/impressions.parquet")


def within(n, p, total, k=5.0):
    return abs(n - p * total) <= k * math.sqrt(p * (1 - p) * total)


def test_sample_and_rebalance_bounds(spark, sf, imp):
    total = imp.count()
    s = sampling.sample_rows(spark, sf)
    assert within(s.count(), 0.035, total)
    assert s.exceptAll(imp).count() == 0
    r = sampling.rebalance_classes(spark, sf)
    assert r.where("label").count() == imp.where("label").count()
    falses = imp.where("NOT label").count()
    assert within(r.where("NOT label").count(), 0.035, falses)
    assert r.where("label IS NULL").count() == 0
    assert sampling.sample_rows(spark, sf, seed=3).exceptAll(sampling.sample_rows(spark, sf, seed=3)).count() == 0


def test_split_bounds(spark, sf, imp):
    total = imp.count()
    c = sampling.split_counts(spark, sf).collect()[0]
    assert c.n_total == total and c.n_train + c.n_test == total
    assert within(c.n_test, 0.2, total)
    parts = sampling.random_split(spark, sf)
    assert parts.count() == total and set(r.part for r in parts.select("part").distinct().collect()) <= {"train", "test"}


def test_binned_auc_close_to_exact(spark, sf):
    exact = evaluation.roc_auc(spark, sf).collect()[0].auc
    binned = evaluation.roc_auc_binned(spark, sf).collect()[0].auc
    assert binned == pytest.approx(exact, rel=0.01)
    coarse = evaluation.roc_auc_binned(spark, sf, bins=20).collect()[0].auc
    assert coarse == pytest.approx(exact, rel=0.05)


def test_confusion_statistics_consistent(spark, sf):
    c = evaluation.confusion_counts(spark, sf).collect()[0]
    s = evaluation.confusion_statistics(spark, sf).collect()[0]
    assert s.accuracy == pytest.approx((c.tp + c.tn) / c.n)
    assert s.acc_lower <= s.accuracy <= s.acc_upper
    assert s.sensitivity == pytest.approx(c.tp / (c.tp + c.fn))
    assert s.balanced_accuracy == pytest.approx((s.sensitivity + s.specificity) / 2)
    assert 0.0 <= s.mcnemar_p <= 1.0 and 0.0 <= s.p_acc_gt_nir <= 1.0


def test_glm_statistics_and_pseudo_r2(spark, sf):
    st = inference.glm_fit_statistics(spark, sf).collect()[0]
    assert st.deviance <= st.null_deviance and st.aic >= st.deviance
    assert st.df_residual == st.n - st.k
    r2 = inference.pseudo_r2(spark, sf).collect()[0]
    assert 0.0 <= r2.mcfadden <= 1.0 and r2.r2ml <= r2.r2cu
    assert r2.g2 == pytest.approx(st.null_deviance - st.deviance, rel=1e-9)


def test_anova_and_selection_laws(spark, sf):
    rows = inference.deviance_anova(spark, sf).orderBy("step").collect()
    assert rows[0].term == "NULL" and len(rows) == 26
    for a, b in zip(rows, rows[1:]):
        assert b.resid_deviance <= a.resid_deviance + 1e-6
    drops = sum(r.deviance for r in rows[1:])
    assert drops == pytest.approx(rows[0].resid_deviance - rows[-1].resid_deviance, rel=1e-9, abs=1e-9)
    path = inference.backward_select(spark, sf).orderBy("step").collect()
    assert path[0].removed is None and path[0].n_terms == 25
    for a, b in zip(path, path[1:]):
        assert b.aic < a.aic and b.n_terms == a.n_terms - 1


def test_residual_quantiles_bounds(spark, sf):
    q = inference.deviance_residual_quantiles(spark, sf).collect()[0]
    assert q.min_resid <= q.q1 <= q.median <= q.q3 <= q.max_resid


def test_screen_ranks(spark, sf):
    rows = inference.univariate_screen_features(spark, sf).collect()
    assert sorted(r.rank for r in rows) == list(range(1, 26))
    best = min(rows, key=lambda r: r.rank)
    assert best.deviance_drop == max(r.deviance_drop for r in rows)


def test_logistic_fit_law(spark, sf):
    coef = training.fit_logistic(spark, sf).orderBy("position").collect()
    assert len(coef) == 26 and all(math.isfinite(r.estimate) for r in coef)
    rows = encoding.assemble_features(spark, sf).collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    eta = coef[0].estimate + X @ np.array([r.estimate for r in coef[1:]])
    loss = np.mean(np.logaddexp(0, eta) - y * eta)
    p = y.mean()
    base = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert loss <= base + 0.01


def test_train_and_evaluate_laws(spark, sf):
    for job in (training.train_and_evaluate_click_model, training.train_evaluate_split_first):
        m = job(spark, sf).collect()[0]
        assert m.tp + m.fn == m.label_true and m.tp + m.fp == m.pred_true
        assert m.correct == m.tp + m.tn and m.wrong == m.fp + m.fn
        assert m.label_true + m.label_false == m.n_test
        assert m.auc is None or 0.0 <= m.auc <= 1.0
    m = training.train_and_evaluate_click_model(spark, sf).collect()[0]
    assert m.n_train + m.n_test == m.n_total


def test_approximate_profiles(spark, sf, imp):
    approx = {r.publisher: r.users for r in profiling.approx_distinct_users_by_publisher(spark, sf).collect()}
    exact = {r.publisher: r.u for r in imp.where("publisher IS NOT NULL").groupBy("publisher")
             .agg(F.count_distinct("user").alias("u")).collect()}
    ok = sum(abs(approx[p] - exact[p]) <= max(2, 0.1 * exact[p]) for p in exact)
    assert ok >= 0.95 * len(exact)
    q = profiling.approx_bidfloor_quantiles(spark, sf).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in q)
    assert sum(r.n for r in q) == imp.where("bidfloor IS NOT NULL").count()


def test_metrics_by_segment_sum_to_totals(spark, sf):
    seg = evaluation.metrics_by_segment(spark, sf).collect()
    total = ev.confusion_counts(evaluation._vector_scores(spark, sf).withColumn(
        "prediction", (F.col("margin") > 0).cast("double"))).collect()[0]
    assert sum(r.n for r in seg) == total.n
    assert sum(r.tp for r in seg) == total.tp and sum(r.fn for r in seg) == total.fn


def test_holdout_with_small_halves(spark, sf, imp):
    m = inference.glm_holdout_evaluation(spark, sf, n_train=1000, n_test=400).collect()[0]
    assert 0 < m.n_train <= 1000 and 0 < m.n_test <= 400
    assert 0.0 <= m.accuracy <= 1.0
    assert m.auc is None or 0.0 <= m.auc <= 1.0
    empty = inference.glm_holdout_evaluation(spark, sf).collect()[0]
    assert empty.n_test == 0 and empty.accuracy is None and empty.auc is None


def test_coefficient_drift(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = inference.coefficient_drift(spark, sf).collect()
    weeks = sorted({r.week for r in rows})
    assert len(rows) == 26 * len(weeks) and len(weeks) >= 2
    first = [r for r in rows if r.week == weeks[0]]
    assert all(r.change is None for r in first)
    later = [r for r in rows if r.week == weeks[1] and r.estimate is not None]
    assert any(r.change is not None for r in later)
