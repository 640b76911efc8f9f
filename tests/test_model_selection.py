"""Cross-validated penalties against NumPy fits, and the laws of the model comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresponse.operators.penalized import fit_folds
from adresponse.plans import selection


def numpy_fit(x, y, reg):
    """Newton's method on the standardized features."""
    mean, std = x.mean(0), x.std(0)
    constant = std == 0
    z = np.c_[np.ones(len(x)), (x - mean) / np.where(constant, 1, std)]
    ridge = np.r_[0, np.where(constant, 1, reg)]
    beta = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(ridge), z.T @ (y - p) / len(y) - ridge * beta)
    slopes = np.where(constant, 0, beta[1:] / np.where(constant, 1, std))
    return np.r_[beta[0] - slopes @ mean, slopes]


def area(score, y):
    above = (score[y == 1][:, None] > score[y == 0]).mean() if y.any() and not y.all() else None
    return above + (score[y == 1][:, None] == score[y == 0]).mean() / 2


def made_up_design(rng, n=900):
    x = np.c_[rng.integers(0, 4, n), rng.normal(1e4, 3e3, n), np.full(n, 7.0), rng.exponential(1, n) ** 3]
    y = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 2 + (x[:, 1] - 1e4) / 4e3)))).astype(float)
    return x, y, rng.integers(0, 3, n)


def frame(spark, x, y, fold):
    rows = [([float(v) for v in a], float(b), int(f)) for a, b, f in zip(x, y, fold)]
    return spark.createDataFrame(rows, "features array<double>, label double, fold int").repartition(4)


def test_fits_and_areas_equal_numpy(spark):
    x, y, fold = made_up_design(np.random.default_rng(4))
    df = frame(spark, x, y, fold).cache()
    fits = fit_folds(df, [0.001, 0.1], 3, x.shape[1])
    assert len(fits) == 8 and all(f.converged for f in fits)
    for f in fits:
        own = fold != (-1 if f.without is None else f.without)
        np.testing.assert_allclose(f.beta, numpy_fit(x[own], y[own], f.reg), rtol=1e-5, atol=1e-9)
    areas = {(r.reg, r.fold): r.auc for r in selection.fold_areas(df, fits).collect()}
    for f in fits:
        if f.without is not None:
            out = fold == f.without
            assert areas[f.reg, f.without] == pytest.approx(area(f.beta[0] + x[out] @ f.beta[1:], y[out]), abs=1e-9)


def test_folds_that_lack_a_class_have_no_area(spark):
    x, y, fold = made_up_design(np.random.default_rng(5), 90)
    y = np.where(fold == 0, y, 0.0)  # without fold 0 there is nothing to learn, and folds 1 and 2 have no clicks
    df = frame(spark, x, y, fold)
    fits = fit_folds(df, [0.01], 3, x.shape[1])
    assert [f.beta is None for f in fits] == [True, False, False, False]
    assert all(r.auc is None for r in selection.fold_areas(df, fits).collect())


def test_cross_validation_marks_one_penalty_and_writes_its_model(spark, data_root, tmp_path):
    rows = selection.cross_validate_click_model(spark, f"{data_root}/sf0.001", str(tmp_path / "out")).collect()
    assert [r.reg for r in rows] == [0.001, 0.01, 0.1] and all(r.folds == 3 for r in rows)
    assert [r.reg for r in rows if r.best] == [max(rows, key=lambda r: (r.mean_auc, r.reg)).reg]
    written = spark.read.parquet(str(tmp_path / "out" / "cross_validated_coefficients"))
    assert written.count() == 26 and written.where(F.col("estimate") != 0).count() > 10


def test_compared_models_see_the_same_rows(spark, data_root):
    rows = {r.model: r for r in selection.compare_click_models(spark, f"{data_root}/sf0.001").collect()}
    assert rows.keys() == {"logistic", "forest"}
    assert len({(r.n_test, r.clicks) for r in rows.values()}) == 1
    for r in rows.values():
        assert 0 <= r.auc <= 1
        assert r.accuracy * r.n_test == pytest.approx(r.recall * r.clicks + r.specificity * (r.n_test - r.clicks))
