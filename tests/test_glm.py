"""Distributed IRLS against a brute-force NumPy Newton fit and closed forms."""

import numpy as np
import pytest

from adresponse.operators import glm
from adresponse.plans.inference import two_group_logit


def newton(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ b))
        G = (X * (mu * (1 - mu))[:, None]).T @ X
        b = b + np.linalg.solve(G, X.T @ (y - mu))
    mu = 1 / (1 + np.exp(-X @ b))
    G = (X * (mu * (1 - mu))[:, None]).T @ X
    dev = 2 * np.sum(np.logaddexp(0, X @ b) - y * (X @ b))
    return b, np.sqrt(np.diag(np.linalg.inv(G))), dev


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    n = 4000
    x1 = rng.integers(1, 3, n).astype(float)
    x2 = rng.normal(0, 1, n) * 1000.0           # badly scaled column
    x3 = rng.integers(0, 5, n).astype(float)
    eta = -1.0 + 0.6 * x1 + 0.0004 * x2 - 0.3 * x3
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    const = np.ones(n) * 2.0                     # aliased with the intercept
    dup = x1 * 2.0                               # aliased with x1
    feats = np.column_stack([x1, x2, x3, const, dup])
    df = spark.createDataFrame([(list(map(float, f)), float(t)) for f, t in zip(feats, y)],
                               "features array<double>, label double").repartition(5)
    return df, feats, y


def test_matches_numpy(sample):
    df, feats, y = sample
    fit = glm.fit_logit_models(df, [[0, 1, 2, 3]], 5)[0]
    X = np.column_stack([np.ones(len(y)), feats[:, :3]])
    b, se, dev = newton(X, y)
    assert fit.converged
    assert fit.beta[:4] == pytest.approx(b, rel=1e-7, abs=1e-10)
    assert fit.std_error[:4] == pytest.approx(se, rel=1e-6)
    assert fit.deviance == pytest.approx(dev, rel=1e-10)


def test_aliased_columns_are_left_out(sample):
    df, feats, y = sample
    fit = glm.fit_logit_models(df, [[0, 1, 2, 3, 4, 5]], 5)[0]
    assert fit.aliased == [4, 5]
    assert fit.k == 4
    ref = glm.fit_logit_models(df, [[0, 1, 2, 3]], 5)[0]
    assert fit.deviance == pytest.approx(ref.deviance, rel=1e-10)
    rows = glm.coefficient_rows(fit, ["intercept", "x1", "x2", "x3", "const", "dup"])
    assert rows[4][2:] == (None, None, None, None) and rows[5][2:] == (None, None, None, None)


def test_batch_equals_single_fits(sample):
    df, _, _ = sample
    batch = glm.fit_logit_models(df, [[0], [0, 1], [0, 1, 2]], 5)
    for cols, f in zip([[0], [0, 1], [0, 1, 2]], batch):
        single = glm.fit_logit_models(df, [cols], 5)[0]
        assert f.deviance == pytest.approx(single.deviance, rel=1e-10)
    assert batch[0].deviance == pytest.approx(batch[0].null_deviance, rel=1e-10)
    assert batch[0].deviance >= batch[1].deviance >= batch[2].deviance


def test_fits_from_earlier_start_sums_are_equal(sample):
    df, _, _ = sample
    models = [[0, 2], [0, 1, 3]]
    again = glm.fit_logit_models(df, models, 5, first=glm.start_sums(df, 5))
    for a, b in zip(again, glm.fit_logit_models(df, models, 5)):
        assert (a.n, a.n_pos, a.aliased) == (b.n, b.n_pos, b.aliased)
        np.testing.assert_allclose(a.beta, b.beta, rtol=1e-9)
        assert a.beta[[c for c in range(6) if c not in a.columns]].tolist() == [0.0] * (6 - len(a.columns))


def test_two_group_closed_form(spark):
    a, b, c, d = 243, 5758, 89, 3910
    y = [1.0] * a + [0.0] * b + [1.0] * c + [0.0] * d
    x = [1.0] * (a + b) + [2.0] * (c + d)
    df = spark.createDataFrame([([xi], yi) for xi, yi in zip(x, y)], "features array<double>, label double")
    fit = glm.fit_logit_models(df, [[0, 1]], 1)[0]
    rows = two_group_logit(a, b, c, d, "appOrSite")
    assert fit.beta[1] == pytest.approx(rows[1][2], rel=1e-8)
    assert fit.beta[0] == pytest.approx(rows[0][2], rel=1e-8)
    assert fit.std_error[1] == pytest.approx(rows[1][3], rel=1e-6)
    assert rows[1][2] == pytest.approx(-0.617372, abs=1e-6)
    assert two_group_logit(0, 1, 2, 3, "x")[1][2] is None


def test_grouped_fits_equal_filtered_fits(sample, spark):
    from pyspark.sql import functions as F

    df, _, _ = sample
    grouped = df.withColumn("grp", F.when(F.rand(3) < 0.5, "a").otherwise("b")).persist()
    fits = glm.fit_logit_models(grouped, [[0, 1, 2, 3]] * 2, 5, group_col="grp", groups=["a", "b"])
    for f, key in zip(fits, ["a", "b"]):
        ref = glm.fit_logit_models(grouped.where(F.col("grp") == key), [[0, 1, 2, 3]], 5)[0]
        assert f.n == ref.n and f.n_pos == ref.n_pos
        assert f.deviance == pytest.approx(ref.deviance, rel=1e-10)
        assert f.beta[:4] == pytest.approx(ref.beta[:4], rel=1e-8, abs=1e-12)
    grouped.unpersist()
