"""Inference jobs on a real table against a brute-force NumPy fit of the
design that DuckDB builds from the same files."""

import numpy as np
import pytest

from adresponse.plans import inference
from adresponse.plans.encoding import ASSEMBLED_FEATURES_SQL
from tests.oracle import duck


def newton(X, y, iters=60):
    b = np.zeros(X.shape[1])
    b[0] = np.log(y.mean() / (1 - y.mean()))
    for _ in range(iters):
        eta = X @ b
        mu = 1 / (1 + np.exp(-eta))
        G = (X * (mu * (1 - mu))[:, None]).T @ X
        b = b + np.linalg.solve(G, X.T @ (y - mu))
    eta = X @ b
    mu = 1 / (1 + np.exp(-eta))
    G = (X * (mu * (1 - mu))[:, None]).T @ X
    return b, np.sqrt(np.diag(np.linalg.inv(G))), 2 * np.sum(np.logaddexp(0, eta) - y * eta)


def independent_columns(X, cols):
    kept = []
    for c in cols:
        if np.linalg.matrix_rank(X[:, kept + [c]]) == len(kept) + 1:
            kept.append(c)
    return kept


@pytest.fixture(scope="module")
def table(data_root):
    sf = f"{data_root}/sf0.01"
    rows = duck(sf).sql(ASSEMBLED_FEATURES_SQL).fetchall()
    X = np.array([[1.0] + list(r[2]) for r in rows])
    y = np.array([r[3] for r in rows])
    return sf, X, y


def test_fit_glm_matches_numpy(spark, table):
    sf, X, y = table
    kept = independent_columns(X, list(range(X.shape[1])))
    b, se, dev = newton(X[:, kept], y)
    got = {r.position: r for r in inference.fit_glm(spark, sf).collect()}
    for i, c in enumerate(kept):
        assert got[c].estimate == pytest.approx(b[i], rel=1e-6, abs=1e-9)
        assert got[c].std_error == pytest.approx(se[i], rel=1e-5)
    for c in set(range(X.shape[1])) - set(kept):
        assert got[c].estimate is None
    st = inference.glm_fit_statistics(spark, sf).first()
    assert st.deviance == pytest.approx(dev, rel=1e-9)
    assert st.k == len(kept) and st.n == len(y)


def test_anova_matches_numpy_prefix_fits(spark, table):
    sf, X, y = table
    rows = {r.step: r for r in inference.deviance_anova(spark, sf).collect()}
    for j in (1, 5, 13, 25):
        kept = independent_columns(X, list(range(j + 1)))
        _, _, dev = newton(X[:, kept], y)
        assert rows[j].resid_deviance == pytest.approx(dev, rel=1e-8)
