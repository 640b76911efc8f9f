"""Fitted models: saved and read back, and compared with NumPy fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresponse.constants import MODEL_FEATURES
from adresponse.operators import glm, logistic
from adresponse.operators.features import encode_features
from adresponse.operators.scoring import margin_column, vector_value
from adresponse.plans import common, encoding, inference, ingest, training
from adresponse.sources.click_models import read_click_model, write_users, write_weights


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def fitted_probabilities(X, y, X_new):
    """Maximum-likelihood logit probabilities; columns may be collinear."""
    scale = np.abs(X).max(axis=0)
    scale[scale == 0] = 1.0
    X, X_new, b = X / scale, X_new / scale, np.zeros(X.shape[1])
    for _ in range(40):
        mu = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.pinv((X * (mu * (1 - mu))[:, None]).T @ X, rcond=1e-12) @ (X.T @ (y - mu))
    return 1 / (1 + np.exp(-X @ b)), 1 / (1 + np.exp(-X_new @ b))


def test_saved_model_scores_as_the_fit_does(spark, tmp_path):
    rng = np.random.default_rng(5)
    X = rng.normal(0, 1, (600, len(MODEL_FEATURES)))
    y = (rng.random(600) < 1 / (1 + np.exp(-X[:, 0]))).astype(float)
    df = spark.createDataFrame([(x.tolist(), float(t)) for x, t in zip(X, y)], "features array<double>, label double")
    model = logistic.fit_logistic(df)
    write_weights(spark, model, str(tmp_path))
    write_users(spark.createDataFrame([("a", 2, 0)], "user string, n long, user_index int"), str(tmp_path))
    terms, users = read_click_model(spark, str(tmp_path))
    assert [tuple(r) for r in users.collect()] == [("a", 2, 0)]
    scored = logistic.score_with(model, df).withColumn("margin", margin_column(terms, vector_value())).collect()
    assert [1 / (1 + np.exp(-r.margin)) for r in scored] == pytest.approx([r.probability for r in scored], rel=1e-12)


def test_landed_predictions_follow_from_the_saved_tables(spark, sf, tmp_path):
    out = training.predict_landed_clicks(spark, sf, output_dir=str(tmp_path))
    terms, users = read_click_model(spark, f"{tmp_path}/click_model")
    index = {r.user: r.user_index for r in users.collect()}
    lines = ingest.ingest_impression_json(spark, sf).withColumn("name", F.col("user"))
    coded = encode_features(lines.withColumn("user_code", F.lit(0)), common.taxonomy(spark, sf),
                            keep=["file_name", "line_no", "name"], features=MODEL_FEATURES).collect()
    expected = {}
    for r in coded:
        codes = r.asDict() | {"intercept": 1.0, "user": None if r.name is None else index.get(r.name, len(index))}
        if all(codes[f] is not None for f in MODEL_FEATURES):
            expected[r.file_name, r.line_no] = sum(w * codes[t] for t, w in terms)
    got = {(r.file_name, r.line_no): r for r in out.collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    for key, margin in expected.items():
        assert got[key].margin == pytest.approx(margin, rel=1e-9, abs=1e-12)
        assert got[key].prediction == (got[key].probability > 0.5)


def test_training_table_values(spark, sf):
    rows = training.prepare_training_features(spark, sf).collect()
    kept = training.rebalanced_impressions(spark, sf).select("impression_id", "user", "label").collect()
    counts = {}
    for r in kept:
        counts[r.user] = counts.get(r.user, 0) + 1
    index = {u: i for i, u in enumerate(sorted(counts, key=lambda u: (-counts[u], u)))}
    at = MODEL_FEATURES.index("user")
    assert sorted((r.impression_id, r.features[at], r.label) for r in rows) == sorted(
        (r.impression_id, float(index[r.user]), float(r.label)) for r in kept)
    whole = {(r.impression_id, *r.features[:at], *r.features[at + 1:], r.label)
             for r in encoding.assemble_features(spark, sf).collect()}
    assert all((r.impression_id, *r.features[:at], *r.features[at + 1:], r.label) in whole for r in rows)


def test_univariate_fit_equals_the_iterative_one(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = inference.univariate_glm(spark, sf).orderBy("position").collect()
    data = np.array(encoding.encode_app_or_site(spark, sf).join(
        encoding.encode_label(spark, sf).distinct(), ["impression_id", "received_at"]).where(
        "appOrSite IS NOT NULL AND label IS NOT NULL").select("appOrSite", "label").collect(), float)
    X = np.column_stack([np.ones(len(data)), data[:, 0]])
    p, _ = fitted_probabilities(X, data[:, 1], X)
    assert [1 / (1 + np.exp(-rows[0].estimate - rows[1].estimate * x)) for x in data[:50, 0]] == pytest.approx(p[:50])


def test_scaled_holdout_equals_numpy(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.01"
    m = inference.glm_holdout_evaluation_scaled(spark, sf, output_dir=str(tmp_path)).first()
    n = spark.read.parquet(f"{sf}/impressions.parquet").count()
    rows = inference.ordered_design(spark, sf, n // 2, n - n // 2).collect()
    parts = {}
    for name in ("train", "test"):
        X = np.array([r.features for r in rows if r.part == name])
        parts[name] = np.column_stack([np.ones(len(X)), X]), np.array([r.label for r in rows if r.part == name])
    (X, y), (X_new, y_new) = parts["train"], parts["test"]
    _, p = fitted_probabilities(X, y, X_new)
    assert (m.n_train, m.n_test) == (len(y), len(y_new))
    assert m.accuracy == pytest.approx(np.mean((p > 0.5) == y_new))
    pos, neg = p[y_new == 1], p[y_new == 0]
    wins = np.mean((pos[:, None] > neg).astype(float) + 0.5 * (pos[:, None] == neg))
    assert m.auc == pytest.approx(wins, abs=1e-3)
    assert m.sensitivity == pytest.approx(np.mean(neg <= 0.5))
    roc = spark.read.parquet(f"{tmp_path}/holdout_roc").agg(F.max("fpr"), F.max("tpr"), F.min("tpr")).first()
    assert tuple(roc) == (1.0, 1.0, 0.0)


def test_backward_selection_equals_numpy(spark):
    rng = np.random.default_rng(11)
    X = np.zeros((1500, len(MODEL_FEATURES)))
    X[:, :4] = rng.normal(0, 1, (1500, 4))
    X[:, 4] = 3.0  # says nothing: never worth a step
    y = (rng.random(1500) < 1 / (1 + np.exp(-X[:, 1]))).astype(float)
    df = spark.createDataFrame([(x.tolist(), float(t)) for x, t in zip(X, y)],
                               "features array<double>, label double").persist()
    start = [0, 1, 2, 3, 4, 5]
    path, _ = inference.backward_path(df, glm.fit_logit_models(df, [start], len(MODEL_FEATURES))[0])
    df.unpersist()

    def aic(columns):
        Z = np.column_stack([np.ones(len(y)), *[X[:, c - 1] for c in columns if c]])
        p, _ = fitted_probabilities(Z, y, Z)
        return -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)) + 2 * np.linalg.matrix_rank(Z)

    current, expected = start, []
    while True:
        best = min(current[1:], key=lambda c: (round(aic([k for k in current if k != c]), 6), c))
        if aic([k for k in current if k != best]) >= aic(current) - 1e-6:
            break
        current = [k for k in current if k != best]
        expected.append(inference.TERMS[best])
    assert [removed for _, removed, _, _ in path[1:]] == expected
    assert expected and inference.TERMS[5] not in expected
