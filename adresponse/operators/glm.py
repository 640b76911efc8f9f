"""Unpenalized binomial logit models fitted by iteratively reweighted least
squares (Newton's method for the canonical link), many models at once.

Each iteration is one Spark pass: every task turns its rows into NumPy arrays
and accumulates, for every model of the batch, the weighted Gram matrix
``X'WX``, the score ``X'(y - mu)`` and the deviance; Spark sums the partial
results per model (partial then final aggregation). Only these
coefficient-sized sums reach the driver, which solves the small systems.

Batching is what makes the inference jobs affordable: the 26 nested models of
an analysis of deviance, the one-feature screens, or all candidates of a
backward-selection round cost one pass per iteration together, not one pass
per model.

Aliasing is detected from the first pass, where every model has a constant
weight so its Gram matrix is proportional to ``X'X``: in column order, a column
whose residual after the earlier kept columns vanishes is aliased, left out and
reported as NULL. Systems are solved after symmetric diagonal scaling, which
keeps features on very different scales (bid floors with outliers, user
indices in the millions) well conditioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.functions import stats

ALIAS_TOLERANCE = 1e-10


@dataclass
class LogitFit:
    """A fitted model over design columns ``columns`` (0 is the intercept,
    ``j`` is feature ``j - 1``)."""
    columns: list[int]
    beta: np.ndarray                     # length = full design width; 0 where unused
    aliased: list[int] = field(default_factory=list)
    std_error: np.ndarray | None = None  # full width; NaN where unused
    deviance: float = float("nan")
    null_deviance: float = float("nan")
    n: int = 0
    n_pos: int = 0
    iterations: int = 0
    converged: bool = False

    @property
    def used(self) -> list[int]:
        return [c for c in self.columns if c not in self.aliased]

    @property
    def k(self) -> int:
        return len(self.used)

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * self.k


def _stats_schema() -> T.StructType:
    return T.StructType([T.StructField("model", T.IntegerType(), False),
                         T.StructField("stats", T.ArrayType(T.DoubleType(), False), False)])


def likelihood_sums(design: DataFrame, betas: np.ndarray, features_col: str, label_col: str,
          group_col: str | None = None, model_groups: list | None = None,
          columns: list[list[int]] | None = None):
    """One pass: per model, (G, g, deviance, n, sum_y) at coefficients ``betas``
    (models x width). With ``group_col``, model ``m`` only sees the rows whose
    group equals ``model_groups[m]`` (None: all rows). With ``columns``, only the
    entries of ``columns[m]`` are computed for it, and the others are 0."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    m_count, width = betas.shape
    B = np.asarray(betas, dtype="float64")
    groups = list(model_groups) if model_groups is not None else [None] * m_count
    whole = list(range(width))
    used = [sorted(c) for c in columns] if columns is not None else [whole] * m_count

    def partial(batches):
        G = np.zeros((m_count, width, width))
        g = np.zeros((m_count, width))
        dev = np.zeros(m_count)
        n = np.zeros(m_count)
        sy = np.zeros(m_count)
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            X = np.empty((batch.num_rows, width))
            X[:, 0] = 1.0
            # all values of the column at once, not an array for each row
            X[:, 1:] = batch.column(features_col).flatten().to_numpy(zero_copy_only=False).reshape(-1, width - 1)
            y = batch.column(label_col).to_numpy(zero_copy_only=False).astype("float64")
            gv = batch.column(group_col).to_numpy(zero_copy_only=False) if group_col is not None else None
            rows_of = {}
            for grp in set(groups):
                rows_of[grp] = slice(None) if grp is None else np.nonzero(gv == grp)[0]
            # each model only touches its own group's rows
            for m in range(m_count):
                sel = rows_of[groups[m]]
                Xs, ys = X[sel], y[sel]
                if len(ys) == 0:
                    continue
                c = used[m]
                if c != whole:
                    Xs = Xs[:, c]
                eta = Xs @ B[m, c]
                mu = 1.0 / (1.0 + np.exp(-eta))
                G[m][np.ix_(c, c)] += (Xs * (mu * (1.0 - mu))[:, None]).T @ Xs
                g[m, c] += (ys - mu) @ Xs
                dev[m] += 2.0 * (np.logaddexp(0.0, eta) - ys * eta).sum()
                n[m] += len(ys)
                sy[m] += ys.sum()
        if not seen:
            return
        rows = [np.concatenate([G[m].ravel(), g[m], [dev[m], n[m], sy[m]]]) for m in range(m_count)]
        yield pa.RecordBatch.from_arrays([pa.array(range(m_count), pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["model", "stats"])

    cols = [features_col, label_col] + ([group_col] if group_col else [])
    parts = design.select(*cols).mapInArrow(partial, _stats_schema())
    summed = parts.groupBy("model").agg(Summarizer.sum(array_to_vector("stats")).alias("s")).collect()
    out = {}
    for r in summed:
        s = r["s"].toArray()
        ww = width * width
        out[int(r["model"])] = (s[:ww].reshape(width, width), s[ww:ww + width],
                                float(s[ww + width]), int(round(s[ww + width + 1])),
                                int(round(s[ww + width + 2])))
    return out


def _equilibrate(G: np.ndarray):
    d = np.sqrt(np.clip(np.diag(G), 0.0, None))
    d[d == 0] = 1.0
    return G / np.outer(d, d), d


def _aliased_columns(G: np.ndarray, columns: list[int]) -> list[int]:
    """Columns (in order) that are linear combinations of earlier ones."""
    sub = G[np.ix_(columns, columns)]
    diag = np.diag(sub).copy()
    aliased, kept = [], []
    for i, c in enumerate(columns):
        if diag[i] <= 0:
            aliased.append(c)
            continue
        if kept:
            Gk = sub[np.ix_(kept, kept)]
            v = sub[kept, i]
            Gs, d = _equilibrate(Gk)
            coef = np.linalg.solve(Gs, v / d) / d
            resid = diag[i] - v @ coef
        else:
            resid = diag[i]
        if resid / diag[i] < ALIAS_TOLERANCE:
            aliased.append(c)
        else:
            kept.append(i)
    return aliased


def _solve(G: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    Gs, d = _equilibrate(G)
    return np.linalg.solve(Gs, rhs / d) / d


def _inverse(G: np.ndarray) -> np.ndarray:
    Gs, d = _equilibrate(G)
    return np.linalg.inv(Gs) / np.outer(d, d)


def null_deviance(n: int, n_pos: int) -> float:
    """Deviance of the intercept-only fit with ``n_pos`` ones of ``n``."""
    n_neg = n - n_pos
    dev = 0.0
    for k in (n_pos, n_neg):
        if k > 0:
            dev -= 2.0 * k * math.log(k / n)
    return dev


def start_sums(design: DataFrame, n_features: int, features_col: str = "features", label_col: str = "label",
               group_col: str | None = None, groups: list | None = None) -> dict:
    """The sums from which every fit on ``design`` starts, by group (None: all
    rows). They are the same for all models."""
    groups = groups or [None]
    sums = likelihood_sums(design, np.zeros((len(groups), n_features + 1)), features_col, label_col, group_col, groups)
    return {groups[j]: found for j, found in sums.items()}


def fit_logit_models(design: DataFrame, models: list[list[int]], n_features: int,
                     features_col: str = "features", label_col: str = "label",
                     max_iter: int = 25, tol: float = 1e-8,
                     start: list[np.ndarray] | None = None,
                     group_col: str | None = None, groups: list | None = None,
                     first: dict | None = None) -> list[LogitFit]:
    """Fit every model (a list of design columns; the intercept, 0, is added
    when missing) by maximum likelihood on ``design`` rows of a numeric
    feature array and a 0/1 label. With ``group_col``, model ``i`` is fitted
    on the rows whose group equals ``groups[i]`` only, so one batch can fit
    the same model for many groups. Persist ``design`` first when it is
    costly to recompute: it is scanned once per iteration, and once before
    unless the ``start_sums`` of an earlier call are given as ``first``."""
    width = n_features + 1
    groups = list(groups) if groups is not None else [None] * len(models)
    fits = []
    for cols in models:
        cols = [0] + [c for c in cols if c != 0]
        fits.append(LogitFit(columns=cols, beta=np.zeros(width)))
    if not fits:
        return fits

    # first pass at the intercept-only start: weights are constant per group
    if first is None:
        first = start_sums(design, n_features, features_col, label_col, group_col, list(dict.fromkeys(groups)))
    for i, f in enumerate(fits):
        if groups[i] not in first or first[groups[i]][3] == 0:
            f.aliased = list(f.columns)
            continue
        G0, _, _, n, n_pos = first[groups[i]]
        f.n, f.n_pos, f.null_deviance = n, n_pos, null_deviance(n, n_pos)
        f.aliased = _aliased_columns(G0, f.columns)
        ybar = n_pos / n
        if start is not None and start[i] is not None:
            f.beta = np.array(start[i], dtype="float64")
            f.beta[[c for c in range(width) if c not in f.used]] = 0.0
        elif 0 < ybar < 1:
            f.beta[0] = math.log(ybar / (1.0 - ybar))

    active = [i for i, f in enumerate(fits) if f.n > 0]
    last_dev = {i: None for i in active}
    for it in range(1, max_iter + 2):
        if not active:
            break
        betas = np.stack([fits[i].beta for i in active])
        res = likelihood_sums(design, betas, features_col, label_col, group_col if group_col else None,
                    [groups[i] for i in active] if group_col else None, [fits[i].used for i in active])
        still = []
        for j, i in enumerate(active):
            f = fits[i]
            G, g, dev, _, _ = res[j]
            f.deviance = dev
            f.iterations = it
            u = f.used
            prev = last_dev[i]
            done = prev is not None and abs(dev - prev) / (abs(dev) + 0.1) < tol
            try:
                cov = _inverse(G[np.ix_(u, u)])
                se = np.full(width, np.nan)
                se[u] = np.sqrt(np.clip(np.diag(cov), 0.0, None))
                f.std_error = se
            except np.linalg.LinAlgError:
                f.std_error = np.full(width, np.nan)
            if done or it > max_iter:
                f.converged = done
                continue
            try:
                step = _solve(G[np.ix_(u, u)], g[u])
            except np.linalg.LinAlgError:
                f.converged = False
                continue
            f.beta[u] = f.beta[u] + step
            last_dev[i] = dev
            still.append(i)
        active = still
    return fits


def coefficient_rows(fit: LogitFit, names: list[str]) -> list[tuple]:
    """(position, term, estimate, std_error, z, p_value) per design column of
    the model, NULL for aliased terms. ``names[j]`` names column ``j``."""
    rows = []
    for pos, c in enumerate(fit.columns):
        if c in fit.aliased:
            rows.append((pos, names[c], None, None, None, None))
            continue
        est = float(fit.beta[c])
        se = float(fit.std_error[c]) if fit.std_error is not None else float("nan")
        se = None if math.isnan(se) else se
        z = est / se if se else None
        rows.append((pos, names[c], est, se, z, stats.normal_two_sided_p(z)))
    return rows


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("z", T.DoubleType()), T.StructField("p_value", T.DoubleType())])


def linear_predictor(fit: LogitFit, features_col: str = "features"):
    """Column: intercept + sum(beta_j * features[j - 1]) over used columns."""
    eta = F.lit(float(fit.beta[0]))
    for c in fit.used:
        if c == 0:
            continue
        eta = eta + F.lit(float(fit.beta[c])) * F.get(F.col(features_col), c - 1)
    return eta
