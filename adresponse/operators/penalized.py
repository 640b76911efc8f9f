"""Penalized logistic fits for cross-validation, all in the same scans.

For each penalty there is one model without each fold and one on all rows. A
scan sums, for every fold, the likelihood terms of the models that learn from
it; a model's own sums are those of its folds together. So the number of scans
is that of the slowest fit, whatever the number of models, and the driver only
sees sums as large as the coefficients.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from adresponse.operators.glm import likelihood_sums

#: A feature whose variance is a smaller part of its mean square is constant.
CONSTANT = 1e-13


@dataclass
class PenalizedFit:
    """The model with penalty ``reg`` on all rows but those of fold ``without``
    (None: on all). ``beta`` starts with the intercept and is None when the rows
    lack a class."""
    reg: float
    without: int | None
    beta: np.ndarray | None = None
    converged: bool = False
    ridge: np.ndarray = field(default_factory=lambda: np.zeros(0))
    used: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    loss: float = math.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _start(fit: PenalizedFit, n: int, positives: int, gram: np.ndarray) -> None:
    """The intercept-only model, with each feature's penalty in its own unit."""
    if not 0 < positives < n:
        return
    mean, square = gram[0] / n, np.diag(gram) / n
    variance = square - mean ** 2
    constant = variance <= CONSTANT * square
    fit.ridge = fit.reg * np.where(constant, 0.0, variance)
    fit.used = np.flatnonzero(~constant | (np.arange(len(mean)) == 0))
    fit.beta = np.zeros(len(mean))
    fit.beta[0] = math.log(positives / (n - positives))
    fit.step = np.zeros(len(mean))


def _advance(fit: PenalizedFit, sums: tuple, tol: float) -> None:
    """One Newton step from the sums at ``fit.beta``; a step that has made the
    loss larger is halved instead."""
    gram, gradient, deviance, n = sums
    loss = deviance / (2 * n) + fit.ridge @ fit.beta ** 2 / 2
    if loss > fit.loss + 1e-12:
        fit.step = fit.step / 2
        fit.beta = fit.beta - fit.step
        return
    u = fit.used
    hessian = gram[np.ix_(u, u)] / n + np.diag(fit.ridge[u])
    slope = gradient[u] / n - fit.ridge[u] * fit.beta[u]
    scale = np.sqrt(np.diag(hessian))
    step = np.linalg.solve(hessian / np.outer(scale, scale), slope / scale) / scale
    fit.converged = slope @ step < tol  # about twice what the loss can still fall
    fit.loss, fit.step = loss, np.zeros_like(fit.beta)
    fit.step[u] = step
    fit.beta = fit.beta + fit.step


def fit_folds(design: DataFrame, regs: list[float], folds: int, n_features: int, features_col: str = "features",
              label_col: str = "label", fold_col: str = "fold", tol: float = 1e-14, max_iter: int = 100) -> list[PenalizedFit]:
    """For each penalty the fits without each fold, then the one on all rows.

    A fit minimizes the mean log-loss plus ``reg`` / 2 times the sum of squared
    coefficients of the standardized features; the intercept is free and a
    constant feature gets 0. ``fold_col`` holds 0 to ``folds - 1``. Persist
    ``design`` first: it is scanned once per step.
    """
    width = n_features + 1
    fits = [PenalizedFit(reg, without) for reg in regs for without in [*range(folds), None]]

    def summed(betas: list[np.ndarray], learns: list[list[int]]) -> list[tuple]:
        of = [(m, fold) for m, own in enumerate(learns) for fold in own]
        parts = likelihood_sums(design, np.stack([betas[m] for m, _ in of]), features_col, label_col, fold_col, [f for _, f in of])
        out = [[np.zeros((width, width)), np.zeros(width), 0.0, 0, 0] for _ in learns]
        for k, (m, _) in enumerate(of):
            if k in parts:
                out[m] = [x + y for x, y in zip(out[m], parts[k])]
        return out

    def own(fit: PenalizedFit) -> list[int]:
        return [f for f in range(folds) if f != fit.without]

    by_fold = summed([np.zeros(width)] * folds, [[f] for f in range(folds)])
    for fit in fits:
        gram, _, _, n, positives = (sum(x) for x in zip(*[by_fold[f] for f in own(fit)]))
        _start(fit, n, positives, 4 * gram)  # each row weighs a quarter at 0
    for _ in range(max_iter):
        active = [f for f in fits if f.beta is not None and not f.converged]
        if not active:
            break
        for fit, sums in zip(active, summed([f.beta for f in active], [own(f) for f in active])):
            _advance(fit, sums[:4], tol)
    return fits
