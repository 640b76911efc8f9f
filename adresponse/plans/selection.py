"""Jobs that choose between click models.

* ``cross_validate_click_model``: the penalty, by three-fold cross-validation.
* ``compare_click_models``: the logistic model beside a random forest.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import MODEL_FEATURES
from adresponse.operators import evaluation as ev
from adresponse.operators import logistic
from adresponse.operators import sampling as S
from adresponse.operators.forest import fit_forest
from adresponse.operators.penalized import PenalizedFit, fit_folds
from adresponse.operators.scoring import probability
from adresponse.plans.common import assembled
from adresponse.session import output_path
from adresponse.sources.sinks import write_table

PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 3


def _margin(beta: np.ndarray) -> Column:
    terms = [F.lit(float(b)) * F.get("features", k) for k, b in enumerate(beta[1:]) if b]
    return reduce(lambda a, b: a + b, terms, F.lit(float(beta[0])))


def fold_areas(design: DataFrame, fits: list[PenalizedFit]) -> DataFrame:
    """``(reg, fold, auc)``: each fold's exact ROC area under the models that
    have not learned from it."""
    def scores(reg: float) -> Column:
        own = [F.when(F.col("fold") == f.without, probability(_margin(f.beta)))
               for f in fits if f.reg == reg and f.without is not None and f.beta is not None]
        return F.struct(F.lit(reg).alias("reg"), F.coalesce(F.lit(None).cast("double"), *own).alias("score"))

    regs = sorted({f.reg for f in fits})
    scored = design.select("fold", "label", F.inline(F.array(*map(scores, regs))))
    return ev.exact_auc(scored, "score", "label", ["reg", "fold"]).select("reg", "fold", "auc")


def cross_validate_click_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Mean ROC area of the click model under each penalty over three folds of
    impressions, with the best one marked. The model with that penalty on all
    rows is written as (position, term, estimate).

    Copies of an impression share its fold. A fold without an area, because it
    or its training rows lack a class, does not count.
    """
    design = assembled(spark, data_dir, keep=["impression_id"]).select(
        F.pmod("impression_id", F.lit(FOLDS)).cast("int").alias("fold"), "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_folds(design, list(penalties), FOLDS, len(MODEL_FEATURES))
        areas = fold_areas(design, fits).groupBy("reg").agg(F.count("auc").cast("int").alias("folds"), F.avg("auc").alias("mean_auc"))
        found = {r["reg"]: (r["folds"], r["mean_auc"]) for r in areas.collect()}  # a row for each penalty
    finally:
        design.unpersist()
    rows = [(reg, *found.get(reg, (0, None))) for reg in penalties]
    best = max((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[0]), default=(None,))[0]
    chosen = next((f.beta for f in fits if f.reg == best and f.without is None and f.beta is not None), np.zeros(0))
    terms = [(k, name, float(b)) for k, (name, b) in enumerate(zip(["intercept", *MODEL_FEATURES], chosen))]
    write_table(spark.createDataFrame(terms, logistic.COEFFICIENT_SCHEMA), output_path(spark, output_dir, "cross_validated_coefficients"))
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "reg double, folds int, mean_auc double, best boolean")


def compare_click_models(spark: SparkSession, data_dir: str, seed: int = 0, negative_fraction: float = 0.035) -> DataFrame:
    """The penalized logistic model and a random forest, fitted on the same
    rebalanced rows and tested on the same fifth of the impressions.

    One row per model. A model that cannot be fitted, because its rows lack a
    class, has no figures.
    """
    rows = assembled(spark, data_dir, keep=["impression_id", "received_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("impression_id") % 5 == 0)
    train = S.rebalance_classes(S.with_copy_number(rows.where(F.col("impression_id") % 5 != 0)), negative_fraction,
                                seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = train.select("label").distinct().count()
        out = []
        for name, fit in (("logistic", logistic.fit_logistic), ("forest", fit_forest)):
            probabilities = F.col("probability") if classes == 2 else F.lit(None).cast("double")
            scored = (logistic.score_with(fit(train), test) if classes == 2 else test).select("label", probabilities.alias("p"))
            scored = scored.withColumn("prediction", F.col("p") > 0.5)
            counts = ev.confusion_counts(scored).withColumn("n", F.col("n"))
            rates = ev.classification_rates(counts).first() if classes == 2 else (None,) * 4
            n, clicks = counts.select("n", "label_true").first()
            auc = ev.exact_auc(scored, "p", "label").first()
            out.append((name, n, clicks, auc["auc"] if auc else None, rates[0], rates[2], rates[3]))
    finally:
        train.unpersist()
        rows.unpersist()
    return spark.createDataFrame(out, "model string, n_test long, clicks long, auc double, accuracy double, recall double, specificity double")
