"""Statistical inference on the unpenalized logit model of click.

Every job fits maximum-likelihood models with ``operators.glm`` on the valid
impressions' 25-feature vectors. The design is persisted for the duration of
a job because each IRLS iteration scans it once; fits that belong together
(nested models, one-feature screens, selection candidates) share each scan.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.constants import MODEL_FEATURES
from adresponse.functions import stats
from adresponse.functions.encoders import app_or_site_code
from adresponse.operators import evaluation as ev
from adresponse.operators import glm
from adresponse.operators.scoring import probability
from adresponse.operators.validation import valid_rows
from adresponse.plans.common import assembled, encoded_with_users, taxonomy
from adresponse.operators.features import assemble_features
from adresponse.plans.sampling import parts_by_arrival
from adresponse.session import output_path
from adresponse.sources.sinks import write_table
from adresponse.sources.tables import read_impressions

TERMS = ["intercept"] + MODEL_FEATURES
ALL_COLUMNS = list(range(len(TERMS)))
N_FEATURES = len(MODEL_FEATURES)


@contextmanager
def persisted(df: DataFrame):
    """Persist ``df`` for the block (an iterative fit scans it many times)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _design(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled(spark, data_dir, keep=[])


def _coefficients_df(spark: SparkSession, fit: glm.LogitFit) -> DataFrame:
    return spark.createDataFrame(glm.coefficient_rows(fit, TERMS), glm.COEFFICIENT_SCHEMA)


def full_fit(design: DataFrame) -> glm.LogitFit:
    """The maximum-likelihood fit of all 25 features and the intercept."""
    return glm.fit_logit_models(design, [ALL_COLUMNS], N_FEATURES)[0]


def fit_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error, z and two-sided p of every term of the full
    25-feature logit model; aliased terms are NULL."""
    with persisted(_design(spark, data_dir)) as design:
        fit = full_fit(design)
    return _coefficients_df(spark, fit)


FIT_STATISTICS_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("null_deviance", T.DoubleType()), T.StructField("deviance", T.DoubleType()),
    T.StructField("df_null", T.LongType()), T.StructField("df_residual", T.LongType()),
    T.StructField("aic", T.DoubleType())])


def _fit_statistics(spark, fit: glm.LogitFit) -> DataFrame:
    return spark.createDataFrame([(fit.n, fit.k, fit.null_deviance, fit.deviance, fit.n - 1,
                                   fit.n - fit.k, fit.aic)], FIT_STATISTICS_SCHEMA)


def glm_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, k, null and residual deviance, their degrees of freedom and AIC."""
    with persisted(_design(spark, data_dir)) as design:
        fit = full_fit(design)
    return _fit_statistics(spark, fit)


PSEUDO_R2_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in
                                 ["llh", "llh_null", "g2", "mcfadden", "r2ml", "r2cu"]])


def _pseudo_r2(spark, fit: glm.LogitFit) -> DataFrame:
    d, d0, n = fit.deviance, fit.null_deviance, fit.n
    g2 = d0 - d
    mcf = 1.0 - d / d0 if d0 else None
    r2ml = 1.0 - math.exp(-g2 / n) if n else None
    den = 1.0 - math.exp(-d0 / n) if n else 0.0
    r2cu = r2ml / den if r2ml is not None and den else None
    return spark.createDataFrame([(-d / 2.0, -d0 / 2.0, g2, mcf, r2ml, r2cu)], PSEUDO_R2_SCHEMA)


def pseudo_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods, G2, McFadden and Cox-Snell / Nagelkerke R2 of the fit."""
    with persisted(_design(spark, data_dir)) as design:
        fit = full_fit(design)
    return _pseudo_r2(spark, fit)


def residual_quantiles(design: DataFrame, fit: glm.LogitFit, accuracy: int = 10_000) -> DataFrame:
    """Exact min/max and approximate quartiles of the deviance residuals,
    computed in one aggregation over the rows (rank error below n/accuracy)."""
    eta = glm.linear_predictor(fit)
    y = F.col("label")
    # -2 log-likelihood of the row, in a form that stays finite for large |eta|
    ll2 = F.lit(2.0) * (F.log1p(F.exp(-F.abs(eta))) + F.greatest(eta, F.lit(0.0)) - y * eta)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    r = F.signum(y - p) * F.sqrt(ll2)
    res = design.select(r.alias("r"))
    q = F.percentile_approx("r", [0.25, 0.5, 0.75], accuracy)
    return res.agg(F.min("r").alias("min_resid"), q.alias("q"), F.max("r").alias("max_resid")).select(
        "min_resid", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max_resid")


def deviance_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of the deviance residuals of the full fit."""
    with persisted(_design(spark, data_dir)) as design:
        fit = full_fit(design)
        out = residual_quantiles(design, fit).collect()
    return spark.createDataFrame(out, "min_resid double, q1 double, median double, q3 double, max_resid double")


ANOVA_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("term", T.StringType()),
    T.StructField("df", T.IntegerType()), T.StructField("deviance", T.DoubleType()),
    T.StructField("resid_df", T.LongType()), T.StructField("resid_deviance", T.DoubleType()),
    T.StructField("p_value", T.DoubleType())])


def anova_rows(design: DataFrame) -> list[tuple]:
    """Sequential analysis of deviance: the 26 nested models fitted together."""
    models = [list(range(j + 1)) for j in range(N_FEATURES + 1)]
    fits = glm.fit_logit_models(design, models, N_FEATURES)
    n = fits[0].n
    rows = [(0, "NULL", None, None, n - 1, fits[0].deviance, None)]
    prev_df, prev_dev = n - 1, fits[0].deviance
    for j in range(1, N_FEATURES + 1):
        f = fits[j]
        df = 0 if j in f.aliased else 1
        drop = prev_dev - f.deviance
        resid_df = prev_df - df
        p = stats.chi2_upper_tail(max(drop, 0.0), df) if df else None
        rows.append((j, TERMS[j], df, drop, resid_df, f.deviance, p))
        prev_df, prev_dev = resid_df, f.deviance
    return rows


def deviance_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 25 features one by one and test each drop in deviance."""
    with persisted(_design(spark, data_dir)) as design:
        rows = anova_rows(design)
    return spark.createDataFrame(rows, ANOVA_SCHEMA)


def univariate_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of click on the app/site code alone, in closed form from the four
    cell counts that one aggregation returns: the slope is the log odds ratio
    of site against app."""
    imp = read_impressions(spark, data_dir)
    code = app_or_site_code("appOrSite")
    y = F.col("label")
    c = imp.where(code.isNotNull() & y.isNotNull()).agg(
        F.count_if((code == 1) & y).alias("a"), F.count_if((code == 1) & ~y).alias("b"),
        F.count_if((code == 2) & y).alias("c"), F.count_if((code == 2) & ~y).alias("d")).collect()[0]
    return spark.createDataFrame(two_group_logit(c["a"], c["b"], c["c"], c["d"], "appOrSite"),
                                 glm.COEFFICIENT_SCHEMA)


def two_group_logit(a: int, b: int, c: int, d: int, term: str) -> list[tuple]:
    """Coefficient rows of a logit on a predictor coded 1 (a clicks, b
    non-clicks) and 2 (c clicks, d non-clicks); NULL if a cell is empty."""
    if min(a, b, c, d) <= 0:
        return [(0, "intercept", None, None, None, None), (1, term, None, None, None, None)]
    la, lc = math.log(a / b), math.log(c / d)
    est = [2.0 * la - lc, lc - la]
    se = [math.sqrt(4.0 * (1 / a + 1 / b) + 1 / c + 1 / d), math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)]
    rows = []
    for pos, name in enumerate(["intercept", term]):
        z = est[pos] / se[pos]
        rows.append((pos, name, est[pos], se[pos], z, stats.normal_two_sided_p(z)))
    return rows


SCREEN_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("z", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("deviance_drop", T.DoubleType()),
    T.StructField("rank", T.IntegerType())])


def univariate_screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-feature logit fits for all 25 features (fitted together), ranked
    by deviance reduction."""
    with persisted(_design(spark, data_dir)) as design:
        fits = glm.fit_logit_models(design, [[0, j] for j in range(1, N_FEATURES + 1)], N_FEATURES)
    rows = []
    for j, f in enumerate(fits, start=1):
        coef = glm.coefficient_rows(f, TERMS)[1]
        rows.append([TERMS[j], coef[2], coef[3], coef[4], coef[5], f.null_deviance - f.deviance, j])
    order = sorted(rows, key=lambda r: (-r[5], r[6]))
    for rank, r in enumerate(order, start=1):
        r[6] = rank
    return spark.createDataFrame([tuple(r) for r in rows], SCREEN_SCHEMA)


SELECTION_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("removed", T.StringType()),
    T.StructField("n_terms", T.IntegerType()), T.StructField("aic", T.DoubleType())])


# AIC differences up to this count as equal.
AIC_TOLERANCE = 1e-6


def backward_path(design: DataFrame, fit: glm.LogitFit):
    """Backward elimination by AIC from the model ``fit``. Each round fits every
    one-feature-removed candidate together, warm-started from the current
    model. Returns the path rows and the final fit."""
    first = glm.start_sums(design, N_FEATURES)
    current = [c for c in fit.columns if c != 0]
    path = [(0, None, len(current), fit.aic)]
    step = 0
    while current:
        candidates = [[c for c in current if c != drop] for drop in current]
        starts = [fit.beta.copy() for _ in current]
        fits = glm.fit_logit_models(design, candidates, N_FEATURES, start=starts, first=first)
        best = min(range(len(current)), key=lambda i: (round(fits[i].aic, 6), current[i]))
        # Equal models differ by the tolerance of their fits.
        if not fits[best].aic < fit.aic - AIC_TOLERANCE:
            break
        step += 1
        removed = current[best]
        current = candidates[best]
        fit = fits[best]
        path.append((step, TERMS[removed], len(current), fit.aic))
    return path, fit


def backward_select(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backward stepwise selection by AIC from the full 25-feature model; the
    final model's coefficients are written as a table."""
    with persisted(_design(spark, data_dir)) as design:
        path, fit = backward_path(design, full_fit(design))
    write_table(_coefficients_df(spark, fit), output_path(spark, output_dir, "selected_model_coefficients"))
    return spark.createDataFrame(path, SELECTION_SCHEMA)


def ordered_design(spark: SparkSession, data_dir: str, n_train: int = 500_000, n_test: int = 500_000):
    """Train and test parts of the positional split, valid rows only, as
    feature vectors (user index over all impression rows)."""
    imp = read_impressions(spark, data_dir)
    rows = valid_rows(parts_by_arrival(imp, n_train, n_test))
    enc = encoded_with_users(rows, imp, taxonomy(spark, data_dir), ["part"], MODEL_FEATURES)
    return assemble_features(enc, keep=["part"])


HOLDOUT_SCHEMA = "n_train bigint, n_test bigint, accuracy double, auc double"


def holdout_scores(design: DataFrame, fit: glm.LogitFit | None) -> DataFrame:
    """``(p, label)`` of the test part; p is NULL without a fit."""
    p = F.lit(None).cast("double") if fit is None else probability(glm.linear_predictor(fit))
    return design.where(F.col("part") == "test").select(p.alias("p"), "label")


def holdout_metrics(scored: DataFrame) -> dict:
    """n_test, accuracy (class by p > 0.5) and exact AUC of scored test rows."""
    acc = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.try_divide(F.count_if(F.when(F.col("p") > 0.5, 1.0).otherwise(0.0) == F.col("label"))
                                  .cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy")).first()
    auc = ev.exact_auc(scored, "p", "label").first()["auc"]
    return {"n_test": acc["n_test"], "accuracy": acc["accuracy"], "auc": auc}


def glm_holdout_evaluation(spark: SparkSession, data_dir: str, n_train: int = 500_000,
                           n_test: int = 500_000) -> DataFrame:
    """Fit on the first ``n_train`` rows in arrival order, report accuracy and
    AUC on the next ``n_test`` (valid rows only in both)."""
    with persisted(ordered_design(spark, data_dir, n_train, n_test)) as design:
        train = design.where(F.col("part") == "train")
        n_train = train.count()
        fit = glm.fit_logit_models(train, [ALL_COLUMNS], N_FEATURES)[0] if n_train else None
        m = holdout_metrics(holdout_scores(design, fit))
    return spark.createDataFrame([(n_train, m["n_test"], m["accuracy"], m["auc"])], HOLDOUT_SCHEMA)


NON_CLICK_RATES = ["sensitivity", "specificity", "ppv", "npv", "f1"]


def write_roc(scored: DataFrame, path: str) -> None:
    write_table(ev.roc_curve(scored, "p", "label").select("threshold", "fpr", "tpr"), path)


def glm_holdout_evaluation_scaled(spark: SparkSession, data_dir: str, train_share: float = 0.5,
                                  output_dir: str | None = None) -> DataFrame:
    """Fit on the first ``train_share`` of the rows in arrival order and
    evaluate on the rest, so that tables of any length have a test part. The
    rates speak of non-clicks: sensitivity is the share of them predicted
    right. The ROC points of the test rows are written as a table."""
    n_rows = read_impressions(spark, data_dir).count()
    first = math.floor(n_rows * train_share)
    with persisted(ordered_design(spark, data_dir, first, n_rows - first)) as design:
        train = design.where(F.col("part") == "train")
        n_train = train.count()
        scored = holdout_scores(design, full_fit(train) if n_train else None)
        m = holdout_metrics(scored)
        write_roc(scored, output_path(spark, output_dir, "holdout_roc"))
        rates = dict.fromkeys(NON_CLICK_RATES)
        if n_train and m["n_test"]:
            cells = ev.confusion_counts(scored.withColumn("prediction", F.col("p") > 0.5))
            rates = ev.confusion_statistics(cells, positive=0).first().asDict()
    return spark.createDataFrame(
        [(n_train, m["n_test"], m["accuracy"], m["auc"], *[rates[c] for c in NON_CLICK_RATES])],
        ", ".join([HOLDOUT_SCHEMA, *[f"{c} double" for c in NON_CLICK_RATES]]))


ANALYSIS_SCHEMA = T.StructType([T.StructField("section", T.StringType()), T.StructField("item", T.StringType()),
                                T.StructField("value", T.DoubleType())])


def glm_click_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       n_train: int = 500_000, n_test: int = 500_000) -> DataFrame:
    """The statistical analysis session as one report (section, item, value):
    positional split; logit fit on the training part with its analysis of
    deviance and pseudo-R2; holdout accuracy, confusion statistics, AUC and ROC
    points (by threshold); a refit on all valid rows and backward selection by
    AIC. The ROC points and the selected model's coefficients are also written
    as tables."""
    out: list[tuple] = []
    roc = None
    with persisted(ordered_design(spark, data_dir, n_train, n_test)) as split:
        train = split.where(F.col("part") == "train")
        n_train = train.count()
        if n_train:
            fit = glm.fit_logit_models(train, [ALL_COLUMNS], N_FEATURES)[0]
            out += [("fit", "n", float(fit.n)), ("fit", "deviance", fit.deviance),
                    ("fit", "null_deviance", fit.null_deviance), ("fit", "aic", fit.aic)]
            for pos, term, est, se, z, p in glm.coefficient_rows(fit, TERMS):
                out += [("coefficient", term, est), ("p_value", term, p)]
            for step, term, df, dev, rdf, rdev, p in anova_rows(train):
                out += [("anova_resid_deviance", term, rdev), ("anova_p_value", term, p)]
            r2 = _pseudo_r2(spark, fit).collect()[0].asDict()
            out += [("pseudo_r2", k, v) for k, v in r2.items()]
            scored = holdout_scores(split, fit)
            m = holdout_metrics(scored)
            out += [("holdout", "n_test", float(m["n_test"])), ("holdout", "accuracy", m["accuracy"]),
                    ("holdout", "auc", m["auc"])]
            cm = ev.confusion_counts(scored.withColumn("prediction", F.col("p") > 0.5)).collect()[0]
            if cm["n"]:
                roc = output_path(spark, output_dir, "analysis_roc")
                write_roc(scored, roc)
                st = ev.statistics_from_counts(cm["tp"], cm["tn"], cm["fp"], cm["fn"])
                out += [("confusion", k, v) for k, v in st.items()]
    with persisted(_design(spark, data_dir)) as design:
        full = full_fit(design)
        path, final = backward_path(design, full)
    out += [("refit", "aic", full.aic)]
    for pos, term, est, se, z, p in glm.coefficient_rows(full, TERMS):
        out += [("refit_coefficient", term, est), ("refit_std_error", term, se), ("refit_p_value", term, p)]
    out += [("selection", f"step {s}: {r or 'start'}", aic) for s, r, k, aic in path]
    write_table(_coefficients_df(spark, final), output_path(spark, output_dir, "analysis_selected_coefficients"))
    report = spark.createDataFrame([(a, b, None if c is None else float(c)) for a, b, c in out], ANALYSIS_SCHEMA)
    if roc is None:
        return report
    points = spark.read.parquet(roc)
    return report.unionByName(points.select("threshold", F.inline(F.array(*[
        F.struct(F.lit(f"roc_{rate}").alias("section"), F.col(rate).alias("value")) for rate in ("fpr", "tpr")]))).select(
        "section", F.col("threshold").cast("string").alias("item"), "value"))


DRIFT_SCHEMA = T.StructType([
    T.StructField("week", T.DateType()), T.StructField("position", T.IntegerType()),
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("change", T.DoubleType()),
    T.StructField("change_z", T.DoubleType())])


def coefficient_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click behaviour drift: the unpenalized 25-feature logit model fitted
    for every event week (Monday-based) of the valid impressions, all weeks in
    the same IRLS passes, with each coefficient's change from the previous
    week and that change over its standard error,
    ``(b_w - b_{w-1}) / sqrt(se_w^2 + se_{w-1}^2)``."""
    import datetime as dt

    design = assembled(spark, data_dir, keep=["ts"]).select(
        F.date_format(F.date_trunc("week", "ts"), "yyyy-MM-dd").alias("week"), "features", "label")
    with persisted(design) as d:
        # one entry per calendar week of data: a short list
        weeks = [r[0] for r in d.select("week").distinct().orderBy("week").collect()]
        fits = glm.fit_logit_models(d, [ALL_COLUMNS] * len(weeks), N_FEATURES, group_col="week", groups=weeks)
    rows, prev = [], {}
    for week, fit in zip(weeks, fits):
        current = {}
        for pos, term, est, se, _, _ in glm.coefficient_rows(fit, TERMS):
            change = change_z = None
            if pos in prev and est is not None and prev[pos][0] is not None:
                change = est - prev[pos][0]
                if se is not None and prev[pos][1] is not None:
                    change_z = change / math.sqrt(se * se + prev[pos][1] ** 2)
            rows.append((dt.date.fromisoformat(week), pos, term, est, se, change, change_z))
            current[pos] = (est, se)
        prev = current
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
