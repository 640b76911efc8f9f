"""Evaluation of binary predictions and scores.

Counts are one partial-then-final aggregation. ROC curves and exact AUC need
a global order of scores. They take the table of distinct scores (one row per
score, pre-aggregated) and order it in buckets, so no task sees all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.functions import stats
from adresponse.operators.ranking import running_totals
from adresponse.sources.sinks import kept_table

COUNT_COLUMNS = ["n", "label_true", "label_false", "pred_true", "pred_false", "correct", "wrong",
                 "tp", "tn", "fp", "fn"]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of class counts and confusion cells; booleans or 0/1 numbers.
    Empty input gives a row of zeros."""
    y = F.col(label).cast("boolean")
    p = F.col(prediction).cast("boolean")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y).alias("label_true"),
        F.count_if(~y).alias("label_false"),
        F.count_if(p).alias("pred_true"),
        F.count_if(~p).alias("pred_false"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y != p).alias("wrong"),
        F.count_if(p & y).alias("tp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
    ).select(*[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS])


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def classification_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, error rate, recall, specificity; NULL where undefined."""
    return counts.select(
        _ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        _ratio(F.col("wrong"), F.col("n")).alias("error_rate"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
    )


def confusion_table(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Predicted class (0, 1) by actual label counts; both rows always present."""
    y = F.col(label).cast("boolean")
    p = F.col(prediction).cast("boolean")
    c = df.agg(F.count_if(~p & ~y).alias("p0l0"), F.count_if(~p & y).alias("p0l1"),
               F.count_if(p & ~y).alias("p1l0"), F.count_if(p & y).alias("p1l1"))
    rows = F.array(
        F.struct(F.lit(0).alias("prediction"), F.col("p0l0").alias("label_0"), F.col("p0l1").alias("label_1")),
        F.struct(F.lit(1).alias("prediction"), F.col("p1l0").alias("label_0"), F.col("p1l1").alias("label_1")))
    return c.select(F.inline(rows)).select(
        F.col("prediction").cast("int"), F.col("label_0").cast("long"), F.col("label_1").cast("long"))


STATISTICS_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in [
    "accuracy", "acc_lower", "acc_upper", "nir", "p_acc_gt_nir", "kappa", "mcnemar_p",
    "sensitivity", "specificity", "ppv", "npv", "f1", "prevalence", "detection_rate",
    "detection_prevalence", "balanced_accuracy"]])


def _div(a, b):
    return None if not b else a / b


def statistics_from_counts(tp: int, tn: int, fp: int, fn: int, level: float = 0.95) -> dict:
    """Confusion-matrix statistics from the four cells (click positive)."""
    n = tp + tn + fp + fn
    x = tp + tn
    acc = _div(x, n)
    lower, upper = stats.clopper_pearson(x, n, level)
    nir = _div(max(tp + fn, tn + fp), n)
    p_nir = stats.binomial_upper_tail(x, n, nir) if n else None
    kappa = None
    if n:
        pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
        kappa = _div(acc - pe, 1.0 - pe) if pe != 1.0 else None
    mcnemar = None
    if fp + fn > 0:
        d = abs(fp - fn)
        chi = ((d - 1) ** 2 if fp != fn else d ** 2) / (fp + fn)
        mcnemar = stats.chi2_upper_tail(chi, 1)
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    return {
        "accuracy": acc, "acc_lower": lower, "acc_upper": upper, "nir": nir,
        "p_acc_gt_nir": p_nir, "kappa": kappa, "mcnemar_p": mcnemar,
        "sensitivity": sens, "specificity": spec,
        "ppv": _div(tp, tp + fp), "npv": _div(tn, tn + fn),
        "f1": _div(2 * tp, 2 * tp + fp + fn),
        "prevalence": _div(tp + fn, n), "detection_rate": _div(tp, n),
        "detection_prevalence": _div(tp + fp, n),
        "balanced_accuracy": None if sens is None or spec is None else (sens + spec) / 2.0,
    }


def confusion_statistics(counts: DataFrame, level: float = 0.95, positive: int = 1) -> DataFrame:
    """Full confusion statistics from a one-row counts table. ``positive`` is
    the class that sensitivity, precision and prevalence speak of: 1 for
    clicks, 0 for impressions without one.

    Spark aggregates the rows into the four cells; the interval and tail
    probabilities need an incomplete beta function, which Spark SQL lacks, so
    they are computed from those four numbers and returned as a one-row table.
    """
    c = counts.select("tp", "tn", "fp", "fn").first()
    if positive not in (0, 1):
        raise ValueError(f"positive must be 0 or 1, not {positive!r}")
    cells = ["tp", "tn", "fp", "fn"] if positive else ["tn", "tp", "fn", "fp"]
    row = statistics_from_counts(*[int(c[name]) for name in cells], level)
    return counts.sparkSession.createDataFrame(
        [tuple(None if row[n] is None else float(row[n]) for n in STATISTICS_SCHEMA.fieldNames())],
        STATISTICS_SCHEMA)


#: Sizes around which scores are told apart, and the steps for each.
SCORE_SCALES = (1e-3, 1.0, 1e3, 1e6, 1e9)
SCORE_STEPS = 2_000


def score_bucket(score: Column) -> Column:
    """A coarse form of ``score`` that never falls as the score rises. Small
    probabilities and margins of many millions are both cut finely, and there
    are at most 20,001 values (and NaN) whatever the scores."""
    def steps(scale: float) -> Column:
        return F.floor((1.0 - 1.0 / (1.0 + F.abs(score.cast("double")) / scale)) * SCORE_STEPS)

    return F.signum(score) * sum(map(steps, SCORE_SCALES[1:]), steps(SCORE_SCALES[0]))


def score_groups(df: DataFrame, score: str, label: str, groups: list[str] | None = None) -> DataFrame:
    """Positives and negatives per (groups, distinct score)."""
    # A filter on the score itself would be pushed below its computation, which
    # then runs once for the filter and again for the result.
    groups = groups or []
    counted = (df.where(F.col(label).isNotNull())
               .groupBy(*groups, F.col(score).alias("score"))
               .agg(F.count(score).alias("n"), F.count_if(F.col(label).cast("boolean")).alias("pos"))
               .where("n > 0"))
    return counted.select(*groups, "score", "pos", (F.col("n") - F.col("pos")).alias("neg"))


def roc_curve(df: DataFrame, score: str = "margin", label: str = "label",
              threshold_of=None) -> DataFrame:
    """One point per distinct score, with ``score >= s`` as positive, plus a
    point at +infinity with rates 0.

    Returns ``score, threshold, fpr, tpr``; ``threshold_of`` maps the score to
    the reported threshold (default: the score itself). A rate is NULL when its
    class is absent.
    """
    threshold_of = threshold_of or (lambda c: c)
    g = kept_table(score_groups(df, score, label), "score_groups")
    below = running_totals(g, score_bucket(F.col("score")), [F.col("score").asc()],
                           {"pos_below": "pos", "neg_below": "neg"})
    total = g.agg(F.struct(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))).scalar()

    def rate(cls: str) -> Column:
        return _ratio(total[cls] - F.col(f"{cls}_below"), total[cls])

    points = below.select("score", threshold_of(F.col("score")).alias("threshold"),
                          rate("neg").alias("fpr"), rate("pos").alias("tpr"))
    infinity = F.lit(float("inf"))
    start = df.sparkSession.range(1).select(
        infinity.alias("score"), infinity.alias("threshold"),
        F.when(total["neg"] > 0, 0.0).alias("fpr"), F.when(total["pos"] > 0, 0.0).alias("tpr"))
    return start.unionByName(points)


def exact_auc(df: DataFrame, score: str, label: str, groups: list[str] | None = None,
              sums: dict[str, Column] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group (ties count half):
    ``groups..., n_pos, n_neg, auc``; auc is NULL when a class is absent.
    ``sums`` adds totals of expressions over the per-(group, score) table
    (columns ``score``, ``pos``, ``neg``).

    Every positive is paired with the negatives below it: first those in its own
    bucket of scores, then, from the bucket totals, those in lower buckets.
    Pairs are summed in exact decimals, and the input is scanned once.
    """
    groups, sums = groups or [], sums or {}
    exact = T.DecimalType(38, 0)

    def pairs(negatives: Column) -> Column:
        return F.col("pos").cast(exact) * negatives.cast(exact)

    def before(*partition: str, by: str) -> Column:
        lower = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(lower), F.lit(0))

    # pairs count twice here, so that half a tie is a whole number
    g = score_groups(df, score, label, groups).withColumn("_bucket", score_bucket(F.col("score")))
    buckets = g.withColumn("_lower", before(*groups, "_bucket", by="score")).groupBy(*groups, "_bucket").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.sum(pairs(2 * F.col("_lower") + F.col("neg"))).alias("_pairs"),
        *[F.sum(value).alias(name) for name, value in sums.items()])
    totals = buckets.withColumn("_lower", before(*groups, by="_bucket")).groupBy(*groups).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("_pairs") + pairs(2 * F.col("_lower"))).alias("_pairs"),
        *[F.sum(name).alias(name) for name in sums])
    area = F.col("_pairs").cast("double") / 2 / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    return totals.select(*groups, "n_pos", "n_neg",
                         F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), area).alias("auc"), *sums)


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """AUC of an ROC curve reduced to at most ``bins`` score bins.

    Bins hold about equally many rows, and rows of equal score stay together: a
    score with more rows than that is a bin of its own. Within a bin, pairs
    count half, as on a straight curve segment. With at most ``bins`` distinct
    scores each has its own bin, which gives the exact area.
    """
    g = kept_table(score_groups(df, score, label), "score_groups").select(
        "*", (F.col("pos") + F.col("neg")).alias("rows"), F.lit(1).alias("_one"))
    ranked = running_totals(g, score_bucket(F.col("score")), [F.col("score").asc()],
                            {"rank": "_one", "rows_before": "rows", "neg_before": "neg"})
    total = g.agg(F.struct(F.count(F.lit(1)).alias("scores"), F.sum("rows").alias("rows"))).scalar()
    size = total["rows"] / F.lit(bins / 2)
    few = total["scores"] <= bins
    cum = ranked.groupBy(F.when(few, F.col("rank")).otherwise(F.floor(F.col("rows_before") / size)).alias("bin"),
                         F.when(~few, F.col("rows") > size).alias("alone")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("neg_before").alias("neg_before"))
    dec = T.DecimalType(38, 0)
    agg = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum(F.col("pos").cast(dec) * F.col("neg_before").cast(dec)).alias("a"),
                  F.sum(F.col("pos").cast(dec) * F.col("neg").cast(dec)).alias("t"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             (F.col("a") + F.col("t") / F.lit(2)).cast("double")
                             / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"))
