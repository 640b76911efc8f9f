"""Scoring with fixed models and evaluating the scores.

Model 1 (appOrSite, media, city) scores the coded columns of valid
impressions; model 2 scores the 25-feature vector; model 3 scores coded rows
of the full table. Margins are ``intercept + sum(weight * code)`` in term
order; a click is predicted when the margin is above 0 (probability > 0.5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import ALL_FEATURES, MODEL_FEATURES
from adresponse.functions.encoders import decode_flag
from adresponse.operators import evaluation as ev
from adresponse.operators.dedupe import latest_versions
from adresponse.operators.scoring import (
    load_model, load_models, margin_column, model_margins, model_terms_present, probability,
    vector_value,
)
from adresponse.plans.common import assembled, encoded_impressions
from adresponse.plans.encoding import (
    VALID_IMPRESSION_FILTER, all_feature_codes_sql, assembled_features_sql,
)
from adresponse.session import output_path
from adresponse.sources.sinks import publish_predictions_csv
from adresponse.sources.tables import read_impressions, read_table

KEY = ["impression_id", "received_at"]


def _coded_predictions(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    terms = load_model(read_table(spark, data_dir, "score_models"), model_id)
    feats = [f for f in ALL_FEATURES if f in model_terms_present(terms)]
    enc = encoded_impressions(spark, data_dir, only_valid=True, keep=KEY, features=feats)
    margin = margin_column(terms)
    return enc.select(*KEY, margin.alias("margin"), decode_flag("label").alias("label"),
                      (margin > 0).alias("prediction"))


def decode_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       model_id: int = 1) -> DataFrame:
    """Score valid impressions with a fixed model, turn label and prediction
    into booleans and publish them as CSV (header label,prediction), in place of
    what an earlier run has published there."""
    pred = _coded_predictions(spark, data_dir, model_id).select(*KEY, "label", "prediction")
    publish_predictions_csv(pred, output_path(spark, output_dir, "predictions"))
    return pred


def confusion_counts(spark, data_dir, model_id: int = 1):
    """Class counts and confusion cells of the fixed model's predictions."""
    return ev.confusion_counts(_coded_predictions(spark, data_dir, model_id))


def classification_rates(spark, data_dir, model_id: int = 1):
    """Accuracy, error rate, recall and specificity of the fixed model."""
    return ev.classification_rates(confusion_counts(spark, data_dir, model_id))


def confusion_table(spark, data_dir, model_id: int = 1):
    """Predicted class by actual label, each row's own label."""
    return ev.confusion_table(_coded_predictions(spark, data_dir, model_id))


def confusion_statistics(spark, data_dir, model_id: int = 1, positive: int = 1):
    """Accuracy interval and tests, kappa, McNemar and the rates of the class
    ``positive``."""
    return ev.confusion_statistics(confusion_counts(spark, data_dir, model_id), positive=positive)


def _vector_scores(spark: SparkSession, data_dir: str, model_id: int = 2,
                   keep: list[str] | None = None) -> DataFrame:
    keep = keep or KEY
    terms = load_model(read_table(spark, data_dir, "score_models"), model_id)
    rows = assembled(spark, data_dir, keep=keep)
    margin = margin_column(terms, vector_value("features", MODEL_FEATURES))
    return rows.select(*keep, "features", "label", margin.alias("margin"))


def score_logistic(spark, data_dir, model_id: int = 2):
    """Margin, click probability and predicted class (1.0 when margin > 0)
    of every valid impression's feature vector under a fixed model."""
    s = _vector_scores(spark, data_dir, model_id)
    return s.select(*KEY, "margin", probability(F.col("margin")).alias("probability"),
                    F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("prediction"))


def roc_curve(spark, data_dir, model_id: int = 2):
    """ROC points, one per distinct margin, from +infinity down."""
    s = _vector_scores(spark, data_dir, model_id)
    pts = ev.roc_curve(s, "margin", "label", threshold_of=lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))
    return pts.select(F.col("score").alias("margin"), "threshold", "fpr", "tpr")


def roc_auc(spark, data_dir, model_id: int = 2):
    """Exact ROC area of the margins, ties counted half."""
    return ev.exact_auc(_vector_scores(spark, data_dir, model_id), "margin", "label")


def roc_auc_binned(spark, data_dir, model_id: int = 2, bins: int = 1000):
    """ROC area from a curve reduced to about ``bins`` score bins."""
    return ev.binned_auc(_vector_scores(spark, data_dir, model_id), "margin", "label", bins)


def _cells(positive: Column) -> dict[str, Column]:
    """Confusion cells over per-score groups, a score being predicted a click
    where ``positive`` holds."""
    return {"tp": F.when(positive, F.col("pos")).otherwise(0), "fp": F.when(positive, F.col("neg")).otherwise(0),
            "tn": F.when(~positive, F.col("neg")).otherwise(0), "fn": F.when(~positive, F.col("pos")).otherwise(0)}


def metrics_by_segment(spark, data_dir, model_id: int = 2):
    """Confusion cells and exact AUC per operating-system code, from one
    aggregation of the scores per (segment, distinct margin)."""
    s = _vector_scores(spark, data_dir, model_id).withColumn(
        "os", F.get(F.col("features"), MODEL_FEATURES.index("os")).cast("int"))
    out = ev.exact_auc(s, "margin", "label", ["os"], _cells(F.col("score") > 0))
    return out.select(
        "os", (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n"), F.col("n_pos").alias("clicks"),
        *[F.col(c).cast("long") for c in ["tp", "fp", "tn", "fn"]], "auc")


def daily_model_metrics(spark, data_dir, model_id: int = 2):
    """Per event day: volume, clicks, click rate, mean predicted probability,
    predicted clicks and exact AUC, from one aggregation of the scores per
    (day, distinct margin)."""
    s = _vector_scores(spark, data_dir, model_id, keep=KEY + ["ts"]).withColumn("day", F.to_date("ts"))
    rows = F.col("pos") + F.col("neg")
    out = ev.exact_auc(s, "margin", "label", ["day"], {
        "_p_sum": probability(F.col("score")) * rows,
        "pred_true": F.when(F.col("score") > 0, rows).otherwise(0)})
    n = F.col("n_pos") + F.col("n_neg")
    return out.select(
        "day", n.cast("long").alias("n"), F.col("n_pos").alias("clicks"),
        (F.col("n_pos") / n).alias("click_rate"), (F.col("_p_sum") / n).alias("mean_probability"),
        F.col("pred_true").cast("long"), "auc")


def score_calibration(spark, data_dir, model_id: int = 2, bins: int = 10):
    """Calibration of a fixed 25-feature model: valid impressions grouped by
    predicted probability into ``bins`` equal-width bins, with rows, mean
    predicted probability and observed click rate per bin. A well calibrated
    model has the two close in every bin. One partial aggregation."""
    s = _vector_scores(spark, data_dir, model_id)
    p = probability(F.col("margin"))
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return (s.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_probability"),
                 F.avg(F.col("label")).alias("click_rate"))
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                    F.col("n").cast("long"), "mean_probability", "click_rate"))


def score_glm(spark, data_dir, model_id: int = 3):
    """Probability and strict-0.5 class of every impression whose codes for
    the model's terms are all defined."""
    terms = load_model(read_table(spark, data_dir, "score_models"), model_id)
    used = model_terms_present(terms)
    enc = encoded_impressions(spark, data_dir, keep=KEY,
                              features=[f for f in ALL_FEATURES if f in used])
    ok = F.lit(True)
    for t in used:
        ok = ok & F.col(t).isNotNull()
    p = probability(margin_column(terms))
    return enc.where(ok).select(*KEY, p.alias("probability"),
                                F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def score_impressions_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every deduplicated valid impression with each fixed model and
    write the scores as a table partitioned by event date.

    Each row is fanned out over its margins, so the impressions are read and
    encoded once for all models.
    """
    models = load_models(read_table(spark, data_dir, "score_models"), ALL_FEATURES)
    dedup = latest_versions(read_impressions(spark, data_dir))
    enc = encoded_impressions(spark, data_dir, only_valid=True, keep=["impression_id", "ts"], impressions=dedup)
    scores = model_margins(enc, models, ALL_FEATURES).select(
        "impression_id", "model_id", "margin", probability(F.col("margin")).alias("probability"), F.to_date("ts").alias("event_date"))
    path = output_path(spark, output_dir, "impression_scores")
    scores.write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select("impression_id", "model_id", "margin", "probability")


# DuckDB statements stating what the jobs above return.

def _names_list(names: list[str]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def margin_sql(model_id: int, values: str, names: list[str]) -> str:
    """Margin of model ``model_id`` for the row whose feature list is
    ``values`` (named by ``names``), summed in term position order."""
    return (f"(SELECT list_reduce(list(CASE WHEN sm.term = 'intercept' THEN sm.weight "
            f"ELSE sm.weight * ({values})[list_position({_names_list(names)}, sm.term)] END "
            f"ORDER BY sm.position), lambda a, b: a + b) "
            f"FROM score_models sm WHERE sm.model_id = {model_id})")


_ALL_CODES_LIST = "[" + ", ".join(f'CAST(enc."{f}" AS DOUBLE)' for f in ALL_FEATURES) + "]"

MODEL1_PREDICTIONS_SQL = f"""
WITH enc AS ({all_feature_codes_sql(VALID_IMPRESSION_FILTER)}),
s AS (SELECT impression_id, received_at, label, {margin_sql(1, _ALL_CODES_LIST, ALL_FEATURES)} AS margin FROM enc)
SELECT impression_id, received_at, label = 1.0 AS label, margin > 0 AS prediction FROM s
"""

CONFUSION_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE label) AS BIGINT) AS label_true,
  CAST(count(*) FILTER (WHERE NOT label) AS BIGINT) AS label_false,
  CAST(count(*) FILTER (WHERE prediction) AS BIGINT) AS pred_true,
  CAST(count(*) FILTER (WHERE NOT prediction) AS BIGINT) AS pred_false,
  CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
  CAST(count(*) FILTER (WHERE label <> prediction) AS BIGINT) AS wrong,
  CAST(count(*) FILTER (WHERE label AND prediction) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE NOT label AND NOT prediction) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE NOT label AND prediction) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label AND NOT prediction) AS BIGINT) AS fn
FROM ({MODEL1_PREDICTIONS_SQL})
"""

CLASSIFICATION_RATES_SQL = f"""
SELECT CAST(correct AS DOUBLE) / nullif(n, 0) AS accuracy, CAST(wrong AS DOUBLE) / nullif(n, 0) AS error_rate,
  CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall, CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS specificity
FROM ({CONFUSION_COUNTS_SQL})
"""

CONFUSION_TABLE_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT 0 AS prediction, tn AS label_0, fn AS label_1 FROM c
UNION ALL SELECT 1, fp, tp FROM c
"""

MODEL2_SCORES_SQL = f"""
WITH a AS ({assembled_features_sql(keep="imp.impression_id, imp.received_at, imp.ts",
                                    out="impression_id, received_at, ts")})
SELECT impression_id, received_at, ts, features, label, {margin_sql(2, "features", MODEL_FEATURES)} AS margin
FROM a
"""

LOGISTIC_SCORES_SQL = f"""
SELECT impression_id, received_at, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
  CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({MODEL2_SCORES_SQL})
"""

ROC_CURVE_SQL = f"""
WITH g AS (SELECT margin, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
           FROM ({MODEL2_SCORES_SQL}) GROUP BY margin),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (SELECT margin, sum(pos) OVER (ORDER BY margin DESC) AS cp, sum(neg) OVER (ORDER BY margin DESC) AS cn FROM g)
SELECT CAST('inf' AS DOUBLE) AS margin, CAST('inf' AS DOUBLE) AS threshold,
  CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT margin, 1.0 / (1.0 + exp(-margin)), CAST(cn AS DOUBLE) / nullif(N, 0), CAST(cp AS DOUBLE) / nullif(P, 0)
FROM c, t
"""


def exact_auc_sql(scored: str, groups: list[str]) -> str:
    """Exact AUC of ``margin`` against ``label`` per ``groups``."""
    g = ", ".join(groups)
    gsel = (g + ", ") if groups else ""
    part = f"PARTITION BY {g} " if groups else ""
    by = f"GROUP BY {g}" if groups else ""
    return f"""
WITH g AS (SELECT {gsel}margin, count(*) FILTER (WHERE label = 1.0) AS pos,
                  count(*) FILTER (WHERE label = 0.0) AS neg FROM ({scored}) GROUP BY {gsel}margin),
c AS (SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS below FROM g)
SELECT {gsel}CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN CAST(sum(pos * below) + sum(pos * neg) / 2.0 AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c {by}
"""


ROC_AUC_SQL = exact_auc_sql(MODEL2_SCORES_SQL, [])

SEGMENT_METRICS_SQL = f"""
WITH s AS (SELECT CAST(features[3] AS INTEGER) AS os, margin, label FROM ({MODEL2_SCORES_SQL})),
cells AS (SELECT os, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS clicks,
  count(*) FILTER (WHERE margin > 0 AND label = 1.0) AS tp, count(*) FILTER (WHERE margin > 0 AND label = 0.0) AS fp,
  count(*) FILTER (WHERE margin <= 0 AND label = 0.0) AS tn, count(*) FILTER (WHERE margin <= 0 AND label = 1.0) AS fn
  FROM s GROUP BY os),
a AS ({exact_auc_sql("SELECT * FROM s", ["os"])})
SELECT cells.os, CAST(n AS BIGINT) AS n, CAST(clicks AS BIGINT) AS clicks, CAST(tp AS BIGINT) AS tp,
  CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn, a.auc
FROM cells JOIN a ON cells.os = a.os
"""

DAILY_METRICS_SQL = f"""
WITH s AS (SELECT CAST(ts AS DATE) AS day, margin, label FROM ({MODEL2_SCORES_SQL})),
d AS (SELECT day, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS clicks,
  avg(1.0 / (1.0 + exp(-margin))) AS mean_probability, count(*) FILTER (WHERE margin > 0) AS pred_true
  FROM s GROUP BY day),
a AS ({exact_auc_sql("SELECT * FROM s", ["day"])})
SELECT d.day, CAST(n AS BIGINT) AS n, CAST(clicks AS BIGINT) AS clicks, CAST(clicks AS DOUBLE) / n AS click_rate,
  mean_probability, CAST(pred_true AS BIGINT) AS pred_true, a.auc
FROM d JOIN a ON d.day = a.day
"""

MODEL3_PROBABILITIES_SQL = f"""
WITH enc AS ({all_feature_codes_sql()}),
s AS (SELECT impression_id, received_at, {margin_sql(3, _ALL_CODES_LIST, ALL_FEATURES)} AS margin FROM enc
      WHERE appOrSite IS NOT NULL AND networkLocation IS NOT NULL AND os IS NOT NULL
        AND size IS NOT NULL AND type IS NOT NULL)
SELECT impression_id, received_at, 1.0 / (1.0 + exp(-margin)) AS probability,
  CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM s
"""


def _batch_scores_sql() -> str:
    from adresponse.plans.ingest import DEDUPED_IMPRESSIONS_SQL
    codes = all_feature_codes_sql(VALID_IMPRESSION_FILTER, keep="imp.impression_id",
                                  source=DEDUPED_IMPRESSIONS_SQL)
    return f"""
WITH enc AS ({codes}),
s AS (SELECT enc.impression_id, m.model_id,
             (SELECT list_reduce(list(CASE WHEN sm.term = 'intercept' THEN sm.weight
                     ELSE sm.weight * ({_ALL_CODES_LIST})[list_position({_names_list(ALL_FEATURES)}, sm.term)] END
                     ORDER BY sm.position), lambda a, b: a + b)
              FROM score_models sm WHERE sm.model_id = m.model_id) AS margin
      FROM enc, (SELECT DISTINCT model_id FROM score_models) m)
SELECT impression_id, CAST(model_id AS INTEGER) AS model_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability
FROM s
"""


BATCH_SCORES_SQL = _batch_scores_sql()

MODEL1_SCORES_SQL = f"""
WITH enc AS ({all_feature_codes_sql(VALID_IMPRESSION_FILTER)}),
s AS (SELECT impression_id, received_at, label, {margin_sql(1, _ALL_CODES_LIST, ALL_FEATURES)} AS margin FROM enc)
SELECT impression_id, received_at, margin, 1.0 / (1.0 + exp(-margin)) AS probability, margin > 0 AS prediction,
       label = 1.0 AS label
FROM s
"""

CONFUSION_CELLS_SQL = f"SELECT n, tp, tn, fp, fn FROM ({CONFUSION_COUNTS_SQL})"

HOURLY_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT impression_id) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE label) AS BIGINT) AS clicks
FROM impressions GROUP BY 1
"""

CALIBRATION_SQL = f"""
WITH s AS (SELECT 1.0 / (1.0 + exp(-margin)) AS p, label FROM ({MODEL2_SCORES_SQL})),
b AS (SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, p, label FROM s)
SELECT bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, CAST(count(*) AS BIGINT) AS n,
       avg(p) AS mean_probability, avg(label) AS click_rate
FROM b GROUP BY bin
"""
