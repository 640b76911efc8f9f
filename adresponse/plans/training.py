"""Training jobs: the training table, the penalized model, and the program's
train-and-evaluate run, as written and with the split done first.

Rebalancing and splitting draw on each row's key and copy number, so a run is
reproducible under any partitioning. The training table is written once and
read back, which fixes the sample and cuts the lineage before the
iterative fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import MODEL_FEATURES
from adresponse.functions.encoders import decode_flag
from adresponse.operators import evaluation as ev
from adresponse.operators import logistic
from adresponse.operators import sampling as S
from adresponse.operators.features import assemble_features, encode_features, features_vector
from adresponse.operators.ranking import apply_user_index, index_users
from adresponse.operators.scoring import Terms, margin_column, probability
from adresponse.operators.validation import valid_rows
from adresponse.plans.common import assembled, taxonomy
from adresponse.plans.ingest import ingest_impression_json
from adresponse.session import output_path
from adresponse.sources.click_models import read_click_model, write_users, write_weights
from adresponse.sources.sinks import publish_predictions_csv, write_table
from adresponse.sources.tables import read_impressions


def fit_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """L2-penalized logistic regression of click on the 25 features of all
    valid impressions; writes and returns (position, term, estimate)."""
    design = assembled(spark, data_dir, keep=[]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = logistic.fit_logistic(design)
    finally:
        design.unpersist()
    coef = spark.createDataFrame(logistic.coefficient_rows(model), logistic.COEFFICIENT_SCHEMA)
    write_table(coef, output_path(spark, output_dir, "logistic_coefficients"))
    return coef


def _encode(rows: DataFrame, tax, index: DataFrame, keep: list[str]) -> DataFrame:
    rows = apply_user_index(rows, index, user_col="user", out_col="user_code")
    return assemble_features(encode_features(rows, tax, user_code="user_code", keep=keep,
                                             features=MODEL_FEATURES), keep=keep)


def rebalanced_impressions(spark: SparkSession, data_dir: str, seed: int = 0,
                           negative_fraction: float = 0.035) -> DataFrame:
    """All valid clicks and a share of the valid non-clicks."""
    imp = S.with_copy_number(valid_rows(read_impressions(spark, data_dir)))
    return S.rebalance_classes(imp, negative_fraction, seed)


def prepare_training_features(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              seed: int = 0) -> DataFrame:
    """Write the training table (impression_id, features, label) of the
    rebalanced impressions and return it. Users are indexed by their number of
    rows in it."""
    path = output_path(spark, output_dir, "training_features")
    kept = rebalanced_impressions(spark, data_dir, seed)
    write_table(_encode(kept, taxonomy(spark, data_dir), index_users(kept), S.COPY_KEY), path)
    return spark.read.parquet(path).select("impression_id", "features", "label")


METRIC_COLUMNS = ["n_total", "n_train", "n_test", "label_true", "label_false", "pred_true", "pred_false",
                  "correct", "wrong", "tp", "tn", "fp", "fn", "auc", "accuracy", "error_rate", "recall",
                  "specificity"]


METRIC_SCHEMA = ", ".join(f"{c} bigint" for c in METRIC_COLUMNS[:13]) + ", " + ", ".join(
    f"{c} double" for c in METRIC_COLUMNS[13:])


def _evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, n_total: int,
              output_dir: str | None, model_folder: str) -> DataFrame:
    """Fit on train, score test, write predictions, coefficients and metrics,
    and save the model beside its user index in ``model_folder``."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = logistic.fit_logistic(train)
        n_train = train.count()
        write_weights(spark, model, model_folder)
    finally:
        train.unpersist()
    scored = logistic.score_with(model, test).select(
        "label", "probability", "prediction").persist()
    try:
        decoded = scored.select(decode_flag("label").alias("label"), decode_flag("prediction").alias("prediction"))
        publish_predictions_csv(decoded, output_path(spark, output_dir, "test_predictions"))
        coef = spark.createDataFrame(logistic.coefficient_rows(model), logistic.COEFFICIENT_SCHEMA)
        write_table(coef.select("term", "estimate"), output_path(spark, output_dir, "coefficients"))
        counts = ev.confusion_counts(scored).first().asDict()
        rates = ev.classification_rates(ev.confusion_counts(scored)).first().asDict()
        auc = ev.exact_auc(scored, "probability", "label").first()["auc"]
        row = {"n_total": n_total, "n_train": n_train, "n_test": counts["n"], **counts, **rates, "auc": auc}
        metrics = spark.createDataFrame([tuple(row[c] for c in METRIC_COLUMNS)], METRIC_SCHEMA)
        path = output_path(spark, output_dir, "metrics")
        write_table(metrics, path)
    finally:
        scored.unpersist()
    return spark.read.parquet(path)


def train_and_evaluate_click_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                   seed: int = 0) -> DataFrame:
    """The click program: build the rebalanced training table, split it 80/20
    at random, fit the penalized model, score the test rows and report the
    metrics row (also written, with test predictions and coefficients)."""
    path = output_path(spark, output_dir, "training_features")
    model_folder = output_path(spark, output_dir, "click_model")
    kept = rebalanced_impressions(spark, data_dir, seed)
    users = write_users(index_users(kept), model_folder)
    write_table(_encode(kept, taxonomy(spark, data_dir), users, S.COPY_KEY), path)
    prepared = spark.read.parquet(path)
    train, test = S.random_split(prepared, seed)
    return _evaluate(spark, train, test, prepared.count(), output_dir, model_folder)


def train_evaluate_split_first(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               seed: int = 0, negative_fraction: float = 0.035) -> DataFrame:
    """Split valid impressions first; rebalance and index users on the
    training part only; evaluate on the untouched test part, which keeps
    its natural click rate. Unseen test users get the index size."""
    imp = S.with_copy_number(valid_rows(read_impressions(spark, data_dir)))
    tax = taxonomy(spark, data_dir)
    train_raw, test_raw = S.random_split(imp, seed)
    kept = S.rebalance_classes(train_raw, negative_fraction, seed)
    model_folder = output_path(spark, output_dir, "click_model")
    index = write_users(index_users(kept), model_folder)
    tpath = output_path(spark, output_dir, "training_features")
    write_table(_encode(kept, tax, index, S.COPY_KEY), tpath)
    train = spark.read.parquet(tpath)
    test = _encode(test_raw, tax, index, ["impression_id"])
    return _evaluate(spark, train, test, imp.count(), output_dir, model_folder)


def click_scores(rows: DataFrame, terms: Terms, users: DataFrame, tax: Column, keep: list[str]) -> DataFrame:
    """``keep..., margin, probability, prediction`` of impressions under a saved
    click model. Users that the fit has not seen get the size of its index;
    rows without all of the 25 codes are left out."""
    coded = encode_features(apply_user_index(rows, users, user_col="user", out_col="user_code"), tax,
                            user_code="user_code", keep=keep, features=MODEL_FEATURES)
    whole = coded.where(~F.exists(features_vector(), lambda code: code.isNull()))
    scored = whole.select(*keep, margin_column(terms).alias("margin")).withColumn("probability", probability(F.col("margin")))
    return scored.withColumn("prediction", F.col("probability") > 0.5)


def predict_landed_clicks(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          seed: int = 0) -> DataFrame:
    """Fit the click model on the training table and save it with its user
    index; then read both back and predict clicks for the valid landed JSON
    lines, which are typed and written first. The predictions are written as CSV and returned from there."""
    folder = output_path(spark, output_dir, "click_model")
    tax = taxonomy(spark, data_dir)
    kept = rebalanced_impressions(spark, data_dir, seed)
    design = _encode(kept, tax, write_users(index_users(kept), folder), []).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_weights(spark, logistic.fit_logistic(design), folder)
    finally:
        design.unpersist()
    landed = ingest_impression_json(spark, data_dir, output_dir)
    predictions = click_scores(landed, *read_click_model(spark, folder), tax, ["file_name", "line_no", "impression_id"])
    path = output_path(spark, output_dir, "landed_predictions")
    predictions.write.option("header", "true").csv(path)
    return spark.read.schema(predictions.schema).option("header", "true").csv(path)
