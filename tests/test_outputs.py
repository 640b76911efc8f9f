"""Tables and files the jobs write, checked in a fresh folder."""

import os

from adresponse.plans import evaluation, inference, ingest, training
from adresponse.sources.sinks import published_predictions


def test_second_run_replaces_the_published_predictions(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    out = str(tmp_path)
    for model_id in (2, 1):
        pred = evaluation.decode_predictions(spark, sf, output_dir=out, model_id=model_id)
    releases = sorted(os.listdir(f"{out}/predictions"))
    assert len(releases) == 2
    newest = f"{out}/predictions/{releases[-1]}"
    parts = [f for f in os.listdir(newest) if f.endswith(".csv")]
    assert parts
    with open(f"{newest}/{parts[0]}") as fh:
        assert fh.readline().strip() == "label,prediction"
    back = published_predictions(spark, f"{out}/predictions")
    counted = pred.select("label", "prediction").groupBy("label", "prediction").count()
    assert sorted(back.groupBy("label", "prediction").count().collect()) == sorted(counted.collect())
    os.mkdir(f"{out}/predictions/release=99999999T000000")  # a run that has not finished
    assert published_predictions(spark, f"{out}/predictions").count() == back.count()


def test_click_program_writes_its_tables(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    out = str(tmp_path)
    m = training.train_and_evaluate_click_model(spark, sf, output_dir=out).first()
    assert published_predictions(spark, f"{out}/test_predictions").count() == m.n_test
    coef = spark.read.parquet(f"{out}/coefficients")
    assert coef.columns == ["term", "estimate"] and coef.count() == 26
    assert spark.read.parquet(f"{out}/metrics").count() == 1
    assert spark.read.parquet(f"{out}/training_features").count() == m.n_total


def test_scores_partitioned_by_event_date(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    out = str(tmp_path)
    evaluation.score_impressions_batch(spark, sf, output_dir=out)
    dirs = [d for d in os.listdir(f"{out}/impression_scores") if d.startswith("event_date=")]
    assert len(dirs) >= 20


def test_quarantines_and_selected_model_are_written(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    out = str(tmp_path)
    valid = ingest.ingest_impression_json(spark, sf, output_dir=out)
    bad = spark.read.parquet(f"{out}/landing_quarantine")
    raw = spark.read.parquet(f"{sf}/impression_json.parquet")
    assert valid.count() + bad.count() == raw.count()
    assert bad.where("size(reasons) = 0").count() == 0
    path = inference.backward_select(spark, sf, output_dir=out).orderBy("step").collect()
    final = spark.read.parquet(f"{out}/selected_model_coefficients")
    assert final.count() == path[-1].n_terms + 1
    assert final.where("term = 'intercept'").count() == 1
