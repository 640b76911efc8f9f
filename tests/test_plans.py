"""Physical plans: encoders stay inside the JVM and filters reach the scan."""

from adresponse.operators.validation import valid_rows
from adresponse.plans import encoding, evaluation, sampling


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_encoding(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for df in (encoding.encode_all_features(spark, sf), encoding.encode_interests_corrected(spark, sf),
               evaluation.score_glm(spark, sf)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, p


def test_global_order_is_lazy_and_stays_in_the_jvm(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for job in (encoding.index_users, evaluation.roc_curve, evaluation.roc_auc, sampling.ordered_split):
        p = plan(job(spark, sf))
        assert "Python" not in p and "Pandas" not in p and "Scan ExistingRDD" not in p, p


def test_filters_and_columns_pushed_to_scan(spark, data_root):
    sf = f"{data_root}/sf0.001"
    p = plan(sampling.filter_by_label(spark, sf))
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,true)]" in p
    p = plan(valid_rows(spark.read.parquet(f"{sf}/impressions.parquet")).select("impression_id"))
    assert "IsNotNull(exchange)" in p and "IsNotNull(user)" in p
    p = plan(encoding.encode_os(spark, sf))
    assert "ReadSchema: struct<impression_id:bigint,received_at:timestamp_ntz,os:string>" in p
