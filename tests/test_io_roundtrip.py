"""Round trips through fresh folders: JSON files in, CSV predictions out."""

from pyspark.sql import functions as F

from adresponse.sources.landing import read_impressions_json, read_landing_files, type_landed_lines
from adresponse.sources.sinks import write_predictions_csv


def test_json_files_round_trip(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/impression_json.parquet")
    out = str(tmp_path / "landing")
    # one text file per landing file, lines in their original order
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("line").write.text(out))
    read = read_landing_files(spark, out)
    assert read.count() == lines.count()
    per_file = read.groupBy("file_name").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
                                             F.count(F.lit(1)).alias("n"))
    assert per_file.where("lo <> 1 OR hi <> n").count() == 0
    typed = read_impressions_json(spark, out, quarantine_path=str(tmp_path / "bad"))
    expected = type_landed_lines(lines).where(F.size("reasons") == 0).drop("file_name", "line_no", "reasons")
    got = typed.drop("file_name", "line_no")
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(repr(tuple(r)) for r in expected.collect())
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert bad.count() + typed.count() == lines.count()


def test_large_file_blocks_keep_line_order(spark, tmp_path):
    path = tmp_path / "big.json"
    path.write_text("".join(f'{{"i":{i}}}\n' for i in range(1, 200001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        read = read_landing_files(spark, str(path))
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 1
        bad = read.where(F.get_json_object("line", "$.i").cast("int") != F.col("line_no")).count()
        assert bad == 0 and read.count() == 200000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_predictions_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(True, False), (False, False), (True, True)], "label boolean, prediction boolean")
    out = str(tmp_path / "pred")
    write_predictions_csv(df, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["label", "prediction"]
    assert sorted(tuple(r) for r in back.collect()) == sorted((str(a).lower(), str(b).lower()) for a, b in
                                                             [(True, False), (False, False), (True, True)])
