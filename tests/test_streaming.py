"""Streaming jobs: results after restarts equal the batch results, and a
restart with no new files changes nothing."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from adresponse.operators.dedupe import latest_versions
from adresponse.operators.scoring import load_model
from adresponse.plans.common import taxonomy
from adresponse.sources.tables import read_table
from adresponse.streaming import jobs


def _land(imp, landing, parts=3):
    """Write the impressions as ``parts`` files in received_at order."""
    # a single-task window is fine for the few rows a test lands
    t = imp.withColumn("_k", F.ntile(parts).over(Window.orderBy("received_at", "impression_id")))
    for k in range(1, parts + 1):
        yield lambda k=k: t.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{landing}/a{k:02d}")


def test_dedupe_and_scores_survive_restarts(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    imp = read_table(spark, sf, "impressions")
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    terms = load_model(read_table(spark, sf, "score_models"), 1)
    tax = taxonomy(spark, sf)
    for land in _land(imp, landing):
        land()
        jobs.dedupe_stream(spark, landing, out, ck)
        jobs.score_stream(spark, landing, out, ck, terms, tax)
    latest = jobs.latest_impressions(spark, out)
    expected = latest_versions(imp)
    assert latest.count() == expected.count()
    assert latest.exceptAll(expected).count() == 0
    n_scores = jobs.scores(spark, out).count()
    # a restart without new files neither loses nor repeats anything
    jobs.dedupe_stream(spark, landing, out, ck)
    jobs.score_stream(spark, landing, out, ck, terms, tax)
    assert jobs.scores(spark, out).count() == n_scores
    assert jobs.latest_impressions(spark, out).exceptAll(expected).count() == 0


def test_hourly_counts_and_confusion(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    imp = read_table(spark, sf, "impressions")
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    terms = load_model(read_table(spark, sf, "score_models"), 1)
    tax = taxonomy(spark, sf)
    for land in _land(imp, landing, parts=2):
        land()
        jobs.hourly_counts_stream(spark, landing, out, ck)
        jobs.confusion_stream(spark, landing, out, ck, terms, tax)
    hourly = jobs.hourly_counts(spark, out)
    expected = imp.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("impression_id").alias("impressions"),
        F.count_if("label").alias("clicks"))
    assert hourly.exceptAll(expected.select(hourly.columns)).count() == 0
    live = jobs.current_confusion(spark, out).first()
    assert live.n == live.tp + live.tn + live.fp + live.fn > 0


def test_incremental_compaction_equals_latest(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    imp = read_table(spark, sf, "impressions")
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    snap = None
    for land in _land(imp, landing, parts=3):
        land()
        jobs.dedupe_stream(spark, landing, out, ck)
        snap = jobs.compact_latest(spark, out)
    expected = latest_versions(imp)
    assert snap.count() == expected.count()
    assert snap.exceptAll(expected).count() == 0


def test_copies_count_by_arrival_however_late(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = dt.datetime(2026, 10, 5)
    # made up for the test: (impression, day of the event, day of arrival, os)
    arrivals = [[(1, 0, 0, "first"), (1, 0, 0, "first"), (3, 0, 0, "only")],
                [(2, 10, 11, "newer")],
                [(1, 0, 12, "revised"), (2, 10, 10, "older")]]
    for k, rows in enumerate(arrivals):
        values = [{"impression_id": i, "ts": start + dt.timedelta(event), "received_at": start + dt.timedelta(arrival), "os": os}
                  for i, event, arrival, os in rows]
        spark.createDataFrame([tuple(map(v.get, jobs.IMPRESSION_SCHEMA.names)) for v in values],
                              jobs.IMPRESSION_SCHEMA).write.parquet(f"{landing}/a{k}")
        jobs.dedupe_stream(spark, landing, out, ck)
    latest = jobs.latest_impressions(spark, out).select("impression_id", "os")
    assert sorted(map(tuple, latest.collect())) == [(1, "revised"), (2, "newer"), (3, "only")]
    # whole rows are kept in the output table, not in the checkpoint as well
    assert (tmp_path / "ck" / "latest" / "commits").exists() and not (tmp_path / "ck" / "latest" / "state").exists()


def test_landed_lines_are_parsed_once_and_divided(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    good = '{"impression_id": 1, "ts": "2026-10-05T00:00:00Z"}'
    for name in ("a", "b"):
        # the broken line is made up for the test
        spark.createDataFrame([(name, 1, good), (name, 2, "{broken")], jobs.LANDING_SCHEMA).write.parquet(f"{landing}/{name}")
        jobs.ingest_landing_stream(spark, landing, out, ck)
    jobs.ingest_landing_stream(spark, landing, out, ck)
    assert sorted((r.file_name, r.line_no, r.impression_id) for r in jobs.typed_lines(spark, out).collect()) == [("a", 1, 1), ("b", 1, 1)]
    assert sorted(map(tuple, jobs.quarantined_lines(spark, out).collect())) == [
        ("a", 2, "{broken", ["json"]), ("b", 2, "{broken", ["json"])]
