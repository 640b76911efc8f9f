"""Latest-version dedupe and batch merge precedence."""

import datetime as dt

from pyspark.sql import functions as F

from adresponse.constants import IMPRESSION_COLUMNS
from adresponse.operators.dedupe import latest_by, latest_versions
from adresponse.plans.ingest import merged_impressions
from adresponse.streaming.jobs import IMPRESSION_SCHEMA

T0 = dt.datetime(2026, 10, 5, 12)


def imp(i, minutes, label, os="iOS"):
    """An impression row made up for the test; unset fields are NULL."""
    row = dict.fromkeys(IMPRESSION_COLUMNS)
    row.update(impression_id=i, ts=T0, received_at=T0 + dt.timedelta(minutes=minutes), label=label, os=os)
    return tuple(row[c] for c in IMPRESSION_COLUMNS)


def test_latest_version_wins_and_is_idempotent(spark):
    rows = [imp(1, 1, False), imp(1, 1, False), imp(1, 30, True, "ios"), imp(2, 5, False)] + [imp(3, 2, False)] * 50
    df = spark.createDataFrame(rows, IMPRESSION_SCHEMA).repartition(4)
    out = {r.impression_id: r for r in latest_versions(df).collect()}
    assert len(out) == 3 and out[1].label is True and out[1].os == "ios"
    again = latest_versions(latest_versions(df))
    assert again.exceptAll(latest_versions(df)).count() == 0


def test_only_repeated_keys_are_compared(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def version(x):
        calls.add(1)
        return x

    rows = [(i, 0, "old") for i in range(100)] + [(7, 1, "new"), (None, 0, "old"), (None, 2, "new")]
    df = spark.createDataFrame(rows, "id int, v int, text string").repartition(5)
    out = {r.id: r.text for r in latest_by(df, "id", version("v")).collect()}
    assert out == {i: "old" for i in range(100)} | {7: "new", None: "new"}
    assert calls.value == 4


def test_merge_prefers_last_batch_line(spark):
    table = spark.createDataFrame([imp(1, 1, False), imp(2, 1, False), imp(2, 9, True)], IMPRESSION_SCHEMA)
    # landed batch lines made up for the test: (file, line, id, os)
    batch_rows = [("b.json", 1, 1, "first"), ("a.json", 7, 1, "second"), ("b.json", 3, 1, "third"),
                  ("a.json", 1, 4, "new")]
    batch = spark.createDataFrame(
        [(f, n, i, T0, None, None, o, None, None, None, None, None, None, None, None, None, False)
         for f, n, i, o in batch_rows],
        "file_name string, line_no int, impression_id long, ts timestamp_ntz, appOrSite string, "
        "network string, os string, exchange string, media string, bidfloor double, publisher string, "
        "user string, interests string, size array<bigint>, city string, type string, label boolean")
    out = {r.impression_id: r for r in merged_impressions(table, batch).collect()}
    assert out[1].os == "third" and out[1].source == "batch" and out[1].received_at is None
    assert out[2].source == "table" and out[2].label is True
    assert out[4].os == "new"
