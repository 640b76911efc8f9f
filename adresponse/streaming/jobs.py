"""Streaming ingest, dedupe, scoring and monitoring.

Every job takes a landing folder (files arrive over time), an output folder
and a checkpoint folder, processes what has arrived (``availableNow``) and
stops; calling it again later continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adresponse.constants import ALL_FEATURES, IMPRESSION_COLUMNS
from adresponse.functions.encoders import decode_flag
from adresponse.operators.dedupe import latest_versions
from adresponse.operators.evaluation import confusion_counts
from adresponse.operators.features import encode_features
from adresponse.operators.scoring import margin_column, model_terms_present, probability
from adresponse.operators.validation import invalid_reasons, is_valid
from adresponse.sources.landing import TYPED_COLUMNS, type_landed_lines

IMPRESSION_SCHEMA = T.StructType([
    T.StructField("impression_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("appOrSite", T.StringType()),
    T.StructField("network", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("exchange", T.StringType()), T.StructField("media", T.StringType()),
    T.StructField("bidfloor", T.DoubleType()), T.StructField("publisher", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("interests", T.StringType()),
    T.StructField("size", T.ArrayType(T.LongType())), T.StructField("city", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("label", T.BooleanType())])

LANDING_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("line_no", T.IntegerType()),
                               T.StructField("line", T.StringType())])

# Copies arrive up to three days after their event time; state is kept one
# hour longer than that, so no copy is ever treated as late.
LATENESS = "3 days 1 hour"

# Files that one micro-batch takes at most, unless a job is told otherwise.
FILES_PER_BATCH = 1000

# Of tables that every run reads and writes again: ids and users, which make up
# most of them, hardly shrink with the default codec.
COMPRESSION = "zstd"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _with_event_time(df: DataFrame) -> DataFrame:
    """Watermarks and windows need a TIMESTAMP column: ``event_time`` is the
    instant whose UTC wall clock is ``ts``, whatever the session time zone,
    so hour windows line up with the hours of ``ts``."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, ts)")
    return df.withColumn("event_time", F.timestamp_micros(micros)).withWatermark("event_time", LATENESS)


def _wall_clock(instant: str) -> Column:
    """The UTC wall clock of a TIMESTAMP column, as TIMESTAMP_NTZ."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")


def _source(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _append(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()):
    return (df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


# ---- ingest -------------------------------------------------------------

def ingest_landing_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                          files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Type arriving landed lines (declared schema, no inference) and append
    them to ``landed``: valid rows under ``outcome=typed``, invalid lines with
    their reasons under ``outcome=quarantine``. One query writes both, so each
    line is parsed once."""
    typed = type_landed_lines(_source(spark, landing_dir, LANDING_SCHEMA, files_per_trigger),
                              keep=["file_name", "line_no", "line"])
    bad = F.size("reasons") > 0
    rows = typed.select("file_name", "line_no", *TYPED_COLUMNS, F.when(bad, F.col("line")).alias("line"), "reasons",
                        F.when(bad, "quarantine").otherwise("typed").alias("outcome"))
    _await(_append(rows, f"{output_dir}/landed", f"{checkpoint_dir}/landed", ("outcome",)))


def typed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The valid lines, typed."""
    return spark.read.parquet(f"{output_dir}/landed").where("outcome = 'typed'").select("file_name", "line_no", *TYPED_COLUMNS)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The invalid lines with the names of the checks that failed."""
    return spark.read.parquet(f"{output_dir}/landed").where("outcome = 'quarantine'").select("file_name", "line_no", "line", "reasons")


# ---- scoring and monitoring ---------------------------------------------

def _scored(rows: DataFrame, terms, taxonomy) -> DataFrame:
    used = model_terms_present(terms)
    if "user" in used:
        raise ValueError("streaming scoring needs models without the fitted user index")
    feats = [f for f in ALL_FEATURES if f in used]
    enc = encode_features(rows, taxonomy, keep=["impression_id", "received_at"], features=feats)
    m = margin_column(terms)
    return enc.select("impression_id", "received_at", m.alias("margin"), probability(m).alias("probability"),
                      (m > 0).alias("prediction"), decode_flag("label").alias("label"))


def score_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                 terms, taxonomy: Column, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Score each arriving valid impression once; invalid rows to quarantine."""
    src = _source(spark, landing_dir, IMPRESSION_SCHEMA, files_per_trigger)
    q1 = _append(_scored(src.where(is_valid()), terms, taxonomy),
                 f"{output_dir}/scores", f"{checkpoint_dir}/scores")
    q2 = _append(src.where(~is_valid()).select("impression_id", "received_at", invalid_reasons().alias("reasons")),
                 f"{output_dir}/quarantine", f"{checkpoint_dir}/quarantine")
    _await(q1, q2)


def scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/scores")


def confusion_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     terms, taxonomy: Column, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Running confusion cells of a fixed model: a global streaming
    aggregation (one-row state); every micro-batch adds its totals so far to the
    ``confusion`` table."""
    src = _source(spark, landing_dir, IMPRESSION_SCHEMA, files_per_trigger)
    counts = confusion_counts(_scored(src.where(is_valid()), terms, taxonomy))

    def publish(batch: DataFrame, batch_id: int) -> None:
        row = batch.select("n", "tp", "tn", "fp", "fn", F.lit(batch_id).cast("long").alias("batch_id"))
        row.write.mode("append").parquet(f"{output_dir}/confusion")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{checkpoint_dir}/confusion").trigger(availableNow=True).start())
    _await(q)


def current_confusion(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cells after the last micro-batch."""
    cells = F.struct("n", "tp", "tn", "fp", "fn")
    return (spark.read.parquet(f"{output_dir}/confusion").agg(F.max_by(cells, "batch_id").alias("last"))
            .where("last IS NOT NULL").select("last.*"))


# ---- keyed state: latest versions and hourly counts ----------------------

def _versions_sink(output_dir: str, name: str):
    """Writes each micro-batch as new versions of its keys. A batch that is
    repeated after a failure adds the same versions again, which changes no read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{output_dir}/{name}/batch_id={batch_id}", compression=COMPRESSION))
    return write


def _newest_versions(versions: DataFrame, key: list[str]) -> DataFrame:
    """The version of each key with the highest batch id."""
    others = [c for c in versions.columns if c not in key and c != "batch_id"]
    return (versions.groupBy(*key)
            .agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
            .select(*key, *[F.col("_v")[c].alias(c) for c in others]))


def dedupe_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                  files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Keep the latest copy of each impression: every micro-batch upserts the
    newest copies that it brings into ``latest``, and the latest ``received_at``
    counts. The table itself is the state that lasts between micro-batches and
    restarts. It forgets no impression, so a copy may arrive however late. Most
    impressions have one copy, whose row is not shuffled. The run ends with a new
    snapshot, so that reads do not grow with the number of batches."""
    upsert = _versions_sink(output_dir, "latest")
    q = (_source(spark, landing_dir, IMPRESSION_SCHEMA, files_per_trigger).writeStream
         .foreachBatch(lambda batch, batch_id: upsert(latest_versions(batch), batch_id))
         .option("checkpointLocation", f"{checkpoint_dir}/latest").trigger(availableNow=True).start())
    _await(q)
    compact_latest(spark, output_dir)


def hourly_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Event-time hourly counts over the impression stream.

    Two streaming queries over the same source:

    * a tumbling one-hour ``window`` aggregation of rows and clicks in update
      mode; the watermark keeps each window's state until three days and an
      hour past it, so late copies are counted in their own event hour, and
      each micro-batch upserts the windows it changed into ``windows``;
    * a watermarked ``dropDuplicates`` on (impression_id, event time), which
      emits each impression once, when first seen, to the ``first_seen``
      file sink (copies share their event time, so this counts distinct
      impressions exactly).
    """
    src = _with_event_time(_source(spark, landing_dir, IMPRESSION_SCHEMA, files_per_trigger))
    windows = (src.groupBy(F.window("event_time", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label")).alias("clicks"))
               .select(_wall_clock("w.start").alias("window_start"), "rows", "clicks"))
    q1 = (windows.writeStream.outputMode("update").foreachBatch(_versions_sink(output_dir, "windows"))
          .option("checkpointLocation", f"{checkpoint_dir}/windows").trigger(availableNow=True).start())
    first = src.dropDuplicates(["impression_id", "event_time"]).select("impression_id", "ts")
    q2 = _append(first, f"{output_dir}/first_seen", f"{checkpoint_dir}/first_seen")
    _await(q1, q2)


def hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """window_start, rows, impressions (distinct), clicks per event hour."""
    windows = _newest_versions(spark.read.parquet(f"{output_dir}/windows"), ["window_start"])
    distinct = (spark.read.parquet(f"{output_dir}/first_seen")
                .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("impressions")))
    return windows.join(distinct, "window_start", "left").select(
        F.col("window_start").cast("timestamp_ntz"), F.col("rows").cast("long"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.col("clicks").cast("long"))


def _latest_state(spark: SparkSession, output_dir: str) -> tuple[DataFrame, int, int | None]:
    """The latest version per impression, from the newest snapshot and only the
    versions written after it; the newest batch, and the snapshot's batch."""
    versions = spark.read.parquet(f"{output_dir}/latest")
    newest = versions.agg(F.max("batch_id")).first()[0]
    try:
        snapshots = spark.read.parquet(f"{output_dir}/latest_snapshot")
    except AnalysisException:  # no snapshot yet
        return latest_versions(versions.select(*IMPRESSION_COLUMNS)), newest, None
    upto = snapshots.agg(F.max("upto_batch")).first()[0]
    snapshot = snapshots.where(F.col("upto_batch") == upto).select(*IMPRESSION_COLUMNS)
    if upto == newest:
        return snapshot, newest, upto
    later = versions.where(F.col("batch_id") > upto).select(*IMPRESSION_COLUMNS)
    return latest_versions(snapshot.unionByName(later)), newest, upto


def latest_impressions(spark: SparkSession, output_dir: str) -> DataFrame:
    return _latest_state(spark, output_dir)[0].select(*IMPRESSION_COLUMNS)


def compact_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Fold the dedupe stream's versions into a snapshot table of the latest
    version per impression. Each snapshot is a new folder
    ``latest_snapshot/upto_batch=N``; returns the newest one."""
    latest, newest, upto = _latest_state(spark, output_dir)
    if upto == newest:
        return latest
    path = f"{output_dir}/latest_snapshot/upto_batch={newest}"
    latest.select(*IMPRESSION_COLUMNS).write.mode("append").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path).select(*IMPRESSION_COLUMNS)
