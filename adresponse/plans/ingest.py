"""Landing, validation and deduplication jobs.

* ``ingest_impression_json``: type landed JSON lines, quarantine the bad ones.
* ``ingest_quality_by_file``: per landing file, valid, invalid and repeated lines.
* ``dedupe_impressions``: the latest version of each impression.
* ``merge_impression_batch``: upsert a landed batch into the impression table.
* ``quarantine_invalid_impressions``: rows the feature encoders reject.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresponse.constants import IMPRESSION_COLUMNS
from adresponse.operators.dedupe import latest_by, latest_versions
from adresponse.operators.validation import quarantined_rows
from adresponse.session import output_path
from adresponse.sources.landing import TYPED_COLUMNS, type_landed_lines
from adresponse.sources.sinks import kept_table, write_table
from adresponse.sources.tables import read_impressions, read_table

LANDED_COLUMNS = ["file_name", "line_no", *TYPED_COLUMNS]


def typed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line, typed, with ``reasons`` (empty when valid)."""
    return type_landed_lines(read_table(spark, data_dir, "impression_json"))


def ingest_impression_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the landed lines; write valid rows and quarantined lines (with
    file, line number and reasons) as tables; return the valid rows."""
    raw = read_table(spark, data_dir, "impression_json")
    typed = type_landed_lines(raw, keep=["file_name", "line_no", "line"]).persist(StorageLevel.MEMORY_AND_DISK)
    valid_path = output_path(spark, output_dir, "landed_impressions")
    bad_path = output_path(spark, output_dir, "landing_quarantine")
    try:
        write_table(typed.where(F.size("reasons") == 0).select(*LANDED_COLUMNS), valid_path)
        write_table(typed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons"),
                    bad_path)
    finally:
        typed.unpersist()
    return spark.read.parquet(valid_path)


def ingest_quality_by_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per landing file: lines, valid and invalid lines, distinct impression
    ids, and valid lines whose text already occurred on an earlier line
    (in file_name, line_no order, across files).

    Repeats are counted per (text, file) after a partial aggregation, so a
    line text repeated everywhere never sends all its copies to one task. Lines
    are parsed once; what the report needs of them is kept.
    """
    raw = read_table(spark, data_dir, "impression_json")
    typed = kept_table(type_landed_lines(raw, keep=["file_name", "line_no", "line"]).select(
        "file_name", "line_no", "impression_id", F.sha2("line", 256).alias("text"),
        (F.size("reasons") == 0).alias("valid")), "landed_lines")
    valid = F.col("valid")
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.count_distinct(F.when(valid, F.col("impression_id"))).alias("distinct_ids"))
    per_text_file = (typed.where(valid)
                     .groupBy("text", "file_name")
                     .agg(F.count(F.lit(1)).alias("c"), F.min("line_no").alias("first_line")))
    first = per_text_file.groupBy("text").agg(F.min("file_name").alias("first_file"))
    repeats = (per_text_file.join(first, "text")
               .select("file_name", (F.col("c") - F.when(F.col("file_name") == F.col("first_file"), 1)
                                     .otherwise(0)).alias("rep"))
               .groupBy("file_name").agg(F.sum("rep").alias("repeated_lines")))
    report = per_file.join(repeats, "file_name", "left").select(
        "file_name", *[F.col(c).cast("long") for c in ["lines", "valid_lines", "invalid_lines", "distinct_ids"]],
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("long").alias("repeated_lines"))
    path = output_path(spark, output_dir, "landing_quality")
    write_table(report, path)
    return spark.read.parquet(path)


def dedupe_impressions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return one row per impression_id: its latest copy."""
    path = output_path(spark, output_dir, "impressions_latest")
    write_table(latest_versions(read_impressions(spark, data_dir)), path)
    return spark.read.parquet(path).select(*IMPRESSION_COLUMNS)


def merged_impressions(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (typed landed rows) into ``table`` by impression_id.

    One aggregation picks, per id, the batch line last in (file_name,
    line_no) order if any, else the table copy with the latest received_at;
    an id-wise max over one ordered key, computed partially per task."""
    from_table = table.select(*IMPRESSION_COLUMNS, F.lit("table").alias("source"),
                              F.struct(F.lit(0).alias("b"), F.lit(None).cast("string").alias("f"),
                                       F.lit(None).cast("int").alias("l"),
                                       F.col("received_at").alias("r")).alias("_rank"))
    from_batch = batch.select(*[F.lit(None).cast("timestamp_ntz").alias(c) if c == "received_at" else F.col(c)
                                for c in IMPRESSION_COLUMNS],
                              F.lit("batch").alias("source"),
                              F.struct(F.lit(1).alias("b"), F.col("file_name").alias("f"),
                                       F.col("line_no").alias("l"),
                                       F.lit(None).cast("timestamp_ntz").alias("r")).alias("_rank"))
    both = from_table.unionByName(from_batch)
    return latest_by(both, "impression_id", F.col("_rank")).drop("_rank")


def merge_impression_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the landed batch (quarantining bad lines), upsert its valid
    rows into the impression table and write the merged table. Lines are parsed
    once for both."""
    typed = kept_table(typed_batch(spark, data_dir), "landed_lines")
    write_table(typed.where(F.size("reasons") > 0).select("file_name", "line_no", "reasons"),
                output_path(spark, output_dir, "batch_quarantine"))
    batch = typed.where(F.size("reasons") == 0)
    merged = merged_impressions(read_impressions(spark, data_dir), batch)
    path = output_path(spark, output_dir, "impressions_merged")
    write_table(merged, path)
    return spark.read.parquet(path).select(*IMPRESSION_COLUMNS, "source")


def quarantine_invalid_impressions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return impression rows the encoders reject, with the sorted
    names of the failing fields."""
    path = output_path(spark, output_dir, "impressions_quarantine")
    write_table(quarantined_rows(read_impressions(spark, data_dir)), path)
    return spark.read.parquet(path)


DEDUPED_IMPRESSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY received_at DESC) AS rn FROM impressions)
WHERE rn = 1
"""

QUARANTINED_IMPRESSIONS_SQL = """
SELECT impression_id, received_at, reasons FROM (
  SELECT impression_id, received_at, list_sort(list_filter([
    CASE WHEN appOrSite IS NULL OR appOrSite NOT IN ('app', 'site') THEN 'appOrSite' END,
    CASE WHEN exchange IS NULL THEN 'exchange' END,
    CASE WHEN label IS NULL THEN 'label' END,
    CASE WHEN publisher IS NULL OR publisher = '' OR instr('0123456789abcdef', left(publisher, 1)) = 0
         THEN 'publisher' END,
    CASE WHEN len(size) = 2 AND (size[1] IS NULL OR size[2] IS NULL) THEN 'size' END,
    CASE WHEN "user" IS NULL THEN 'user' END], lambda x: x IS NOT NULL)) AS reasons
  FROM impressions)
WHERE len(reasons) > 0
"""


def _json_string_field(name: str) -> tuple[str, str]:
    t = f"try(json_type(line, '$.{name}'))"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN line->>'$.{name}' END AS \"{name}\"",
            f"coalesce({t}, 'NULL') IN ('NULL', 'VARCHAR')")


_INT_JSON = "('UBIGINT', 'BIGINT', 'HUGEINT')"
_NUM_JSON = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
_STRING_FIELDS = ["appOrSite", "network", "os", "exchange", "media", "publisher", "user", "interests", "city"]
_STRINGS = {n: _json_string_field(n) for n in _STRING_FIELDS}

TYPED_LANDED_LINES_SQL = f"""
WITH j AS (
  SELECT file_name, line_no, line,
         coalesce(try(json_valid(line)), false) AND coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj
  FROM impression_json),
o AS (SELECT * FROM j WHERE is_obj),
t AS (
  SELECT file_name, line_no,
    CASE WHEN json_type(line, '$.impression_id') IN {_INT_JSON}
           THEN TRY_CAST(line->>'$.impression_id' AS BIGINT)
         WHEN json_type(line, '$.impression_id') = 'VARCHAR'
              AND regexp_full_match(line->>'$.impression_id', '-?[0-9]+')
           THEN TRY_CAST(line->>'$.impression_id' AS BIGINT) END AS impression_id,
    CASE WHEN json_type(line, '$.ts') = 'VARCHAR' AND (
           regexp_full_match(line->>'$.ts', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?(Z|[+]00:00)')
           OR regexp_full_match(line->>'$.ts', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
         THEN TRY_CAST(replace(regexp_replace(line->>'$.ts', '(Z|[+]00:00)$', ''), 'T', ' ') AS TIMESTAMP)
    END AS ts,
    {", ".join(v[0] for v in _STRINGS.values())},
    CASE WHEN json_type(line, '$.bidfloor') IN {_NUM_JSON} THEN TRY_CAST(line->>'$.bidfloor' AS DOUBLE)
         WHEN json_type(line, '$.bidfloor') = 'VARCHAR'
              AND regexp_full_match(line->>'$.bidfloor', '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(line->>'$.bidfloor' AS DOUBLE) END AS bidfloor,
    coalesce(json_type(line, '$.bidfloor'), 'NULL') = 'NULL' AS bid_absent,
    CASE WHEN json_type(line, '$.size') = 'ARRAY' THEN list_transform(json_extract(line, '$.size[*]'), lambda e:
           CASE WHEN json_type(e) IN {_INT_JSON} THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT)
                WHEN json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) END) END AS size,
    CASE WHEN json_type(line, '$.size') = 'ARRAY' THEN coalesce(list_bool_and(list_transform(
           json_extract(line, '$.size[*]'), lambda e: json_type(e) = 'NULL'
             OR (json_type(e) IN {_INT_JSON} AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL)
             OR (json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '-?[0-9]+')
                 AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL))), true)
         ELSE coalesce(json_type(line, '$.size'), 'NULL') = 'NULL' END AS size_ok,
    CASE WHEN json_type(line, '$.type') = 'VARCHAR' THEN line->>'$.type'
         WHEN json_type(line, '$.type') IN {_INT_JSON}
           THEN CAST(TRY_CAST(line->>'$.type' AS BIGINT) AS VARCHAR) END AS type,
    coalesce(json_type(line, '$.type'), 'NULL') = 'NULL' AS type_absent,
    CASE WHEN json_type(line, '$.label') = 'BOOLEAN' THEN CAST(line->>'$.label' AS BOOLEAN) END AS label,
    coalesce(json_type(line, '$.label'), 'NULL') IN ('NULL', 'BOOLEAN') AS label_ok,
    {" AND ".join(v[1] for v in _STRINGS.values())} AS strings_ok
  FROM o)
SELECT file_name, line_no, impression_id, ts, appOrSite, network, os, exchange, media, bidfloor, publisher,
       "user", interests, size, city, type, label
FROM t
WHERE impression_id IS NOT NULL AND ts IS NOT NULL AND strings_ok AND label_ok AND size_ok
  AND (bid_absent OR bidfloor IS NOT NULL) AND (type_absent OR type IS NOT NULL)
"""

LANDING_QUALITY_SQL = f"""
WITH v AS ({TYPED_LANDED_LINES_SQL}),
valid AS (SELECT r.file_name, r.line_no, r.line, v.impression_id
          FROM impression_json r JOIN v ON r.file_name = v.file_name AND r.line_no = v.line_no),
rep AS (SELECT file_name, line_no,
               row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) > 1 AS repeated FROM valid)
SELECT r.file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(valid.line_no) AS BIGINT) AS valid_lines,
       CAST(count(*) - count(valid.line_no) AS BIGINT) AS invalid_lines,
       CAST(count(DISTINCT valid.impression_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE rep.repeated) AS BIGINT) AS repeated_lines
FROM impression_json r
LEFT JOIN valid ON r.file_name = valid.file_name AND r.line_no = valid.line_no
LEFT JOIN rep ON r.file_name = rep.file_name AND r.line_no = rep.line_no
GROUP BY r.file_name
"""

MERGED_IMPRESSIONS_SQL = f"""
WITH b AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY file_name DESC, line_no DESC) AS rn
             FROM ({TYPED_LANDED_LINES_SQL})) WHERE rn = 1),
t AS ({DEDUPED_IMPRESSIONS_SQL})
SELECT impression_id, ts, CAST(NULL AS TIMESTAMP) AS received_at, appOrSite, network, os, exchange, media,
       bidfloor, publisher, "user", interests, size, city, type, label, 'batch' AS source FROM b
UNION ALL
SELECT impression_id, ts, received_at, appOrSite, network, os, exchange, media, bidfloor, publisher, "user",
       interests, size, city, type, label, 'table' AS source
FROM t WHERE impression_id NOT IN (SELECT impression_id FROM b)
"""
