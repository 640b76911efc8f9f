"""Typing landed line-delimited JSON impressions.

Each landed line is parsed once into a VARIANT (``try_parse_json``: malformed,
truncated or empty lines give NULL), and every field is typed from it with
the JSON type checked explicitly (``schema_of_variant``), because a declared
Spark schema alone would silently turn a quoted number or a wrong type into
NULL. All of it runs inside the JVM, row by row, with no shuffle.

A line is valid when it is a JSON object whose ``impression_id`` is an
integer (or the text of one) within 64 bits and whose ``ts`` is UTC text in
one of the accepted forms; every other present field must fit its type.
Invalid lines keep the list of fields that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
# Stands behind a line while it is parsed.
LINE_END = "end of line"
INT_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted UTC time stamps: ISO-8601 with Z or +00:00 (fraction optional), or
# 'yyyy-MM-dd HH:mm:ss'.
TS_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+]00:00)$"
           r"|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")

STRING_FIELDS = ["appOrSite", "network", "os", "exchange", "media", "publisher", "user",
                 "interests", "city"]

TYPED_COLUMNS = ["impression_id", "ts", "appOrSite", "network", "os", "exchange", "media",
                 "bidfloor", "publisher", "user", "interests", "size", "city", "type", "label"]


FIELDS = ["impression_id", "ts", *STRING_FIELDS, "bidfloor", "size", "type", "label"]


def _text(x: Column) -> Column:
    return F.variant_get(x, "$", "string")


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _parsed(lines: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Parse each line once, then pull each field's sub-variant and its JSON
    type once, each in its own projection: Catalyst keeps a costly expression
    that is used several times materialized instead of inlining it into
    every branch that reads it.

    The parser stops behind the first value, so the line is read as the first
    item of an array with a mark behind it: other text in the line breaks it.

    Of a repeated key the last value counts. Spark decides this by a session
    setting, which is switched on here."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.concat(F.lit("["), F.col(line_col), F.lit(f',"{LINE_END}"]'))
    a = lines.select(*keep, F.try_parse_json(framed).alias("_a"))
    whole = F.try_variant_get("_a", "$[1]", "string") == LINE_END
    v = a.select(*keep, F.when(whole, F.try_variant_get("_a", "$[0]", "variant")).alias("_v"))
    f = v.select(*keep, F.schema_of_variant("_v").alias("_kind"),
                 *[F.variant_get(F.col("_v"), f"$.{n}", "variant").alias(f"_f_{n}") for n in FIELDS])
    return f.select(*keep, "_kind", *[F.col(f"_f_{n}") for n in FIELDS],
                    *[F.schema_of_variant(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in FIELDS])


def typed_fields() -> tuple[dict[str, Column], dict[str, Column]]:
    """(typed values, failure predicates) by field, over the columns of
    ``_parsed``: ``_f_<field>`` (sub-variant) and ``_k_<field>`` (its type)."""
    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    vals, fails = {}, {}

    def fk(name):
        return F.col(f"_f_{name}"), F.col(f"_k_{name}")

    f, k = fk("impression_id")
    from_int = F.when(k.rlike(INT_TYPES), F.try_variant_get(f, "$", "bigint"))
    txt = F.when(k == "STRING", _text(f))
    from_text = F.when(txt.rlike(INT_TEXT), txt.try_cast("bigint"))
    vals["impression_id"] = F.coalesce(from_int, from_text)
    fails["impression_id"] = vals["impression_id"].isNull()

    f, k = fk("ts")
    txt = F.when(k == "STRING", _text(f))
    core = F.regexp_replace(F.regexp_replace(txt, r"(Z|[+]00:00)$", ""), "T", " ")
    vals["ts"] = F.when(txt.rlike(TS_TEXT), core.try_cast("timestamp_ntz"))
    fails["ts"] = vals["ts"].isNull()

    for name in STRING_FIELDS:
        f, k = fk(name)
        vals[name] = F.when(k == "STRING", _text(f))
        fails[name] = ~_absent(k) & (k != "STRING")

    f, k = fk("bidfloor")
    txt = F.when(k == "STRING", _text(f))
    vals["bidfloor"] = F.coalesce(F.when(k.rlike(NUMBER_TYPES), F.try_variant_get(f, "$", "double")),
                                  F.when(txt.rlike(NUMBER_TEXT), txt.try_cast("double")))
    fails["bidfloor"] = ~_absent(k) & vals["bidfloor"].isNull()

    f, k = fk("size")
    elems = F.try_variant_get(f, "$", "array<variant>")

    def elem_value(e: Column) -> Column:
        ek = F.schema_of_variant(e)
        et = F.when(ek == "STRING", _text(e))
        return F.when(ek.rlike(INT_TYPES), F.try_variant_get(e, "$", "bigint")).when(
            et.rlike(INT_TEXT), et.try_cast("bigint"))

    def elem_ok(e: Column) -> Column:
        return F.coalesce(_absent(F.schema_of_variant(e)) | elem_value(e).isNotNull(), F.lit(False))

    is_array = F.coalesce(k.startswith("ARRAY"), F.lit(False))
    vals["size"] = F.when(is_array, F.transform(elems, elem_value))
    fails["size"] = ~_absent(k) & ~(is_array & F.forall(elems, elem_ok))

    f, k = fk("type")
    vals["type"] = F.when(k == "STRING", _text(f)).when(
        k.rlike(INT_TYPES), F.try_variant_get(f, "$", "bigint").cast("string"))
    fails["type"] = ~_absent(k) & vals["type"].isNull()

    f, k = fk("label")
    vals["label"] = F.when(k == "BOOLEAN", F.variant_get(f, "$", "boolean"))
    fails["label"] = ~_absent(k) & (k != "BOOLEAN")

    fails = {name: F.coalesce(c, F.lit(True)) for name, c in fails.items()}
    fails["json"] = ~is_object
    return vals, fails


def type_landed_lines(lines: DataFrame, line_col: str = "line",
                      keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the typed impression fields and ``reasons`` (sorted
    names of failed checks, only ``json`` for a line that is no JSON object;
    empty for valid lines)."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    vals, fails = typed_fields()
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(c, F.lit(name)) for name, c in fails.items()])))
    reasons = F.when(fails["json"], F.array(F.lit("json"))).otherwise(reasons)
    return _parsed(lines, line_col, keep).select(
        *keep, *[vals[c].alias(c) for c in TYPED_COLUMNS], reasons.alias("reasons"))


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw line-delimited files as ``file_name, line_no, line``, numbering
    lines from 1 within each file.

    The text reader splits large files into blocks and keeps each block's
    lines in order. A line's number is its position inside its block (a
    window over one block, bounded by the split size) plus the line count of
    the file's earlier blocks (a table with one row per block).
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    in_block = Window.partitionBy("file_name", "block").orderBy("_seq")
    numbered = raw.withColumn("_pos", F.row_number().over(in_block))
    blocks = numbered.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("_offset") + F.col("_pos")).cast("int").alias("line_no"), "line")


def read_impressions_json(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed impressions from line-delimited JSON files (declared types,
    quoted numbers accepted), with ``file_name`` and ``line_no``. Lines that
    fail are left out, or written with their reasons to ``quarantine_path``."""
    typed = type_landed_lines(read_landing_files(spark, path), keep=["file_name", "line_no", "line"])
    if quarantine_path:
        (typed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")
         .write.parquet(quarantine_path))
    return typed.where(F.size("reasons") == 0).select("file_name", "line_no", *TYPED_COLUMNS)
