"""Exact duplicates of a delivery of documents, against all earlier ones.

The distinct texts of earlier documents are kept as an index of small parts.
Each part is a minimal perfect hash over its texts' SHA-256 digests: every
digest has a slot of its own, and the slot holds the whole digest, so a text
that was never seen is told apart for certain, and the place of the document
that stays. Repeats of earlier texts are found by one look each, and only
texts that no slot holds are grouped among themselves.

A part is a table row of bounded size, however many documents there are, and
documents are shuffled as digests, never as texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.llm.storage import written
from adresponse.llm.words import mixed

#: Digests that a part of the index holds on average.
PART_DIGESTS = 1024
#: Bits for each digest in a level of the hash; more bits make fewer levels.
ROOM = 2

PART = ("part int, parts int, levels array<int>, bits binary, digests binary, doc_ids array<long>, "
        "places array<long>, copies array<long>")


def level_bits(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest, given as four 64-bit words, stands in a level of ``size`` bits."""
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mixed(words[:, level % 4] ^ mixed(words[:, (level + 1) % 4] + salt)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The sizes and bits of the levels of a minimal perfect hash over distinct digests.

    A digest that has a bit of a level to itself stays there, and the others go
    on to the next level. A digest's slot is the number of set bits before its own.
    """
    sizes, levels, left = [], [], words
    while len(left):
        size = ROOM * len(left)
        at = level_bits(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 for some of those that were not hashed. Any
    other digest gets a slot too, which holds a different digest."""
    before = np.cumsum(bits) - bits
    out, left, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + level_bits(words[left], level, size)
        here = bits[at]
        out[left[here]] = before[at[here]]
        left, start = left[~here], start + size
    return out


def as_words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def text_digests(documents: DataFrame) -> DataFrame:
    """``(doc_id, place, digest)`` for each row of ``documents(doc_id, text)``,
    written so that ``place`` stays the row's own number. White space counts as
    one space and a null text as empty."""
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("place"),
                                    F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("digest")), "digests")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """``(digest, doc_id, place, copies)``: of equal texts the row with the
    smallest doc_id, or without any the first row. Counted on the map side, so
    a text that a third of all rows repeat is a few rows in the shuffle."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    return (digests.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("digest", "first.doc_id", "first.place", "copies"))


def part_of(parts: int | Column) -> Column:
    return F.pmod(F.xxhash64("digest"), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")


def build_index(texts: DataFrame) -> DataFrame:
    """The index over written ``distinct_texts``, in the shared folder."""
    parts = max(1, texts.count() // PART_DIGESTS)

    def build(table: pa.Table) -> pa.Table:
        words = as_words(table["digest"])
        sizes, bits = perfect_hash(words)
        ordered = table.take(pa.array(np.argsort(slots(words, sizes, bits))))
        return pa.Table.from_pydict({
            "part": [ordered["part"][0].as_py()], "parts": [parts], "levels": [sizes], "bits": [np.packbits(bits).tobytes()],
            "digests": [b"".join(ordered["digest"].to_pylist())],
            "doc_ids": [ordered["doc_id"].to_pylist()], "places": [ordered["place"].to_pylist()],
            "copies": [ordered["copies"].to_pylist()]}, schema=FORMAT)

    FORMAT = pa.schema([("part", pa.int32()), ("parts", pa.int32()), ("levels", pa.list_(pa.int32())), ("bits", pa.binary()),
                        ("digests", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())),
                        ("copies", pa.list_(pa.int64()))])
    return written(texts.withColumn("part", part_of(parts)).groupBy("part").applyInArrow(build, PART), "digest-index")


def look_up(texts: DataFrame, index: DataFrame) -> DataFrame:
    """The distinct ``texts`` with what the index holds of each: ``seen``, and
    for seen ones the document that stays and the number of rows there."""
    parts = F.coalesce(index.agg(F.max("parts")).scalar(), F.lit(1))

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        first_ids, first_places, earlier = ([None] * len(asked) for _ in range(3))
        if len(asked) and len(held):
            part = held.to_pylist()[0]
            bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=sum(part["levels"])).astype(bool)
            words, stored = as_words(asked["digest"]), np.frombuffer(part["digests"], "<u8").reshape(-1, 4)
            slot = slots(words, part["levels"], bits)
            for i in np.flatnonzero((slot >= 0) & (stored[slot] == words).all(axis=1)).tolist():
                first_ids[i], first_places[i], earlier[i] = (part[c][slot[i]] for c in ("doc_ids", "places", "copies"))
        return pa.Table.from_arrays([*(asked[c] for c in TEXT), *(pa.array(x, pa.int64()) for x in (first_ids, first_places, earlier))],
                                    [*TEXT, "first_id", "first_place", "earlier"])

    TEXT = ["digest", "doc_id", "place", "copies"]
    found = (texts.select(*TEXT, part_of(parts).alias("part")).groupBy("part").cogroup(index.groupBy("part"))
             .applyInArrow(find, "digest binary, doc_id long, place long, copies long, first_id long, first_place long, earlier long"))
    return found.withColumn("seen", F.col("earlier").isNotNull())


def exact_duplicates(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for each row of two
    deliveries, both given as rows of one ``text_digests`` table.

    Of equal texts an earlier document stays before a later one, and within a
    delivery that with the smallest doc_id. Exactly one row of a group is
    ``kept``, also where rows repeat a doc_id or have none. Either delivery may
    be empty.
    """
    known = written(distinct_texts(before), "distinct-texts")
    looked_up = written(look_up(distinct_texts(after), build_index(known)), "looked-up")
    unrepeated = known.join(looked_up.where("seen").select("digest"), "digest", "left_anti")
    groups = looked_up.select(
        "digest", F.when(F.col("seen"), F.col("first_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("first_place", "place").alias("keep_place"), (F.col("copies") + F.coalesce("earlier", F.lit(0))).alias("group_size"))
    groups = groups.union(unrepeated.select("digest", "doc_id", "place", "copies")).where("group_size > 1")
    # Rows without a match have no equal; a text with very many rows is a join key that Spark can split.
    return before.union(after).join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place") == F.col("keep_place"), F.lit(True)).alias("kept"), "digest")
