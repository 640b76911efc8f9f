"""Similarity links between rows that share a bucket, and their components.

``linked_rows`` compares all rows of each bucket without ever gathering a
large bucket in one task: the bucket is dealt into blocks by a hash of the row
id, and every pair of blocks is compared as one bounded cell. It returns link
counts and one edge per linked row, never the pairs themselves, so the output
grows with the rows even inside a group where everything is linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.storage import written

#: Rows in a block; a cell compares at most about twice as many.
BLOCK_ROWS = 256

#: ``compare(values, candidates)`` gets the values of a cell's rows and a
#: boolean matrix of the pairs to look at, and returns those that are linked.
Compare = Callable[[pa.ChunkedArray, np.ndarray], np.ndarray]


def shared_buckets(items: DataFrame) -> DataFrame:
    """``(id, places)``: for each row of ``items(id, keys)`` the buckets it
    shares with others, each with its size. Buckets that hold exactly the same
    rows are kept once."""
    entries = items.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("b")).where("n > 1")
    distinct = sizes.groupBy("n", "a", "b").agg(F.min("key").alias("key"))
    return (entries.join(distinct.select("key", "n"), "key")
            .groupBy("id").agg(F.collect_list(F.struct("key", "n")).alias("places")))


def groups(batches: Iterable[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``by`` columns, one table per group; the batches arrive
    sorted by these columns."""
    held, last = [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        columns = [table[c].to_numpy() for c in by]
        if not len(table):
            continue
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *changes.tolist(), len(table)]
        for start, end in zip(edges, edges[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def met_before(places: list[list[int]], key: int) -> np.ndarray:
    """Which pairs also share a bucket with a smaller key, and so are compared
    there instead."""
    flat = np.array([p for ps in places for p in ps], np.int64)
    row = np.repeat(np.arange(len(places)), [len(ps) for ps in places])
    earlier = flat < key
    if not earlier.any():
        return np.zeros((len(places), len(places)), bool)
    known, column = np.unique(flat[earlier], return_inverse=True)
    inside = np.zeros((len(places), len(known)), np.float32)
    inside[row[earlier], column] = 1
    return inside @ inside.T > 0


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches over the linked pairs."""
    a, b = np.nonzero(linked)
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (before == root).all():
            return root


def linked_rows(items: DataFrame, values: DataFrame, compare: Compare, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, links, root)`` rows for the rows of ``items(id, hash, copies, keys)``
    that are linked to others: the number of rows linked in one cell, copies
    counted, and the smallest id reached there. An id has a row for each cell
    in which it has links; ``values(id, value)`` holds what is compared, and
    ``hash`` tells the values of a repeated id apart.
    """
    # Repeated rows give equal pairs of id and value, which the join has put side
    # by side. As a plain filter the comparison of hashes needs no other shuffle.
    of_value = F.col("hash").bitwiseXOR(F.xxhash64("value")) == 0
    placed = (shared_buckets(items).join(items.select("id", "hash", "copies"), "id").join(values, "id").where(of_value)
              .dropDuplicates(["id", "hash"])
              .select("id", "copies", "value", F.col("places.key").alias("keys"), F.explode("places").alias("p"))
              .select("*", F.ceil(F.col("p.n") / block_rows).cast("int").alias("blocks"))
              .withColumn("mine", F.pmod(F.xxhash64("id", "p.key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "copies", "value", "keys", "mine", F.col("p.key").alias("key"),
                      F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    cell = ["key", "low", "high"]

    def count_links(batches):
        for table in groups(batches, cell):
            n = len(table)
            if n < 2:
                continue
            ids, copies, mine = (table[c].to_numpy() for c in ("id", "copies", "mine"))
            key, low, high = (table[c][0].as_py() for c in cell)
            candidates = np.triu(~met_before(table["keys"].to_pylist(), key), 1)
            if low != high:
                candidates &= mine[:, None] != mine[None, :]
            if not candidates.any():
                continue
            linked = compare(table["value"], candidates)
            links = linked @ copies + linked.T @ copies
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some]), pa.array(smallest_reachable(linked, ids)[some])],
                    ["id", "links", "root"])

    return placed.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        count_links, "id long, links long, root long")


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``, where the component
    is the smallest id connected to it.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest path. Each step
    writes a table, so a lost executor repeats one step at most, and a node
    with very many edges is a join key that Spark can split.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        state = now
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        larger = written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .where("a != b").distinct(), "larger")
        least = written(larger.groupBy("a").agg(F.min("b").alias("m")), "least")
        edges = written(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .where("a != b").union(least).distinct(), "edges")


def similarity_classes(signed: DataFrame, values: DataFrame, compare: Compare) -> DataFrame:
    """``(id, class_id, n_links, kept)`` for every row of
    ``signed(id, hash, d1, d2, keys)``, where ``hash`` is that of the row's value.

    Rows with equal digests ``d1, d2`` are copies: one of them takes part in
    the comparison for all, and each links to the others. ``class_id`` is the
    smallest id reachable over links and ``n_links`` counts the other rows
    linked directly. Rows without a digest link to nothing.
    """
    signed = written(signed, "signed")
    classes = (signed.where("d1 is not null").groupBy("d1", "d2")
               .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "hash"))).alias("first"),
                    F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys"))
               .select("d1", "d2", "first.*", "copies", "keys"))
    found = written(linked_rows(classes.where("id is not null"), values, compare), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = written(classes.select("d1", "d2", F.col("id").alias("first"), "copies")
                    .join(links.withColumnRenamed("id", "first"), "first", "left")
                    .join(reached.withColumnRenamed("id", "first"), "first", "left")
                    .select("d1", "d2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("class_id")), "classes")
    return (signed.select("id", "d1", "d2").join(known, ["d1", "d2"], "left")
            .select("id", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True))))
