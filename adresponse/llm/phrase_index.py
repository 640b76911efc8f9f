"""A positional inverted index of documents, and phrase search in it.

The index is dealt by documents: each segment holds, for some megabytes of
text, the positions of every word. A search intersects the position lists of a
phrase, shifted by each word's place in it and beginning with the rarest word,
inside every segment, so postings never move between tasks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresponse.llm.storage import written
from adresponse.llm.words import split_words

#: Words in a segment, unless one document has more.
SEGMENT_WORDS = 1_000_000
#: Phrases sent to the tasks at once.
BLOCK_PHRASES = 50_000

MATCH = "row long, doc_id long, item_id string, start long, end long"
SEGMENT = "first long, doc_ids binary, lengths binary, terms binary, counts binary, gaps binary"


def segment(first_row: int, doc_ids: list[int], texts: list[list[bytes]]) -> dict:
    """The index of some documents, whose rows are numbered from ``first_row``. Positions run through all of them, with
    one left free after each document so that no phrase crosses over."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    coded = pa.array(itertools.chain.from_iterable(texts), pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    position = np.arange(len(codes)) + np.repeat(np.arange(len(texts)), lengths)
    order = np.argsort(codes, kind="stable")
    counts = np.bincount(codes, minlength=len(coded.dictionary))
    listed = position[order]
    gaps = np.diff(listed, prepend=0)
    first = np.cumsum(counts) - counts
    gaps[first] = listed[first]
    return {"first": first_row, "doc_ids": np.array(doc_ids, "<i8").tobytes(), "lengths": lengths.astype("<i4").tobytes(),
            "terms": b" ".join(coded.dictionary.to_pylist()), "counts": counts.astype("<i4").tobytes(),
            "gaps": gaps.astype("<i4").tobytes()}


def build_index(documents: DataFrame) -> DataFrame:
    """The segments for ``documents(doc_id, text)``, written to the shared
    folder. Rows without a doc_id are left out; a null text has no words."""

    def build(batches):
        doc_ids, texts, words = [], [], 0
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                texts.append(split_words(text))
                words += len(texts[-1])
                if words >= SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pylist([segment(row, doc_ids, texts)])
                    row += len(doc_ids)
                    doc_ids, texts, words = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([segment(row, doc_ids, texts)])

    rows = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, SEGMENT)
    return written(rows, "phrase-index", compression="zstd")


def document_lengths(index: DataFrame) -> DataFrame:
    """``(row, doc_id, n_words)`` of every document in the index; ``row`` is its
    own also where documents share an id."""

    def unpack(batches):
        for batch in batches:
            for first, doc_ids, lengths in zip(*(batch[c].to_pylist() for c in ("first", "doc_ids", "lengths"))):
                doc_ids = np.frombuffer(doc_ids, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(doc_ids))), pa.array(doc_ids),
                                                  pa.array(np.frombuffer(lengths, "<i4").astype(np.int64))],
                                                 ["row", "doc_id", "n_words"])

    return index.select("first", "doc_ids", "lengths").mapInArrow(unpack, "row long, doc_id long, n_words long")


def phrases(items: DataFrame, size: int = 13) -> DataFrame:
    """``(item_id, place, words)``: every run of ``size`` words of each item, and
    the whole of an item that has fewer words, but not none."""

    def cut(batches):
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = split_words(text)
                rows += [{"item_id": item_id, "place": k, "words": b" ".join(words[k:k + size])}
                         for k in range(max(1, len(words) - size + 1)) if words]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("item_id", pa.string()), ("place", pa.int32()), ("words", pa.binary())]))

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null").mapInArrow(
        cut, "item_id string, place int, words binary")


def occurrences(lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Where a phrase begins, given the positions of each of its words.

    With ``slop`` 0 the words follow each other. Else each may stand up to
    ``slop`` words from its place as counted from the rarest word.
    """
    rarest, *rest = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    found = lists[rarest] - rarest
    for k in rest:
        shifted = lists[k] - k
        at = np.searchsorted(shifted, found - slop)
        found = found[(at < len(shifted)) & (shifted[np.minimum(at, len(shifted) - 1)] <= found + slop)]
        if not len(found):
            break
    return found


def search(index: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """``(row, doc_id, item_id, start, end)``: the stretches of words in which phrases
    of an item occur, those that touch or overlap joined.

    The phrases go to the tasks in blocks of about ``BLOCK_PHRASES``, each of
    which reads the index once. With several blocks each one's matches are
    written before the next is fetched, so the driver holds one at a time.
    """
    wanted = written(wanted, "phrases")
    blocks = -(-wanted.count() // BLOCK_PHRASES)
    found = None
    for block in range(blocks):
        # A block has a bounded number of phrases, whatever the size of the set.
        rows = wanted.where(F.pmod(F.xxhash64("item_id", F.floor(F.col("place") / 1000)), F.lit(blocks)) == block)
        part = index.mapInArrow(_searcher(rows.orderBy("item_id", "place").collect(), slop),
                                MATCH)
        part = written(part, "matches") if blocks > 1 else part
        found = part if found is None else found.union(part)
    if found is None:
        return index.sparkSession.createDataFrame([], MATCH)
    return found


def _searcher(rows: list, slop: int):
    split = [bytes(r.words).split() for r in rows]
    vocabulary = sorted({w for words in split for w in words})
    code = {w: k for k, w in enumerate(vocabulary)}
    distinct = {}
    for row, words in zip(rows, split):
        distinct.setdefault(tuple(code[w] for w in words), []).append(row.item_id)
    longest = max(map(len, distinct))
    table = np.full((len(distinct), longest), -1, np.int32)
    for k, words in enumerate(distinct):
        table[k, :len(words)] = words
    items = list(distinct.values())
    terms = pa.array(vocabulary, pa.binary())

    def find(batches):
        for batch in batches:
            for part in batch.to_pylist():
                yield from _find(part, terms, table, items, slop)

    return find


def _find(part: dict, terms: pa.Array, table: np.ndarray, items: list, slop: int):
    known = pa.array(part["terms"].split(), pa.binary())
    # The place of each wanted word in the segment; -1 where it has none, also for the padding of short phrases.
    place = np.append(pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy(), -1)
    there = ((place[table] >= 0) | (table < 0)).all(1)
    counts, gaps = np.frombuffer(part["counts"], "<i4"), np.frombuffer(part["gaps"], "<i4")
    ends = np.cumsum(counts, dtype=np.int64)
    positions = {}
    starts, sizes, names = [], [], []
    for k in np.flatnonzero(there).tolist():
        words = place[table[k][table[k] >= 0]].tolist()
        for w in words:
            if w not in positions:
                positions[w] = np.cumsum(gaps[ends[w] - counts[w]:ends[w]], dtype=np.int64)
        at = occurrences([positions[w] for w in words], slop)
        if len(at):
            for item in items[k]:
                starts.append(at)
                sizes.append(np.full(len(at), len(words)))
                names.append(np.full(len(at), item, object))
    if not starts:
        return
    start, size, name = map(np.concatenate, (starts, sizes, names))
    lengths = np.frombuffer(part["lengths"], "<i4").astype(np.int64)
    begin = np.cumsum(lengths + 1) - lengths - 1
    # A loose match may begin before the first word or end behind the last one of its document.
    doc = np.clip(np.searchsorted(begin, start + size // 2, "right") - 1, 0, None)
    low, high = np.maximum(start - begin[doc], 0), np.minimum(start + size - begin[doc], lengths[doc])
    _, item = np.unique(name.astype(str), return_inverse=True)
    order = np.lexsort((low, item, doc))
    doc, item, low, high, name = doc[order], item[order], low[order], high[order], name[order]
    group = np.cumsum(np.concatenate([[0], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])]))
    # Running end of the stretch within each document and item.
    far = int(lengths.max()) + 1
    reach = np.maximum.accumulate(high + group * far) - group * far
    fresh = np.concatenate([[True], (group[1:] != group[:-1]) | (low[1:] > reach[:-1])])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(low)) - 1
    doc_ids = np.frombuffer(part["doc_ids"], "<i8")
    yield pa.RecordBatch.from_arrays([pa.array(part["first"] + doc[first]), pa.array(doc_ids[doc[first]]), pa.array(name[first].tolist(), pa.string()),
                                      pa.array(low[first]), pa.array(reach[last])],
                                     ["row", "doc_id", "item_id", "start", "end"])


def overlaps(documents: DataFrame, items: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document occurs in ``items(item_id, text)``.

    Returns ``(doc_id, n_words, n_hit, items, contaminated)`` for each row with a
    doc_id: its words, those inside an occurrence of ``size`` consecutive words
    of an item (or of a whole shorter item), the sorted ids of these items as
    strings, and whether the hit words are at least ``share`` of all. Texts
    that are null or have no words are clean. Rows that repeat a doc_id are
    judged each on its own text; items without an id are left out.
    """
    index = build_index(documents)
    found = written(search(index, phrases(items, size)).distinct(), "stretches")
    by_start = Window.partitionBy("row").orderBy("start", "end")
    reached = F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (found.withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", reached)))
            .groupBy("row").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    return (document_lengths(index).join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words") - 1e-9)))


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without the contaminated ones; see ``overlaps``. Rows that
    share a doc_id go together."""
    gone = overlaps(documents, items, **options).where("contaminated").select(F.col("doc_id").alias("_gone"))
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
