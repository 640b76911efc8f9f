"""Removal of passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the bytes picks the cut points, so equal passages are
cut alike wherever they stand and an insertion only moves the cuts near it.
Single chunks also meet by chance, as common phrases do, so documents are
compared by digests over neighbouring chunks together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.llm.storage import written

#: One random value for each byte.
GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), "<u4")
#: Bytes that the rolling hash covers, and words on either side among which a
#: cut point has the smallest hash. Chunks have about 2 * NEAR + 1 words.
WINDOW, NEAR = 8, 2


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the ``WINDOW`` bytes up to each position: every step
    doubles the hash and adds the value of the next byte.

    The sum over 2n bytes is that over the last n plus that over the n before
    them, shifted by n bits, so a few passes give all positions.
    """
    out, n = GEAR[data], 1
    while n < WINDOW:
        out[n:] += out[:-n] << np.uint32(n)
        n *= 2
    return out


def chunk_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text begin, in bytes and in words.

    Chunks begin at words: the first, and each whose preceding bytes have a
    smaller hash than those of the ``NEAR`` words before it and no larger one
    than those of the ``NEAR`` words after it.
    """
    space = data <= 32
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if len(words) < 2:
        return words[:1] * 0, np.zeros(min(len(words), 1), np.int64)
    hashes = gear_hashes(data)[words[1:] - 1].astype(np.int64)
    padded = np.concatenate([np.full(NEAR, 1 << 40), hashes, np.full(NEAR, 1 << 40)])
    n = len(hashes)
    cut = np.ones(n, bool)
    for k in range(1, NEAR + 1):
        cut &= (hashes < padded[NEAR - k:NEAR - k + n]) & (hashes <= padded[NEAR + k:NEAR + k + n])
    at = np.flatnonzero(cut) + 1
    return np.concatenate([[0], words[at]]), np.concatenate([[0], at])


def stretches(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First chunk of, and first chunk after, the shortest stretches of
    ``min_words`` words or more that begin or end at each chunk; ``words``
    counts the words before each chunk and in all.

    Any longer run of chunks is covered by those inside it.
    """
    n = len(words) - 1
    after = np.searchsorted(words, words[:-1] + min_words)
    first = np.searchsorted(words, words[1:] - min_words, "right") - 1
    forward, back = np.flatnonzero(after <= n), np.flatnonzero(first >= 0)
    both = np.unique(np.concatenate([forward * (n + 1) + after[forward], first[back] * (n + 1) + back + 1]))
    return both // (n + 1), both % (n + 1)


def digests(documents: DataFrame, min_words: int) -> DataFrame:
    """``(digest, doc_id, start, end, word, words)``: digest and place, in the
    UTF-8 bytes and in words, of every stretch of chunks."""

    def cut(batches):
        for batch in batches:
            found, columns = [], [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                raw = text.encode("utf-8", "replace")
                data = np.frombuffer(raw, np.uint8)
                starts, first = chunk_starts(data)
                if not len(starts):
                    continue
                total = np.count_nonzero((data > 32) & np.concatenate([[True], data[:-1] <= 32]))
                edges, words = np.append(starts, len(raw)), np.append(first, total)
                a, b = stretches(words, min_words)
                found += [xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in zip(edges[a].tolist(), edges[b].tolist())]
                for column, values in zip(columns, (np.full(len(a), doc_id), edges[a], edges[b], words[a], words[b] - words[a])):
                    column.append(values)
            if found:
                doc_ids, *places = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(found, np.uint64).view(np.int64)), pa.array(doc_ids),
                     *(pa.array(x.astype(np.int32)) for x in places)],
                    ["digest", "doc_id", "start", "end", "word", "words"])

    return (documents.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(cut, "digest long, doc_id long, start int, end int, word int, words int"))


def passages(found: list[dict]) -> list[dict]:
    """Stretches that overlap or touch, as one passage each."""
    runs = []
    for s in sorted(found, key=lambda s: (s["start"], s["end"])):
        if not runs or runs[-1]["end"] < s["start"]:
            runs.append({"start": s["start"], "end": s["end"], "word": s["word"], "words": s["words"]})
        elif s["end"] > runs[-1]["end"]:
            runs[-1].update(end=s["end"], words=s["word"] + s["words"] - runs[-1]["word"])
    return [{k: r[k] for k in ("start", "end", "words")} for r in runs]


def repeated_spans(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """``(doc_id, spans)``: in each document the passages of ``min_words`` words
    or more that documents with smaller ids also have, as ``(start, end,
    words)`` in UTF-8 bytes, in order."""
    owners = (digests(documents, min_words).groupBy("digest")
              .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").select("digest", "owner"))
    repeats = (digests(documents, min_words).join(written(owners, "owners"), "digest").where("doc_id > owner")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "word", "words")).alias("found")))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))

    def join_stretches(batches):
        for batch in batches:
            runs = [passages(found) for found in batch["found"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, spans)], ["doc_id", "spans"])

    return repeats.mapInArrow(join_stretches, "doc_id long, spans array<struct<start: int, end: int, words: int>>")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, which are given in its UTF-8 bytes."""
    raw = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(raw)))
    parts = F.zip_with(starts, ends, lambda a, b: F.decode(F.substr(raw, a + 1, b - a), "UTF-8"))
    return F.when(spans.isNull(), text).otherwise(F.array_join(parts, ""))


def remove_repeats(documents: DataFrame, min_words: int = 20, spans_column: str | None = "removed") -> DataFrame:
    """``documents`` with each repeated passage kept only in the document with
    the smallest doc_id that has it, and a column ``spans_column`` with the spans
    taken out of the text (null: none). It replaces a column of that name;
    without a name the columns stay as they are.

    A passage counts from ``min_words`` words in whole chunks; a few words at
    either end of a repeated passage share a chunk with other text and stay. Repeats within one
    document stay, and so do rows without a doc_id or text. Rows with the same doc_id count as one document. Other
    columns are kept as they are.
    """
    spans = repeated_spans(documents, min_words).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    found = documents.join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn("text", without_spans(F.col("text"), F.col("_spans")))
    if spans_column:
        return found.drop(spans_column, "_doc").withColumnRenamed("_spans", spans_column)
    return found.select(*documents.columns)
