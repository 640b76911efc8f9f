"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash bands propose pairs. A pair's MinHash values are then compared a few
at a time: as soon as the posterior probability that the similarity reaches
the threshold falls below a tolerance, the pair is dropped. The pairs that
survive all comparisons are verified on their exact n-gram sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.links import similarity_classes
from adresponse.llm.words import mixed, shingles, slices, split_words

#: A pair with similarity 0.8 shares none of the bands with probability
#: (1 - 0.8 ** 4) ** 24 = 3e-6.
BANDS, BAND_ROWS = 24, 4
#: MinHash values compared per pair, so many at a time.
COMPARED, STEP = 96, 16


def min_hashes(hashes: np.ndarray, runs: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` MinHash values for each text; ``runs`` (all positive) says how
    many of ``hashes`` belong to each."""
    starts = np.cumsum(runs) - runs
    salts = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(seed))
    out = np.empty((len(runs), count), np.uint64)
    for k in range(count):
        out[:, k] = np.minimum.reduceat((hashes ^ salts[2 * k]) * (salts[2 * k + 1] | np.uint64(1)), starts)
    return out


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` for which the similarity
    still reaches ``threshold`` with probability ``tolerance`` or more.

    With a uniform prior, the posterior after m matches of n is
    Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def compare_texts(size: int, threshold: float, tolerance: float):
    """A function that finds the linked pairs among the texts of one cell."""
    needed = {n: fewest_matches(n, threshold, tolerance) for n in range(STEP, COMPARED + 1, STEP)}

    def compare(texts: pa.ChunkedArray, candidates: np.ndarray) -> np.ndarray:
        hashes, runs = shingles([split_words(t) for t in texts.to_pylist()], size)
        values = min_hashes(hashes, runs, COMPARED, seed=2)
        a, b = np.nonzero(candidates)
        matches = np.zeros(len(a), np.int64)
        for n, least in needed.items():
            matches += (values[a, n - STEP:n] == values[b, n - STEP:n]).sum(1)
            alive = matches >= least
            a, b, matches = a[alive], b[alive], matches[alive]

        linked = np.zeros_like(candidates)
        known, coded = np.unique(hashes, return_inverse=True)
        sets = [np.unique(s) for s in np.split(coded, np.cumsum(runs)[:-1])]
        inside = np.zeros(len(known), bool)
        for i, start, end in zip(*_runs(a)):
            inside[sets[i]] = True
            partners = b[start:end]
            lengths = np.array([len(sets[j]) for j in partners])
            common = np.add.reduceat(inside[np.concatenate([sets[j] for j in partners])].astype(np.int64),
                                     np.cumsum(lengths) - lengths)
            linked[i, partners] = common >= threshold * (len(sets[i]) + lengths - common) - 1e-9
            inside[sets[i]] = False
        return linked

    return compare


def _runs(sorted_values: np.ndarray) -> tuple[list, list, list]:
    values, starts = np.unique(sorted_values, return_index=True)
    return values.tolist(), starts.tolist(), [*starts[1:].tolist(), len(sorted_values)]


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """``(id, hash, d1, d2, keys)``: a digest of each text's words, and a key for
    each band of its MinHash values. Both are null for a text without words."""

    def sign(batches):
        for batch in slices(batches):
            texts = [split_words(t) for t in batch["text"].to_pylist()]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(b" ".join(t)) for t in texts), "<i8").reshape(-1, 2)
            hashes, runs = shingles(texts, size)
            some = runs > 0
            keys = np.zeros((len(texts), BANDS), np.uint64)
            if some.any():
                bands = min_hashes(hashes, runs[some], BANDS * BAND_ROWS, seed=1).reshape(-1, BANDS, BAND_ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for k in range(BAND_ROWS):
                    key = mixed(key ^ bands[:, :, k]) + np.uint64(k + 1)
                keys[some] = key
            empty = pa.array(~some)
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], *(pa.array(digests[:, k], mask=~some) for k in (0, 1)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)), mask=empty)],
                ["id", "hash", "d1", "d2", "keys"])

    return documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text").mapInArrow(
        sign, "id long, hash long, d1 long, d2 long, keys array<long>")


def near_duplicates(documents: DataFrame, size: int = 5, threshold: float = 0.8,
                    tolerance: float = 1e-6) -> DataFrame:
    """``(doc_id, class_id, n_links, kept)`` for every row of ``documents``.

    Two documents are linked when the sets of their ``size``-word runs have a
    Jaccard similarity of ``threshold`` or more. ``class_id`` is the smallest
    doc_id reachable over links, ``n_links`` the number of documents linked
    directly, and ``kept`` marks the document that stands for its class.

    A text of fewer than ``size`` words is compared as one run. A null, empty
    or wordless text links to nothing and is kept, and so is a row without a
    doc_id, unless it copies another. Rows that repeat a doc_id count as
    copies of it. Other columns are ignored.
    """
    values = documents.select(F.col("doc_id").alias("id"), F.col("text").alias("value"))
    return similarity_classes(signatures(documents, size), values, compare_texts(size, threshold, tolerance)
                              ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one document of each class of near duplicates; see
    ``near_duplicates``."""
    removed = near_duplicates(documents, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return documents.join(removed, F.col("doc_id") == F.col("_gone"), "left_anti")
