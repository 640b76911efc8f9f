"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors to eight random dimensions and decodes
the result to the nearest point of the E8 lattice. Vectors that decode to the
same point, or have it among their next nearest points, are compared by
cosine.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.links import similarity_classes
from adresponse.llm.words import mixed

#: Tables, neighbouring cells probed in each, and the scale of the projection
#: against the lattice (whose points are at least 1.41 apart). With these a pair
#: with cosine 0.9 meets in 97 of 100 cases and unrelated vectors in under 1.
#: A larger scale makes cells smaller and needs more tables.
TABLES, PROBES, SCALE = 12, 2, 0.9


def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours: two
    coordinates of +-1, or all of +-1/2 with an even number of minus signs."""
    steps = []
    for (i, j), signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        step = np.zeros(8)
        step[[i, j]] = signs
        steps.append(step)
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(steps)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    rest = x[odd] - point[odd]
    worst = np.abs(rest).argmax(1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] < 0, -1, 1)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row: E8 is the even points and the same
    points shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def lattice_keys(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """For each unit vector the keys of its cell and of ``probes``
    neighbouring cells in every table."""
    directions = np.random.default_rng(8).standard_normal((vectors.shape[1], 8 * tables)) * scale
    steps, out = shortest_vectors(), []
    for table in range(tables):
        x = vectors @ directions[:, 8 * table:8 * table + 8]
        home = nearest_points(x)
        order = np.argpartition(-((x - home) @ steps.T), probes, axis=1)[:, :probes]
        for point in [home, *(home + steps[order[:, k]] for k in range(probes))]:
            key = np.full(len(x), table * 1_000_003 + vectors.shape[1], np.uint64)
            for coordinate in (2 * point).astype(np.int64).T:
                key = mixed(key + coordinate.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            out.append(key)
    return np.stack(out, 1).view(np.int64)


def signatures(embeddings: DataFrame) -> DataFrame:
    """``(id, hash, d1, d2, keys)`` with a digest and the lattice keys of each
    vector; null for vectors that have no direction."""
    width = TABLES * (1 + PROBES)

    def sign(batches):
        for batch in batches:
            n, values = len(batch), batch["embedding"]
            digests, keys, usable = np.zeros((n, 2), np.int64), np.zeros((n, width), np.int64), np.zeros(n, bool)
            lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == length)
                x = values.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                x = x.reshape(-1, length)
                with np.errstate(all="ignore"):
                    largest = np.abs(x).max(1, keepdims=True)
                    good = np.isfinite(x).all(1) & (largest[:, 0] > 0)
                rows, x = rows[good], x[good]
                if len(rows):
                    usable[rows] = True
                    digests[rows] = np.frombuffer(b"".join(xxhash.xxh3_128_digest(v.tobytes()) for v in x + 0.0),
                                                  np.int64).reshape(-1, 2)
                    x /= largest[good]
                    keys[rows] = lattice_keys(x / np.linalg.norm(x, axis=1, keepdims=True))
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], *(pa.array(digests[:, k], mask=~usable) for k in (0, 1)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()), mask=pa.array(~usable))],
                ["id", "hash", "d1", "d2", "keys"])

    return embeddings.select(F.col("vec_id").alias("id"), F.xxhash64("embedding").alias("hash"), "embedding").mapInArrow(
        sign, "id long, hash long, d1 long, d2 long, keys array<long>")


def compare_vectors(threshold: float):
    """A function that finds the linked pairs among the vectors of one cell."""

    def compare(vectors: pa.ChunkedArray, candidates: np.ndarray) -> np.ndarray:
        x = vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return candidates & (x @ x.T >= threshold)

    return compare


def near_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Two vectors are linked when their cosine, in double precision, is
    ``threshold`` or more and they share a lattice cell in some table.
    ``component_id`` is the smallest vec_id reachable over links and ``kept``
    marks the vector that bears it.

    A vector that is null, empty or zero, or holds a null or non-finite
    component, links to nothing. Vectors of different lengths are never
    compared. Equal vectors are linked whatever their cells.
    """
    values = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("value"))
    return similarity_classes(signatures(embeddings), values, compare_vectors(threshold)).select(
        F.col("id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"), "kept")
