"""A document quality classifier: a small convolutional network over bytes.

Learned filters slide over the UTF-8 bytes. Their responses are averaged in
overlapping chunks that cover the whole text, a second layer describes each
chunk, and the strongest response over all chunks gives the probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Dimensions of a byte, filters, and features of a chunk.
BYTE, FILTERS, FEATURES = 8, 32, 32
#: A filter sees 8 bytes and moves by 4. A chunk has two halves of 128 bytes
#: and shares each with a neighbour.
STEP, HALF = 4, 128
#: A long text is scored in parts of this many bytes, so memory is bounded.
PART = 512 * HALF
PLACES = HALF // STEP


def parts_of(text: str | None) -> list[bytes]:
    """The bytes of a text in parts that share one half chunk."""
    raw = (text or "").encode("utf-8", "replace")
    return [raw[a:a + PART + HALF] for a in range(0, max(1, len(raw) - HALF), PART)]


class ByteNetwork:
    """The network's weights, and its forward and backward passes."""

    def __init__(self, weights: list[np.ndarray] | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = [(256, BYTE), (2 * STEP * BYTE, FILTERS), (FILTERS,), (FILTERS, FEATURES), (FEATURES,), (FEATURES,), (1,)]
        self.weights = weights or [
            (rng.standard_normal(s) * (0.5 if k == 0 else math.sqrt(2 / s[0]))).astype(np.float32)
            if len(s) == 2 or k == 5 else np.zeros(s, np.float32) for k, s in enumerate(shapes)]

    def forward(self, parts: list[bytes]) -> tuple[np.ndarray, tuple]:
        """The strongest response of each feature for each part."""
        embed, filters, filter_bias, dense, dense_bias, *_ = self.weights
        halves = np.maximum(2, -(-np.array([len(p) for p in parts]) // HALF))
        data = np.frombuffer(b"".join(p.ljust(h * HALF, b"\0") for p, h in zip(parts, halves.tolist())), np.uint8)
        x = embed[data].reshape(-1, STEP * BYTE)
        x = np.concatenate([x, np.roll(x, -1, 0)], 1)
        ends = np.cumsum(halves) * PLACES
        begins = ends - halves * PLACES
        # Places behind the text don't count, nor does the last, which would see the next part.
        length = np.minimum([-(-len(p) // STEP) for p in parts], halves * PLACES - 1)
        seen = (np.arange(len(x)) - np.repeat(begins, halves * PLACES) < np.repeat(length, halves * PLACES))[:, None]
        a = np.maximum(x @ filters + filter_bias, 0) * seen
        sums = a.reshape(-1, PLACES, FILTERS).sum(1)
        counts = seen.reshape(-1, PLACES).sum(1)
        left = np.delete(np.arange(len(sums)), np.cumsum(halves) - 1)
        size = np.maximum(counts[left] + counts[left + 1], PLACES // 2).astype(np.float32)[:, None]
        chunk = (sums[left] + sums[left + 1]) / size
        h = np.maximum(chunk @ dense + dense_bias, 0)
        starts = np.cumsum(halves - 1) - (halves - 1)
        return np.maximum.reduceat(h, starts), (data, x, a, left, size, chunk, h, halves)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights[5] + self.weights[6], -30, 30).astype(np.float64)))

    def gradients(self, parts: list[bytes], wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy."""
        _, filters, _, dense, _, out, _ = self.weights
        pooled, (data, x, a, left, size, chunk, h, halves) = self.forward(parts)
        error = ((self.probability(pooled) - wanted) / len(parts)).astype(np.float32)
        part = np.repeat(np.arange(len(parts)), halves - 1)
        d_h = np.where((h == pooled[part]) & (h > 0), (error[:, None] * out)[part], 0)
        d_chunk = d_h @ dense.T / size
        d_sums = np.zeros((halves.sum(), FILTERS), np.float32)
        d_sums[left] += d_chunk
        d_sums[left + 1] += d_chunk
        d_a = np.repeat(d_sums, PLACES, 0) * (a > 0)
        d_x = d_a @ filters.T
        d_bytes = (d_x[:, :STEP * BYTE] + np.roll(d_x[:, STEP * BYTE:], 1, 0)).reshape(-1, BYTE)
        d_embed = np.stack([np.bincount(data, d_bytes[:, k], 256) for k in range(BYTE)], 1)
        return [g.astype(np.float32) for g in (d_embed, x.T @ d_a, d_a.sum(0), chunk.T @ d_h, d_h.sum(0),
                                               error @ pooled, error.sum(keepdims=True))]


def train(texts: list[str], wanted: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.006) -> ByteNetwork:
    """A network fitted to 0/1 labels with the Adam method."""
    network, rng = ByteNetwork(), np.random.default_rng(1)
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    steps, total = 0, epochs * -(-len(texts) // batch)
    raw = [parts_of(t)[0] for t in texts]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows, steps = order[at:at + batch], steps + 1
            pace = rate * (1 - steps / (total + 1))
            for w, m, s, g in zip(network.weights, mean, square, network.gradients([raw[i] for i in rows], wanted[rows])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** steps)) / (np.sqrt(s / (1 - 0.999 ** steps)) + 1e-7)
    return network


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned: one of three, by a checksum."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 800,
                longest: int = 3000) -> ByteNetwork | None:
    """Fit the network to ``labels(doc_id, quality)``.

    It learns from at most ``rows_per_class`` labelled documents of each class,
    picked by a hash, of up to ``longest`` characters and outside the held-out
    third. A class of longer documents alone is learned from their first
    ``longest`` characters. The share of each class among all labels sets the
    offset. None when a class has no document with a text.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", "quality").distinct()
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    parts = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows_per_class)
             for q in (0, 1)]
    # Both sides of the union are limited, so the broadcast is bounded.
    sample = (documents.where(F.col("text").isNotNull())
              .select("doc_id", F.substring("text", 1, longest).alias("text"), (F.length("text") > longest).alias("cut"))
              .join(F.broadcast(parts[0].union(parts[1])), "doc_id"))
    rows = []
    for q in (0, 1):
        found = sample.where(F.col("quality") == q).orderBy("cut", F.xxhash64("doc_id"), "doc_id").limit(rows_per_class).collect()
        rows += [r for r in found if not r.cut] or found
    wanted = np.array([r.quality for r in rows])
    if len(set(wanted.tolist())) < 2:
        return None
    network = train([r.text for r in rows], wanted)
    seen = wanted.mean()
    network.weights[6] += np.float32(math.log(counts[1] / counts[0]) - math.log(seen / (1 - seen)))
    return network


def score_quality(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``(doc_id, score)``: the probability that each document is of good quality.

    Null and empty texts are scored like a text of no bytes. Without a network
    every score is 0.5.
    """
    weights = network and network.weights

    def score(batches):
        model = weights and ByteNetwork(weights)
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            pooled = np.zeros((len(batch), FEATURES), np.float32)
            parts, owners, size = [], [], 0
            for row, text in enumerate(batch["text"].to_pylist() if model else []):
                for part in parts_of(text):
                    parts.append(part)
                    owners.append(row)
                    size += len(part) + 2 * HALF
                    if size > 8 * PART:
                        np.maximum.at(pooled, owners, model.forward(parts)[0])
                        parts, owners, size = [], [], 0
            if parts:
                np.maximum.at(pooled, owners, model.forward(parts)[0])
            if model:
                scores = model.probability(pooled)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the classifier finds more likely bad
    than good; rows without a doc_id stay."""
    gone = score_quality(documents, fit_quality(documents, labels)).where("score < 0.5").select(
        F.col("doc_id").alias("_gone"))
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
