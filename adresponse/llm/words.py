"""Words of a text, as several operators count and compare them.

A word is a maximal run of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased. On UTF-8 bytes this is one table lookup per byte: every
other ASCII character becomes a space, and the bytes of non-ASCII characters
are all above 0x7F.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that an operator takes apart at once, unless one text has more.
SLICE_BYTES = 4 << 20

_WORD_BYTES = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)}
FOLD = bytes(b + 32 if ord("A") <= b <= ord("Z") else b if b in _WORD_BYTES else 32 for b in range(256))

_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of one text; none for a null."""
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each, since the
    words of a text take many times its memory."""
    for batch in batches:
        reached = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        edges = np.flatnonzero(np.diff(reached // size, prepend=0)).tolist()
        for start, end in itertools.pairwise(sorted({0, *edges, len(batch)})):
            yield batch.slice(start, end - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words per text.

    Each distinct word is hashed once.
    """
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    coded = pa.array(itertools.chain.from_iterable(texts), pa.binary()).dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64,
                        len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64), counts


def shingles(texts: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text after text, and the number
    of runs per text. A text with fewer words, but not none, is one run."""
    words, counts = word_hashes(texts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for k in range(size):
        out = mixed(out * _MIX + np.where(k < length, padded[first + k], np.uint64(0)))
    return out, runs
