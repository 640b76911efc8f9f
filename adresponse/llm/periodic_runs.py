"""Stretches of a text that repeat themselves, such as a sentence printed fifty times.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least three periods and 24 words long, that no neighbouring word
extends. Texts are compressed into a grammar first (Re-Pair: the most frequent
pair of neighbouring symbols becomes a new symbol, again and again). Each symbol
is searched once for runs over the seam of its two halves, and what it holds is
placed wherever the symbol stands. A run crosses the seam of the smallest
symbol around it, so none is missed.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.words import mixed, slices

#: A run has at least so many words and periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Every window of so many words inside a run stands there a second time, one
#: period before or after: a run is too long for both shifts to leave it.
WINDOW = 8

Run = tuple[int, int, int]  # start, length, period

SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "strongest struct<start: long, length: long, period: long>, collapsed string")


def repeated_stretches(codes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of the longest stretches, as places in ``codes``,
    whose every window occurs again in the same text. All runs lie in them.

    ``codes`` numbers the words of all texts in order; ``counts`` has the words per text.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    if len(codes) < MIN_WORDS:
        return
    windows = mixed(codes.astype(np.uint64) + np.uint64(1) + (text.astype(np.uint64) << np.uint64(32)))
    width = 1
    while width < WINDOW:
        windows = mixed(windows[:-width] * np.uint64(3) + windows[width:])
        width *= 2
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    # A table of the low bits may let a few other windows pass, which costs time but no run.
    table = np.zeros(1 << 22, bool)
    table[again & np.uint64(len(table) - 1)] = True
    inside = table[windows & np.uint64(len(table) - 1)] & (text[WINDOW - 1:] == text[:len(windows)])
    # A stretch also ends where the next text begins.
    joined = inside[1:] & inside[:-1] & (text[1:len(inside)] == text[:len(inside) - 1])
    starts = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + WINDOW
    long = ends - starts >= MIN_WORDS
    yield from zip(text[starts[long]].tolist(), starts[long].tolist(), ends[long].tolist())


class Grammar:
    """The symbols that Re-Pair folds a sequence of words into.

    Symbol ``k`` joins ``left[k]`` and ``right[k]``; negative numbers are
    words. ``first[k]`` is a place in the sequence where it stands.
    """

    def __init__(self, words: list[int]):
        self.left: list[int] = []
        self.right: list[int] = []
        self.first: list[int] = []
        self.length: list[int] = []
        self.root = self._fold(self._pair([-1 - w for w in words]))

    def _size(self, symbol: int) -> int:
        return 1 if symbol < 0 else self.length[symbol]

    def _join(self, a: int, b: int, place: int) -> int:
        self.left.append(a)
        self.right.append(b)
        self.first.append(place)
        self.length.append(self._size(a) + self._size(b))
        return len(self.left) - 1

    def _pair(self, symbols: list[int | None]) -> list[tuple[int, int]]:
        """Replace the most frequent pair by a new symbol until none occurs
        twice; returns the symbols that are left, each with its place."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        places: dict[tuple[int, int], list[int]] = {}
        for i, pair in enumerate(itertools.pairwise(symbols)):
            places.setdefault(pair, []).append(i)
        order = itertools.count()  # among equally frequent pairs the oldest, which keeps symbols balanced
        queue = [(-len(at), next(order), pair) for pair, at in places.items() if len(at) > 1]
        heapq.heapify(queue)
        while queue:
            count, _, pair = heapq.heappop(queue)
            a, b = pair
            now, end = [], -1
            for i in places.pop(pair):
                j = after[i]
                if i != end and symbols[i] == a and j < n and symbols[j] == b:
                    now.append(i)
                    end = j  # 'a a a' holds the pair 'a a' once
            if len(now) < 2:
                continue
            if len(now) < -count:  # other pairs have taken some: wait for its turn
                places[pair] = now
                heapq.heappush(queue, (-len(now), next(order), pair))
                continue
            new, fresh = self._join(a, b, now[0]), {}
            for i in now:
                j = after[i]
                k = after[j]
                symbols[i], symbols[j] = new, None
                after[i] = k
                if k < n:
                    before[k] = i
                    fresh.setdefault((new, symbols[k]), []).append(i)
                if before[i] >= 0 and symbols[before[i]] != new:
                    fresh.setdefault((symbols[before[i]], new), []).append(before[i])
            # A pair of two new symbols was noted behind its second one's old first half.
            twins = [i for i in now if after[i] < n and symbols[after[i]] == new]
            for other, at in fresh.items():
                if other != (new, new) and len(at) > 1:
                    places[other] = at
                    heapq.heappush(queue, (-len(at), next(order), other))
            if len(twins) > 1:
                places[new, new] = twins
                heapq.heappush(queue, (-len(twins), next(order), (new, new)))
        left, i = [], 0
        while i < n:
            left.append((symbols[i], i))
            i = after[i]
        return left

    def _fold(self, rest: list[tuple[int, int]]) -> int:
        """Join neighbours, level by level, until one symbol covers everything."""
        while len(rest) > 1:
            pairs = [(self._join(a, b, i), i) for (a, i), (b, _) in zip(rest[::2], rest[1::2])]
            rest = pairs + rest[len(pairs) * 2:]
        return rest[0][0]


def same_for(x: np.ndarray, y: np.ndarray) -> int:
    """How many values at the start of both arrays are equal."""
    at, size, n = 0, 32, min(len(x), len(y))
    while at < n:
        differ = x[at:min(n, at + size)] != y[at:min(n, at + size)]
        k = int(differ.argmax())
        if differ[k]:
            return at + k
        at, size = at + len(differ), size * 4
    return n


def runs_over(x: np.ndarray, seam: int) -> list[Run]:
    """The runs within ``x`` that have words on both sides of ``seam``.

    Such a run has more than a period of words on one side, so the two words
    around the seam occur again a period further on that side.
    """
    a, b = x[seam - 1], x[seam]
    later = np.flatnonzero((x[seam:-1] == a) & (x[seam + 1:] == b)) + 1
    earlier = seam - 1 - np.flatnonzero((x[:seam - 1] == a) & (x[1:seam] == b))
    most = len(x) // MIN_PERIODS
    later, earlier = later[later <= most], earlier[::-1][earlier[::-1] <= most]
    found: dict[tuple[int, int], int] = {}
    while len(later) or len(earlier):
        ahead = len(later) and (not len(earlier) or later[0] <= earlier[0])
        period = int(later[0] if ahead else earlier[0])
        later, earlier = (later[1:], earlier) if ahead else (later, earlier[1:])
        at = seam if ahead else seam - period
        start = at - same_for(x[:at][::-1], x[:at + period][::-1])
        end = at + period + same_for(x[at:], x[at + period:])
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found.setdefault((start, end), period)  # the smallest comes first
        if end - start >= 2 * period:
            # Multiples of the period inside the same stretch give the same stretch.
            later = later[(later % period != 0) | (seam + later >= end)]
            earlier = earlier[(earlier % period != 0) | (seam - 1 - earlier < start)]
    return [(start, end - start, period) for (start, end), period in found.items()]


def merged(pieces: list[Run]) -> list[Run]:
    """Whole runs from the parts that single symbols hold, by start and period."""
    whole: list[list[int]] = []
    for period, start, end in sorted((p, s, s + n) for s, n, p in pieces):
        if whole and whole[-1][0] == period and start <= whole[-1][2] - period:
            whole[-1][2] = max(whole[-1][2], end)
        else:
            whole.append([period, start, end])
    return sorted((start, end - start, period) for period, start, end in whole)


def find_runs(codes: np.ndarray) -> list[Run]:
    """All runs of a sequence of word numbers, by start, then period."""
    if len(codes) < MIN_WORDS:
        return []
    grammar = Grammar(codes.tolist())
    held: list[list[Run]] = []
    some: list[bool] = []
    for a, b, first, length in zip(grammar.left, grammar.right, grammar.first, grammar.length):
        seam = 1 if a < 0 else grammar.length[a]
        held.append(runs_over(codes[first:first + length], seam) if length >= MIN_WORDS else [])
        some.append(bool(held[-1]) or a >= 0 and some[a] or b >= 0 and some[b])
    pieces, todo = [], [(grammar.root, 0)]
    while todo:
        symbol, at = todo.pop()
        if symbol >= 0 and some[symbol]:
            pieces += [(at + start, length, period) for start, length, period in held[symbol]]
            a = grammar.left[symbol]
            todo += [(a, at), (grammar.right[symbol], at + (1 if a < 0 else grammar.length[a]))]
    return merged(pieces)


def kept_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return list(itertools.compress(words, ~dropped)) if runs else words


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods; of equals the first, then the shortest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, strongest, collapsed)`` for each row of
    ``documents(doc_id, text)``.

    Words are stretches without ASCII white space, numbered from 0. ``runs`` is
    sorted by start, then period. ``collapsed`` is the text with the first
    period of each run alone, its words joined by single spaces. A null or
    empty text has no words and no runs, repeated rows give a row each, and
    other columns are ignored.
    """

    def search(batches):
        for batch in slices(batches):
            texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            codes = pa.array(itertools.chain.from_iterable(texts), pa.binary()).dictionary_encode().indices.to_numpy()
            first, runs = np.cumsum(counts) - counts, [[] for _ in texts]
            for text, start, end in repeated_stretches(codes, counts):
                shift = start - int(first[text])
                runs[text] += [(at + shift, length, period) for at, length, period in find_runs(codes[start:end])]
            names = ("start", "length", "period")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": counts,
                "runs": [[dict(zip(names, r)) for r in sorted(rs)] for rs in runs],
                "strongest": [dict(zip(names, strongest(rs))) if rs else None for rs in runs],
                "collapsed": [b" ".join(kept_words(ws, rs)).decode() for ws, rs in zip(texts, runs)],
            }, schema=OUT)

    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run),
                     ("collapsed", pa.string())])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs per document, its strongest run, and SHA-256 digests
    of all runs (a line ``start,length,period`` each) and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = {name: F.col(f"strongest.{name}") for name in ("start", "length", "period")}
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[c.alias(name) for name, c in best.items()],
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
