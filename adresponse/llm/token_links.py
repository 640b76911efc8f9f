"""Which tokens of one tokenizer stand for which of another.

Every text is encoded by a byte-level tokenizer (A) and by a SentencePiece
model (B). Both token lists spell the same bytes, so two pointers can walk
along them: the pair they stand on is linked, and the one whose token ends first
moves on. Where both end at once, the text is cut into groups that can be
swapped for each other. One NumPy vector holds the pointers of all documents of
a batch, and each step moves all of them.

How common a link is follows from the number of documents that hold it. Only
the distinct id pairs of each batch take part in that count and its lookup, not
those of each document.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresponse.llm.pieces import KEPT, gather, lasting, split_at_spaces
from adresponse.llm.storage import written
from adresponse.llm.token_table import BYTE_CHARACTERS, PieceEncoder
from adresponse.llm.words import slices

#: Tokens of A that one pair of pointers walks along; longer texts get several pairs.
WALK = 512
#: An id pair as one number: that of A times this, plus that of B.
PAIR = 1 << 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SUMS = ["n_best", "count_sum"]


class SentencePieces:
    """Encodes whole texts with a SentencePiece model that never joins
    characters over the space before a word, each distinct word once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        size = self.model.get_piece_size()
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(size)))]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<i4").tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many there are per text."""
        pieces, codes, counts = split_at_spaces(texts)
        if len(self.known) > KEPT:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self._encode(new)))
        # Several spaces in a row are joined in ways that depend on what follows.
        text = np.repeat(np.arange(len(counts)), counts)
        empty = np.fromiter((not p for p in pieces), bool, len(pieces))[codes]
        odd = np.flatnonzero(np.bincount(text[empty], minlength=len(counts)))
        first, kept = (np.cumsum(counts) - counts)[odd], ~np.isin(text, odd)
        codes = codes.copy()
        codes[first], kept[first] = len(pieces) + np.arange(len(odd)), True
        counts = counts.copy()
        counts[odd] = 1
        whole = self._encode(pc.fill_null(texts, "").take(pa.array(odd)).to_pylist())
        return gather([self.known[p] for p in pieces] + whole, codes[kept], counts)


def walk(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between two lists of tokens that spell the same bytes.

    ``a_ends`` and ``b_ends`` say at which byte each token ends, and ``firsts``
    lists the tokens of A at which a pair of pointers starts. Returns the places
    of the linked tokens in A and B, and those of the tokens that end together.
    """
    a, stop = firsts, np.append(firsts[1:], len(a_ends))
    a, stop = a[a < stop], stop[a < stop]
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        ahead = a_ends[a] - b_ends[b]
        both = ahead == 0
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (ahead <= 0), b + (ahead >= 0)
        going = a < stop
        if not going.all():  # pointers at their end leave the vector
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (links_a, links_b, cuts_a, cuts_b))


def group_texts(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
    """All groups written as ``a1,a2|b1;a3|b2,b3;``, and where in it each group
    begins. ``ids`` has each id with a comma, then each with a bar, then each with a semicolon."""
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[cuts_a], b_last[cuts_b] = True, True
    a_first, b_first = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (a_last, b_last))
    each = len(ids) // 3
    parts = np.zeros(len(a) + len(b), np.int32)
    parts[np.arange(len(a)) + b_first[np.cumsum(a_last) - a_last]] = a + each * a_last
    parts[np.arange(len(b)) + a_first[np.cumsum(b_last) - b_last + 1]] = b + 2 * each * b_last
    text = ids.take(pa.array(parts))
    offsets = np.frombuffer(text.buffers()[1], np.int32)[:len(text) + 1]
    return memoryview(text.buffers()[2] or b""), offsets[a_first + b_first]


def spells(ids: np.ndarray, counts: np.ndarray, tokens: pa.Array, texts: pa.Array) -> np.ndarray:
    """For each text, whether its tokens spell exactly its bytes."""
    made = tokens.take(pa.array(ids))
    ends = np.frombuffer(made.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(counts)])]
    data = memoryview(made.buffers()[2] or b"")
    return np.array([bytes(data[x:y]) == t for x, y, t in zip(ends, ends[1:], texts.cast(pa.binary()).to_pylist())], bool)


class Aligner:
    """Aligns the texts of a batch; made once for each Python worker."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = PieceEncoder(tokenizer_json, plain_specials=True), SentencePieces(model)
        byte_of = {chr(c): bytes([b]) for b, c in enumerate(BYTE_CHARACTERS.tolist())}
        vocabulary = sorted(self.a.tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda x: x[1])
        self.a_spelled = pa.array([b"".join(byte_of.get(c, c.encode()) for c in token) for token, _ in vocabulary], pa.binary())
        self.b_spelled = pa.array(self.b.spelled, pa.binary())
        size = max(len(self.a_spelled), len(self.b_spelled))
        self.numbers = pa.array([f"{i}{end}" for end in ",|;" for i in range(size)])

    def align(self, texts: pa.Array) -> tuple[dict[str, object], np.ndarray, list[bytes]]:
        """Figures for each text, the batch's distinct id pairs with the number
        of texts that hold them, and the pairs of each text."""
        n = len(texts)
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise(" ", texts, "")
        (a, n_a), (b, n_b) = self.a.encode(spaced), self.b.encode(texts)
        good = spells(a, n_a, self.a_spelled, spaced) & spells(b, n_b, self.b_spelled, spaced) & (pc.binary_length(texts).to_numpy() > 0)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        starts = np.concatenate([[0], np.cumsum(n_a)])
        text = np.repeat(np.arange(n), n_a)
        first = np.flatnonzero((np.arange(len(a)) - starts[:-1][text]) % WALK == 0)
        ends = [np.cumsum(pc.binary_length(t).to_numpy()[ids]) for t, ids in ((self.a_spelled, a), (self.b_spelled, b))]
        links_a, links_b, cuts_a, cuts_b = walk(*ends, first)
        n_groups = np.bincount(text[cuts_a], minlength=n)
        written_groups, offsets = group_texts(a, b, cuts_a, cuts_b, self.numbers)
        edges = offsets[np.concatenate([[0], np.cumsum(n_groups)])].tolist()
        groups = [written_groups[x:y - 1] if y > x else None for x, y in zip(edges, edges[1:])]

        pairs = np.sort((text[links_a].astype(np.int64) << 40) | (a[links_a].astype(np.int64) * PAIR + b[links_b]))
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        times = np.diff(np.append(new, len(pairs)))
        coded = pa.array(pairs[new] & ((1 << 40) - 1)).dictionary_encode()
        places, of = coded.indices.to_numpy(), pairs[new] >> 40
        cut = np.searchsorted(of, np.arange(n + 1)).tolist()
        held = [zlib.compress(np.stack([places[x:y], times[x:y]]).astype("<u4").tobytes(), 1) for x, y in zip(cut, cut[1:])]
        figures = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(text[links_a], minlength=n), "groups": groups}
        return figures, np.stack([coded.dictionary.to_numpy(), np.bincount(places, minlength=len(coded.dictionary))]), held


def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return lasting(f"aligner_{zlib.crc32(model, zlib.crc32(tokenizer_json.encode()))}", lambda: Aligner(tokenizer_json, model))


def _files(tokenizer_file: str, model_file: str) -> tuple[str, bytes]:
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        return f.read(), g.read()


def token_groups(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """``(doc_id, groups)`` for each row of ``documents(doc_id, text)``: the ids
    of both tokenizers between common token ends, written as
    ``a1,a2|b1;a3|b2,b3``. Null for a text without tokens (see ``token_links``)."""
    files = _files(tokenizer_file, model_file)

    def align(batches):
        for batch in slices(batches):
            figures, _, _ = _aligner(*files).align(batch["text"])
            texts = [None if g is None else bytes(g).decode() for g in figures["groups"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "groups"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        align, "doc_id long, groups string")


def token_links(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """For each row of ``documents(doc_id, text)`` the number of tokens, groups
    and links between a byte-level tokenizer (A) and a SentencePiece model (B).

    The text counts with a space before it, which B adds by itself. A link is a
    pair of tokens that share bytes, and the count of its id pair is the number
    of rows that hold the pair. ``n_best`` counts the links whose pair no other
    pair of the same A id outdoes, and ``count_sum`` adds the counts of all links.
    ``groups_sha256`` is the digest of what ``token_groups`` returns.

    A text that is null or empty, or that a tokenizer changes, has no tokens:
    zeros and an empty digest. Repeated rows count as documents of their own.
    """
    files = _files(tokenizer_file, model_file)

    def align(batches):
        for k, batch in enumerate(b for b in slices(batches) if len(b)):
            figures, pairs, held = _aligner(*files).align(batch["text"])
            more = [None] * (len(batch) - 1)  # the first row also brings the pairs of the batch
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), (TaskContext.get().partitionId() << 32) + k)), batch["doc_id"],
                 *[pa.array(figures[c], pa.int64()) for c in COUNTS],
                 pa.array(["" if g is None else hashlib.sha256(g).hexdigest() for g in figures["groups"]], pa.string()),
                 pa.array(held, pa.binary()), *[pa.array([x, *more], pa.list_(pa.int64())) for x in pairs]],
                ["batch", "doc_id", *COUNTS, "groups_sha256", "held", "pairs", "documents"])

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        known = np.zeros((2, len(counts)), np.int64)  # each pair of the batch has a place from 0 on
        known[:, counts["place"].to_numpy()] = counts["best"].to_numpy(), counts["n"].to_numpy()
        sums = []
        for held in rows["held"]:
            places, times = np.frombuffer(zlib.decompress(held.as_py()), "<u4").reshape(2, -1)
            sums.append(known[:, places] @ times.astype(np.int64))
        return pa.Table.from_arrays([*[rows[c] for c in ("doc_id", *COUNTS)], *[pa.array(x) for x in np.array(sums, np.int64).reshape(-1, 2).T],
                                     rows["groups_sha256"]], ["doc_id", *COUNTS, *SUMS, "groups_sha256"])

    figures = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    aligned = written(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            align, f"batch long, {figures}, groups_sha256 string, held binary, pairs array<long>, documents array<long>"), "aligned")
    entries = aligned.where("pairs is not null").select(
        F.col("batch").alias("of_batch"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of")).select(
        "of_batch", "place", F.col("of.pairs").alias("pair"), F.col("of.documents").alias("documents"))
    # An A id has at most as many pairs as B has ids.
    highest = F.max("n").over(Window.partitionBy(F.expr(f"pair div {PAIR}")))
    counts = (entries.groupBy("pair").agg(F.sum("documents").alias("n"))
              .select("pair", "n", (F.col("n") == highest).cast("long").alias("best")))
    looked_up = entries.join(counts, "pair").select("of_batch", "place", "n", "best")
    return (aligned.select("batch", "doc_id", *COUNTS, "groups_sha256", "held").groupBy("batch")
            .cogroup(looked_up.groupBy("of_batch"))
            .applyInArrow(add_up, f"{figures}, " + ", ".join(f"{c} long" for c in SUMS) + ", groups_sha256 string"))
