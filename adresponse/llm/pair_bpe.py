"""Byte-pair encoding by an index of pair occurrences, and decoding.

A task indexes where each mergeable pair stands in its new distinct words, then
applies the merges that occur in ascending order of rank, each to all its
places at once, and adds the pairs that arise to the index.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.pieces import KEPT, gather, id_lists, lasting, split_at_spaces
from adresponse.llm.words import SLICE_BYTES, slices

NO_RANK = 1 << 30
#: Texts decoded at once.
ROWS = 1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: the
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class PairEncoder:
    """Encodes texts with a lower-casing tokenizer whose words end in a suffix."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        rank = np.arange(len(merges))
        made_at = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(made_at, self.made, rank)
        if (np.maximum(made_at[self.left], made_at[self.right]) >= rank).any():
            raise ValueError("a merge comes before one that makes its parts")
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in characters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_RANK`` for those that never merge."""
        pairs = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (a >= 0) & (b >= 0), self.order[at], NO_RANK)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as 32-bit integers."""
        raw = [w.encode("utf-8", "replace") for w in words]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        n = len(data)
        symbols = np.append(self.inner[data], -1)
        symbols[ends - 1] = self.final[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[[*(ends - 1), n]] = n  # position n has no symbol: the edge of every word
        before[np.concatenate([[0], ends[:-1]])] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            ranks = self.ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks < NO_RANK], ranks[ranks < NO_RANK]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(ranks)]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        note(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            a, b = self.left[rank], self.right[rank]
            places = np.unique(np.concatenate(index.pop(rank)))
            places = places[(symbols[places] == a) & (symbols[after[places]] == b)]
            if a == b and len(places) > 1:  # of overlapping pairs, every second one from the left
                free, kept = -1, []
                for p in places.tolist():
                    if p != free:
                        kept.append(p)
                        free = int(after[p])
                places = np.array(kept)
            if not len(places):
                continue
            gone = after[places]
            symbols[places] = self.made[rank]
            symbols[gone] = -1
            after[places] = after[gone]
            before[after[places]] = places
            note(np.unique(np.concatenate([places, before[places]])))
        kept = symbols[:n] >= 0
        ids = symbols[:n][kept].astype("<i4").tobytes()
        edges = [0, *np.cumsum(kept)[ends - 1].tolist()]
        return [ids[4 * a:4 * b] for a, b in zip(edges, edges[1:])]

    def _words(self, text: str) -> list[str]:
        """The normalised words of a text. Beyond the Latin letters, Unicode
        versions differ in what is a letter, so the library itself decides."""
        if not text or max(text) < "\u0250":
            return self.words.findall(unicodedata.normalize("NFC", text).lower())
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > KEPT:
            self.known.clear()
        parts, distinct = {}, {}
        for piece in pieces:
            if piece not in self.known:
                found = parts[piece] = []
                for k, text in enumerate(self.cut.split(piece)):
                    if k % 2:
                        found.append(text)
                        continue
                    for word in self._words(text):
                        distinct[word] = b""
                        found.append(word)
        words = [w for w in distinct if w not in self.special]
        if words:
            distinct.update(zip(words, self.merge_words(words)))
        distinct.update((t, np.array([i], "<i4").tobytes()) for t, i in self.special.items())
        for piece, found in parts.items():
            self.known[piece] = b"".join([distinct[w] for w in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many there are per text.
        Words never reach over a space."""
        pieces, codes, counts = split_at_spaces(texts)
        self._learn(pieces)
        return gather([self.known[p] for p in pieces], codes, counts)


def _tokenizer_json(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``documents(doc_id, text)``, the ids as
    the ``tokenizers`` library gives them for the same file without added
    special tokens. Null, empty and blank texts have no ids."""
    tokenizer_json = _tokenizer_json(tokenizer_file)

    def run(batches):
        encoder = lasting(f"pairs_{zlib.crc32(tokenizer_json.encode())}", lambda: PairEncoder(tokenizer_json))
        for batch in slices(batches, 2 * SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], id_lists(*encoder.encode(batch["text"]))],
                                             ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of ``ids`` joined by
    spaces, as the library decodes for a file that names no decoder."""
    tokenizer_json = _tokenizer_json(tokenizer_file)

    def run(batches):
        spec = json.loads(tokenizer_json)
        named = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = pa.array([named.get(i) for i in range(max(named) + 1)])
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids = batch["ids"]
                first = ids.offsets[0].as_py()
                texts = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInArrow(run, schema)
