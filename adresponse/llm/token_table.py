"""Tokenised documents as a Parquet table for training readers.

One row per document, in ascending doc_id order over the files. Token ids are
a list column with dictionary encoding, the other columns are delta encoded,
and row groups and pages are small, so a reader of some documents or of the
lengths alone touches only their pages.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresponse.llm.pieces import KEPT, gather, id_lists, lasting, split_at_spaces
from adresponse.llm.words import slices

#: How the Parquet writer lays out the table. Page and row-group sizes are in
#: bytes; column and page indexes are always written.
LAYOUT = {
    "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": "33554432",
    "parquet.page.size": "131072", "parquet.page.row.count.limit": "1000", "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true", "parquet.dictionary.page.size": "1048576",
}
#: Pieces joined for one call of the tokenizer.
JOINED = 1000

#: Latin letters, which every version of Unicode counts as such.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Pieces of these letters and visible ASCII, and the words and marks that
#: byte-level tokenizers cut them into before they look for tokens.
SIMPLE = re.compile(f"[!-~{LETTERS}]+").fullmatch
PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^ {LETTERS}0-9]+").findall
#: The character that stands for each byte in byte-level tokens: itself if it is
#: visible in Latin-1, else the next one from 256 on.
BYTE_CHARACTERS = np.arange(256, dtype="<u2")
HIDDEN = np.r_[0:0x21, 0x7F:0xA1, 0xAD]
BYTE_CHARACTERS[HIDDEN] = 256 + np.arange(len(HIDDEN))


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct stretch
    between spaces once.

    The tokenizer never joins characters over a single space between two
    visible characters, so ids can be put together from such stretches. A text
    with any other white space around a space is encoded in one go.

    Strings of special tokens in a text become those tokens, unless
    ``plain_specials`` is set.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self.model = self.tokenizer.model
        # Every character of a byte-level token stands for one byte.
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(added[i].encode()) if i in added else len(token)
        self.special = [] if plain_specials else list(added.values())
        self.known: dict[str, bytes | None] = {}
        self.parts: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Note the ids of new pieces behind a space; None for those that
        cannot be cut out of their text."""
        if len(self.known) > KEPT:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        simple = [p for p in new if SIMPLE(p)]
        for at in range(0, len(simple), JOINED):
            self._learn_simple(simple[at:at + JOINED])
        if len(simple) == len(new):
            return
        rest = [p for p in new if p not in self.known]
        self.known.update(dict.fromkeys(rest))
        plain = [p for p in rest if p and p == p.strip()]
        for at in range(0, len(plain), JOINED):
            part = plain[at:at + JOINED]
            ids, = self._encode([" " + " ".join(part)])
            # A token ends wherever a piece does.
            ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(p.encode()) + 1 for p in part]), "right")
            raw, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update(zip(part, [raw[a:b] for a, b in zip(edges, edges[1:])]))

    def _learn_simple(self, pieces: list[str]) -> None:
        """Give the words and marks of common pieces to the tokenizer's model one
        by one, each distinct one once: its whole way costs several times more."""
        text = " " + " ".join(pieces)
        if any(s in text for s in self.special):
            return
        if len(self.parts) > KEPT:
            self.parts.clear()
        parts = PARTS(text)
        new = [p for p in dict.fromkeys(parts) if p not in self.parts]
        spelled = BYTE_CHARACTERS[np.frombuffer("\n".join(new).encode(), np.uint8)].tobytes().decode("utf-16-le")
        for part, characters in zip(new, spelled.split(chr(BYTE_CHARACTERS[10]))):
            self.parts[part] = array("i", [t.id for t in self.model.tokenize(characters)]).tobytes()
        ids: list[bytes] = []
        for part in parts:
            if part[0] == " ":  # so begins each piece
                ids.append(self.parts[part])
            else:
                ids[-1] += self.parts[part]
        self.known.update(zip(pieces, ids, strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many there are per text."""
        pieces, codes, counts = split_at_spaces(texts)
        self._learn(pieces)
        ids = [self.known[p] for p in pieces]
        whole = np.fromiter((i is None for i in ids), bool, len(ids))[codes]
        first = np.cumsum(counts) - counts
        whole[first] = False  # the first stretch has no space before it and is encoded as it stands
        text = np.repeat(np.arange(len(counts)), counts)
        odd = np.bincount(text[whole], minlength=len(counts)) > 0
        heads = [t if o else pieces[codes[f]] for t, o, f in zip(texts.to_pylist(), odd.tolist(), first.tolist())]
        codes = codes.copy()
        codes[first] = len(pieces) + np.arange(len(counts))
        kept = ~odd[text]
        kept[first] = True
        return gather([i or b"" for i in ids] + [i.tobytes() for i in self._encode(heads)], codes[kept],
                      np.where(odd, 1, counts))


def write_token_table(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``documents(doc_id, text)`` and write them under ``path``.

    ``end_id`` closes every document. A null text counts as empty. Rows that
    repeat a doc_id follow each other, and rows without one come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches):
        encoder = lasting(f"pieces_{zlib.crc32(tokenizer_json.encode())}", lambda: PieceEncoder(tokenizer_json))
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, lengths = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(lengths), part, np.int32)),
                 pa.array(before + np.cumsum(lengths) - lengths), pa.array(lengths), id_lists(ids, lengths)],
                ["doc_id", "part", "place", "n_tokens", "ids"])
            before += int(lengths.sum())

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``, where ``start`` counts the ids of all
    documents before. Filters on doc_id and unused columns save reading."""
    table = spark.read.parquet(path)
    # One row per part of the table.
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return table.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the CRC-32 of each document's
    ids as little-endian unsigned 32-bit integers."""

    def check(batches):
        for batch in batches:
            ids = batch["ids"]
            values, offsets = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")
