"""Web pages in WARC archives with random access.

A crawl often leaves a whole archive as one gzip stream, which can only be
read from its start. ``normalise`` inflates such a file once, writes every
record as a gzip member of its own and notes where it lies, so that readers
can open any record, and many tasks can share a file.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresponse.llm.storage import written

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes after which a writer begins a new archive.
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes of records that one task reads.
READ_BYTES = 16 << 20
#: Marks record ids that carry a page id in their lower half.
PAGE_SPACE = 0x70616765_0000_8000

INDEX = "file string, offset long, size long, record_id string, type string"


def store(path: str):
    """The file system of a path that Spark also reads, and the path in it."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return FileSystem.from_uri(path)


def record_id(page_id: int) -> str:
    return uuid.UUID(int=PAGE_SPACE << 64 | page_id % 2 ** 64).urn


def page_of(urn: str) -> int:
    low = uuid.UUID(urn).int % 2 ** 64
    return low - 2 ** 64 if low >= 2 ** 63 else low


def render(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which has the
    headers of the answer but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    place = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": place or record_id(page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({} if refers_to is None else {"WARC-Refers-To": f"<{record_id(refers_to)}>", "WARC-Profile": SAME_PAYLOAD}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    return VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, block and raw bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        raw, headers = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block, b"".join([*raw, line, block, b"\r\n\r\n"])


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``: of pages with equal
    payloads of ``least_bytes`` or more, all but the one with the largest id
    refer to that one."""
    known = (pages.where("page_id is not null")
             .select(F.col("page_id").cast("long").alias("page_id"), "url",
                     F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
             .withColumn("digest", F.sha1("payload")))
    large = F.octet_length("payload") >= least_bytes
    sources = (known.where(large).groupBy("digest").agg(F.max("page_id").alias("source"), F.min("page_id").alias("least"))
               .where("source > least").select(F.col("digest").alias("same"), "source"))
    return known.join(sources, large & (F.col("digest") == F.col("same")), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("source") != F.col("page_id"), F.col("source")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as returned by ``with_revisits`` to archives that are one
    gzip stream each. Returns ``(file, records)`` for the archives that count:
    a repeated task writes new files, and those of the lost one are left out.
    """

    def write(batches):
        files, home = store(folder)
        files.create_dir(home, recursive=True)
        name, out, size, count = None, None, 0, 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    name = f"stream-{uuid.uuid4().hex}.warc.gz"
                    out = gzip.GzipFile(fileobj=files.open_output_stream(f"{home}/{name}", compression=None), mode="wb",
                                        compresslevel=1, mtime=0)
                out.write(render(*row, date))
                size, count = size + len(row[2]), count + 1
                if size >= ARCHIVE_BYTES:
                    _close(out)
                    yield _manifest(name, count)
                    out, size, count = None, 0, 0
        if out is not None:
            _close(out)
            yield _manifest(name, count)

    return written(pages.mapInArrow(write, "file string, records long"), "warc-streams")


def _close(out: gzip.GzipFile) -> None:
    under = out.fileobj
    out.close()
    under.close()


def _manifest(name: str, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": [name], "records": [count]})


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``archives(file)`` in ``folder`` with one gzip
    member per record, and return the index of all members.

    Beside each archive lies its own index, ``.idx``, with the same fields in
    tab-separated lines. An archive is inflated once, record by record.
    """

    def rewrite(batches):
        files, home = store(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                name, entries, offset = f"members-{uuid.uuid4().hex}.warc.gz", [], 0
                with files.open_input_stream(f"{home}/{file}", compression=None) as raw, \
                        files.open_output_stream(f"{home}/{name}", compression=None) as out:
                    for headers, _, record in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        entries.append((name, offset, len(member), headers["warc-record-id"].strip("<>"), headers["warc-type"]))
                        offset += len(member)
                with files.open_output_stream(f"{home}/{name}.idx", compression=None) as index:
                    index.write("".join("\t".join(map(str, e)) + "\n" for e in entries).encode())
                if entries:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)],
                                                     ["file", "offset", "size", "record_id", "type"])

    # An archive is of bounded size, and one task's work.
    return written(archives.select("file").repartition(max(1, archives.count())).mapInArrow(rewrite, INDEX), "warc-index")


def read_members(index: DataFrame, folder: str) -> DataFrame:
    """The records at the places that ``index`` names: ``(record_id, type,
    target_uri, payload_digest, payload_bytes, refers_to, payload)``.

    The digest is lower-case hexadecimal. A revisit has the digest and size of
    the full payload, and no payload of its own.
    """

    def read(batches):
        files, home = store(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, size in zip(*(batch[c].to_pylist() for c in ("file", "offset", "size"))):
                if file != name:
                    name, source = file, files.open_input_file(f"{home}/{file}")
                source.seek(offset)
                (headers, block, _), = read_records(io.BytesIO(zlib.decompress(source.read(size), 31)))
                http, _, payload = block.partition(b"\r\n\r\n")
                fields = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:])
                revisit = headers["warc-type"] == "revisit"
                digest = base64.b32decode(headers["warc-payload-digest"].partition(":")[2]).hex()
                rows.append({
                    "record_id": headers["warc-record-id"].strip("<>"), "type": headers["warc-type"],
                    "target_uri": headers["warc-target-uri"], "payload_digest": digest,
                    "payload_bytes": int(fields[b"content-length"]), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
                    "payload": None if revisit else payload})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]))

    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // READ_BYTES
    spread = index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, "record_id string, type string, target_uri string, payload_digest string, "
                                  "payload_bytes long, refers_to string, payload binary")


def archived_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of
    records written by ``write_archives``, with the digest and size taken from
    the payload itself wherever the record has one."""

    def describe(batches):
        import hashlib

        for batch in batches:
            payloads = batch["payload"].to_pylist()
            sizes, digests = batch["payload_bytes"].to_pylist(), batch["payload_digest"].to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([page_of(r) for r in batch["record_id"].to_pylist()]),
                pa.array([s if p is None else len(p) for p, s in zip(payloads, sizes)], pa.int64()),
                pa.array([d if p is None else hashlib.sha1(p).hexdigest() for p, d in zip(payloads, digests)], pa.string()),
                batch["type"],
                pa.array([r and page_of(r) for r in batch["refers_to"].to_pylist()], pa.int64())],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return records.mapInArrow(describe, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                        "refers_to long")
