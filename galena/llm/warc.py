"""Web archives (WARC 1.1): written from a table of pages and read back.

Each record is a gzip member of its own, so a reader can start at any record. A
payload that occurs on several pages is stored once, as a response; the others
are revisit records that refer to it and keep only its digest and length.

Archives are written by tasks into a shared folder, under names that no other
attempt uses, and a table lists those of tasks that succeeded. What a lost task
left behind is never listed. Archives are read one per task, in order, without
holding more than one record in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

ARCHIVE_BYTES = 1 << 30   # a task starts another archive beyond this size
READ_BYTES = 1 << 18      # read and inflated at once
END = b"\r\n\r\n"
RECORD_COLUMNS = {
    "archive": pa.string(), "position": pa.int64(), "record_type": pa.string(), "record_id": pa.string(),
    "target_uri": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
    "intact": pa.bool_(), "payload": pa.binary()}


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def with_repeats(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``original``: of the pages with an equal payload, the largest key, for
    those with another key. NULL for other pages and for payloads under
    ``least_bytes``. Only digests of repeated payloads are joined."""
    digest = F.sha1("payload")
    repeated = pages.where(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest")).agg(
        F.max("key").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    found = pages.withColumn("digest", digest).join(materialize(repeated), "digest", "left").drop("digest")
    other = ~F.col("key").eqNullSafe(F.col("original")) & (F.octet_length("payload") >= least_bytes)
    return found.withColumn("original", F.when(other, F.col("original")))


def record(key: str | None, url: str | None, payload: bytes, original: str | None, fetched: str) -> bytes:
    """A response record, or a revisit of page ``original``, as a gzip member.
    Blanks and control characters of an address are percent-encoded."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": fetched,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": original and f"<urn:page:{original}>",
        "WARC-Profile": original and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END, mtime=0)


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
          least_bytes: int = 0, fetched: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every page into new archives below ``folder``, which
    all executors must share, and returns the table of archives: ``archive``,
    ``records`` and ``bytes``.

    A missing payload is an empty one. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest key is a response and the others
    revisit it; pages that share this key, and pages without one where no equal
    page has one, are responses. A missing address is left out of the record. An
    empty table gives no archive. Other columns are ignored."""
    texts = pages.select(pages[key].alias("key"), pages[url].alias("url"),
                         F.coalesce(pages[payload].cast("string"), F.lit("")).alias("payload"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        out = None
        for batch in batches:
            columns = [batch[c].cast(pa.string()).to_pylist() for c in ("key", "url", "original")]
            for page, address, original, text in zip(*columns, batch["payload"].cast(pa.binary())):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record(page, address, text.as_py(), original, fetched))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield listed(name, records, out)
                    out = None
        if out is not None:
            yield listed(name, records, out)

    def listed(name: str, records: int, out) -> pa.RecordBatch:
        size = out.tell()
        out.close()
        return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    return materialize(with_repeats(texts, least_bytes).mapInArrow(store, "archive string, records long, bytes long"))


class Member:
    """One gzip member of a stream, inflated piece by piece. ``ahead`` is what
    was read of the stream already, and afterwards what follows the member."""

    def __init__(self, stream, ahead: bytes):
        self.stream, self.ahead, self.ready, self.inflater = stream, ahead, b"", zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflates further; False at the end of the member."""
        if self.inflater.eof:
            return False
        data = self.ahead or self.stream.read(READ_BYTES)
        if not data and not self.inflater.unconsumed_tail:
            raise EOFError("the archive ends inside a record")
        self.ready += self.inflater.decompress(data, READ_BYTES)
        self.ahead = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of header")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> bytes:
        while self.more():
            pass
        return self.ready


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_stream(stream, with_payload: bool) -> Iterator[dict]:
    """The records of one archive in order. Payloads are digested as they are
    inflated and kept only if asked for."""
    ahead, position = stream.read(READ_BYTES), 0
    while ahead:
        member = Member(stream, ahead)
        fields = _fields(member.until(END))
        block, payload, http, kept, size = hashlib.sha1(), hashlib.sha1(), b"", [], 0
        plain = not fields.get("content-type", "").startswith("application/http")
        in_payload = plain
        for piece in member.pieces(int(fields["content-length"])):
            block.update(piece)
            if not in_payload:
                http += piece
                in_payload = END in http
                http, _, piece = http.partition(END)
            if in_payload:
                payload.update(piece)
                size += len(piece)
                kept += [piece] * with_payload
        if member.rest() != END:
            raise ValueError(f"record {position} does not end where its Content-Length says")
        revisit = fields["warc-type"] == "revisit"
        measured = {"warc-block-digest": block} | ({} if revisit else {"warc-payload-digest": payload})
        stated = _fields(http).get("content-length") if revisit else None
        yield {
            "position": position, "record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(stated) if stated else size,
            "intact": all(fields.get(name, f"sha1:{own}") == f"sha1:{own}" for name, own in (
                (name, base64.b32encode(digest.digest()).decode()) for name, digest in measured.items())),
            "payload": b"".join(kept) if with_payload and not revisit else None}
        position += 1
        ahead = member.ahead or stream.read(READ_BYTES)


def read(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives that the column ``archive`` names, each read by
    one task: place, type, ids, address, digest and length of the full payload,
    whether the stated SHA-1 digests hold (``intact``), and the payload itself of
    records that store one. A damaged or cut archive is an error."""
    kinds = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}
    schema = pa.schema(RECORD_COLUMNS.items())

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
            system, path = fs.FileSystem.from_uri(archive)
            rows, held = [], 0
            with system.open_input_stream(path, compression=None) as stream:
                for row in read_stream(stream, with_payload):
                    rows.append(row | {"archive": archive})
                    held += 200 + len(row["payload"] or b"")
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.select("archive")
    return names.repartition(max(1, names.count())).mapInArrow(
        load, ", ".join(f"{name} {kinds[kind]}" for name, kind in RECORD_COLUMNS.items()))
