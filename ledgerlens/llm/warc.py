"""WARC archives: a writer that stores equal payloads once, and a reader that recovers from damage.

Every record is a gzip member of its own. A page whose payload another page has
already is written as a revisit record, which has the HTTP header but no payload and
names the record to look at.

The reader checks each record: compression, version line, lengths and digests. After
a failed check it searches for the next place where a valid record starts, goes on
from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import file_system, fresh_folder, staged

FILE_BYTES = 1 << 26
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPES = (
    "file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit record if page ``first`` has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, least_revisit_bytes: int = 0, folder: str | None = None, written: datetime | None = None
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns path, records and bytes per file.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the smallest
    page_id is the response and the others revisit it. Null html is an empty payload. Only files in
    the returned table count: a task that runs again writes new files.
    """
    folder = folder or fresh_folder(pages.sparkSession, "warc")
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    prints = staged(pages.where(F.octet_length("html") >= least_revisit_bytes).select(
        "page_id", F.sha1(F.col("html").cast("binary")).alias("print")), "payload-digests")
    firsts = prints.groupBy("print").agg(F.min("page_id").alias("first"))
    revisits = prints.join(firsts, "print").where("page_id != first").groupBy("page_id").agg(F.min("first").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, size, records, path = None, 0, 0, ""
        done = lambda: pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, first = (batch[c][i].as_py() for c in ("page_id", "url", "html", "first"))
                if sink is None:
                    path, size, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, place = file_system(path)
                    sink = system.open_output_stream(place, compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(page_record(page_id, url, html.encode(), first, date)) + packer.flush()
                sink.write(member)
                size, records = size + len(member), records + 1
                if size >= FILE_BYTES:
                    sink.close()
                    yield done()
                    sink = None
        if sink is not None:
            sink.close()
            yield done()

    system, place = file_system(folder)
    system.create_dir(place)
    return staged(pages.join(revisits, "page_id", "left").mapInArrow(run, "path string, records long, bytes long"), "warc-list")


class Damage(Exception):
    """A record that fails a check."""


class Window:
    """The part of a stream that may still be needed, with its place in the file."""

    def __init__(self, stream):
        self.stream, self.data, self.start, self.ended = stream, bytearray(), 0, False

    def more(self) -> bool:
        new = b"" if self.ended else self.stream.read(READ_BYTES)
        self.ended = not new
        self.data += new
        return bool(new)

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def _unpack(window: Window) -> tuple[bytes, int]:
    """The content of the gzip member at the window's start, and where it ends."""
    packer, out, fed = zlib.decompressobj(31), [], 0
    while not packer.eof:
        if fed == len(window.data) and not window.more():
            raise Damage("the compressed record is cut off")
        new = bytes(window.data[fed : fed + READ_BYTES])
        try:
            out.append(packer.decompress(new))
        except zlib.error as error:
            raise Damage(f"compression: {error}") from None
        fed += len(new)
    return b"".join(out), fed - len(packer.unused_data)


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _plain(window: Window) -> tuple[bytes, int]:
    """The uncompressed record at the window's start, and where it ends."""
    while (head := window.data.find(b"\r\n\r\n")) < 0:
        if not window.more():
            raise Damage("the header is cut off")
    length = _headers(bytes(window.data[:head])).get("content-length", "")
    if not length.isdecimal():
        raise Damage("no content length")
    end = head + 8 + int(length)
    while len(window.data) < end:
        if not window.more():
            raise Damage("the record is cut off")
    return bytes(window.data[:end]), end


def parse_record(raw: bytes) -> dict:
    """The fields of one whole record; raises :class:`Damage` if a length or digest is wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", raw):
        raise Damage("no version line")
    headers = _headers(head)
    if headers.get("content-length") != str(len(rest) - 4) or rest[-4:] != b"\r\n\r\n":
        raise Damage("wrong content length")
    block = rest[:-4]
    is_http = headers.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    kind = headers.get("warc-type")
    for name, data in (("warc-block-digest", block), ("warc-payload-digest", None if kind == "revisit" else payload)):
        algorithm, _, value = headers.get(name, "").partition(":")
        if algorithm == "sha1" and data is not None and digest(data) != value:
            raise Damage(f"wrong {name[5:].replace('-', ' ')}")
    size = _headers(http).get("content-length", "") if kind == "revisit" else str(len(payload))
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"), "payload": None if kind == "revisit" else payload,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(size) if size.isdecimal() else None}


def salvage(stream) -> Iterator[dict]:
    """All valid records of an archive, compressed or not, and the gaps between them.

    A gap has the ``problem`` that ended the record before it; its other fields are missing.
    """
    window, gap = Window(stream), None
    while window.data or window.more():
        try:
            zipped = window.data[:1] == b"\x1f"
            raw, end = (_unpack if zipped else _plain)(window)
            record = parse_record(raw)
        except Damage as damage:
            gap = gap or {"start": window.start, "problem": str(damage)}
            past = 1
            while not (found := _START.search(window.data, past)):
                if len(window.data) > 10:  # a start may be cut in two at the end
                    window.drop(len(window.data) - 10)
                    past = 0
                if not window.more():
                    break
            window.drop(found.start() if found else len(window.data))
            continue
        if gap:
            yield gap | {"end": window.start}
            gap = None
        yield {"start": window.start, "end": window.start + end, **record}
        window.drop(end)
    if gap:
        yield gap | {"end": window.start}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC files in the column ``path``: one row per record and per gap.

    Gaps have a ``problem`` and no record_type: bytes ``start`` to ``end`` of ``file`` hold no valid
    record. Revisit records have the length and digest of the full payload but no payload. With
    ``payloads`` false, payloads are checked but not returned. Empty files give no rows.
    """
    names = [part.split()[0] for part in RECORD_TYPES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = file_system(path)
                rows, size = [], 0
                with system.open_input_stream(place, compression=None) as stream:
                    for record in salvage(stream):
                        size += len(record.get("payload") or b"") + 500
                        if not payloads:
                            record["payload"] = None
                        rows.append({name: record.get(name) for name in names} | {"file": path})
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in RECORD_TYPES.split(", ")])
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(run, RECORD_TYPES)
