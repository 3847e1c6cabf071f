"""Write web pages as WARC archives and read archives back, damaged ones included.

Each record is written as a gzip member of its own.  The reader checks every
member and record.  Where a check fails it searches on for the next gzip member or
version line that holds a valid record, recovers the records from there on, and
reports the bytes in between as a gap.

Archives of other writers may hold many records in a member.  A damaged record
then costs only itself: the search goes on in the unpacked bytes.  Where the packed
bytes are damaged, the records before the damage are kept and the member is reported
as a gap as well.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm.components import write_table

ARCHIVE_BYTES = 256 << 20
BLOCK = 4 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HEADER_END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
                 date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header and leaves the payload out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:?&=#+,;@!$'()*~[]"))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + HEADER_END + block + HEADER_END) + packer.flush()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", prefix: str = "urn:page:") -> DataFrame:
    """Write one record per row and return the archives' paths (``path``, ``records``).

    Rows with equal payloads are stored once: the one with the largest key is a
    response and the others revisit it.  A NULL payload is an empty one.  A task
    that is repeated writes new files; only those of the finished task are listed.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), body.alias("_body"),
                        F.sha1(body.cast("binary")).alias("_digest"))
    repeated = write_table(rows.groupBy("_digest").agg(F.max("_key").alias("_last"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "warc-repeats")
    linked = rows.join(repeated, "_digest", "left").select(
        "_key", "_url", "_body", F.when(F.col("_last") != F.col("_key"), F.col("_last")).alias("_refers"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        out, done, size, count = None, [], 0, 0
        for batch in batches:
            for one, place, text, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = filesystem.open_output_stream(f"{root}/{name}", compression=None)
                member = record_bytes(f"{prefix}{one}", place, text.encode(),
                                      None if refers is None else f"{prefix}{refers}", date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
             pa.array([c for _, c in done], pa.int64())], ["path", "records"])

    # Written once, here: later reads of the list must not write the archives again.
    return write_table(linked.mapInArrow(run, "path string, records long"), "warc-list")


class _Window:
    """Random access to a file through one cached block."""

    def __init__(self, file, size: int) -> None:
        self.file, self.size, self.start, self.block = file, size, 0, b""

    def read(self, at: int, length: int) -> bytes:
        if not (self.start <= at and min(at + length, self.size) <= self.start + len(self.block)):
            self.file.seek(at)
            self.start, self.block = at, self.file.read(max(length, BLOCK))
        return self.block[at - self.start:at - self.start + length]


def _payload_matches(fields: dict[str, str], block: bytes) -> bool | None:
    """Whether a response's payload has the digest that its header states; None where that can't be told."""
    # Other archives may use other algorithms, or write SHA-1 in lower case or hexadecimal.
    algorithm, _, stated = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") != "response" or algorithm.lower() != "sha1" or len(stated) != 32:
        return None
    return digest(block.partition(HEADER_END)[2]) == stated.upper()


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and length of the record at the start of ``data``; ValueError if invalid."""
    end = data.find(HEADER_END)
    if not data.startswith(VERSION) or end < 0:
        raise ValueError("no record header")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", "-1"))
    stop = end + 4 + length
    if length < 0 or data[stop:stop + 4] != HEADER_END:
        raise ValueError("record is cut short")
    block = data[end + 4:stop]
    if _payload_matches(fields, block) is False:
        raise ValueError("payload does not match its digest")
    return fields, block, stop + 4


class _Member:
    """The unpacked pieces of a gzip member; afterwards ``place`` is its end and ``damage`` what is wrong."""

    def __init__(self, window: _Window, at: int) -> None:
        self.window, self.place, self.damage, self.cut = window, at, "", False

    def __iter__(self) -> Iterator[bytes]:
        unpacker, step = zlib.decompressobj(31), 1 << 14
        while not unpacker.eof:
            piece, before = self.window.read(self.place, step), unpacker.copy()
            if not piece:
                self.damage, self.cut = "member is cut short", True
                return
            try:
                data = unpacker.decompress(piece)
            except zlib.error as error:
                self.damage = str(error)
                yield from self._sound(before, piece)
                return
            self.place, step = self.place + len(piece) - len(unpacker.unused_data), min(2 * step, 1 << 18)
            yield data

    @staticmethod
    def _sound(unpacker, piece: bytes) -> Iterator[bytes]:
        """What can be unpacked of a piece before its damage, which is found by halving."""
        done, step = 0, len(piece)
        while step > 1:
            step = (step + 1) // 2
            trial = unpacker.copy()
            try:
                data = trial.decompress(piece[done:done + step])
            except zlib.error:
                continue
            unpacker, done = trial, done + step
            yield data


class _Unpacked:
    """Forward access to a member's unpacked bytes, which keeps only those from the last place read."""

    def __init__(self, window: _Window, at: int, size: int) -> None:
        self.pieces, self.size, self.start, self.held = iter(_Member(window, at)), size, 0, bytearray()

    def read(self, at: int, length: int) -> bytes:
        while self.start + len(self.held) < min(at + length, self.size):
            self.held += next(self.pieces)
        del self.held[:at - self.start]
        self.start = at
        return bytes(self.held[:length])


def _members_records(window: _Window, at: int) -> Iterator[tuple[int, dict[str, str] | None, bytes | str]]:
    """(end, fields, block) of each record in the member at ``at`` and (end, None, reason) of gaps between them.

    ValueError at the end if the member is damaged or has no sound record.  The record that the
    damage touches is lost.  Damage may also have changed bytes before the place where it shows,
    so only records whose payload matches a digest are kept then.
    """
    member = _Member(window, at)
    size = sum(map(len, member))
    gaps, found = [], False
    for start, stop, fields, block in _walk(_Unpacked(window, at, size), (VERSION,)):
        if member.damage and stop == size:
            break
        if fields and member.damage and not member.cut and not _payload_matches(fields, block):
            fields, block = None, "no digest proves the record"
        if fields is None:
            gaps.append((member.place, None, f"{block} (unpacked bytes {start} to {stop})"))
            continue
        yield from gaps
        yield member.place, fields, block
        gaps, found = [], True
    if found:
        yield from gaps
    if member.damage or not found:
        raise ValueError(member.damage or (gaps[0][2] if gaps else "empty member"))


def _record(window: _Window | _Unpacked, at: int) -> tuple[int, dict[str, str], bytes]:
    """(end, fields, block) of the record whose version line is at ``at``; ValueError if it is invalid."""
    if window.read(at, len(VERSION)) != VERSION:
        raise ValueError("neither a member nor a version line")
    length = 1 << 16
    while True:
        data = window.read(at, length)
        try:
            fields, block, used = _parse(data)
            return at + used, fields, block
        except ValueError:
            end = data.find(HEADER_END)
            digits = data[:end].lower().partition(b"content-length:")[2].split(b"\r\n")[0].strip()
            needed = end + 8 + int(digits) if end >= 0 and digits.isdigit() else 0
            if needed <= len(data) or at + needed > window.size:
                raise
            length = needed


def _next_start(window: _Window | _Unpacked, at: int, marks: tuple[bytes, ...]) -> int:
    """The next byte from ``at`` on where one of ``marks`` stands, or the end."""
    while at < window.size:
        data = window.read(at, BLOCK)
        found = [p for p in map(data.find, marks) if p >= 0]
        if found:
            return at + min(found)
        at += max(1, len(data) - len(VERSION) + 1)
    return window.size


def _walk(window: _Window | _Unpacked,
          marks: tuple[bytes, ...]) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Records and gaps in order; ``marks`` are the bytes with which records may start."""
    at, gap, reason = 0, None, ""
    while at < window.size:
        packed = MEMBER in marks and window.read(at, len(MEMBER)) == MEMBER
        try:
            for end, fields, block in _members_records(window, at) if packed else [_record(window, at)]:
                if gap is not None:
                    yield gap, at, None, reason
                    gap = None
                yield at, end, fields, block
            at = end
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            at = _next_start(window, at + 1, marks)
    if gap is not None:
        yield gap, window.size, None, reason


def salvage(file, size: int) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """(start, end, fields, block) of each record, and (start, end, None, reason) of each gap.

    Records that share a member have its start and end.
    """
    return _walk(_Window(file, size), (MEMBER, VERSION))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives that ``path`` names, one row each.

    ``kind`` is the WARC type, or *gap* with its ``reason``; ``first_byte`` and
    ``last_byte`` (exclusive) place it in the archive.  ``payload`` is left NULL
    for revisits, gaps, and unless asked for.
    """
    names = ["path", "first_byte", "last_byte", "kind", "record_id", "refers_to", "url",
             "payload_bytes", "payload_digest", "payload", "reason"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(),
             pa.binary(), pa.string()]

    def row(path: str, start: int, end: int, fields: dict[str, str] | None, block) -> tuple:
        if fields is None:
            return path, start, end, "gap", None, None, None, None, None, None, block
        kind = fields.get("warc-type")
        head, _, body = block.partition(HEADER_END)
        bare = lambda name: fields[name].strip("<>") if name in fields else None
        size = len(body)
        if kind == "revisit":  # the HTTP header tells how long the payload was
            stated = head.lower().partition(b"content-length:")[2].split(b"\r\n")[0].strip()
            size = int(stated) if stated.isdigit() else None
        return (path, start, end, kind, bare("warc-record-id"), bare("warc-refers-to"),
                fields.get("warc-target-uri"), size,
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                body if payloads and kind == "response" else None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                filesystem, place = _open_folder(path)
                held, weight = [], 0
                pack = lambda: pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                with filesystem.open_input_file(place) as file:
                    for found in salvage(file, file.size()):
                        held.append(row(path, *found))
                        weight += 500 + len(held[-1][9] or b"")
                        if weight > BLOCK:
                            yield pack()
                            held, weight = [], 0
                if held:
                    yield pack()

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(
        run, "path string, first_byte long, last_byte long, kind string, record_id string, "
             "refers_to string, url string, payload_bytes long, payload_digest string, "
             "payload binary, reason string")
