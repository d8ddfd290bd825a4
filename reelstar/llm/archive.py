"""WARC archives packed in ZIP files, written and read by Spark tasks.

Each package is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, in
which every record is a gzip member of its own, and ``indexes/index.cdx``, one line per record with
its offset and length. Since both are stored, a record's place in the package is known from the
ZIP directory and the index, and a reader fetches just that range; nothing is unpacked.

Files are reached through ``pyarrow.fs``, so packages may lie on a shared file system or in an
object store. A task names its package anew on every attempt and reports the name with its rows:
what a lost attempt leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
RANGE_RECORDS = 2_000  # records that one range of the index hands to a task


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


# ------------------------------------------------------------ WARC records


def record(kind: str, record_id: str, url: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the response's HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if kind == "revisit":
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> dict:
    """Headers, HTTP headers and payload of an unpacked record; a response's digest is checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and base32_sha1(payload) != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {"warc": warc, "http": _headers(http), "payload": payload, "digest": digest}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


# ------------------------------------------------------------ ZIP packages


def members(file) -> dict[str, tuple[int, int]]:
    """Place and size of every stored member, from the ZIP's central directory.

    Sizes and offsets of 4 GB and more, and directories of over 65,535 entries, stand in the
    ZIP64 records. Members that are compressed or encrypted cannot be read by range and raise.
    """
    total = file.size()
    tail_size = min(total, 65_557 + 20)
    tail = _range(file, total - tail_size, tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        at, = struct.unpack_from("<Q", tail, end - 12)
        count, size, start = struct.unpack_from("<QQQ", _range(file, at, 56), 32)
    directory, found, at = _range(file, start, size), {}, 0
    for _ in range(count):
        signature, flags, method = struct.unpack_from("<I4xHH", directory, at)
        if signature != 0x02014B50:
            raise ValueError("the ZIP directory is damaged")
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra, k = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: only the fields that are full in the directory, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            k += 4 + length
        if method or flags & 1:
            raise ValueError(f"{name} is not stored plainly")
        own_name, own_extra = struct.unpack("<HH", _range(file, offset + 26, 4))
        found[name] = (offset + 30 + own_name + own_extra, full)
        at += 46 + name_size + extra_size + note_size
    return found


def _range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _write_package(path: str, frames: Iterator[pd.DataFrame]) -> int:
    """Write the frames' records into a new package, one at a time; returns their number."""
    system, name = file_system(path)
    lines, at = [], 0
    with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as member:
            for frame in frames:
                for page_id, url, html, size, digest, refers_to in frame.itertuples(index=False):
                    payload = (html or "").encode("utf-8")
                    kind = "response" if refers_to is None else "revisit"
                    code = base64.b32encode(digest).decode()
                    packed = gzip.compress(record(kind, page_id, url or "", payload, size, code, refers_to), 5, mtime=0)
                    member.write(packed)
                    lines.append(f"{at} {len(packed)}\n")
                    at += len(packed)
        package.writestr(INDEX, "".join(lines))
    return len(lines)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record under ``folder``; returns ``path, records`` of the packages.

    Of pages with equal payloads the one with the smallest page_id is a response; the others are
    revisits that refer to it and carry no payload. Rows that repeat this page_id are responses
    too. A null page has the empty payload; a null page_id ranks last and is written as ``null``.
    """
    system, name = file_system(folder)
    system.create_dir(name, recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"),
                        F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = ~F.col("page_id").eqNullSafe(F.col("first"))
    records = rows.join(first, "digest").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("null")).alias("page_id"), "url",
        F.when(~again, F.col("html")).alias("html"), "size", "digest",
        F.when(again, F.col("first").cast("string")).alias("refers_to"))

    def run(frames):
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        yield pd.DataFrame({"path": [path], "records": [_write_package(path, frames)]})

    # The list is written before use: a second run of the tasks would name other packages.
    return records.mapInPandas(run, "path string, records long").checkpoint()


def _places(frames):
    """Ranges of the archive member, a few thousand records each, with the records' lengths."""
    for frame in frames:
        for path in frame["path"]:
            system, name = file_system(path)
            with system.open_input_file(name) as file:
                inside = members(file)
                lines = _range(file, *inside[INDEX]).decode().splitlines()
            at = [tuple(map(int, line.split())) for line in lines]
            parts = [at[i:i + RANGE_RECORDS] for i in range(0, len(at), RANGE_RECORDS)]
            yield pd.DataFrame({"path": path, "start": [inside[DATA][0] + p[0][0] for p in parts],
                                "lengths": [[n for _, n in p] for p in parts]})


def _records(frames):
    for frame in frames:
        for path, start, lengths in frame.itertuples(index=False):
            system, name = file_system(path)
            rows = []
            with system.open_input_file(name) as file:
                file.seek(start)
                for length in lengths:
                    r = parse_record(gzip.decompress(file.read(int(length))))
                    own, other = (r["warc"].get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    is_response = r["warc"]["WARC-Type"] == "response"
                    rows.append((own, r["warc"]["WARC-Target-URI"], r["payload"] if is_response else None,
                                 int(r["http"]["Content-Length"]), r["digest"], r["warc"]["WARC-Type"], other or None))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
            yield pd.DataFrame(rows, columns=_COLUMNS)


_COLUMNS = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def read_archive(packages: DataFrame) -> DataFrame:
    """The records of the packages (``path, records``): ids, url, payload (null for revisits), size, digest and type."""
    ranges = packages.agg(F.sum(F.ceil(F.col("records") / RANGE_RECORDS))).first()[0] or 1
    places = packages.select("path").mapInPandas(_places, "path string, start long, lengths array<long>")
    # The places are few bytes for many records: a stated number keeps adaptive execution from merging them.
    return places.repartition(int(ranges), "path", "start").mapInPandas(
        _records, "page_id string, url string, payload binary, payload_bytes long, payload_digest string, "
                  "record_type string, refers_to string")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to an archive in the shared checkpoint folder and list what it holds.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    found = read_archive(write_archive(pages, scratch_path(pages.sparkSession, "archive")))
    number = lambda c: F.when(F.col(c) != "null", F.col(c)).cast(id_type).alias(c)
    return found.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
