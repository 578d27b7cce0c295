"""WARC archives of web pages: written one gzip member per record, and read back in byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task owns, and bytes read at a time.
RANGE_BYTES, CHUNK = 16 << 20, 1 << 20
#: Compressed bytes that must show a WARC version line, for a match of the magic bytes to begin a record.
PROBE = 512

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _one_line(text: str) -> str:
    return re.sub(r"[\r\n]+", " ", text)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every row of ``pages`` under ``folder`` and returns the archives: path, bytes.

    ``pages`` has page_id, url, payload (bytes) and refers_to: a row with refers_to becomes a
    revisit record of that page, without the payload. Each attempt of a task writes a file of its own,
    and only files of attempts that succeeded are in the returned table, so a lost executor leaves no half records.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        path, size, sink = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if sink is None:
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(path, compression=None)
            for row in batch.itertuples(index=False):
                name = f"<urn:page:{row.page_id or ''}>"
                headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Payload-Digest": f"sha1:{digest(row.payload)}"}
                if row.url is not None:
                    headers["WARC-Target-URI"] = _one_line(row.url)
                head = HTTP_HEAD.format(len(row.payload)).encode()
                if row.refers_to is not None:
                    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{row.refers_to}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                member = _member(headers, head if row.refers_to is not None else head + row.payload)
                sink.write(member)
                size += len(member)
        if sink is not None:
            sink.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    text = pages.withColumns({"page_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    return materialize(text.select("page_id", "url", "payload", "refers_to")
                       .mapInPandas(write, "path string, bytes long"), "archives")


def members(source: pyarrow.fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """The unpacked gzip members of a file that begin at or after ``start`` and before ``end``.

    The range is searched for the gzip magic. Compressed data can hold those bytes too, so a match counts
    only if what follows unpacks to a WARC version line. The last member may run on past ``end``.
    """
    with source.open_input_file(path) as file:
        file.seek(start)
        buffer, at = b"", start  # buffer holds the file from position at on

        def more() -> bool:
            nonlocal buffer
            data = file.read(CHUNK)
            buffer += data
            return bool(data)

        while True:
            found = buffer.find(MAGIC)
            if found < 0:
                keep = min(len(buffer), len(MAGIC) - 1)
                at, buffer = at + len(buffer) - keep, buffer[len(buffer) - keep:]
                if at >= end or not more():
                    return
                continue
            at, buffer = at + found, buffer[found:]
            if at >= end:
                return
            while len(buffer) < PROBE and more():
                pass
            try:
                real = zlib.decompressobj(31).decompress(buffer[:PROBE], 8).startswith(b"WARC/")
            except zlib.error:
                real = False
            if not real:
                at, buffer = at + 1, buffer[1:]
                continue
            unpacker, parts = zlib.decompressobj(31), []
            while True:
                size = len(buffer)
                parts.append(unpacker.decompress(buffer))
                buffer = unpacker.unused_data
                at += size - len(buffer)
                if unpacker.eof:
                    break
                if not more():
                    raise EOFError(f"{path} ends inside a record")
            yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    Each archive is cut into ranges of ``range_bytes`` that any task may read; a record belongs to the range
    in which it begins. Size and digest of a response are taken from the payload that was read; a revisit
    has no payload and states those of the page that it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, _ = pyarrow.fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                for record in members(source, path, start, start + range_bytes):
                    head, _, block = record.partition(b"\r\n\r\n")
                    warc = _fields(head)
                    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
                    revisit = warc["WARC-Type"] == "revisit"
                    page = lambda name: warc.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
                    rows.append((page("WARC-Record-ID"), warc.get("WARC-Target-URI"), warc["WARC-Type"],
                                 int(_fields(http)["Content-Length"]) if revisit else len(payload),
                                 warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
                                 page("WARC-Refers-To"), None if revisit else payload))
                    held += len(payload)
                    if held > 4 << 20 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("bytes > 0").select("path", F.explode(starts).alias("start"))
    number = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(number, "path", "start").mapInPandas(
        read, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives every row of ``pages`` (page_id, url, html; a stored table) and returns the records read back.

    Of pages with equal html, the one with the smallest page_id becomes the response and the others revisit it.
    Null html is an empty payload. Null page_ids come last; of rows that repeat the smallest page_id only one
    is the response. Other columns are not kept. An empty table gives no archives and no records.
    """
    folder = scratch_path(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.monotonically_increasing_id().alias("row"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row"))
    shared = hashed.groupBy("sha1").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first")
    refers_to = F.when(F.col("row") != F.col("first.row"), F.col("first.page_id"))
    archives = write_archives(hashed.join(shared, "sha1", "left").withColumn("refers_to", refers_to), folder)
    return read_archives(archives, folder).withColumns({c: F.col(c).cast(pages.schema["page_id"].dataType) for c in ("page_id", "refers_to")})
