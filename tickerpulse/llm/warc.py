"""WARC archives: export pages, make whole-file gzip streams seekable, read records back."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from ..session import new_run_dir
from .staging import stage

GZIP = 31  # zlib's window setting for the gzip format
CHUNK = 1 << 20
ENTRY = "archive string, offset long, length long, record_id string, record_type string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    scheme, found, rest = path.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if found else path).lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{name}: {value}" for name, value in headers.items()],
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_stream(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, block and raw bytes of each record in a gzip stream of one or more members.

    The stream is inflated once, from front to back; memory holds one record at a time.
    A stream that ends within a record raises ``ValueError``.
    """
    inflater, buffer = zlib.decompressobj(GZIP), bytearray()

    def fill() -> bool:
        nonlocal inflater
        data = inflater.unused_data if inflater.eof else b""
        if inflater.eof:
            inflater = zlib.decompressobj(GZIP)
        data = data or source.read(CHUNK)
        buffer.extend(inflater.decompress(data))
        return bool(data)

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill():
                if buffer.strip():
                    raise ValueError("the archive ends within a record")
                return
        lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        size = end + 4 + int(headers["Content-Length"]) + 4
        while len(buffer) < size:
            if not fill():
                raise ValueError("the archive ends within a record")
        raw = bytes(buffer[:size])
        del buffer[:size]
        yield headers | {"WARC-Type": headers.get("WARC-Type", "")}, raw[end + 4:-4], raw


def export_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 1000,
                 date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into archives that are each a single gzip stream.

    One stream compresses better than a member per record, as pages share markup. Of pages
    with equal payloads of ``least_bytes`` or more, the largest ``page_id`` is stored as a
    response and the others as revisits of it. A null ``html`` is an empty payload; a
    page without an id is a response under a random record id. Returns the written archives:
    ``archive`` and ``records``.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit(""))
    digests = stage(pages.where(F.octet_length(payload) >= least_bytes)
                    .select("page_id", F.sha1(payload).alias("digest")), "payload-digests")
    firsts = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = stage(digests.join(firsts, "digest").where("page_id < refers_to")
                     .select("page_id", "refers_to").distinct(), "revisits")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a task that runs again writes a new file; only files of finished tasks are returned
        path, count, stream, gzip = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None, None
        for frame in frames:
            for page_id, url, html, refers_to in zip(*[frame[name] for name in frame.columns]):
                if stream is None:
                    system, place = _open(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    stream, gzip = system.open_output_stream(place, compression=None), zlib.compressobj(6, wbits=GZIP)
                body = (html or "").encode("utf-8", "replace")
                revisit = refers_to is not None
                name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
                headers = {"WARC-Record-ID": f"<{name}>", "WARC-Date": date,
                           "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
                           "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode(),
                           "Content-Type": "application/http; msgtype=response"}
                if revisit:
                    headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile":
                                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                stream.write(gzip.compress(_record("revisit" if revisit else "response", headers,
                                                   head.encode() + (b"" if revisit else body))))
                count += 1
        if stream is not None:
            stream.write(gzip.flush())
            stream.close()
            yield pd.DataFrame({"archive": [path], "records": [count]}, dtype=object)

    # ids travel as text: pandas turns whole numbers beside a null into floats
    rows = (pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
            .select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")))
    return stage(rows.mapInPandas(write, "archive string, records long"), "archive-list")


def normalise_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own, with an index.

    ``archives`` has an ``archive`` path per row; each is one task. A whole-file stream is
    inflated once; archives that already have members pass through the same way. Beside each
    new archive lies ``<archive>.index``, a JSON line per record. Returns the same entries:
    ``archive``, ``offset``, ``length``, ``record_id`` and ``record_type``. An archive
    without records gives none; a damaged one raises an error.
    """
    folder = folder or new_run_dir(archives.sparkSession, "seekable-archives")

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["archive"]:
                new, offset, entries = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                (old_system, old), (system, place) = _open(path), _open(new)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                with (old_system.open_input_stream(old, compression=None) as source,
                      system.open_output_stream(place, compression=None) as target,
                      system.open_output_stream(place + ".index", compression=None) as index):
                    for headers, _, raw in read_stream(source):
                        packer = zlib.compressobj(6, wbits=GZIP)
                        member = packer.compress(raw) + packer.flush()
                        target.write(member)
                        entry = {"archive": new, "offset": offset, "length": len(member),
                                 "record_id": headers.get("WARC-Record-ID"), "record_type": headers["WARC-Type"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        entries.append(entry)
                        offset += len(member)
                        if len(entries) == 10_000:
                            yield pd.DataFrame(entries, dtype=object)
                            entries = []
                if entries:
                    yield pd.DataFrame(entries, dtype=object)

    count = max(1, archives.count())
    return stage(archives.select("archive").repartition(count).mapInPandas(rewrite, ENTRY), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that index entries point to, each by its own offset.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``uri``, ``payload`` (without HTTP
    headers; empty for revisits), ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1),
    both of the full payload. A payload that does not match its digest raises an error.
    """
    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for archive, entries in frame.groupby("archive"):
                system, place = _open(archive)
                with system.open_input_file(place) as source:
                    for offset, length in zip(entries["offset"], entries["length"]):
                        source.seek(offset)
                        raw = zlib.decompress(source.read(length), wbits=GZIP)
                        rows.append(_parsed(raw))
            yield pd.DataFrame(rows, dtype=object)

    schema = ("record_id string, record_type string, refers_to string, uri string, payload binary, "
              "payload_bytes long, payload_digest string")
    return index.select("archive", "offset", "length").mapInPandas(fetch, schema)


def _parsed(raw: bytes) -> dict:
    head, _, block = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    return {"record_id": headers["WARC-Record-ID"], "record_type": headers["WARC-Type"],
            "refers_to": headers.get("WARC-Refers-To"), "uri": headers["WARC-Target-URI"],
            "payload": payload, "payload_bytes": size, "payload_digest": digest}


def page_id_of(record_id: Column | str) -> Column:
    """The page a record id names; null for a null id and for a page that had none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
