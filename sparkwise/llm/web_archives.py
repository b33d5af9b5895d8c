"""Web pages in ZIP-packaged WARC archives: written by tasks, read back by byte ranges.

A package is a ZIP file whose members are stored, not compressed: an archive of
records, each compressed on its own, and an index with the place of every
record. So a reader finds both through the ZIP directory at the end of the
file and fetches single records without unpacking anything.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
RANGE_BYTES = 8 << 20
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
RECORDS_ARROW = pa.schema(
    {"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for every row of ``pages`` to packages in ``folder``; returns ``(package, records)``.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    smallest id becomes a response and the others revisit it, without a payload
    of their own. Rows that share this smallest id are all responses, as are
    rows whose payload only rows without an id have. Payloads are the text in
    UTF-8; null counts as empty. A null url is recorded as ``about:blank``.

    Each task writes its own packages under new names, so a repeated task
    spoils nothing: only packages in the returned table count. ``folder`` may
    be in any storage that pyarrow and all executors reach. It stays as it is
    until the caller removes it.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    large = records.where(F.octet_length("payload") >= least_bytes)
    repeated = large.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    roles = records.join(repeated, "digest", "left").withColumn("refers_to", refers_to)
    bodies = roles.select("id", "url", "refers_to", "digest", F.octet_length("payload").alias("size"), F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    at = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(bodies.mapInArrow(partial(_write_packages, folder=folder, at=at), "package string, records long"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of the packages that column ``package`` names: one row each.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to`` (the id of the record
    that a revisit repeats), ``payload_bytes`` and ``payload_digest`` (SHA-256 in
    lower-case hex) of the full payload, and ``payload``, null for revisits. A
    payload that doesn't match its digest raises an error.

    The index of each package is turned into byte ranges of about
    ``RANGE_BYTES``, which are dealt out anew, so that one large package keeps
    all tasks busy.
    """
    ranges = packages.select("package").mapInArrow(_list_ranges, "package string, start long, lengths array<long>")
    return ranges.repartition(_parallelism(packages)).mapInArrow(_read_ranges, RECORDS)


def _parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


# Writing


def _write_packages(batches: Iterator[pa.RecordBatch], folder: str, at: str) -> Iterator[pa.RecordBatch]:
    package = None
    for batch in batches:
        for row in _rows(batch):
            package = package or _Package(folder, at)
            package.add(row)
            if package.size >= PACKAGE_BYTES:
                yield package.close()
                package = None
    if package:
        yield package.close()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row at a time, so that only one payload is held as a Python object."""
    for k in range(batch.num_rows):
        yield {name: batch[name][k].as_py() for name in batch.schema.names}


class _Package:
    """A package being written: records first, then their index."""

    def __init__(self, folder: str, at: str):
        store, path = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.name, self.at, self.size, self.places = f"{folder}/{name}", at, 0, []
        self.file = store.open_output_stream(f"{path}/{name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, row: dict) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        parts = [packer.compress(_headers(row, self.at)), packer.compress(row["payload"] or b""), packer.compress(b"\r\n\r\n"), packer.flush()]
        length = sum(map(len, parts))
        self.archive.writelines(parts)
        self.places.append((row["url"] or "about:blank", row["digest"], self.size, length))
        self.size += length

    def close(self) -> pa.RecordBatch:
        self.archive.close()
        stamp = "".join(filter(str.isdigit, self.at))
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            for url, digest, offset, length in self.places:
                entry = {"url": url, "digest": f"sha256:{digest}", "filename": ARCHIVE, "offset": offset, "length": length}
                index.write(f"{_printable(url)} {stamp} {json.dumps(entry)}\n".encode())
        self.zip.close()
        self.file.close()
        return pa.record_batch({"package": [self.name], "records": pa.array([len(self.places)], pa.int64())})


def _printable(url: str) -> str:
    """The url without spaces, line breaks or other characters that a header can't hold."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~")


def _headers(row: dict, at: str) -> bytes:
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": at,
        "WARC-Target-URI": _printable(row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
    }
    if row["id"] is not None:
        fields["Page-ID"] = row["id"]
    if row["url"] is not None:
        fields["Page-URL"] = json.dumps(row["url"])
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": row["refers_to"]}
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in fields.items())}\r\n{http}".encode()


# Reading


class Member(NamedTuple):
    """A file within a ZIP package: how it is compressed (0: stored) and where its local header and data stand."""

    method: int
    size: int
    header: int


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, from the directory at its end, in the ZIP64 form where there is one."""
    length = file.size()
    tail_at = max(0, length - 65_557 - 20)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    entries, size, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\6\7" and end >= 20:
        (wide_at,) = struct.unpack_from("<Q", tail, end - 12)
        wide = file.read_at(56, wide_at)
        if wide[:4] != b"PK\6\6":
            raise ValueError("the ZIP64 directory isn't where the file says")
        entries, size, start = struct.unpack_from("<QQQ", wide, 32)
    directory, members, at = file.read_at(size, start), {}, 0
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method, packed, unpacked, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        at += 46
        own = _wide_fields(directory[at + name : at + name + extra], {"unpacked": unpacked, "packed": packed, "header": header})
        members[directory[at : at + name].decode()] = Member(method, own["packed"], own["header"])
        at += name + extra + comment
    return members


def _wide_fields(extra: bytes, fields: dict[str, int]) -> dict[str, int]:
    """``fields`` with those that are too large for 32 bits taken from the ZIP64 part of ``extra``."""
    wide, at = [name for name, value in fields.items() if value == 0xFFFFFFFF], 0
    while wide and at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return fields | dict(zip(wide, struct.unpack_from(f"<{len(wide)}Q", extra, at + 4)))
        at += 4 + size
    return fields


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where the data of a stored member begin."""
    if member.method != 0:
        raise ValueError("a compressed member can't be read by ranges")
    header = file.read_at(30, member.header)
    if header[:4] != b"PK\3\4":
        raise ValueError("damaged ZIP member")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


def _open(package: str) -> pa.NativeFile:
    store, path = pa.fs.FileSystem.from_uri(package)
    return store.open_input_file(path)


def _list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch["package"].to_pylist():
            with _open(package) as file:
                yield _ranges(package, file)


def _ranges(package: str, file: pa.NativeFile) -> pa.RecordBatch:
    members = zip_members(file)
    places = []
    for name, member in members.items():
        if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj")):
            for line in file.read_at(member.size, member_start(file, member)).splitlines():
                entry = json.loads(line[line.index(b"{") :])
                places.append((entry["filename"], int(entry["offset"]), int(entry["length"])))
    starts = {name: member_start(file, members[name]) for name in {p[0] for p in places}}
    ranges: list[tuple[int, list[int]]] = []
    end = held = None
    for start, length in sorted((starts[name] + offset, length) for name, offset, length in places):
        if start != end or held + length > RANGE_BYTES:
            ranges.append((start, []))
            held = 0
        ranges[-1][1].append(length)
        end, held = start + length, held + length
    return pa.record_batch(
        [pa.array([package] * len(ranges), pa.string()), pa.array([r[0] for r in ranges], pa.int64()), pa.array([r[1] for r in ranges], pa.list_(pa.int64()))],
        ["package", "start", "lengths"],
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in _rows(batch):
            records, held, start = [], 0, row["start"]
            with _open(row["package"]) as file:
                for length in row["lengths"]:
                    records.append(record := _record(zlib.decompress(file.read_at(length, start), 31)))
                    held, start = held + len(record["payload"] or b""), start + length
                    if held > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORDS_ARROW)
                        records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, RECORDS_ARROW)


def _record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from one unpacked record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    number = {name: int(fields[name]) if name in fields else None for name in ("Page-ID", "Refers-To-Page-ID")}
    return {
        "id": number["Page-ID"],
        "url": json.loads(fields["Page-URL"]) if "Page-URL" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": number["Refers-To-Page-ID"],
        "payload_bytes": len(payload) if response else sizes[0],
        "payload_digest": digest,
        "payload": payload if response else None,
    }
