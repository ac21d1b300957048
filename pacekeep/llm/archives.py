"""Web archives: WARC records stored in ZIP packages, with an index for reading single records.

A package holds ``archive/data-<n>.warc`` and ``indexes/index.txt``, both stored without compression, so a
record is a byte range of the package.  Readers fetch the directory at the end of a package, then the
index, then only the records they want; nothing is extracted.

Packages are written by Spark's text writer, whose commit protocol leaves no half-written file when
an executor is lost.  It ends each row with a line feed, so every row written here is cut just before
one: records, index lines and the package's closing comment all end with that byte.
"""

from __future__ import annotations

import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize

SMALLEST_SHARED = 100
_MEMBER_BYTES = 1 << 30
_BATCH_BYTES = 4 << 20
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to packages in ``path``.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of at least 100 bytes, the one
    with the smallest ``page_id`` becomes a response and the others revisits that refer to it.
    Smaller payloads, rows with a null ``page_id`` and repeats of the smallest row are responses.
    Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    ids = pages.where(F.length("payload") >= SMALLEST_SHARED).select("page_id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = ids.join(firsts.where("refers_to < last"), "digest").where("page_id > refers_to")
    revisits = materialize(revisits.select("page_id", "digest", "refers_to").distinct(), "archive-revisits")
    (
        pages.join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "digest", "refers_to")
        .mapInArrow(_package, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("compression", "none")
        .text(path)
    )


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """The place of every record in the packages under ``path``: ``package``, ``offset``, ``length``."""
    packages = spark.read.format("binaryFile").load(path).where("length > 1").select("path", "length")
    return packages.repartition("path").mapInArrow(_read_index, "package string, offset long, length long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record back by its byte range.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits), and the full
    payload's ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex; of responses, computed anew).
    """
    index = materialize(archive_index(spark, path), "archive-index")
    return index.repartition("package", F.floor(F.col("offset") / (32 << 20))).mapInArrow(
        _read_records,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string",
    )


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """A WARC record; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Packer:
    """Composes a ZIP package front to back, without knowing the sizes of its members beforehand."""

    def __init__(self):
        self.size, self.members, self.index = 0, [], []

    def _count(self, data: bytes) -> bytes:
        self.size += len(data)
        return data

    def open(self, name: str) -> bytes:
        self.members.append({"name": name.encode(), "at": self.size, "crc": 0, "size": 0})
        return self._count(struct.pack("<4s5H3L2H", b"PK\3\4", 20, 8, 0, 0, 33, 0, 0, 0, len(name), 0) + name.encode())

    def add(self, data: bytes) -> bytes:
        member = self.members[-1]
        member["crc"], member["size"] = zlib.crc32(data, member["crc"]), member["size"] + len(data)
        return self._count(data)

    def close(self) -> bytes:
        member = self.members[-1]
        return self._count(struct.pack("<4s3L", b"PK\7\10", member["crc"], member["size"], member["size"]))

    def end(self) -> bytes:
        """Directory and end record; beyond 4 GB offsets move to ZIP64 fields."""
        out, start = b"", self.size
        for m in self.members:
            far = m["at"] >= _FULL32
            extra = struct.pack("<2HQ", 1, 8, m["at"]) if far else b""
            fields = (45, 45 if far else 20, 8, 0, 0, 33, m["crc"], m["size"], m["size"], len(m["name"]), len(extra))
            out += struct.pack("<4s6H3L5H2L", b"PK\1\2", *fields, 0, 0, 0, 0, _FULL32 if far else m["at"]) + m["name"] + extra
        count = len(self.members)
        if start >= _FULL32 or count >= _FULL16:
            out += struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, count, count, len(out), start)
            out += struct.pack("<4sLQL", b"PK\6\7", 0, start + len(out) - 56, 1)
            return out + struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, _FULL16, _FULL16, _FULL32, _FULL32, 1) + b"\n"
        return out + struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, count, count, len(out), start, 1) + b"\n"


def _package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that a text writer turns into one package; each lacks its final line feed."""
    packer, row = _Packer(), b""
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            rows = []
            for page in batch.slice(begin, 256).to_pylist():
                if not packer.members or packer.members[-1]["size"] >= _MEMBER_BYTES:
                    row += packer.close() if packer.members else b""
                    row += packer.open(f"archive/data-{len(packer.members)}.warc")
                record = _record(*page.values())
                packer.index.append((packer.size, len(record)))
                rows.append((row + packer.add(record))[:-1])
                row = b""
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
    if packer.members:
        lines = "".join(json.dumps({"offset": offset, "length": length}) + "\n" for offset, length in packer.index)
        row = packer.close() + packer.open("indexes/index.txt") + packer.add(lines.encode())
        last = packer.close() + packer.end()
        yield pa.RecordBatch.from_arrays([pa.array([row[:-1], last[:-1]], pa.binary())], ["value"])


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(path)
    return system.open_input_file(path)


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name, data offset and size of every stored member, from the directory at the end of a ZIP file."""
    size = file.size()
    tail = file.read_at(min(size, _FULL16 + 22 + 20), max(0, size - _FULL16 - 42))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<10xH2L2x", tail[end : end + 22])
    if _FULL16 == count or _FULL32 in (length, start):
        [at] = struct.unpack("<8xQ4x", tail[end - 20 : end])
        count, length, start = struct.unpack("<32x3Q", file.read_at(56, at))
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        flags = struct.unpack("<4s6H3L5H2L", directory[at : at + 46])
        method, stored, real, n_name, n_extra, n_comment, offset = (flags[i] for i in (4, 8, 9, 10, 11, 12, 16))
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while extra:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                real, stored, offset = (next(wide) if value == _FULL32 else value for value in (real, stored, offset))
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        n_name, n_extra = struct.unpack("<26x2H", file.read_at(30, offset))
        members[name] = (offset + 30 + n_name + n_extra, stored)
    return members


def _read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _open(path) as file:
                offset, length = zip_members(file)["indexes/index.txt"]
                entries = [json.loads(line) for line in file.read_at(length, offset).splitlines()]
            yield pa.RecordBatch.from_pylist([{"package": path, **entry} for entry in entries])


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    for batch in batches:
        rows, size = [], 0
        for entry in batch.sort_by([("package", "ascending"), ("offset", "ascending")]).to_pylist():
            if entry["package"] != path:
                path, file = entry["package"], _open(entry["package"])
            rows.append(parse_record(file.read_at(entry["length"], entry["offset"])))
            size += entry["length"]
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record that holds an HTTP response or revisits one."""

    def headers(part: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])

    warc, rest = record.split(b"\r\n\r\n", 1)
    warc = headers(warc)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(number) if (number := warc.get(name, "")[10:-1]) else None
    response = warc["WARC-Type"] == "response"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(headers(http)["Content-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else warc["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
