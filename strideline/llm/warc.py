"""Spark data source for gzipped WARC archives.

Each record is a gzip member of its own. Members written here also state their length in
the gzip header, so a reader can pass over a record after its headers, without
decompressing the payload; other tools read the files as usual. Filters on the record
type and on header columns are applied to the headers alone.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    WriterCommitMessage,
)

# Column and WARC header of each record.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
PARTITION_BYTES = 128 << 20

_START = struct.Struct("<4sIBBH")  # gzip header with an extra field
_LENGTH = struct.Struct("<2sHQ")  # of the whole member, in the extra field
_TAG = b"ml"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = _START.size + _LENGTH.size + len(body) + 8
    start = _START.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, _LENGTH.size) + _LENGTH.pack(_TAG, 8, size)
    return start + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """A record of an HTTP response; a revisit keeps the HTTP headers and leaves the payload out."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if row["record_type"] == "revisit" else payload)
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    for name, header in HEADERS.items():
        if row[name] is not None:
            value = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row[name])
            lines.append(f"{header}: {value}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _has_http(headers: dict[str, str]) -> bool:
    """Whether the block begins with HTTP headers; those of conversions, resources and metadata don't."""
    kind = headers.get("content-type")
    if kind is None:
        return headers["warc-type"] in ("request", "response", "revisit")
    return kind.lower().startswith("application/http")


def _records(file: BinaryIO, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the records whose headers are ``wanted``."""
    at = 0
    while True:
        file.seek(at)
        data = file.read(4096)
        if not data:
            return
        length = None
        if data[:4] == b"\x1f\x8b\x08\x04" and data[12:14] == _TAG:
            length = _LENGTH.unpack_from(data, _START.size)[2]
        unpacker = zlib.decompressobj(31)
        read, text = len(data), unpacker.decompress(data)
        while b"\r\n\r\n" not in text and not unpacker.eof and (data := file.read(4096)):
            read, text = read + len(data), text + unpacker.decompress(data)
        head, _, rest = text.partition(b"\r\n\r\n")
        headers = _headers(head)
        keep = wanted(headers)
        if keep or length is None:  # without a stated length, only decoding finds the member's end
            parts = [rest]
            while not unpacker.eof and (data := file.read(1 << 16)):
                read += len(data)
                parts.append(unpacker.decompress(data))
            if not unpacker.eof:
                raise ValueError(f"the archive ends inside the record at byte {at}")
            length = read - len(unpacker.unused_data)
            if keep:
                yield headers, b"".join(parts)[: int(headers.get("content-length", 0))]
        at += length


@dataclass
class _Files(InputPartition):
    names: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(None)


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, (EqualTo, In, IsNull, IsNotNull)):
                values = test.value if isinstance(test, In) else (getattr(test, "value", None),)
                self.tests.append((HEADERS[column].lower(), type(test).__name__, tuple(values)))
            else:
                yield test

    def _wanted(self, headers: dict[str, str]) -> bool:
        for header, test, values in self.tests:
            value = headers.get(header)
            if test == "IsNull" and value is not None or test != "IsNull" and value is None:
                return False
            if test in ("EqualTo", "In") and value not in values:
                return False
        return "warc-type" in headers

    def partitions(self) -> list[InputPartition]:
        """Files in groups of about ``PARTITION_BYTES``; where commits are listed, only their files."""
        system, folder = FileSystem.from_uri(self.path)
        files = {file.base_name: file for file in system.get_file_info(FileSelector(folder))}
        commits = [file for name, file in files.items() if name.startswith("_committed-")]
        names = [name for name in files if name.endswith(".warc.gz")]
        if commits:
            names = []
            for commit in commits:
                with system.open_input_file(commit.path) as file:
                    names += json.loads(file.read())
        groups, held = [_Files()], 0
        for name in sorted(names):
            if held and held + files[name].size > PARTITION_BYTES:
                groups.append(_Files())
                held = 0
            groups[-1].names.append(files[name].path)
            held += files[name].size
        return groups

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, _ = FileSystem.from_uri(self.path)
        for name in partition.names:
            with system.open_input_file(name) as file:
                for headers, block in _records(file, self._wanted):
                    http, payload = b"", block
                    if _has_http(headers):
                        http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(_headers(http).get("content-length", len(payload)))
                    values = [headers.get(header.lower()) for header in HEADERS.values()]
                    yield (*values, size, None if headers["warc-type"] == "revisit" else payload)


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Writes a file per task. Only files of committed tasks are listed, so repeated tasks do no harm."""

    def __init__(self, path: str, date: str) -> None:
        self.path, self.date = path, date

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        system, folder = FileSystem.from_uri(self.path)
        system.create_dir(folder)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            file = file or system.open_output_stream(f"{folder}/{name}", compression=None)
            file.write(_member(_record(row.asDict(), self.date)))
        if file:
            file.close()
        return _Written([name] if file else [])

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = FileSystem.from_uri(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/_committed-{uuid.uuid4().hex}") as file:
            file.write(json.dumps([name for message in messages if message for name in message.names]).encode())


class WarcDataSource(DataSource):
    """Format ``warc``: the folder in ``path``, as a URI; ``date`` is the records' date when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filters passed on to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """A WARC record for each page (``page_id``, ``url``, ``html``; NULL html is an empty payload).

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest page_id
    is a response and the others revisit it. Smaller payloads, pages that share the
    smallest page_id, and equal pages of which none has a page_id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    size = F.octet_length("payload").cast("long")
    first = pages.where(size >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = pages.join(first.where("n > 1"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        size.alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_number(record_id: str):
    """The page_id in a record id that ``page_records`` gave."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
