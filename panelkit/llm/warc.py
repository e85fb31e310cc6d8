"""WARC archives as a Spark data source, for writing and reading.

Records are ``response`` records, which hold a page's payload behind an HTTP
header, and ``revisit`` records, which only refer to an earlier response with
the same payload. Every record is a gzip member of its own, and an extra field
of the member names its compressed length (the ``sl`` field of the WARC
standard's annex on compression). A reader therefore inflates the first block
of a record, parses the headers, and jumps to the next record when the filters
or the wanted columns don't need the payload. Archives without the field are
read too; their unwanted payloads are inflated but not kept.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save("hdfs:///crawl")
    spark.read.format("warc").load("hdfs:///crawl").where("type = 'response'")
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = "id string, type string, url string, refers_to string, digest string, payload_bytes long, payload binary"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
READ_BYTES = 1 << 20
HEAD_BYTES = 1 << 12
BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000


def sha1_base32(value: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a text's UTF-8 or of binary data, as archives name payloads."""
    digits = F.sha1(value.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def encode_record(record: dict) -> bytes:
    """One record as a gzip member. ``record`` has the fields of ``SCHEMA``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (
        record["payload_bytes"] or 0)
    block = http + (record["payload"] or b"")
    fields = {
        "WARC-Type": record["type"],
        "WARC-Record-ID": f"<{record['id']}>",
        "WARC-Target-URI": record["url"],
        "WARC-Payload-Digest": record["digest"] and f"sha1:{record['digest']}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if record["type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    # A line break inside a value would end the header early.
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    plain = head + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    length = len(GZIP_START) + 8 + len(body) + 8
    return b"".join([GZIP_START, struct.pack("<II", length, len(plain)), body,
                     struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)])


class _Bytes:
    """Reads a file ahead in large steps and forgets what was passed."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.at, self.start, self.held = 0, 0, b""

    def peek(self, count: int) -> bytes:
        """Up to ``count`` bytes from the current position on."""
        low = self.at - self.start
        if not 0 <= low <= len(self.held) - min(count, self.size - self.at):
            self.held, self.start, low = self.file.read_at(max(count, READ_BYTES), self.at), self.at, 0
        return self.held[low:low + count]


def _member_length(head: bytes) -> int | None:
    """The compressed length that the member's extra field names, if it has one."""
    if len(head) < 12 or not head[3] & 4:
        return None
    extra, at = head[12:12 + struct.unpack_from("<H", head, 10)[0]], 0
    while at + 4 <= len(extra):
        size = struct.unpack_from("<H", extra, at + 2)[0]
        if extra[at:at + 2] == b"sl" and size == 8:
            return struct.unpack_from("<I", extra, at + 4)[0] or None
        at += 4 + size
    return None


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _to_row(warc: dict[str, str], http: dict[str, str], payload: bytes | None) -> dict:
    digest = warc.get("warc-payload-digest")
    size = http.get("content-length", "")
    return {
        "id": warc.get("warc-record-id", "").strip("<>") or None,
        "type": warc.get("warc-type"),
        "url": warc.get("warc-target-uri"),
        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "digest": digest and digest.rpartition(":")[2],
        "payload_bytes": int(size) if size.isdigit() else None,
        "payload": payload,
    }


def read_records(file: pa.NativeFile, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Rows of one archive whose header fields have the ``wanted`` values."""
    source = _Bytes(file)
    while source.at < source.size:
        start, length = source.at, _member_length(source.peek(256))
        unpacker, text = zlib.decompressobj(31), b""

        def more(count: int) -> bytes:
            """Inflates up to ``count`` further bytes; nothing at the record's end."""
            out = b""
            while not out and not unpacker.eof:
                packed = unpacker.unconsumed_tail or source.peek(HEAD_BYTES if count == HEAD_BYTES else READ_BYTES)
                fresh = not unpacker.unconsumed_tail
                if not packed:
                    raise EOFError("the archive ends inside a record")
                out = unpacker.decompress(packed, count)
                if fresh:
                    source.at += len(packed)
            return out

        while text.count(b"\r\n\r\n") < 2 and (part := more(HEAD_BYTES)):
            text += part
        head, _, rest = text.partition(b"\r\n\r\n")
        warc = _fields(head)
        is_http = warc.get("content-type", "").startswith("application/http")
        http, _, body = rest.partition(b"\r\n\r\n") if is_http else (b"", b"", rest)
        row = _to_row(warc, _fields(http), None)
        good = all(row[name] in values for name, values in wanted.items())
        has_payload = row["type"] != "revisit"
        if good and with_payload and has_payload:
            parts = [body]
            while part := more(READ_BYTES):
                parts.append(part)
            size = int(warc["content-length"]) - (len(http) + 4 if is_http else 0)
            row["payload"] = b"".join(parts)[:size]
        if length:
            source.at = start + length
        else:
            while more(READ_BYTES):
                pass
            source.at -= len(unpacker.unused_data)
        if good:
            yield row


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition for each archive file; header filters are checked here."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.fieldNames()
        self.schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(
            f.dataType.typeName(), pa.string())) for f in schema])
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name is None or name == "payload":
                yield f
            else:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & (values - {None})

    def partitions(self) -> list[ArchiveFile]:
        files, top = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(top))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with files.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in self.columns):
                rows.append(row)
                held += len(row["payload"] or b"")
                if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema=self.schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=self.schema)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own under ``_pending``; the job's commit
    moves the files of the successful tasks, so readers never see a lost
    task's half-written archive."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, top = fs.FileSystem.from_uri(self.path)
        name = posixpath.join(top, "_pending", f"{uuid.uuid4().hex}.warc.gz")
        files.create_dir(posixpath.dirname(name), recursive=True)
        with files.open_output_stream(name, compression=None, buffer_size=READ_BYTES) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(encode_record({k: c[i].as_py() for k, c in zip(batch.schema.names, batch.columns)}))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, top = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                files.move(message.path, posixpath.join(top, posixpath.basename(message.path)))

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                files.delete_file(message.path)


class WarcSource(DataSource):
    """Format ``warc``: a folder of ``.warc.gz`` files, named by a URI or an absolute path.

    Give the reader a schema without ``payload`` to leave all payloads packed.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder: use mode('append')")
        return WarcWriter(self.options["path"])


def write_archives(records: DataFrame, path: str) -> None:
    """Adds records with the columns of ``SCHEMA`` to the archives in ``path``."""
    records.sparkSession.dataSource.register(WarcSource)
    columns = [part.split()[0] for part in SCHEMA.split(", ")]
    records.select(*columns).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records in ``path``; without ``payloads`` only headers are inflated."""
    spark.dataSource.register(WarcSource)
    spark.conf.set(PUSHDOWN, "true")
    schema = SCHEMA if payloads else SCHEMA.removesuffix(", payload binary")
    return spark.read.format("warc").schema(schema).load(path)
