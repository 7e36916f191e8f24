"""WARC archives: a Spark data source that reads their records and writes them.

Reading plans one partition per archive file. Of each record the headers are parsed first;
conditions on ``record_type`` and the other header columns reach the reader, which jumps over the
blocks of records that they rule out. With the option ``payload=false`` it jumps over all blocks.
Plain archives and ones with compressed records are read. Files live in any store that Arrow opens.

Writing compresses every record on its own and notes its length in the compressed header, so that
a reader can jump over it. A task writes files of a bounded size under hidden names, and they get
their final names once all tasks are done: a lost executor's attempts leave no records behind.

``page_records`` turns pages into records. Of the pages with equal payloads, the one with the
smallest id is a response, and the others are revisits that refer to it and hold no payload. Pages
without an id revisit one that has an id, or are responses if there is none. A null payload counts
as empty. Rows that repeat the smallest id are all responses. No pages give no files.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import posixpath
import struct
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.llm.storage import stored
from formline.session import run_dir

# Workers get this module's code with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that are headers of a record, with the header's name.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HEADERS] + [T.StructField("payload", T.BinaryType())])

#: A compressed record begins with a gzip header whose extra field "sl" holds the record's compressed length.
MEMBER = "<4sIBBH2sHI"
MAGIC = b"\x1f\x8b\x08\x04"
LENGTH_FIELD = b"sl\x04\x00"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK = b"\r\n\r\n"
READ_AT_ONCE = 1 << 12


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# ---------------------------------------------------------------- single records


def compressed(record: bytes) -> bytes:
    """The record as a gzip member whose header tells the member's length."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return struct.pack(MEMBER, MAGIC, 0, 0, 255, 8, b"sl", 4, struct.calcsize(MEMBER) + len(body)) + body


def tells_length(start: bytes) -> bool:
    return start[:4] == MAGIC and start[12:16] == LENGTH_FIELD


def record_bytes(headers: dict[str, str | None], block: bytes, content: str = "application/http;msgtype=response") -> bytes:
    """A record in the archive's format; line breaks in header values are escaped."""
    clean = lambda value: value.replace("\r", "%0D").replace("\n", "%0A")
    lines = [f"{name}: {clean(value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Type: {content}", f"Content-Length: {len(block)}"]).encode() + BLANK + block + BLANK


def file_record() -> bytes:
    """The first record of a file, which describes the file itself."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Type": "warcinfo", "WARC-Date": now}
    return record_bytes(headers, b"format: WARC File Format 1.1\r\n", "application/warc-fields")


def parsed_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def payload_of(headers: dict[str, str], block: bytes) -> bytes | None:
    """The block without the HTTP head that precedes a payload; a revisit has no payload."""
    if headers.get("warc-type") == "revisit":
        return None
    return block.partition(BLANK)[2] if headers.get("content-type", "").startswith("application/http") else block


Wanted = Callable[[dict[str, str]], bool]
Found = Iterator[tuple[dict[str, str], bytes | None]]


def records_in_turn(file, wanted: Wanted, payload: bool) -> Found:
    """Records of a plain stream, or of a compressed one whose records don't tell their length."""
    while line := file.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        headers = parsed_headers(b"".join(head))
        length = int(headers["content-length"])
        if payload and wanted(headers):
            yield headers, payload_of(headers, file.read(length))
            continue
        file.seek(length, 1)
        if wanted(headers):
            yield headers, None


def records_by_length(file, wanted: Wanted, payload: bool) -> Found:
    """Records compressed one by one that tell their length: only wanted ones are inflated beyond their headers."""
    at = 0
    while start := file.read(READ_AT_ONCE):
        if not tells_length(start):
            raise ValueError(f"no record begins at byte {at}")
        size = struct.unpack_from(MEMBER, start)[-1]
        inflate = zlib.decompressobj(31)
        text, read = inflate.decompress(start[:size]), min(size, len(start))
        while BLANK not in text and (more := file.read(min(READ_AT_ONCE, size - read))):
            text, read = text + inflate.decompress(more), read + len(more)
        head, _, block = text.partition(BLANK)
        headers = parsed_headers(head)
        if wanted(headers):
            if payload:
                block = (block + inflate.decompress(file.read(size - read)))[: int(headers["content-length"])]
            yield headers, payload_of(headers, block) if payload else None
        at += size
        file.seek(at)


def records(file, wanted: Wanted = lambda headers: True, payload: bool = True) -> Found:
    """Headers and payload of the wanted records of an open archive."""
    start = file.read(struct.calcsize(MEMBER))
    file.seek(0)
    if tells_length(start):
        return records_by_length(file, wanted, payload)
    return records_in_turn(gzip.GzipFile(fileobj=file) if start[:2] == MAGIC[:2] else file, wanted, payload)


# ---------------------------------------------------------------- the data source


#: How the conditions that reach the reader are checked; a missing header fulfils none but the last.
CHECKS = {
    ds.EqualTo: lambda value, f: value is not None and value == f.value,
    ds.In: lambda value, f: value is not None and value in f.value,
    ds.StringStartsWith: lambda value, f: value is not None and value.startswith(f.value),
    ds.StringEndsWith: lambda value, f: value is not None and value.endswith(f.value),
    ds.StringContains: lambda value, f: value is not None and f.value in value,
    ds.IsNotNull: lambda value, f: value is not None,
    ds.IsNull: lambda value, f: value is None,
}


class ArchiveReader(ds.DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.conditions = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if type(f) in CHECKS and f.attribute[0] in HEADERS:
                self.conditions.append(f)
            else:
                yield f

    def partitions(self):
        store, path = opened(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        names = sorted(f.path for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and not f.base_name.startswith(("_", ".")))
        return [ds.InputPartition(name) for name in names] or [ds.InputPartition(None)]

    def wanted(self, headers: dict[str, str]) -> bool:
        return all(CHECKS[type(f)](headers.get(HEADERS[f.attribute[0]].lower()), f) for f in self.conditions)

    def read(self, partition):
        if partition.value is None:
            return
        store, _ = opened(self.path)
        with store.open_input_file(partition.value) as source:
            file = io.BufferedReader(source, 1 << 20)
            for headers, payload in records(file, self.wanted, self.payload):
                yield (*[headers.get(name.lower()) for name in HEADERS.values()], payload)


@dataclass
class Written(ds.WriterCommitMessage):
    names: list[str]


class ArchiveWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, max_bytes: int):
        self.path, self.max_bytes = path, max_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = opened(self.path)
        names, out = [], None
        try:
            for batch in iterator:
                columns = [batch.column(batch.schema.get_field_index(c)) for c in SCHEMA.fieldNames()]
                for row in range(batch.num_rows):
                    *values, payload = (c[row].as_py() for c in columns)
                    if out is None or out.tell() >= self.max_bytes:
                        if out:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(posixpath.join(folder, f"_{names[-1]}"), compression=None)
                        out.write(compressed(file_record()))
                    block = b"" if payload is None else HTTP_HEAD % len(payload) + payload
                    out.write(compressed(record_bytes(dict(zip(HEADERS.values(), values)), block)))
        finally:
            if out:
                out.close()
        return Written(names)

    def commit(self, messages):
        store, folder = opened(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(posixpath.join(folder, f"_{name}"), posixpath.join(folder, name))

    def abort(self, messages):
        """Files without a final name stay hidden; readers pass over them."""


class ArchiveSource(ds.DataSource):
    """Options: ``path``, ``payload`` (false leaves payloads unread), ``max_bytes`` after which a file is closed."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only appended to; choose a new folder instead")
        store, folder = opened(self.options["path"])
        store.create_dir(folder, recursive=True)
        return ArchiveWriter(self.options["path"], int(self.options.get("max_bytes", 1 << 30)))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in ``path``, a file or folder; the session's filter pushdown to Python sources is switched on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def write_archives(records: DataFrame, path: str, max_bytes: int = 1 << 30) -> None:
    """Append ``records``, which has the columns of ``SCHEMA``, to the folder ``path`` as new files."""
    records.sparkSession.dataSource.register(ArchiveSource)
    records.select(SCHEMA.fieldNames()).write.format("warc").mode("append").option("max_bytes", max_bytes).save(path)


# ---------------------------------------------------------------- pages as records


def base32(digits: Column) -> Column:
    """40 hexadecimal digits in base 32: eight letters for every ten digits."""
    part = lambda i: F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record for each row of ``pages`` (page_id, url, html); payloads under ``min_bytes`` bytes are stored with every page."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    same = {"digest": F.sha1(payload), "check": F.xxhash64(payload), "size": F.length(payload)}
    named = [c.alias(name) for name, c in same.items()]
    # Only payloads that occur more than once are listed: pages are joined to a short table, and Spark splits the join where one payload is on very many pages.
    first = pages.select("page_id", *named).groupBy(*same).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where((F.col("n") > 1) & (F.col("size") >= min_bytes)).drop("n"), "repeated-payloads")
    held = pages.select("page_id", "url", payload.alias("payload"), *named).join(first, list(same), "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return held.select(
        page_urn(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("record_date"),
        F.concat(F.lit("sha1:"), base32(F.col("digest"))).alias("payload_digest"),
        F.when(again, page_urn(F.col("first"))).alias("refers_to"),
        F.col("size").cast("string").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """What archives hold of each page; ``intact`` tells whether a response's payload still has its digest."""
    page = lambda urn: F.regexp_extract(urn, "<urn:page:(.+)>", 1).try_cast("long")
    digest = F.regexp_replace("payload_digest", "^sha1:", "")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), F.col("payload_length").cast("long")).cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        (base32(F.sha1("payload")) == digest).alias("intact"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages table written as archives and read back."""
    path = run_dir(spark, "archives")
    write_archives(page_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    return archived_pages(read_archives(spark, path))
