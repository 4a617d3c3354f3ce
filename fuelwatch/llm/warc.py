"""Web archives (WARC): one gzip member for each record, read in parallel from any byte on.

`write_archive` stores pages; pages with a payload that another one has too
become short records that refer to it. `read_archive` reads archives of any
size: each task takes a range of bytes, looks for the first gzip member in it
that decodes to a record, and reads all records that start inside its range.
Both use the data source `warc`, whose files appear only when all tasks of a
write have ended, so a task that is run again leaves no second copy.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from fuelwatch.llm.columns import broadcast_if_small

SUFFIX = ".warc.gz"
MAGIC = b"\x1f\x8b\x08"
PIECE = 1 << 14
RANGE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
COMPRESSION = 6
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

WRITTEN = "page_id string, url string, payload binary, refers_to string, refers_to_url string"
READ = ("file string, record_start bigint, record_id string, record_type string, url string, date string, "
        "refers_to string, payload_digest string, payload_bytes bigint, payload binary")
READ_SCHEMA = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                         for name, kind in map(str.split, READ.split(", "))])


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_lines(first: str, fields: dict[str, object]) -> bytes:
    """A header with its closing empty line; fields without a value are left out."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode()


def as_uri(text: str | None) -> str | None:
    """Text that fits on a header line: white space and control characters are percent-encoded."""
    return text and "".join(quote(c) if c.isspace() or not c.isprintable() else c for c in text)


def record_uri(page_id: str | None) -> str:
    return f"<{ID_PREFIX}{quote(page_id, safe='')}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def page_record(page: dict, date: str) -> bytes:
    """The gzip member of one page: a response with its payload, or a revisit of another record."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    block = header_lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if not revisit:
        block += payload
    head = header_lines("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": as_uri(page["url"]),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": record_uri(page["refers_to"]) if revisit else None,
        "WARC-Refers-To-Target-URI": as_uri(page["refers_to_url"]) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    encoder = zlib.compressobj(COMPRESSION, wbits=31)
    return encoder.compress(head + block + b"\r\n\r\n") + encoder.flush()


def header_fields(head: bytes) -> dict[str, str]:
    """The fields below a header's first line, by name in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(file: io.BufferedReader, start: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record whose gzip member starts there.

    Raises ValueError or zlib.error if none does.
    """
    file.seek(start)
    decoder, data = zlib.decompressobj(31), bytearray()
    while not decoder.eof:
        piece = file.read(PIECE)
        data += decoder.decompress(piece)
        if not piece or (len(data) >= 5 and not data.startswith(b"WARC/")):
            raise ValueError("no record")
    head, _, rest = bytes(data).partition(b"\r\n\r\n")
    fields = header_fields(head)
    if "warc-type" not in fields or len(rest) != int(fields.get("content-length", -1)) + 4:
        raise ValueError("no single record")
    return fields, rest[:-4], file.tell() - len(decoder.unused_data)


def first_record(file: io.BufferedReader, start: int, end: int) -> int:
    """The first place in the range at which a record starts, or its end."""
    while start < end:
        file.seek(start)
        window = file.read(min(RANGE_BYTES >> 6, end - start) + len(MAGIC) - 1)
        at = window.find(MAGIC)
        if at < 0:
            start += max(len(window) - len(MAGIC) + 1, 1)
            continue
        try:
            read_record(file, start + at)
            return start + at
        except (ValueError, zlib.error):
            start += at + 1
    return end


def range_records(file: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and block of every record that starts in the range."""
    start = first_record(file, start, end)
    while start < end:
        try:
            fields, block, after = read_record(file, start)
        except (ValueError, zlib.error) as error:
            raise ValueError(f"the archive is damaged at byte {start}") from error
        yield start, fields, block
        start = after


def record_row(file: str, start: int, fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    """A record as a row of `READ`."""
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(header_fields(head).get("content-length", len(payload)))
    whole = fields["warc-type"] != "revisit"
    digest = payload_digest(payload) if whole else fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return (file, start, bare("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-date"), bare("warc-refers-to"), digest, len(payload) if whole else size,
            payload if whole and with_payload else None)


@dataclass
class ByteRange(InputPartition):
    """Part of an archive."""

    file: str
    start: int
    end: int


@dataclass
class WrittenFile(WriterCommitMessage):
    """The archive that a task has written, if it had rows."""

    name: str | None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.with_payload = options.get("payload", "true").lower() == "true"

    def partitions(self) -> list[ByteRange]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
                 if f.path.endswith(SUFFIX)]
        return [ByteRange(f.path, start, min(start + self.range_bytes, f.size))
                for f in files for start in range(0, f.size, self.range_bytes)] or [ByteRange("", 0, 0)]

    def read(self, part: ByteRange) -> Iterator[pa.RecordBatch]:
        if not part.file:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(part.file), 1 << 20) as file:
            for start, fields, block in range_records(file, part.start, part.end):
                rows.append(record_row(part.file, start, fields, block, self.with_payload))
                size += len(block) * self.with_payload + 500
                if size > BATCH_BYTES:
                    yield as_batch(rows)
                    rows, size = [], 0
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), READ_SCHEMA)],
                           schema=READ_SCHEMA)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options["date"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = fs.FileSystem.from_uri(self.path)
        name, out = f"{uuid.uuid4().hex}{SUFFIX}", None
        for batch in iterator:
            for row in range(batch.num_rows):
                if out is None:
                    store.create_dir(folder)
                    out = store.open_output_stream(f"{folder}/{name}.part", compression=None, buffer_size=1 << 20)
                out.write(page_record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, self.date))
        if out is not None:
            out.close()
        return WrittenFile(name if out is not None else None)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (m.name for m in messages if m and m.name):
            store.move(f"{folder}/{name}.part", f"{folder}/{name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (m.name for m in messages if m and m.name):
            store.delete_file(f"{folder}/{name}.part")


class WarcDataSource(DataSource):
    """The format `warc`; its path is one that pyarrow can open on every machine."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  date: dt.datetime | None = None, least_bytes: int = 0) -> None:
    """Add one record for each page to the archives in the folder `path`.

    The payload is `html` in UTF-8, or as it is if binary; null is empty. Of pages
    with equal payloads of at least `least_bytes`, the one with the greatest id
    is a response, and the others are revisits of it. Rows that repeat this id
    are responses too; a null id is smaller than all others. `date` is when the pages were
    fetched, now by default.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("content"))
    kept = (rows.where(F.octet_length("payload") >= least_bytes)
            .groupBy("content").agg(F.max(F.struct("id", "url")).alias("kept"), F.count("*").alias("n"))
            .where("n > 1 and kept.id is not null").select("content", "kept"))
    # Only contents found more than once are here, so this table is small, or else adaptive execution splits hot ones.
    kept = broadcast_if_small(kept, F.lit(100) + F.coalesce(F.octet_length("kept.url"), F.lit(0)))
    later = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept.id"))
    spark.dataSource.register(WarcDataSource)
    moment = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.join(kept, "content", "left")
     .select(F.col("id").cast("string").alias("page_id"), "url", "payload",
             F.when(later, F.col("kept.id")).cast("string").alias("refers_to"),
             F.when(later, F.col("kept.url")).alias("refers_to_url"))
     .write.format("warc").option("date", moment).mode("append").save(path))


def read_archive(spark: SparkSession, path: str, payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives (`*.warc.gz`) below the folder `path`, with the columns of `READ`.

    Each record must be a gzip member of its own. `payload_bytes` and
    `payload_digest` tell about the full payload, for revisits as their record
    states them; `payload` is null there, and everywhere if not asked for. A
    damaged archive raises an error. An archive stored within a record that gzip
    could not make smaller may be taken for records if a range begins inside it.
    """
    spark.dataSource.register(WarcDataSource)
    return (spark.read.format("warc").option("payload", str(payload).lower())
            .option("rangeBytes", range_bytes).load(path))
