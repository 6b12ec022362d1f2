"""WARC archives as a Spark data source, and a writer that stores equal payloads once.

Files are gzip streams. The writer gives each record's headers a gzip member of
their own and names the size of the member that holds the block, so a reader
parses the headers first and seeks past the payloads it does not need. Records
that share one member with their block, as other tools write them, are read too.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_length bigint, payload binary"
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "payload_length": "x-payload-length",
}
BLOCK_SIZE = "x-block-member-size"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1_000_000_000
PLAN_BYTES = 32_000_000
SHORTEST_SHARED = 100


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as two gzip members: the headers, then the block and its closing lines."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    body = packer.compress(block + b"\r\n\r\n") + packer.flush()
    named = fields | {"Content-Length": str(len(block)), "X-Block-Member-Size": str(len(body))}
    lines = ["WARC/1.1", *[f"{name}: {_one_line(value)}" for name, value in named.items() if value is not None], "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode()) + packer.flush() + body


def _one_line(value: str) -> str:
    """Control characters and spaces of a header value, percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


def _member(stream, at: int, size: int) -> tuple[bytes, int]:
    """The gzip member that starts at ``at``, and where the next one starts."""
    stream.seek(at)
    reader, out = zlib.decompressobj(31), []
    while not reader.eof:
        data = stream.read(size)
        if not data:
            raise ValueError(f"the archive ends inside the gzip member at {at}")
        at += len(data)
        out.append(reader.decompress(data))
        size = 1 << 16
    return b"".join(out), at - len(reader.unused_data)


def records(stream, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of each record whose headers pass ``wanted``.

    Blocks of other records, or all without ``with_payload``, stay packed where
    they have a member of their own.
    """
    at, end = 0, stream.size()
    while at < end:
        data, at = _member(stream, at, 1024)
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = {}
        for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers[name.strip().lower()] = value.strip()
        takes, packed = wanted(headers), headers.get(BLOCK_SIZE)
        if packed is not None:
            if takes and with_payload:
                rest, _ = _member(stream, at, int(packed))
            at += int(packed)
        if takes:
            yield headers, _payload(headers, rest[: int(headers.get("content-length", 0))]) if with_payload else None


def _payload(headers: dict[str, str], block: bytes) -> bytes:
    """The block, less the HTTP headers before it if there are any."""
    return block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block


class FilesPart(InputPartition):
    """Files that one task reads."""

    def __init__(self, files: list[str]):
        super().__init__(files)


class WarcReader(DataSourceReader):
    """Plans files by size and tests header filters before any payload is unpacked."""

    def __init__(self, schema: StructType, folder: str, manifest: str | None = None):
        self.names = schema.fieldNames()
        self.arrow = pa.schema([(f.name, {"bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string())) for f in schema])
        self.folder, self.manifest = folder, manifest
        self.tests: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for own in filters:
            column = own.attribute[0] if hasattr(own, "attribute") else ""
            if column not in HEADERS or column == "payload_length":
                yield own
            elif isinstance(own, EqualTo):
                self.tests.append((HEADERS[column], frozenset([own.value])))
            elif isinstance(own, In):
                self.tests.append((HEADERS[column], frozenset(own.value)))
            elif isinstance(own, IsNotNull):
                self.tests.append((HEADERS[column], None))
            else:
                yield own

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        files = sorted((own.path, own.size) for own in found if own.is_file and own.path.endswith((".warc.gz", ".warc")))
        if self.manifest:
            store, listed = fs.FileSystem.from_uri(self.manifest)
            named = {f"{root}/{name}" for name in pq.read_table(listed, columns=["file"], filesystem=store)["file"].to_pylist()}
            files = [own for own in files if own[0] in named]
            if len(files) < len(named):
                raise ValueError(f"{len(named) - len(files)} archives that the manifest names are missing in {self.folder}")
        parts, held = [[]], 0
        for path, size in files:
            if parts[-1] and held + size > PLAN_BYTES:
                parts.append([])
                held = 0
            parts[-1].append(path)
            held += size
        return [FilesPart(own) for own in parts]

    def read(self, partition: FilesPart) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        wanted = lambda headers: all(name in headers and (values is None or headers[name] in values) for name, values in self.tests)
        rows, held = [], 0
        for path in partition.value:
            with store.open_input_file(path) as stream:
                for headers, payload in records(stream, wanted, "payload" in self.names):
                    row = {name: headers.get(header) for name, header in HEADERS.items()}
                    row |= {"payload": payload, "payload_length": int(row["payload_length"]) if row["payload_length"] else None}
                    rows.append({name: row[name] for name in self.names})
                    held += 200 + len(payload or b"")
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, self.arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.arrow)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema without ``payload`` unpacks none.

    With the option ``manifest``, only the files that this Parquet table names are read.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"], self.options.get("manifest"))


def read_warc(spark: SparkSession, folder: str, payload: bool = True, manifest: str | None = None) -> DataFrame:
    """The records of all archives below ``folder``, with or without their payloads.

    With ``manifest``, only those of the archives that it names.
    Filters on header columns are tested before a payload is unpacked. For that
    the session's ``spark.sql.python.filterPushdown.enabled`` is switched on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    source = spark.read.format("warc")
    if manifest:
        source = source.option("manifest", manifest)
    return (source if payload else source.schema(SCHEMA.removesuffix(", payload binary"))).load(folder)


def read_written(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``write_warc`` wrote below ``folder``, without what failed or repeated tasks left there."""
    return read_warc(spark, f"{folder}/archives", payload, f"{folder}/manifest")


def find_revisits(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Pages whose payload an earlier key has too: ``id``, ``refers_to``.

    Payloads below SHORTEST_SHARED bytes are never shared.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    told = pages.where(F.octet_length(text) >= SHORTEST_SHARED).select(F.col(key).alias("id"), F.sha2(text.cast("binary"), 256).alias("digest"))
    shared = told.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return told.join(shared, "digest").where(F.col("id") != F.col("refers_to")).select("id", "refers_to")


def write_warc(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page below ``folder``; equal payloads of some length only once.

    The page with the smallest key is the response, the others are revisits that
    refer to it. A null html is an empty payload; a null url leaves its header
    out. Keys are unique. A repeated task writes under a new name, and
    ``folder``/manifest names the files of the tasks that succeeded; the others
    stay, and ``read_written`` passes over them.
    """
    files = f"{folder}/archives"

    def run(batches):
        store, root = fs.FileSystem.from_uri(files)
        name, written = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}", []
        stream, size = None, 0
        for batch in batches:
            for page in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if stream is None or size > FILE_BYTES:
                    if stream:
                        stream.close()
                    written.append(f"{name}-{len(written):04d}.warc.gz")
                    store.create_dir(f"{root}", recursive=True)
                    stream, size = store.open_output_stream(f"{root}/{written[-1]}", compression=None), 0
                data = page_record(*page, date)
                size += len(data)
                stream.write(data)
        if stream:
            stream.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(written, pa.string())})

    revisits = find_revisits(pages, key, html)
    whole = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    told = whole.join(revisits, "id", "left").select("id", "url", "payload", F.sha2("payload", 256), "refers_to")
    told.mapInArrow(run, "file string").write.parquet(f"{folder}/manifest")


def page_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit without."""
    named = lambda own: None if own is None else f"<urn:page:{own}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": named(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": named(refers_to),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(fields, http + payload if refers_to is None else http)


def page_of(record_id: str) -> F.Column:
    """The key of the page that a record id names."""
    return F.regexp_extract(record_id, "<urn:page:(-?\\d+)>", 1).try_cast("bigint")
