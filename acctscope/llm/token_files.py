"""Token ids in binary files: fixed-width bit packing with random access.

Each id takes the fewest bits that hold the whole vocabulary. A file is

    magic "TOKPACK1"
    blocks: BLOCK ids each, packed little-endian from the lowest bit
    index: per document its key (int64) and first id in the file (uint64)
    block offsets (uint64 each)
    footer (FOOTER): documents, ids, blocks, bits per id

so any range of ids is read by unpacking only the blocks that hold it.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.llm.units import file_encoder, vocabulary_size

MAGIC = b"TOKPACK1"
BLOCK = 8192
FOOTER = struct.Struct("<QQQQ")
READ_IDS = 4_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits in ``bits`` bits each; eight ids fill ``bits`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    lanes = np.ascontiguousarray(groups.T)
    out = np.zeros((bits, len(groups)), np.uint8)
    for n in range(8):
        byte, shift = divmod(n * bits, 8)
        value = lanes[n] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return np.ascontiguousarray(out.T).tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` made."""
    rows = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(-1, bits).T)
    lanes = np.zeros((8, rows.shape[1]), np.uint64)
    for n in range(8):
        byte, shift = divmod(n * bits, 8)
        for k in range(-(-(shift + bits) // 8)):
            lanes[n] |= rows[byte + k].astype(np.uint64) << np.uint64(8 * k)
        lanes[n] = (lanes[n] >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return lanes.T.astype("<u4").ravel()[:count]


class TokenFileWriter:
    """Writes one file; ids are packed block by block as they come."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.keys: list[int] = []
        self.starts: list[int] = []
        self.offsets: list[int] = []
        self.count, self.rest = 0, np.zeros(0, "<u4")
        stream.write(MAGIC)
        self.position = len(MAGIC)

    def add(self, keys: list[int], ids: list[np.ndarray]) -> None:
        for key, own in zip(keys, ids, strict=True):
            self.keys.append(key)
            self.starts.append(self.count)
            self.count += len(own)
        waiting = np.concatenate([self.rest, *ids])
        whole = len(waiting) // BLOCK * BLOCK
        self._write(waiting[:whole])
        self.rest = waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        size = BLOCK // 8 * self.bits
        self.offsets.extend(range(self.position, self.position + len(packed), size))
        self.stream.write(packed)
        self.position += len(packed)

    def close(self) -> None:
        self._write(self.rest)
        for values, kind in ((self.keys, "<i8"), (self.starts, "<u8"), (self.offsets, "<u8")):
            self.stream.write(np.array(values, kind).tobytes())
        self.stream.write(FOOTER.pack(len(self.keys), self.count, len(self.offsets), self.bits))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        stream.seek(size - FOOTER.size)
        documents, self.count, blocks, self.bits = FOOTER.unpack(stream.read(FOOTER.size))
        stream.seek(size - FOOTER.size - 8 * (2 * documents + blocks))
        self.keys = np.frombuffer(stream.read(8 * documents), "<i8")
        self.starts = np.append(np.frombuffer(stream.read(8 * documents), "<u8").astype(np.int64), self.count)
        self.offsets = np.frombuffer(stream.read(8 * blocks), "<u8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over the whole file."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        held = min(self.count, (last + 1) * BLOCK) - first * BLOCK
        self.stream.seek(int(self.offsets[first]))
        packed = self.stream.read(-(-held // 8) * self.bits)
        return unpack(packed, self.bits, held)[start - first * BLOCK : stop - first * BLOCK]

    def document(self, n: int) -> np.ndarray:
        """The ids of the file's n-th document."""
        return self.ids(int(self.starts[n]), int(self.starts[n + 1]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending key order below ``folder``.

    ``end_id`` follows each document; a null text is an empty document, and
    repeated keys stay separate documents. ``key`` is an integer without nulls.
    Rows are range-partitioned by key, one file per range. Each task writes under
    a name of its own, and the manifest names the files of the tasks that
    succeeded, so a repeated task does no harm. Returns the manifest: ``file``,
    ``part``, ``documents``, ``ids``.
    """
    spark = docs.sparkSession
    bits = max(1, (max(vocabulary_size(tokenizer), end_id + 1) - 1).bit_length())
    files = f"{folder}/ids"

    def run(batches):
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(files)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tok"
        end = np.array([end_id], "<u4")
        with store.open_output_stream(f"{root}/{name}") as stream:
            writer = TokenFileWriter(stream, bits)

            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                found = file_encoder(tokenizer).encode(texts_of(batch.column(1)))
                writer.add(batch.column(0).to_pylist(), [np.append(np.frombuffer(ids, "<u4"), end) for ids in found])
                return batch

            for _ in in_pieces(batches, text, work):
                pass
            writer.close()
        told = [pa.array([name]), pa.array([part], pa.int32()), pa.array([len(writer.keys)]), pa.array([writer.count])]
        yield pa.RecordBatch.from_arrays(told, names=["file", "part", "documents", "ids"])

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(key).cast("bigint").alias(key), text).repartitionByRange(ranges, key).sortWithinPartitions(key)
    manifest = ordered.mapInArrow(run, "file string, part int, documents bigint, ids bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read back what ``write_token_files`` wrote, a row per document.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    files = f"{folder}/ids"

    def run(batches):
        store, root = fs.FileSystem.from_uri(files)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as stream:
                    yield from _documents(TokenFile(stream), row["first"], key)

    # one row per file
    manifest = spark.read.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", "part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.select("file", "first").mapInArrow(run, f"`{key}` bigint, start bigint, n_tokens bigint, ids binary")


def _documents(file: TokenFile, first: int, key: str):
    """Runs of documents that together hold about READ_IDS ids."""
    n = 0
    while n < len(file.keys):
        stop = max(n + 1, int(np.searchsorted(file.starts, file.starts[n] + READ_IDS, "right")) - 1)
        stop = min(stop, len(file.keys))
        starts = file.starts[n : stop + 1]
        offsets = ((starts - starts[0]) * 4).astype(np.int32)
        ids = file.ids(int(starts[0]), int(starts[-1]))
        values = pa.Array.from_buffers(pa.binary(), stop - n, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(file.keys[n:stop]), pa.array(starts[:-1] + first), pa.array(np.diff(starts)), values],
            names=[key, "start", "n_tokens", "ids"],
        )
        n = stop
