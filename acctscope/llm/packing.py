"""Pack token sequences of fixed length: bounded-space online best fit."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.llm.units import file_encoder
from acctscope.operators.common import materialize

OPEN_SEQUENCES = 512
PIECES_PER_TASK = 200_000


class BestFit:
    """Open sequences keyed by free space in a bitset.

    Bit f is set while some open sequence has f places free, so the tightest
    fit for a piece is the lowest set bit at or above its length. When a new
    sequence would exceed ``most`` open ones, the fullest closes.
    """

    def __init__(self, length: int, most: int = OPEN_SEQUENCES):
        self.length, self.most = length, most
        self.free = 0
        self.open: dict[int, list[int]] = {}
        self.held = self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence a piece goes to and its offset there."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.held == self.most and size < self.length:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, space = self.made, self.length
            self.made += 1
        if space > size:
            self.open.setdefault(space - size, []).append(sequence)
            self.free |= 1 << (space - size)
            self.held += 1
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        sequences = self.open[space]
        sequence = sequences.pop()
        if not sequences:
            del self.open[space]
            self.free ^= 1 << space
        self.held -= 1
        return sequence


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text as pieces of at most ``length`` ids, ``end_id`` after its last.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids_crc32`` (of little-endian unsigned 32-bit ids). Only texts
    longer than ``length`` are cut. A null or empty text is its end id alone.
    """

    def run(batches):
        end = np.array([end_id], "<u4").tobytes()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for key_value, ids in zip(batch.column(0).to_pylist(), file_encoder(tokenizer).encode(texts_of(batch.column(1))), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    rows.append((key_value, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            keys, *others = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.column(0).type), *map(pa.array, others, kinds)], names=[key, "piece", "start", "length", "ids_crc32"]
            )

        return in_pieces(batches, text, work)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_pieces(pieces: DataFrame, length: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece in its sequence.

    Pieces are dealt evenly to tasks of about ``PIECES_PER_TASK``; each task packs
    its own with ``open_sequences`` open at a time, so what stays half empty is
    bounded per task. Sequence ids are unique, not gapless. ``pieces`` is read
    twice and should be a written table.
    """

    def run(frames):
        fit = BestFit(length, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for frame in frames:
            places = [fit.place(size) for size in frame["length"].tolist()]
            yield frame.assign(
                sequence_id=pd.Series([first + s for s, _ in places], index=frame.index, dtype="int64"),
                offset=pd.Series([at for _, at in places], index=frame.index, dtype="int64"),
            )

    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    order = F.xxhash64(*[c for c in pieces.columns if c != "length"])
    dealt = pieces.repartition(tasks, order).sortWithinPartitions(order)
    return dealt.mapInPandas(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts and pack them: the columns of ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(materialize(token_pieces(docs, tokenizer, end_id, length, key, text)), length)
