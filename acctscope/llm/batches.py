"""Helpers that walk Arrow batches in pieces of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4_000_000


def in_pieces(
    batches: Iterator[pa.RecordBatch], text: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to slices holding about ``PIECE_BYTES`` of the text column.

    A batch is cut by bytes, not rows, so a run of very long texts needs no more
    memory than short ones. A single longer text is passed on whole.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start, held = 0, 0
        for row, size in enumerate(pc.binary_length(column).to_pylist()):
            size = size or 0
            if row > start and held + size > PIECE_BYTES:
                yield work(batch.slice(start, row - start))
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield work(batch.slice(start))


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, null read as empty."""
    return [text or "" for text in column.to_pylist()]
