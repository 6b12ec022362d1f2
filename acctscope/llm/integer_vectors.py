"""Exact search over integer vectors in blocks of bounded size.

A search puts the vectors in an order of its own, cuts that order into blocks, and
visits a query's blocks in rounds: each round looks at several times as many blocks
as all before it, and only what beats the best found so far leaves a task. So a
query hands on a bounded number of rows a round, however many vectors there are,
and a block is sent only to queries that its bound cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.operators.common import materialize, top_per_key

BLOCK = 16_384
GROWTH = 8
LAST_ID = 2**63 - 1
FOUND = "query bigint, id bigint, score bigint"


def finite(vector: Column) -> Column:
    """Not null, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def integer_rows(vectors: DataFrame, key: str, vector: str, scale: int, **others: Column) -> DataFrame:
    """The usable vectors with each component x as floor(``scale`` * x).

    Returns ``id``, ``others``, ``dim`` (the number of components), ``size`` (the
    length of the integer vector) and ``v``, its components in the narrowest
    integers that hold a batch. Rows with a null key or without a finite vector go.
    """
    good = vectors.where(F.col(key).isNotNull() & finite(F.col(vector))).select(
        F.col(key).cast("bigint").alias("id"), *[value.alias(name) for name, value in others.items()], F.col(vector).cast("array<double>").alias("v")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
            kind = next(kind for kind in ("<i1", "<i2", "<i4", "<i8") if not len(values) or np.iinfo(kind).min <= values.min() <= values.max() <= np.iinfo(kind).max)
            ends = np.cumsum(column.value_lengths().to_numpy())
            parts = np.split(values, ends[:-1]) if len(ends) else []
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([len(part) for part in parts], pa.int32()),
                    pa.array([float(np.sqrt(np.square(part.astype(np.float64)).sum())) for part in parts], pa.float64()),
                    pa.array([part.astype(kind).tobytes() for part in parts], pa.binary()),
                ],
                names=[*batch.schema.names[:-1], "dim", "size", "v"],
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in good.schema if f.name != "v")
    return good.mapInArrow(run, f"{kept}, dim int, size double, v binary")


def matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """Vectors of ``integer_rows`` with ``dim`` components as the rows of a matrix."""
    parts = column.to_pylist()
    if not dim:
        return np.zeros((len(parts), 0), np.int64)
    if len(set(map(len, parts))) == 1:
        return np.frombuffer(b"".join(parts), f"<i{len(parts[0]) // dim}").reshape(-1, dim)
    return np.array([np.frombuffer(part, f"<i{len(part) // dim}") for part in parts], np.int64).reshape(-1, dim)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of integer rows, in floating point only where that is exact."""
    most = [int(max(abs(int(own.max())), abs(int(own.min())))) if own.size else 0 for own in (left, right)]
    reach = max(1, left.shape[1]) * most[0] * most[1]
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def lowest(scores: np.ndarray) -> float | int:
    """The value that marks a pair as excluded."""
    return -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min


def in_blocks(rows: DataFrame, order: list[Column], total: int) -> DataFrame:
    """Cut the ``total`` rows, put in ``order``, into numbered blocks, and write them.

    ``order`` must bring equal rows together: exact repeats of a row are dropped. A
    block holds one ``dim`` only, at most BLOCK rows, and no range of equal keys is
    too long, since it fills several blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            numbers, fresh = [], []
            for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                fresh.append(row != last)
                if fresh[-1]:
                    if held == BLOCK or (held and row[dim] != last[dim]):
                        block, held = block + 1, 0
                    held += 1
                last = row
                numbers.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *batch.columns], names=["block", *batch.schema.names]).filter(pa.array(fresh, pa.bool_()))

    dim = rows.columns.index("dim")
    # three quarters of a block each, as sampled ranges are not all alike
    ranges = rows.repartitionByRange(max(1, -(-4 * total // (3 * BLOCK))), *order).sortWithinPartitions(*order)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return materialize(ranges.mapInArrow(run, f"block bigint, {kept}"))


def best_of_rows(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, least_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, as row and column numbers; ties to the smaller id.

    Only scores above ``least`` count, or equal to it with an id up to ``least_id``.
    """
    floor = least.astype(scores.dtype)
    if scores.shape[1] > k and np.count_nonzero(scores >= floor[:, None]) > 16 * k * len(scores):
        floor = np.maximum(floor, np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k])
    row, column = np.nonzero(scores >= floor[:, None])
    value = scores[row, column]
    counts = (value > lowest(scores)) & ((value > least[row]) | (ids[column] <= least_id[row]))
    row, column, value = row[counts], column[counts], value[counts]
    order = np.lexsort((ids[column], -value, row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def search_in_rounds(
    blocks: DataFrame,
    queries: DataFrame,
    k: int,
    routes: Callable[[DataFrame, int, int], DataFrame | None],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """The ``k`` best rows of ``blocks`` for each row of ``queries``: ``query``, ``id``, ``score``, ``rank``.

    ``queries`` has a unique ``query`` and the least score that counts, ``least``.
    ``routes(queries, first, last)`` repeats each query for those of its blocks at the
    places ``first`` to ``last`` - 1 of its own order that can hold a score of ``least``
    or more, or is None once no query has so many. ``compare`` returns the best rows
    of one block for some queries.
    """
    queries = materialize(queries)
    parts = -(-queries.count() // BLOCK)
    best, first, last = None, 0, 1
    while parts:
        state = queries.withColumn("least_id", F.lit(LAST_ID))
        if best is not None:
            # the k-th best so far: what comes after it is of no use
            full = best.where(F.col("rank") == k).select("query", F.col("score").alias("kth"), F.col("id").alias("kth_id"))
            state = queries.join(full, "query", "left").select(
                *[F.coalesce("kth", "least").alias(c) if c == "least" else F.col(c) for c in queries.columns], F.coalesce("kth_id", F.lit(LAST_ID)).alias("least_id")
            )
        sent = routes(state, first, last)
        if sent is None:
            break
        sent = materialize(sent.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts))))
        asked = sent.select(F.col("block").alias("b"), F.col("part").alias("p")).distinct()
        held = blocks.join(asked, F.col("block") == F.col("b")).drop("block").withColumnsRenamed({"b": "block", "p": "part"})
        found = held.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInArrow(compare, FOUND)
        best = materialize(top_per_key(found if best is None else found.unionByName(best.drop("rank")), ["query"], [F.desc("score"), F.col("id")], k, "rank"))
        first, last = last, last * GROWTH
    if best is None:
        return blocks.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    return best
