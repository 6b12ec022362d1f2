"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves, and each half goes to the nearest word of its own
codebook; a pair of words is a cell. No vector of a cell can have a higher inner
product with an anchor than the two words' products, each with the anchor's length
times the word's radius added. A heap walks the cells of an anchor in falling order
of that sum, and stops once the bound is below what the anchor still needs: then its
score window is certified.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.llm.integer_vectors import best_of_rows, exact_products, in_blocks, integer_rows, lowest, matrix, search_in_rounds
from acctscope.operators.common import materialize

CELL_ROWS = 512
MOST_WORDS = 64
SAMPLE = 8192
NOTHING = -(2**63)
STEP = 256


def codebook(points: np.ndarray, words: int, rounds: int = 10) -> np.ndarray:
    """``words`` centres of the points by k-means, fewer if there are fewer different points."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(11).permutation(len(centres))[:words]].astype(np.float64)
    for _ in range(rounds):
        own = nearest_word(points, centres)[0]
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_word(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and its distance."""
    own = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
    return own, np.sqrt(((points - centres[own]) ** 2).sum(1))


class MultiIndex:
    """Codebooks of both halves, the radii of their words, and where the vectors of each cell are."""

    def __init__(self, books: list[np.ndarray]):
        self.books = books
        self.radii = [np.zeros(len(book)) for book in books]
        self.blocks: dict[tuple[int, int], list[int]] = {}

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        middle = vectors.shape[1] // 2
        return [vectors[:, :middle].astype(np.float64), vectors[:, middle:].astype(np.float64)]

    def cells(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The word of each half and the half's distance from it."""
        return [nearest_word(half, book) for half, book in zip(self.halves(vectors), self.books, strict=True)]

    def visited(self, vectors: np.ndarray, least: np.ndarray, last: int) -> list[list[int]]:
        """The first ``last`` blocks in each anchor's order of cells, while they can hold ``least``."""
        bounds = [
            half @ book.T + np.sqrt((half**2).sum(1))[:, None] * radii
            for half, book, radii in zip(self.halves(vectors), self.books, self.radii, strict=True)
        ]
        return [self._walk(first, second, need, last) for first, second, need in zip(*bounds, least.tolist(), strict=True)]

    def _walk(self, first: np.ndarray, second: np.ndarray, least: int, last: int) -> list[int]:
        rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
        high, wide = first[rows].tolist(), second[columns].tolist()
        heap, found = [(-high[0] - wide[0], 0, 0)], {}
        while heap and len(found) < last:
            bound, i, j = heappop(heap)
            if -bound + 1e-6 * (1 + abs(bound)) < least:
                break
            found.update(dict.fromkeys(self.blocks.get((rows[i], columns[j]), ())))
            # each cell is reached one way only: along its row, or down the first column
            if j + 1 < len(columns):
                heappush(heap, (-high[i] - wide[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heappush(heap, (-high[i + 1] - wide[0], i + 1, 0))
        return list(found)[:last]


def index_vectors(rows: DataFrame, total: int) -> tuple[DataFrame, dict[int, MultiIndex]]:
    """Write the vectors in blocks of neighbouring cells; one index for each number of components.

    The codebooks learn from at most SAMPLE rows of each; radii and cells cover all
    rows. What the driver keeps is bounded by the codebooks and one entry a block.
    """
    words = min(MOST_WORDS, max(1, round((total / CELL_ROWS) ** 0.5)))
    indexes = {}
    for (dim,) in rows.select("dim").distinct().orderBy("dim").collect():
        sample = rows.where(F.col("dim") == dim).orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE).select("v").toArrow()
        books = [codebook(half, words) for half in MultiIndex([]).halves(matrix(sample["v"], dim))]
        indexes[dim] = MultiIndex(books)

    def run(batches):
        for batch in batches:
            dims = batch.column(batch.schema.get_field_index("dim")).to_numpy()
            found = np.zeros((4, len(dims)))
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                values = matrix(batch.column(batch.schema.get_field_index("v")).take(pa.array(own)), int(dim))
                (first, near), (second, close) = indexes[int(dim)].cells(values)
                found[:, own] = first, second, near, close
            words = [pa.array(own.astype(np.int32)) for own in found[:2]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *words, *map(pa.array, found[2:])], names=[*batch.schema.names, "first", "second", "near", "close"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(run, f"{kept}, first int, second int, near double, close double")
    blocks = in_blocks(placed, [F.col(c) for c in ("dim", "first", "second", "id", "v", "label")], total)
    for row in blocks.groupBy("dim", "first", "second").agg(F.max("near").alias("near"), F.max("close").alias("close"), F.sort_array(F.collect_set("block")).alias("blocks")).collect():
        own = indexes[row["dim"]]
        own.blocks[row["first"], row["second"]] = row["blocks"]
        own.radii[0][row["first"]] = max(own.radii[0][row["first"]], row["near"])
        own.radii[1][row["second"]] = max(own.radii[1][row["second"]], row["close"])
    return blocks.drop("first", "second", "near", "close"), indexes


def _routes(indexes: dict[int, MultiIndex], most: int):
    def routes(queries: DataFrame, first: int, last: int) -> DataFrame | None:
        if first >= most:
            return None
        dim, v, least = (queries.columns.index(c) for c in ("dim", "v", "least"))

        def run(batches):
            for batch in batches:
                dims, needs = batch.column(dim).to_numpy(), batch.column(least).to_numpy()
                for own in np.unique(dims):
                    rows = np.flatnonzero(dims == own)
                    values = matrix(batch.column(v).take(pa.array(rows)), int(own))
                    found = [blocks[first:] for blocks in indexes[int(own)].visited(values, needs[rows], last)]
                    sent = batch.take(pa.array(np.repeat(rows, [len(blocks) for blocks in found])))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array([n for blocks in found for n in blocks], pa.int64())], names=[*batch.schema.names, "block"])

        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)
        return queries.mapInArrow(run, f"{kept}, block bigint")

    return routes


def best_in_window(block: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows of a block for each query, with its label or another, scoring at most ``most``."""
    rows = []
    if block.num_rows and asked.num_rows:
        dim = block["dim"][0].as_py()
        order = np.argsort(block["id"].to_numpy(), kind="stable")
        ids, labels, held = block["id"].to_numpy()[order], block["label"].to_numpy()[order], matrix(block["v"], dim)[order]
        for at in range(0, asked.num_rows, STEP):
            some = asked.slice(at, STEP)
            query, anchor, label, most, least, least_id = (some[c].to_numpy() for c in ("query", "anchor", "label", "most", "least", "least_id"))
            scores = exact_products(matrix(some["v"], dim), held)
            out = (label[:, None] == labels) != same_label
            scores[out | (anchor[:, None] == ids) | (scores > most[:, None])] = lowest(scores)
            row, column = best_of_rows(scores, ids, least, least_id, k)
            rows.append((query[row], ids[column], scores[row, column].astype(np.int64)))
    columns = [np.concatenate(column) for column in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query", "id", "score"), map(pa.array, columns), strict=True)))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest positives, the negatives that are almost as near.

    Components x count as the integer floor(``scale`` * x); a score is the inner product
    with the anchor and must fit a long. An anchor's positives are its first
    ``positives`` other rows of the same label, higher scores first, ties by smaller
    key. For each, the first ``negatives`` rows of another label count whose score is at
    most the positive's and at least ``percent`` percent of it; a positive with a score
    below zero leaves no such range.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null key, a null label, or a
    null vector or component, or one that is not finite, take no part. Vectors of
    different numbers of components never meet; exact repeats of a row count once.
    """
    labelled = vectors.where(F.col(label).isNotNull())
    rows = materialize(integer_rows(labelled, key, vector, scale, label=F.col(label).cast("bigint"), asks=F.coalesce(is_anchor, F.lit(False))))
    total = rows.count()
    blocks, indexes = index_vectors(rows, total)
    most = blocks.select("block").distinct().count()
    routes = _routes(indexes, most)
    held = blocks.drop("asks", "size")

    free = F.lit(2**63 - 1).cast("bigint").alias("most")
    anchors = blocks.where("asks").select(F.col("id").alias("query"), F.col("id").alias("anchor"), "label", "dim", "v", free, F.lit(NOTHING).cast("bigint").alias("least"))
    near = search_in_rounds(held, anchors, positives, routes, lambda block, asked: best_in_window(block, asked, positives, True))
    # every pair of an anchor and a positive asks for a window of its own
    pairs = near.where("score >= 0").select(F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("most"))
    windows = materialize(
        pairs.join(anchors.drop("query", "most", "least"), "anchor")
        .withColumn("query", F.monotonically_increasing_id())
        .withColumn("least", F.expr(f"({percent} * most + 99) div 100"))
    )
    found = search_in_rounds(held, windows.select(*anchors.columns), negatives, routes, lambda block, asked: best_in_window(block, asked, negatives, False))
    return found.join(windows.select("query", F.col("anchor").alias("anchor_id"), "positive_id", F.col("most").alias("positive_score")), "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
