"""Nearest neighbours by cosine: p-stable hashing with several probes per query.

Each table hashes unit vectors to cells: Gaussian projections, shifted and
divided by a width, rounded down. A query visits the cells of each table in the
order of their estimated chance to hold a near vector, until that chance adds
up to the share asked for. The candidates of all tables are merged and ranked
by their exact distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
PROJECTIONS = 6
WIDTH = 2.5
FARTHEST = 8
BLOCK = 4096


@dataclass(frozen=True)
class Hashes:
    """The tables' projections. Unit vectors land within FARTHEST of 0, up to a chance below 1e-14."""

    size: int
    seed: int = 3

    def draw(self) -> tuple[np.ndarray, np.ndarray]:
        source = np.random.default_rng(self.seed)
        return source.normal(size=(self.size, TABLES * PROJECTIONS)), source.uniform(0, WIDTH, TABLES * PROJECTIONS)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on every projection: vectors x tables x projections."""
        directions, shifts = self.draw()
        units = vectors / lengths(vectors)[:, None]
        return np.clip(units @ directions + shifts, -FARTHEST, FARTHEST).reshape(-1, TABLES, PROJECTIONS)


STEPS = 2 * math.ceil(FARTHEST / WIDTH) + 1


def cell_codes(places: np.ndarray) -> np.ndarray:
    """One number for each cell: vectors x tables."""
    steps = np.floor(places / WIDTH).astype(np.int64) + STEPS // 2
    return steps @ STEPS ** np.arange(PROJECTIONS)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def cell_chances(places: np.ndarray, codes: np.ndarray, nearness: float) -> np.ndarray:
    """The chance of each cell to hold a vector at cosine ``nearness``: queries x cells.

    On a projection where the query lies at p, such a vector is normal around
    ``nearness`` * p. ``places`` are the queries' on one table, less its shifts.
    """
    directions = np.arange(PROJECTIONS)
    steps = codes[:, None] // STEPS**directions % STEPS - STEPS // 2
    spread = math.sqrt(1 - nearness**2) * math.sqrt(2)
    chances = np.ones((len(places), len(codes)))
    error = np.vectorize(math.erf, otypes=[float])
    for n in range(PROJECTIONS):
        value, shift = places[:, n, 0], places[0, n, 1]
        edges = (np.arange(STEPS + 1) - STEPS // 2) * WIDTH - shift
        below = error((edges[None, :] - nearness * value[:, None]) / spread) / 2
        chances *= np.diff(below, axis=1)[:, steps[:, n] + STEPS // 2]
    return chances


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    nearness: float = 0.3,
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the cosine in
    double precision; ties go to the smaller key. ``recall`` is the chance to find
    a neighbour whose cosine is ``nearness``; nearer ones are found more often.
    Every query gets ``k`` rows, or all others where there are fewer. Vectors that
    are null, zero or hold a null or non-finite component take no part. Vectors of
    different numbers of components never meet. Keys are unique integers.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col(vector))).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    found = spark.createDataFrame([], f"query_id bigint, rank int, `{key}` bigint, score double")
    for (size,) in good.select(F.size("v")).distinct().collect():
        own = _nearest_of_size(good.where(F.size("v") == size), size, k, recall, nearness)
        found = found.unionByName(own.withColumnRenamed("id", key))
    return found


def _nearest_of_size(good: DataFrame, size: int, k: int, recall: float, nearness: float) -> DataFrame:
    """The search among usable vectors of one size: ``query_id``, ``rank``, ``id``, ``score``."""
    spark, hashes = good.sparkSession, Hashes(size)

    def hashed(batches):
        for batch in batches:
            codes = cell_codes(hashes.places(_matrix(batch.column(1)))) if batch.num_rows else np.zeros((0, TABLES), np.int64)
            for table in range(TABLES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, table, np.int32)), pa.array(codes[:, table]), batch.column(0), batch.column(1)],
                    names=["table", "cell", "id", "v"],
                )

    held = good.select("id", "v").mapInArrow(hashed, "table int, cell bigint, id bigint, v array<double>")
    # at most STEPS ** PROJECTIONS cells a table, and in practice some hundred
    counted = held.groupBy("table", "cell").count().orderBy("table", "cell").collect()
    cells = [(np.array([r["cell"] for r in counted if r["table"] == t]), np.array([r["count"] for r in counted if r["table"] == t])) for t in range(TABLES)]
    share = 1 - (1 - recall) ** (1 / TABLES)
    shifts = hashes.draw()[1].reshape(TABLES, PROJECTIONS)

    def probes(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            places = hashes.places(_matrix(batch.column(1)))
            for table, (codes, counts) in enumerate(cells):
                own = np.stack([places[:, table] - shifts[table], np.broadcast_to(shifts[table], places[:, table].shape)], 2)
                chances = cell_chances(own, codes, nearness)
                order = np.argsort(-chances, axis=1, kind="stable")
                found = np.cumsum(np.take_along_axis(chances, order, 1), 1)
                before = np.cumsum(counts[order], 1) - counts[order]
                # go on while the share is not reached or k others are not sure
                visit = (found - np.take_along_axis(chances, order, 1) < share * found[:, -1:]) | (before < k + 1)
                row, column = np.nonzero(visit)
                cell = order[row, column]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), table, np.int32)), pa.array(codes[cell]), pa.array(-(-counts[cell] // BLOCK)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))],
                    names=["table", "cell", "blocks", "id", "v"],
                )

    asked = good.where("asks").select("id", "v")
    query_blocks = max(1, -(-asked.count() // BLOCK))
    sizes = spark.createDataFrame([(r["table"], r["cell"], -(-r["count"] // BLOCK)) for r in counted], "table int, cell bigint, blocks bigint")
    # both sides of a cell are dealt to blocks of a bounded size, and every two blocks meet
    vector_side = held.join(F.broadcast(sizes), ["table", "cell"]).select(
        "table", "cell", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "id", "v"
    )
    query_side = asked.mapInArrow(probes, "table int, cell bigint, blocks bigint, id bigint, v array<double>").select(
        "table", "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part"), "id", "v"
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = best_of(left, right, k) if left.num_rows and right.num_rows else ([], [], [])
        return pa.table({name: pa.array(values, kind) for name, values, kind in zip(("query_id", "id", "score"), rows, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    keys = ["table", "cell", "block", "part"]
    found = vector_side.groupBy(*keys).cogroup(query_side.groupBy(*keys)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    # the same candidate from two tables has the same score
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def best_of(vectors: pa.Table, queries: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best of a block: its key, the vectors' keys, and exact cosines."""
    ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, held, asked = ids[order], _matrix(vectors["v"])[order], _matrix(queries["v"])
    long, wide = lengths(held), lengths(asked)
    out = []
    for start in range(0, len(own), 512):
        rough = (asked[start : start + 512] / wide[start : start + 512, None]) @ (held / long[:, None]).T
        rough[own[start : start + 512, None] == ids[None, :]] = -np.inf
        last = max(0, len(ids) - k)
        # equal vectors can differ in the last bits of a matrix product: rank what is close again, row by row
        least = np.partition(rough, last, axis=1)[:, last] - 1e-9
        for n, row in enumerate(rough, start):
            near = np.flatnonzero((row >= least[n - start]) & (row > -np.inf))
            exact = (held[near] * asked[n]).sum(1) / (long[near] * wide[n])
            best = np.argsort(-exact, kind="stable")[:k]
            out.append((np.full(len(best), own[n]), ids[near[best]], exact[best]))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))
