"""Exact top-k search by inner product, with the vectors grouped by length.

Blocks hold vectors of like length, the longest first. A query needs a score, its
k-th best so far; against a block whose longest vector is known, that is a cosine.
If even a cosine of 1 is too little, the block is not visited. A high cosine makes
the largest coordinates of the query narrow down the block's vectors; a low one
leaves only their length to prune by. What remains is verified by exact products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctscope.llm.integer_vectors import best_of_rows, exact_products, in_blocks, integer_rows, lowest, matrix, search_in_rounds
from acctscope.operators.common import materialize

# from this cosine on, coordinates prune more than they cost
COORDINATE_COSINE = 0.8
COORDINATES = 4
STEP = 256
SLACK = 1e-9
NOTHING = -(2**63)


def within_reach(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have ``cosine`` or more with a unit ``query``, by its largest coordinates.

    On one coordinate, a vector so near to the query lies between the cosines of its
    angle to the axis, less and more the angle allowed.
    """
    inside = np.ones(len(units), bool)
    for axis in np.argsort(-np.abs(query))[:COORDINATES]:
        own = query[axis]
        middle, spread = own * cosine, np.sqrt(max(0.0, (1 - own**2) * (1 - cosine**2)))
        low = -1.0 if own <= -cosine else middle - spread
        high = 1.0 if own >= cosine else middle + spread
        inside &= (units[:, axis] >= low - SLACK) & (units[:, axis] <= high + SLACK)
    return inside


def best_products(block: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block for each query sent to it."""
    columns = [np.zeros(0, np.int64)] * 3
    if block.num_rows and asked.num_rows:
        dim = block["dim"][0].as_py()
        sizes = block["size"].to_numpy()
        order = np.argsort(-sizes, kind="stable")
        sizes, ids, held = sizes[order], block["id"].to_numpy()[order], matrix(block["v"], dim)[order]
        units = None
        own, queries, wide = asked["query"].to_numpy(), matrix(asked["v"], dim), asked["size"].to_numpy()
        least, least_id = asked["least"].to_numpy(), asked["least_id"].to_numpy()
        # the cosine that the longest vector of the block needs, and the vectors long enough at a cosine of 1
        cosines = least / np.maximum(wide * sizes[0], SLACK)
        reach = np.where(least > 0, np.searchsorted(-sizes, -(least / np.maximum(wide, SLACK) * (1 - SLACK)), "right"), len(sizes))
        found = []
        narrow = np.flatnonzero((cosines >= COORDINATE_COSINE) & (reach > 0))
        for n in narrow:
            if units is None:
                units = held / np.maximum(sizes, SLACK)[:, None]
            chosen = np.flatnonzero(within_reach(queries[n] / wide[n], units[: reach[n]], min(1.0, cosines[n] * (1 - SLACK))))
            found.append((np.array([n]), chosen))
        wider = np.flatnonzero((cosines < COORDINATE_COSINE) & (reach > 0))
        wider = wider[np.argsort(reach[wider], kind="stable")]
        found += [(some, np.arange(reach[some].max())) for some in (wider[at : at + STEP] for at in range(0, len(wider), STEP))]
        rows = []
        for some, chosen in found:
            scores = exact_products(queries[some], held[chosen])
            scores[own[some][:, None] == ids[chosen]] = lowest(scores)
            row, column = best_of_rows(scores, ids[chosen], least[some], least_id[some], k)
            rows.append((own[some][row], ids[chosen][column], scores[row, column].astype(np.int64)))
        if rows:
            columns = [np.concatenate(column) for column in zip(*rows, strict=True)]
    return pa.table(dict(zip(("query", "id", "score"), map(pa.array, columns), strict=True)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row where ``is_query`` holds.

    Components x count as the integer floor(``scale`` * x), and all scores are exact;
    they must fit a long. Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, ties
    to the smaller key; all others where there are fewer than ``k``. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows with a null
    key; zero vectors do. Vectors of different numbers of components never meet. Exact
    repeats of a row count once, and a row never meets one with its own key.
    """
    rows = materialize(integer_rows(vectors, key, vector, scale, asks=F.coalesce(is_query, F.lit(False))))
    blocks = in_blocks(rows, [F.col("dim"), F.desc("size"), F.col("id"), F.col("v")], rows.count())
    # one small row for each block of thousands of vectors
    place = F.row_number().over(Window.partitionBy("dim").orderBy(F.desc("longest"), "block")) - 1
    shapes = materialize(blocks.groupBy("block", "dim").agg(F.max("size").alias("longest")).withColumn("place", place))
    most = shapes.agg(F.coalesce(F.max("place"), F.lit(-1))).first()[0]

    def routes(queries: DataFrame, first: int, last: int) -> DataFrame | None:
        if first > most:
            return None
        near = F.broadcast(shapes.where(F.col("place").between(first, last - 1)))
        return queries.join(near, "dim").where((F.col("least") <= 0) | (F.col("size") * F.col("longest") * (1 + SLACK) >= F.col("least"))).drop("place", "longest")

    queries = blocks.where("asks").select(F.col("id").alias("query"), "dim", "size", "v", F.lit(NOTHING).cast("bigint").alias("least"))
    found = search_in_rounds(blocks.drop("asks"), queries, k, routes, lambda block, asked: best_products(block, asked, k))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
