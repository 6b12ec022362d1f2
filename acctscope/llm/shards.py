"""Shards of near equal size by sampled splitters."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctscope.operators.common import materialize

SAMPLE = 20_000
RANGES_PER_SHARD = 64
PARTS = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus 1; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def splitters(records: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Boundaries that cut the groups' order into ranges of about equal size.

    Draws at most SAMPLE records, each with a chance in proportion to its size:
    the records whose exponential waiting times are shortest. ``total``, the sum
    of all sizes, tells how short those are, so few others are sorted.
    """
    chance = (F.pmod(F.xxhash64("id", F.lit(11)), F.lit(2**40)) + 1) / F.lit(2.0**40)
    drawn = records.select("group", (-F.ln(chance) / F.col("size")).alias("wait"), "id")
    drawn = drawn.where(F.col("wait") < 2 * SAMPLE / max(1, total)).orderBy("wait", "id").limit(SAMPLE)
    sample = np.sort(np.array([row["group"] for row in drawn.select("group").collect()], np.int64))
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose sizes in bytes are near equal.

    Rows are range-partitioned by a hash of their text, so equal texts come
    together, and ranges are dealt to shards, largest first. A text whose copies
    overfill a range gets a range of its own; only copies that hold more than a
    shard's share are cut apart. Returns ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    row's place in its shard, gapless from 0. Null texts count as copies of one
    another. Keys are unique.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    records = materialize(
        docs.select(F.col(key).alias("id"), text_size(F.col(text)).alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("group"))
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    bounds = splitters(records, shards * RANGES_PER_SHARD, total)

    @F.pandas_udf("int")
    def range_of(group: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, group.to_numpy(), "right").astype(np.int32))

    ranged = records.withColumn("range", range_of("group"))
    # copies that fill several ranges: fewer than shards * RANGES_PER_SHARD / 4 groups can
    heavy = ranged.groupBy("range", "group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 4 * share / RANGES_PER_SHARD)
    alone = spark.createDataFrame([(row["group"], row["bytes"] > 0.9 * share) for row in heavy.collect()], "group bigint, cut boolean")
    part = F.when(F.col("cut").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(PARTS * shards)).cast("int")).otherwise(-1)
    cells = ranged.join(F.broadcast(alone), "group", "left").withColumn("part", part)
    cells = cells.withColumn("own", F.when(F.col("part") >= 0, F.col("group")).otherwise(0))
    counted = cells.groupBy("range", "own", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.max("cut").alias("cut"))
    placed = spark.createDataFrame(_deal(counted.collect(), shards), "range int, own bigint, part int, shard int, before bigint")
    order = Window.partitionBy("range", "own", "part").orderBy("id")
    slots = cells.join(F.broadcast(placed), ["range", "own", "part"]).withColumn("slot", F.col("before") + F.row_number().over(order) - 1)
    return slots.select(F.col("id").alias(key), "size", "text_crc32", "shard", "slot")


def _deal(cells: list, shards: int) -> list[tuple]:
    """Give each cell a shard and the rows before it there: the largest first, to the least full shard.

    The parts of copies that stay together move as one.
    """
    together: dict[tuple, list] = {}
    for cell in cells:
        whole = cell["part"] < 0 or not cell["cut"]
        together.setdefault((cell["range"], cell["own"], -1 if whole else cell["part"]), []).append(cell)
    sized = sorted(together.items(), key=lambda item: (-sum(cell["bytes"] for cell in item[1]), item[0]))
    filled, rows, out = [(0, shard) for shard in range(shards)], [0] * shards, []
    for _, members in sized:
        size, shard = heapq.heappop(filled)
        for cell in sorted(members, key=lambda cell: cell["part"]):
            out.append((cell["range"], cell["own"], cell["part"], shard, rows[shard]))
            rows[shard] += cell["rows"]
        heapq.heappush(filled, (size + sum(cell["bytes"] for cell in members), shard))
    return out
