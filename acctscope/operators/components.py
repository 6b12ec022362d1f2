"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.operators.common import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node of its component: ``node``, ``component``.

    Alternates two steps until the links stop changing: each node first points
    its larger neighbours, then its smaller ones, to the smallest node it knows.
    Paths halve each time, so a chain of n nodes takes about log n rounds. Both
    steps aggregate before they join, and Spark can split a hub's rows in the
    join. Each round is written to the shared folder. Links with a null end or
    from a node to itself are ignored.
    """
    ends = links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    current = materialize(ends.distinct())
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        # only links from a node to a larger one: current, turned round
        larger = current.select(F.col("v").alias("u"), F.col("u").alias("v"))
        outer = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(least, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = materialize(inner.unionByName(least.select("u", F.col("low").alias("v"))).distinct())
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A count and an order-free checksum: equal when no link changed."""
    mark = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(mark), F.lit(0)), F.coalesce(F.sum(mark.cast("decimal(20,0)")), F.lit(0))).first())
