"""Access-log housekeeping: at-least-once repeats, broken references and
approximate per-address user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.operators.common import materialize, side_by_side


def activity_log_dedup(activity: DataFrame) -> DataFrame:
    """One row per event id: the earliest delivery, values kept exactly.

    Each column takes its value from the rows with the earliest ``received_at``;
    where such rows differ, the smallest non-NULL value wins. The choice is one
    ordered minimum per column, ``min(struct(received_at, value IS NULL,
    value))``, so the whole dedup is a single keyed aggregation with map-side
    combining and no second pass.
    """

    def earliest(col: str):
        return F.min(F.struct(F.col("received_at"), F.col(col).isNull(), F.col(col).alias("v")))["v"].alias(col)

    return activity.groupBy("activity_id").agg(
        earliest("user_id"),
        earliest("ip_address"),
        earliest("activity_timestamp"),
        F.min("received_at").alias("received_at"),
    )


# The unenforced references between the core tables:
# (child table, child column, parent table, parent column).
REFERENCES = (
    ("account_orders", "user_id", "accounts", "user_id"),
    ("account_activity", "user_id", "accounts", "user_id"),
    ("payments", "order_id", "account_orders", "order_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose reference is NULL or names no parent row, per reference.

    Child values are first reduced to (value, row count) so a hot value costs
    one row in the anti-join, which runs against the distinct parent keys.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        c = tables[child]
        totals = c.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(ccol).isNull()).alias("null_refs"))
        per_value = c.where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("ref")).agg(
            F.count(F.lit(1)).alias("n")
        )
        keys = tables[parent].select(F.col(pcol).alias("ref")).where(F.col("ref").isNotNull()).distinct()
        orphans = per_value.join(keys, "ref", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
        )
        parts.append(
            side_by_side(totals, orphans).select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(pcol).alias("parent_column"),
                F.col("total_rows").cast("bigint"),
                F.col("null_refs").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
                F.col("orphan_values").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_ip_user_counts(activity: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Rows and estimated distinct users per address, within a stated error.

    A HyperLogLog sketch has a fixed size, far above that of a few ids, and is
    inexact even for small sets. So only addresses with ``exact_below`` rows or more
    get one. The others, and those whose estimate is under ``exact_below``, get an
    exact count, taken over their rows only; a hot address never enters that path.
    """
    rows = activity.where(
        F.col("ip_address").isNotNull() & (F.col("ip_address") != "") & F.col("user_id").isNotNull()
    ).select("ip_address", "user_id")
    seen = rows.groupBy("ip_address").agg(F.count(F.lit(1)).alias("rows_seen"))
    busy = seen.where(F.col("rows_seen") >= exact_below).select("ip_address")
    sketched = rows.join(busy, "ip_address", "left_semi").groupBy("ip_address").agg(F.approx_count_distinct("user_id", rsd).alias("approx"))
    est = materialize(seen.join(sketched, "ip_address", "left"))
    small = est.where(F.coalesce("approx", F.lit(0)) < exact_below).select("ip_address")
    exact = (
        rows.join(small, "ip_address", "left_semi")
        .groupBy("ip_address")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    return est.join(exact, "ip_address", "left").select(
        "ip_address",
        F.col("rows_seen").cast("bigint"),
        F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("approx_users"),
    )
