"""Orders compared with the payments posted against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with what was paid for it and what is still owed.

    ``balance`` is above 0 while money is owed, below 0 after an overpayment, and NULL
    for an order without an amount. ``repeated_payments`` counts payments that repeat an
    amount of their order, which may be double postings; they still count as paid.
    Payments are totalled per order before the join, so an order keeps its one row
    and a heavily paid order costs no more than another.
    """
    amount = F.col("transaction_amount")
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(amount).alias("paid_total"),
        (F.count(amount) - F.count_distinct(amount)).alias("repeated_payments"),
    )
    total = F.coalesce(F.col("paid_total").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    return orders.select("order_id", "user_id", "order_amount").join(paid, "order_id", "left").select(
        "order_id",
        "user_id",
        "order_amount",
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        total.alias("paid_total"),
        (F.col("order_amount") - total).cast("decimal(38,2)").alias("balance"),
        F.coalesce("repeated_payments", F.lit(0)).alias("repeated_payments"),
    )


def payments_without_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that name no order or an unknown one, as stored."""
    known = payments.where(F.col("order_id").isNotNull()).join(orders.select("order_id"), "order_id", "left_anti")
    return known.select(*payments.columns).unionByName(payments.where(F.col("order_id").isNull()))
