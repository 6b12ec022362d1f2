"""One profile per customer: duplicate accounts merged with all they did.

Accounts of one duplicate cluster are one customer; every other account is a
customer of its own. Profiles are rolled up per account first, so an account's
orders, payments and activity count once, and a customer's row is a sum over its
accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.functions.args import DEFAULT_THRESHOLD
from acctscope.operators.clusters import duplicate_account_clusters
from acctscope.operators.profiles import user_profiles


def _filled(name: str) -> Column:
    """The column's value in the account with the smallest id that has one."""
    blank = F.coalesce(F.col(name) == "", F.lit(True))
    return F.min(F.struct(blank.alias("blank"), F.col("user_id"), F.col(name).alias("value")))["value"].alias(name)


def merged_customer_profiles(tables: dict[str, DataFrame], threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Every customer with its accounts, contact values, and the totals of all accounts.

    ``customer_id`` is the smallest id of the accounts in ``user_ids``. Name, email and
    masked phone come from the first account that has them. ``last_activity`` is the
    latest and ``created_at`` the earliest of the known times.
    """
    clusters = duplicate_account_clusters(tables["accounts"], threshold).select("user_id", "cluster_id")
    owned = user_profiles(tables).join(clusters, "user_id", "left")
    return owned.groupBy(F.coalesce("cluster_id", "user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        *[_filled(name) for name in ("full_name", "user_email", "msisdn")],
        F.sum("order_count").alias("order_count"),
        F.sum("transaction_total").cast("decimal(38,2)").alias("transaction_total"),
        F.sum("activity_count").alias("activity_count"),
        F.max("last_activity").alias("last_activity"),
        F.min("created_at").alias("created_at"),
    )
