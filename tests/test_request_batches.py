"""Logged lookups answered in batches give what each lookup gives alone."""

import math

from pyspark.sql import functions as F
from acctscope.operators.quality import approx_key_cardinality
from acctscope.sources.tables import ACCOUNTS, API_REQUESTS
from acctscope.streaming.jobs import current_quality


def log_of(spark, rows):
    """A request log made up for these tests, from (endpoint, q, limit, threshold)."""
    full = [(n, endpoint, q, None, limit, None, threshold, None) for n, (endpoint, q, limit, threshold) in enumerate(rows)]
    return spark.createDataFrame(full, API_REQUESTS)


def people(spark, rows):
    """Accounts made up for these tests, from (user_id, name, email, phone)."""
    return spark.createDataFrame([(user, None, name, email, phone, 1, None, None, None) for user, name, email, phone in rows], ACCOUNTS)


def test_distinct_keys_of_a_small_table(spark):
    accounts = people(spark, [(1, None, "a@x.id", "1"), (2, None, "A@X.id", "2"), (3, None, "", "2"), (4, None, None, None)])
    rows = {row["key_name"]: (row["rows_counted"], row["approx_distinct"]) for row in approx_key_cardinality(accounts).collect()}
    assert rows == {"email": (2, 1), "phone": (3, 2)}


def test_quality_before_the_first_trigger(spark, scratch):
    empty = current_quality(spark, f"{scratch}/none")
    assert empty.count() == 0
    assert {"total", "quality_score"} <= set(empty.columns)
    assert empty.select(F.col("total")).schema[0].dataType.simpleString() == "bigint"
