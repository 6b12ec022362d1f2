"""Duplicate groups, profiles and the access-log helpers."""

import datetime as dt

from pyspark.sql import functions as F

from acctscope.operators import activity
from acctscope.sources.tables import ACCOUNT_ACTIVITY, load_tables


def ts(h, m, s):
    return dt.datetime(2024, 6, 1, h, m, s)


def test_activity_dedup_keeps_earliest_delivery(spark):
    rows = [
        (1, 5, "a", ts(1, 0, 0), ts(2, 0, 0)),
        (1, 5, "a", ts(1, 0, 0), ts(3, 0, 0)),
        (2, None, "b", ts(1, 0, 0), ts(2, 0, 0)),
        (2, 7, None, None, ts(2, 0, 0)),
        (2, 6, "c", ts(0, 0, 0), ts(4, 0, 0)),
        (3, 9, "z", None, ts(1, 0, 0)),
    ]
    got = {r.activity_id: tuple(r) for r in activity.activity_log_dedup(spark.createDataFrame(rows, ACCOUNT_ACTIVITY)).collect()}
    assert got == {
        1: (1, 5, "a", ts(1, 0, 0), ts(2, 0, 0)),
        2: (2, 7, "b", ts(1, 0, 0), ts(2, 0, 0)),
        3: (3, 9, "z", None, ts(1, 0, 0)),
    }


def test_approx_counts_within_error(spark, mid_location):
    t = load_tables(spark, mid_location)
    exact = {
        r.ip_address: r.n
        for r in t["account_activity"]
        .where("ip_address is not null and ip_address <> '' and user_id is not null")
        .groupBy("ip_address")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = activity.approx_ip_user_counts(t["account_activity"]).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[r.ip_address]
        assert r.approx_users == n if n < 100 else abs(r.approx_users - n) <= 0.05 * n
