"""Searches, the containment join and the results sort."""

import datetime as dt

from acctscope.operators import search
from acctscope.sources.tables import ACCOUNTS, read_table

T0 = dt.datetime(2020, 1, 1)


def accounts(spark):
    rows = [
        (1, None, "Arin Balab", "USER0@example.com", "62812000111", 1, None, None, T0),
        (2, None, "MARINA Dewi", "user0@EXAMPLE.com", "0812000111", -1, None, None, T0),
        (3, "nick3", "Tomas", "user0@example.com ", "+62 812000111", 1, None, None, None),
        (4, None, "50% off_sale", "x@y.z", "812000111", 1, None, None, T0),
        (5, None, None, None, None, None, None, None, T0),
        (6, None, "Ana\\Maria", "ana@y.z", "", 1, None, None, T0),
        (7, None, "  Lena ", "l@y.z", "6281", 1, None, None, T0),
    ]
    return spark.createDataFrame(rows, ACCOUNTS)


def test_email_search_ignores_case_not_space(spark):
    out = search.search_email(accounts(spark), "User0@Example.COM").collect()
    assert [(r.user_id, r.rank, r.total) for r in out] == [(1, 1, 2), (2, 2, 2)]
    page = search.search_email(accounts(spark), "user0@example.com", limit=1, offset=1).collect()
    assert [(r.user_id, r.rank, r.total) for r in page] == [(2, 2, 2)]
    assert search.search_email(accounts(spark), "").count() == 0
    assert search.search_email(accounts(spark), "' OR 1=1--").count() == 0


def test_phone_search_compares_stored_value(spark):
    out = search.search_phone(accounts(spark), "0812-000-111").collect()
    assert [r.user_id for r in out] == [1, 2]
    assert out[0].msisdn == "6281****0111"
    assert search.search_phone(accounts(spark), "62").count() == 0


def test_user_id_search(spark):
    assert [r.user_id for r in search.search_user_id(accounts(spark), "007").collect()] == [7]
    assert search.search_user_id(accounts(spark), "+7").count() == 0
    assert search.search_user_id(accounts(spark), "9" * 19).count() == 0
    assert search.search_user_id(accounts(spark), "7", offset=1).count() == 0


def test_name_search_wildcards_and_rank(spark):
    out = search.search_name(accounts(spark), "arin").collect()
    assert [r.user_id for r in out] == [1, 2]
    assert out[0].name_sim > out[1].name_sim
    assert [r.user_id for r in search.search_name(accounts(spark), "50_ off").collect()] == [4]
    assert [r.user_id for r in search.search_name(accounts(spark), "a%b").collect()] == [1]
    assert [r.user_id for r in search.search_name(accounts(spark), "nick3").collect()] == [3]
    capped = search.search_name(accounts(spark), "a", cap=2).collect()
    assert {r.total for r in capped} == {2}
    assert search.search_name(accounts(spark), "").count() == 0


def test_sort_results_is_stable(spark):
    rows = spark.createDataFrame(
        [(1, 10, "b", 1, T0, 1), (1, 11, None, None, None, 2), (1, 12, "B", 1, T0, 3), (1, 13, "a", 0, T0, 4)],
        "request_id long, user_id long, full_name string, status int, created_at timestamp, rank int",
    )
    asc = [r.user_id for r in search.sort_results(rows, "full_name").orderBy("position").collect()]
    assert asc == [11, 13, 10, 12]
    desc = [r.user_id for r in search.sort_results(rows, "full_name", True).orderBy("position").collect()]
    assert desc == [10, 12, 13, 11]
    st = [r.user_id for r in search.sort_results(rows, "status").orderBy("position").collect()]
    assert st == [11, 13, 10, 12]
