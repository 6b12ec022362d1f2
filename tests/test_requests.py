"""Validation of logged request parameters."""

from acctscope.sources.requests import request_arguments
from acctscope.sources.tables import API_REQUESTS


def test_request_arguments(spark):
    # made-up request log rows for the test
    rows = [
        (1, "search", " a@b.c ", None, "0", "-5", None),
        (2, "search", "0812-345-678", None, "500", "x", None),
        (3, "search", "x", "EMAIL", "10", "0", None),
        (4, "search", "   ", None, None, None, None),
        (5, "groups", None, None, "5", None, None),
        (6, "groups", "device", None, "5", None, None),
        (7, "profile", "007", None, None, None, None),
        (8, "duplicates", "9999999999999999999", None, "3", None, "1.5"),
        (9, "duplicates", "42", None, " 1e2", None, "abc"),
        (9, "duplicates", "42", None, " 1e2", None, "abc"),
        (10, "metrics", None, None, None, None, None),
        (11, "search", "  Ana ", "name", "abc", "20", None),
    ]
    df = spark.createDataFrame([r + (None,) for r in rows], API_REQUESTS)
    got = {r.request_id: r for r in request_arguments(df).collect()}
    assert len(got) == 11
    assert (got[1].kind, got[1].term, got[1].limit_value, got[1].offset_value, got[1].error) == ("email", "a@b.c", 10, 0, None)
    assert (got[2].kind, got[2].limit_value, got[2].offset_value) == ("phone", 100, 0)
    assert (got[3].kind, got[3].term, got[3].error) == (None, None, "invalid_type")
    assert got[4].error == "empty_query"
    assert (got[5].kind, got[5].limit_value, got[5].error) == ("ip_address", 5, None)
    assert (got[6].kind, got[6].error) == (None, "invalid_method")
    assert (got[7].target_id, got[7].error) == (7, None)
    assert (got[8].target_id, got[8].error, got[8].threshold) == (None, "invalid_id", 1.0)
    assert (got[9].target_id, got[9].limit_value, got[9].threshold) == (42, 1, 0.7)
    assert (got[10].kind, got[10].error, got[10].limit_value) == (None, None, None)
    assert (got[11].kind, got[11].term, got[11].limit_value, got[11].offset_value) == ("name", "  Ana ", 10, 20)
