"""Column expressions: phones, masks, flags, similarity, rounding and arguments."""

import pytest
from pyspark.sql import functions as F

from acctscope.functions.args import clamp_limit, clamp_offset, clamp_threshold, parse_user_id
from acctscope.functions.flags import flag_columns, percent, severity
from acctscope.functions.phones import mask_phone, phone_core
from acctscope.sources.requests import detect_search_type

PHONES = [
    (None, None, None, False),
    ("", None, None, False),
    ("62", None, "**", True),
    ("abc", None, "ab*", True),
    ("0812345", "812345", "08*****", True),
    ("08123456", "8123456", "08******", False),
    ("812345678", "812345678", "8123****5678", False),
    ("620812345678", "0812345678", "6208****5678", False),
    ("+62 812-000-111", "812000111", "+62 ****-111", True),
    ("628120001112223", "8120001112223", "6281****2223", False),
    ("6281200011122233", "81200011122233", "6281****2233", True),
]


def test_phone_core_mask_and_malformed(spark):
    df = spark.createDataFrame([(p[0],) for p in PHONES], "msisdn string")
    flags = flag_columns("2026-01-01")
    rows = df.select(
        "msisdn", phone_core(F.col("msisdn")).alias("core"), mask_phone(F.col("msisdn")).alias("mask"),
        flags["phone_malformed"].alias("bad"),
    ).collect()
    got = {r.msisdn: (r.core, r.mask, r.bad) for r in rows}
    for stored, core, masked, bad in PHONES:
        assert got[stored] == (core, masked, bad), stored


SIMILARITY = [
    ("word", "two words", 4 / 11),
    ("Arin Balab", "Balab, ARIN", 1.0),
    ("Arin Balab", "Arin Balab Jr", 11 / 14),
    ("José", "Jose", 3 / 7),
    ("arin", "Marina", 2 / 10),
    ("!!", "!!", 0.0),
]


def test_email_birth_and_hobby_flags(spark):
    rows = [
        (1, "a@b.c", None, None), (2, "a@b..c", None, None), (3, "a@b", None, None), (4, "a@@b.c", None, None),
        (5, "a b@c.d", None, None), (6, " ", None, None), (7, "a@b.c\n", None, None), (8, None, None, None),
        (9, "", None, None),
    ]
    df = spark.createDataFrame(rows, "user_id long, user_email string, msisdn string, hobbies string").withColumn(
        "birth_date", F.lit(None).cast("date")
    )
    f = flag_columns("2026-01-01")
    got = {r.user_id: (r.m, r.i) for r in df.select("user_id", f["email_missing"].alias("m"), f["email_invalid"].alias("i")).collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, True), 4: (False, True), 5: (False, True),
                   6: (False, True), 7: (False, True), 8: (True, False), 9: (True, False)}

    dates = spark.createDataFrame([("1899-12-31",), ("1900-01-01",), ("2026-01-01",), ("2026-01-02",)], "d string")
    dates = dates.select(F.col("d").cast("date").alias("birth_date"))
    got = [(r.i, r.f) for r in dates.select(f["birth_impossible"].alias("i"), f["birth_future"].alias("f")).collect()]
    assert got == [(True, False), (False, False), (False, False), (False, True)]
    bc = spark.sql("select make_date(0, 6, 8) as birth_date")
    assert bc.select(f["birth_impossible"]).first()[0] is True

    hob = spark.createDataFrame([("🎸",), ("⚽",), ("é",), ("⭐",), ("🇮🇩",), ("chess, hiking.",), ("",), (None,)], "hobbies string")
    got = [(r.s, r.e, r.n) for r in hob.select(f["hobbies_special"].alias("s"), f["hobbies_emoji"].alias("e"), f["hobbies_null"].alias("n")).collect()]
    assert got == [(True, True, False), (True, True, False), (True, False, False), (True, False, False),
                   (True, False, False), (False, False, False), (False, False, False), (False, False, True)]


def test_percent_and_severity(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (4, 100), (5, 100), (24, 100), (25, 100)], "c long, t long")
    rows = df.select(percent(F.col("c"), F.col("t")).alias("p"), severity(F.col("c"), F.col("t")).alias("s")).collect()
    assert rows[0].p == 14.38
    assert rows[1].p == 0.0
    assert [r.s for r in rows[2:]] == ["low", "medium", "medium", "high"]


def test_search_type_detection(spark):
    cases = [("a@b", "email"), ("123456789", "user_id"), ("0812-345-678", "phone"), ("12a", "name"), ("12-34", "user_id"),
             ("+62 812 3456 7890", "phone")]
    df = spark.createDataFrame(cases, "q string, want string")
    for r in df.select("want", detect_search_type(F.col("q")).alias("got")).collect():
        assert r.got == r.want


def test_python_arguments():
    assert [clamp_limit(x) for x in (0, -1, 500, "abc", 7)] == [10, 10, 100, 10, 7]
    assert [clamp_offset(x) for x in (-3, "x", 20)] == [0, 0, 20]
    assert [clamp_threshold(x) for x in (-1, 2, "abc", 0.5)] == [0.0, 1.0, 0.7, 0.5]
    assert parse_user_id("007") == 7
    assert parse_user_id("+7") is None
    assert parse_user_id("9" * 19) is None
    assert parse_user_id("12 ") is None
