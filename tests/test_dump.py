"""Import of the bulk-export text."""

from pyspark.sql import functions as F

from acctscope.sources import dump
from acctscope.sources.tables import DUMP_LINES, read_table


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], DUMP_LINES)


def test_sections_escapes_and_rejects(spark):
    # a made-up export with one row per kind of dirt
    texts = [
        "-- header comment",
        "SET client_encoding = 'UTF8';",
        "COPY public.accounts (user_id, full_name, status, birth_date, create_time, hobbies, user_name, user_email, msisdn) FROM stdin;",
        "1\tA\\\\B\t1\t0001-06-08 BC\t2024-01-02 03:04:05.123456\tx\\ny\t\\N\t\t\\N",
        "1\tA\\\\B\t1\t0001-06-08 BC\t2024-01-02 03:04:05.123456\tx\\ny\t\\N\t\t\\N",
        "2\tC\\qD\t-1\t2023-02-29\t2024-01-02 03:04:05\th\t\\N\t\\N\t\\N\r",
        "3\tE\t1\t2024-02-29\t2024-01-02 03:04:05\th\t\\N\t\\N\t\\N\r",
        "x4\tE\t1\t\\N\t\\N\th\t\\N\t\\N\t\\N",
        "5\tE\t1\t\\N\t\\N\th\\\t\\N\t\\N\t\\N",
        "6\tE\t1",
        "\\.",
        "",
        "COPY public.payments (transaction_id, order_id, transaction_amount) FROM stdin;",
        "7\t8\t12.345",
        "9\t8\t-12.3",
        "\\.",
    ]
    df = lines(spark, texts)
    acc = {r.line_no: r for r in dump.import_table(df, "accounts").select(
        "line_no", "user_id", "full_name", F.col("birth_date").cast("string").alias("bd"), "hobbies", "user_email", "create_time"
    ).collect()}
    assert sorted(acc) == [4, 5, 7]
    assert acc[4].full_name == "A\\B" and acc[4].hobbies == "x\ny" and acc[4].user_email == ""
    assert acc[4].bd == "0000-06-08"
    assert acc[7].bd == "2024-02-29"
    pay = dump.import_table(df, "payments").collect()
    assert [(r.line_no, str(r.transaction_amount)) for r in pay] == [(15, "-12.30")]
    rej = {r.line_no: (r.table_name, r.reason) for r in dump.import_rejects(df).collect()}
    assert rej == {
        6: ("accounts", "bad_value"),
        8: ("accounts", "bad_value"),
        9: ("accounts", "bad_escape"),
        10: ("accounts", "field_count"),
        14: ("payments", "bad_value"),
    }


def test_every_data_line_loaded_once_or_rejected(spark, mid_location):
    df = read_table(spark, mid_location, "dump_lines")
    data = dump.section_lines(df).select("line_no")
    loaded = None
    for table in dump.IMPORT_SCHEMAS:
        part = dump.import_table(df, table).select("line_no")
        loaded = part if loaded is None else loaded.unionByName(part)
    rejected = dump.import_rejects(df).select("line_no")
    both = loaded.unionByName(rejected)
    assert both.count() == data.count()
    assert both.distinct().count() == data.count()


def test_escaped_backslash_before_letter(spark):
    df = spark.createDataFrame(
        [("a\\\\tb",), ("a\\tb",), ("\\\\\\n",), ("\\N",), ("\\\\N",), ("x\\yz",)], "f string"
    )
    got = [r[0] for r in df.select(dump.decode_field(F.col("f"))).collect()]
    assert got == ["a\\tb", "a\tb", "\\\n", None, "\\N", "xyz"]


def test_sections_end_at_the_next_header_or_terminator(spark, monkeypatch):
    # a made-up export: a header inside an open section, a stray terminator, and an open end
    texts = ["a", "COPY public.payments (x) FROM stdin;", "b", "COPY public.other (y, z) FROM stdin;", "c", "\\.", "d", "\\.", "COPY public.payments (x) FROM stdin;", "e"]
    expected = {(3, "payments", 1), (5, "other", 2), (10, "payments", 1)}
    for most in (64, 1):
        monkeypatch.setattr(dump, "MOST_SECTIONS", most)
        found = dump.section_lines(lines(spark, texts)).collect()
        assert {(r.line_no, r.table_name, len(r.columns)) for r in found} == expected


def test_import_shuffles_no_data_lines(spark, small_location):
    table = dump.import_table(read_table(spark, small_location, "dump_lines"), "accounts")
    plan = table._jdf.queryExecution().executedPlan().toString()
    lines_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in lines_side and "Exchange rangepartitioning" not in lines_side
