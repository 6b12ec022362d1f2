"""Conformed tables, payments against orders, cleansed accounts and refreshes from an export."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acctscope.functions.flags import flag_columns
from acctscope.operators.cleansing import cleansed_accounts, cleansing_log
from acctscope.operators.payments import payment_reconciliation, payments_without_order
from acctscope.operators.refresh import apply_export, refreshed_tables
from acctscope.sources.conform import conform_table, import_delivered_tables
from acctscope.sources.sinks import list_complete_versions, read_latest
from acctscope.sources.tables import ACCOUNT_ORDERS, ACCOUNTS, PAYMENTS, load_tables, read_table
from tests.helpers import as_bag


def orders(spark, rows):
    return spark.createDataFrame(rows, "ORDER_DATE timestamp_ntz, Order_Amount decimal(38,18), note string, ORDER_ID decimal(38,18), user_id double")


def test_delivered_orders_take_the_declared_shape(spark):
    when = dt.datetime(2024, 3, 31, 2, 30)
    frame = orders(spark, [(when, Decimal("12.30"), "x", Decimal(2**63 - 1), 7.0), (None, None, None, Decimal(2), None)])
    for zone in ("UTC", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            out = conform_table(frame, "account_orders")
            assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in ACCOUNT_ORDERS]
            rows = out.select("order_id", "user_id", "order_amount", F.unix_micros("order_date")).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        micros = int(when.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert [tuple(r) for r in rows] == [(2**63 - 1, 7, Decimal("12.30"), micros), (2, None, None, None)]
    assert as_bag(conform_table(out, "account_orders").collect()) == as_bag(out.collect())


@pytest.mark.parametrize("row", [(None, Decimal("1.005"), "", Decimal(1), 1.0), (None, None, "", Decimal(2**63), 1.0), (None, None, "", Decimal(1), 1.5)])
def test_values_that_do_not_fit_stop_the_job(spark, row):
    with pytest.raises(Exception, match="does not fit"):
        conform_table(orders(spark, [row]), "account_orders").collect()


def test_tables_of_another_shape_are_refused(spark, scratch):
    frame = spark.createDataFrame([(1, 2, "3")], "transaction_id int, order_id int, transaction_amount string")
    assert conform_table(frame, "payments").collect()[0].transaction_amount == Decimal("3.00")
    with pytest.raises(ValueError, match="lacks the columns order_id"):
        conform_table(frame.drop("order_id"), "payments")
    with pytest.raises(ValueError, match="several columns"):
        conform_table(frame.select("*", F.lit(1).alias("x")).toDF("transaction_id", "order_id", "transaction_amount", "ORDER_ID"), "payments")
    with pytest.raises(TypeError):
        conform_table(frame.withColumn("order_id", F.array(F.lit(1))), "payments")
    bad = frame.withColumn("transaction_amount", F.lit("much"))
    assert import_delivered_tables({"payments": frame}, scratch)["payments"].count() == 1
    with pytest.raises(Exception, match="does not fit"):
        import_delivered_tables({"payments": bad}, scratch)
    assert len(list_complete_versions(spark, scratch, ("payments",))) == 1
    assert read_latest(spark, scratch, "payments").count() == 1


def test_orders_against_their_payments(spark):
    owed = spark.createDataFrame([(1, 9, Decimal(10), None), (2, None, None, None), (3, 9, Decimal(-4), None)], ACCOUNT_ORDERS)
    posted = [(1, 1, "4"), (2, 1, "4"), (3, 1, "4"), (4, 1, None), (5, 1, None), (6, 2, "1.5"), (7, None, "8"), (8, 77, "9")]
    paid = spark.createDataFrame([(n, order, amount and Decimal(amount)) for n, order, amount in posted], PAYMENTS)
    rows = {r.order_id: tuple(r)[3:] for r in payment_reconciliation(owed, paid).collect()}
    assert rows == {1: (5, Decimal(12), Decimal(-2), 2), 2: (1, Decimal("1.5"), None, 0), 3: (0, Decimal(0), Decimal(-4), 0)}
    assert sorted(r.transaction_id for r in payments_without_order(owed, paid).collect()) == [7, 8]


def test_payments_are_all_accounted_for(spark, small_location):
    t = load_tables(spark, small_location)
    found = payment_reconciliation(t["account_orders"], t["payments"]).agg(F.sum("paid_total")).first()[0]
    left = payments_without_order(t["account_orders"], t["payments"]).agg(F.sum("transaction_amount")).first()[0]
    assert found + (left or 0) == t["payments"].agg(F.sum("transaction_amount")).first()[0]


def test_contact_data_is_repaired_or_blanked(spark):
    day, later = dt.date(2000, 2, 3), dt.date(2030, 1, 1)
    # made-up contact data
    given = [
        (1, "Ann@Mail.test \n", "+62 812-000-111", day, ("ann@mail.test", "62812000111", day, ["user_email", "msisdn"])),
        (2, "a@@b.c", "0812", later, (None, None, None, ["user_email", "msisdn", "birth_date"])),
        (3, "", "", dt.date(1899, 12, 31), (None, None, None, ["user_email", "msisdn", "birth_date"])),
        (4, None, None, None, (None, None, None, [])),
        (5, "ann@mail.test", "62812000111", day, ("ann@mail.test", "62812000111", day, [])),
    ]
    accounts = spark.createDataFrame([(n, None, None, mail, phone, 1, born, None, None) for n, mail, phone, born, _ in given], ACCOUNTS)
    rows = {r.user_id: (r.user_email, r.msisdn, r.birth_date, r.changes) for r in cleansed_accounts(accounts, "2024-06-01").collect()}
    assert rows == {n: wanted for n, *_, wanted in given}
    log = cleansing_log(accounts, "2024-06-01").where("user_id in (1, 3)").collect()
    assert {(r.user_id, r.column_name, r.original, r.cleansed) for r in log} == {
        (1, "user_email", "Ann@Mail.test \n", "ann@mail.test"), (1, "msisdn", "+62 812-000-111", "62812000111"),
        (3, "user_email", "", None), (3, "msisdn", "", None), (3, "birth_date", "1899-12-31", None),
    }


def test_cleansed_accounts_are_clean_and_stay_so(spark, small_location):
    accounts = read_table(spark, small_location, "accounts")
    once = cleansed_accounts(accounts, "2024-06-01")
    flags = flag_columns("2024-06-01")
    bad = flags["email_invalid"] | flags["phone_malformed"] | flags["birth_impossible"] | flags["birth_future"]
    assert once.count() == accounts.count() and once.where(bad).count() == 0
    assert cleansed_accounts(once, "2024-06-01").where(F.size("changes") > 0).count() == 0
    assert once.agg(F.sum(F.size("changes"))).first()[0] == cleansing_log(accounts, "2024-06-01").count()


def test_exported_rows_replace_stored_ones(spark):
    stored = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (2, "c", 0), (None, "d", 0)], "id int, value string, own int")
    exported = spark.createDataFrame([(5, 1, "old"), (9, 1, None), (7, 3, "new"), (8, None, "none")], "line_no bigint, id int, value string")
    once = apply_export(stored, exported, "id")
    assert as_bag(once.collect()) == as_bag([{"id": 1, "value": None, "own": None}, {"id": 2, "value": "c", "own": 0}, {"id": None, "value": "d", "own": 0}, {"id": 3, "value": "new", "own": None}])
    assert as_bag(apply_export(once, exported, "id").collect()) == as_bag(once.collect())
