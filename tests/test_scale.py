"""Results that only many rows, long chains or deep pages put at risk."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from acctscope.operators.activity import approx_ip_user_counts
from acctscope.operators.components import connected_components
from acctscope.operators.search import search_email, search_name, search_phone, search_user_id
from acctscope.sources.requests import valid_requests
from acctscope.sources.tables import read_table


def test_a_long_chain_is_one_component(spark):
    links = spark.range(700).select(((F.col("id") * 37) % 701).alias("a"), (((F.col("id") + 1) * 37) % 701).alias("b"))
    rows = connected_components(links, "a", "b").collect()
    assert len(rows) == 701
    assert {row["component"] for row in rows} == {0}
    assert connected_components(links.where("false"), "a", "b").count() == 0


SECOND_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from acctscope.session import shared_root
from acctscope.sources.sinks import publish, read_latest
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
root = shared_root(spark) + "/table"
if sys.argv[2] == "write":
    publish(spark.range(5), root)
print("rows", read_latest(spark, root).count())
"""


def test_another_application_finds_published_tables(tmp_path):
    for step in ("write", "read"):
        done = subprocess.run([sys.executable, "-c", SECOND_APPLICATION, str(tmp_path), step], capture_output=True, text=True, cwd=os.getcwd(), timeout=200)
        assert "rows 5" in done.stdout, done.stderr[-2000:]


@pytest.fixture
def people(spark):
    # accounts made up for this test: one phone in three written forms
    rows = [(1, "+62 812-000-1111", "a@x.id"), (2, "08120001111", "A@x.id"), (3, "628120001111", "a@x.id"), (4, "12", "a@x.id")]
    full = spark.createDataFrame(rows, "user_id bigint, msisdn string, user_email string")
    return full.selectExpr(
        "user_id", "cast(null as string) user_name", "'Ani Putri' full_name", "user_email", "msisdn", "1 status",
        "cast(null as date) birth_date", "cast(null as string) hobbies", "timestamp'2020-01-01' create_time",
    )


def test_addresses_with_few_rows_are_counted_exactly(spark):
    log = spark.range(60 * 199).selectExpr("id as user_id", "concat('10.0.0.', id % 60) as ip_address")
    rows = approx_ip_user_counts(log).collect()
    assert {(row["rows_seen"], row["approx_users"]) for row in rows} == {(199, 199)} and len(rows) == 60
