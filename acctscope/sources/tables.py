"""Declared schemas and typed scans of the account tables.

Tables are read with a declared schema, never inferred, so a file with an
unexpected column type fails at the scan instead of deep inside a job. Each
table lives at ``<location>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("hobbies", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

ACCOUNT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_amount", T.DecimalType(18, 2)),
        T.StructField("order_date", T.TimestampType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
    ]
)

ACCOUNT_ACTIVITY = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("activity_timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DUMP_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("limit_param", T.StringType()),
        T.StructField("offset_param", T.StringType()),
        T.StructField("threshold_param", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "account_orders": ACCOUNT_ORDERS,
    "payments": PAYMENTS,
    "account_activity": ACCOUNT_ACTIVITY,
    "dump_lines": DUMP_LINES,
    "api_requests": API_REQUESTS,
}

CORE_TABLES = ("accounts", "account_orders", "payments", "account_activity")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Parquet columns are matched by name, so the declared schema also prunes any
    extra columns a table carries.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def load_tables(spark: SparkSession, location: str, names=CORE_TABLES) -> dict[str, DataFrame]:
    """Typed scans of several tables, keyed by table name."""
    return {name: read_table(spark, location, name) for name in names}


def record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each core table; an empty table gives 0, not a missing row.

    Each count is a global aggregate, so it always yields exactly one row and
    only needs row counts from the scan (no columns are read).
    """
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("total_records")).select(
            F.lit(name).alias("table_name"), "total_records"
        )
        for name in CORE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
