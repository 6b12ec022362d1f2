"""Stored tables brought up to date with the rows of a new bulk export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.sources.dump import import_table

KEYS = {"accounts": "user_id", "account_orders": "order_id", "payments": "transaction_id", "account_activity": "activity_id"}


def apply_export(stored: DataFrame, exported: DataFrame, key: str) -> DataFrame:
    """The stored rows, with those of an exported key replaced by its last exported row.

    ``exported`` carries ``line_no``, which tells the last of several rows with one key.
    New keys are added and rows without a key left out. A stored column that the
    export lacks is NULL in its rows. Applying an export twice equals applying it once.
    """
    columns = [name for name in exported.columns if name != "line_no"]
    known = exported.where(F.col(key).isNotNull())
    latest = known.groupBy(key).agg(F.max_by(F.struct(*columns), "line_no").alias("row")).select("row.*")
    kept = stored.join(latest.select(key), key, "left_anti").select(*stored.columns)
    return kept.unionByName(latest, allowMissingColumns=True)


def refreshed_tables(tables: dict[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """The four core tables after the export's loadable lines are applied."""
    return {name: apply_export(tables[name], import_table(lines, name), key) for name, key in KEYS.items()}
