"""A durable quality snapshot: summary and full report published as one version.

The report is slow to compute over a large table, so it is computed by a job
and published; readers serve the newest complete version. The summary and the
report are written as two parts of one version folder, and the version is
marked complete only after both are in place, so a reader never sees a
version with only one of them, and a failed run leaves the previous version
in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.functions.flags import as_date
from acctscope.operators.common import side_by_side
from acctscope.operators.quality import quality_report, quality_summary
from acctscope.sources.sinks import list_complete_versions, mark_complete, new_version_name


def publish_quality_snapshot(accounts: DataFrame, root: str, as_of=None) -> str:
    """Compute and publish a new snapshot version; returns the version path."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    spark = accounts.sparkSession
    summary = side_by_side(
        accounts.agg(F.count(F.lit(1)).alias("total_records")), quality_summary(accounts)
    ).select(as_date(as_of).alias("as_of"), "total_records", "duplicates", "missing_fields", "quality_score")
    report = quality_report(accounts, as_of, include_dups=True)
    version = f"{root.rstrip('/')}/{new_version_name()}"
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{version}/summary")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{version}/report")
    mark_complete(spark, version)
    return version


def latest_snapshot(spark, root: str, part: str = "summary") -> DataFrame:
    """One part of the newest complete snapshot version."""
    versions = list_complete_versions(spark, root, ("summary", "report"))
    if not versions:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(f"{versions[-1]}/{part}")


def quality_snapshot(accounts: DataFrame, root: str, as_of=None) -> DataFrame:
    """Publish a new snapshot and serve the newest complete one."""
    publish_quality_snapshot(accounts, root, as_of)
    return latest_snapshot(accounts.sparkSession, root, "summary")
