"""Versioned table outputs.

A job never overwrites or deletes what an earlier run wrote. Each run writes a
new version folder under the table's root, and a version counts only once it
is complete: Spark's committer writes ``_SUCCESS`` after every file of the
write is in place, and multi-part versions add a ``_COMPLETE`` marker written
last. Readers take the newest complete version, so a run that stops half way
leaves the previous version in force, and a rerun replaces the output without
appending to it. Listing uses the Hadoop file system of the path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    """Sortable by time, unique across concurrent runs."""
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Write the completion marker of a multi-part version (after all parts)."""
    fs, p = _fs(spark, version_path)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), False)
    out.close()


def list_complete_versions(spark: SparkSession, root: str, parts: tuple[str, ...] = ()) -> list[str]:
    """Complete version folders under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("v="))
    done = []
    for name in names:
        base = f"{root.rstrip('/')}/{name}"
        if parts:
            ok = _exists(spark, f"{base}/{MARKER}")
        else:
            ok = _exists(spark, f"{base}/_SUCCESS")
        if ok:
            done.append(base)
    return done


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, part: str | None = None) -> DataFrame:
    """The newest complete version of a table (or of one part of it)."""
    versions = list_complete_versions(spark, root, (part,) if part else ())
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    path = versions[-1] if part is None else f"{versions[-1]}/{part}"
    return spark.read.parquet(path)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return the table read back from it."""
    path = write_version(df, root, partition_by)
    return df.sparkSession.read.parquet(path)


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write several tables as one new version and return them read back from it.

    The version counts only once every table is in place, so readers that take the
    newest complete version see all the new tables or none of them.
    """
    version = f"{root.rstrip('/')}/{new_version_name()}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{version}/{name}")
    spark = next(iter(tables.values())).sparkSession
    mark_complete(spark, version)
    return {name: spark.read.parquet(f"{version}/{name}") for name in tables}
