"""Continuously maintained tables over append-only streams.

Each job is a Structured Streaming query whose state lives in Spark's state
store under its checkpoint folder, so a restarted query resumes from the last
committed micro-batch and neither loses nor double-counts rows. Results are
published from ``foreachBatch`` as per-epoch delta folders named by the batch
id; a replayed batch writes the same rows again, and readers take the latest
row per key, which makes publishing idempotent. No watermark is set: the
jobs must count rows that arrive hours or days late in the bucket they belong
to, so no state is ever dropped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctscope.operators.groups import GROUP_COLUMNS, activity_hour_pairs, shared_ip_pairs
from acctscope.operators.common import rank_globally
from acctscope.functions.flags import FLAG_NAMES, flag_columns
from acctscope.operators.quality import STATUS_COLUMNS, counter_columns
from acctscope.sources.sinks import _fs, list_complete_versions
from acctscope.sources.tables import ACCOUNT_ACTIVITY, ACCOUNTS


COUNTERS = ["total", *FLAG_NAMES, *STATUS_COLUMNS.values()]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A table is normally a folder of files, which new files join as they land.
    A table kept as one file is streamed as a glob naming just that file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """An append-only file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(spark, path))


def _delta_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/v={epoch:013d}-{uuid.uuid4().hex[:8]}"


def read_deltas(spark: SparkSession, root: str) -> DataFrame | None:
    """All complete delta folders with their epoch, or None before the first."""
    versions = list_complete_versions(spark, root)
    if not versions:
        return None
    df = spark.read.parquet(*versions)
    return df.withColumn("_epoch", F.regexp_extract(F.input_file_name(), r"v=([0-9]+)-", 1).cast("long"))


def latest_per_key(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key across delta epochs."""
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return deltas.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_epoch")


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


# ---------------------------------------------------------------------------
# Quality counters over the accounts stream
# ---------------------------------------------------------------------------


# any date does: the counter that depends on it is left out
SOME_DAY = "2000-01-01"


def _counts_by_birth_date(accounts: DataFrame) -> DataFrame:
    """The quality counters for each birth date, but for the one that depends on today."""
    return accounts.groupBy("birth_date").agg(*counter_columns(SOME_DAY)).drop("birth_future")


def _quality_row(counts: DataFrame, as_of) -> DataFrame:
    """The counters of all birth dates and the score as one row, as seen on the date ``as_of``."""
    future = flag_columns(as_of)["birth_future"]
    totals = [F.coalesce(F.sum(F.when(future, F.col("total"))), F.lit(0)).alias(c) if c == "birth_future" else F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTERS]
    score = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.floor((F.lit(1.0) - F.col("missing_any").cast("double") / F.col("total").cast("double")) * 10000.0 + 0.5) / 100.0
    )
    return counts.agg(*totals).select(*[F.col(c).cast("bigint").alias(c) for c in COUNTERS], score.alias("quality_score"))


def quality_monitor_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the quality counters current over an accounts stream.

    The state is a row of counters for each birth date, so its size is bounded by
    the calendar. After every trigger these rows are published as a new version, and
    :func:`current_quality` serves them as one row for any date.
    """
    counts = _counts_by_birth_date(read_stream(spark, source, ACCOUNTS))

    def publish(batch: DataFrame, epoch: int) -> None:
        # shuffled into one file: merging the partitions instead would hold all their state in one task
        batch.repartition(1).write.mode("errorifexists").parquet(_delta_path(out_root, epoch))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, trigger).start()


def current_quality(spark: SparkSession, out_root: str, as_of=None) -> DataFrame:
    """The newest published counters and the score as of a date, today's in UTC by default.

    Birth dates count as future by that date, whenever their accounts arrived. There
    is no row before the first counters are published.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    versions = list_complete_versions(spark, out_root)
    if not versions:
        return _quality_row(_counts_by_birth_date(spark.createDataFrame([], ACCOUNTS)), as_of).where("false")
    return _quality_row(spark.read.parquet(versions[-1]), as_of)


# ---------------------------------------------------------------------------
# Per-user activity rollup
# ---------------------------------------------------------------------------


def activity_rollup_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert each changed user's activity count and last activity per trigger."""
    rows = read_stream(spark, source, ACCOUNT_ACTIVITY).where(F.col("user_id").isNotNull())
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activity_count"), F.max("activity_timestamp").alias("last_activity")
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("errorifexists").parquet(_delta_path(out_root, epoch))

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, trigger).start()


def current_rollup(spark: SparkSession, out_root: str) -> DataFrame:
    deltas = read_deltas(spark, out_root)
    if deltas is None:
        return spark.createDataFrame([], "user_id bigint, activity_count bigint, last_activity timestamp")
    return latest_per_key(deltas, ["user_id"]).select(
        "user_id", F.col("activity_count").cast("bigint"), "last_activity"
    )


# ---------------------------------------------------------------------------
# Duplicate groups over the access log
# ---------------------------------------------------------------------------


def _groups_stream(
    spark: SparkSession,
    pairs_of,
    source: str,
    out_root: str,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Maintain (attribute, user) pairs and, per trigger, the touched groups.

    The streaming state is one row per distinct pair, keyed on both columns, so
    a hot attribute is spread over many state partitions. After each trigger
    the changed pairs are published, and every attribute they touch gets its
    group row rebuilt from the pair table and published too.
    """
    pairs_root = f"{out_root.rstrip('/')}/pairs"
    groups_root = f"{out_root.rstrip('/')}/groups"
    pairs = pairs_of(read_stream(spark, source, ACCOUNT_ACTIVITY))

    def publish(batch: DataFrame, epoch: int) -> None:
        written = _delta_path(pairs_root, epoch)
        batch.write.mode("errorifexists").parquet(written)
        # from the written copy: reading the batch again would compute it again
        touched = spark.read.schema(batch.schema).parquet(written).select("shared_attribute").distinct()
        current = latest_per_key(read_deltas(spark, pairs_root), ["shared_attribute", "user_id"])
        mine = current.join(touched, "shared_attribute", "left_semi")
        groups = mine.groupBy("shared_attribute").agg(
            F.count(F.lit(1)).alias("user_count"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.min("first_ts").alias("first_activity"),
            F.max("last_ts").alias("last_activity"),
        )
        groups.write.mode("errorifexists").parquet(_delta_path(groups_root, epoch))

    writer = pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, trigger).start()


def current_groups(spark: SparkSession, out_root: str, attribute_type: str, confidence: str) -> DataFrame:
    """The maintained groups, ranked by size and then attribute."""
    deltas = read_deltas(spark, f"{out_root.rstrip('/')}/groups")
    if deltas is None:
        from acctscope.operators.groups import GROUP_SCHEMA

        return spark.createDataFrame([], GROUP_SCHEMA)
    latest = latest_per_key(deltas, ["shared_attribute"]).where(F.col("user_count") > 1)
    ranked = rank_globally(latest, [F.col("user_count").desc(), F.col("shared_attribute").asc()], "group_rank")
    return ranked.select(
        F.col("group_rank").cast("int"),
        "shared_attribute",
        F.lit(attribute_type).alias("attribute_type"),
        F.col("user_count").cast("bigint"),
        "user_ids",
        "first_activity",
        "last_activity",
        F.lit(confidence).alias("confidence"),
    ).select(*GROUP_COLUMNS)


def shared_ip_groups_stream(spark, source, out_root, checkpoint, trigger=None) -> StreamingQuery:
    """Shared-IP groups maintained as access-log rows stream in."""
    return _groups_stream(spark, shared_ip_pairs, source, out_root, checkpoint, trigger)


def activity_pattern_groups_stream(spark, source, out_root, checkpoint, trigger=None) -> StreamingQuery:
    """Same-hour groups maintained as access-log rows stream in, late rows included."""
    return _groups_stream(spark, activity_hour_pairs, source, out_root, checkpoint, trigger)


__all__ = [
    "quality_monitor_stream",
    "current_quality",
    "activity_rollup_stream",
    "current_rollup",
    "shared_ip_groups_stream",
    "activity_pattern_groups_stream",
    "current_groups",
    "stream_path",
]
