"""Streams: results equal the batch answer, across restarts from the checkpoint."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from acctscope.operators import quality
from acctscope.sources.tables import read_table
from acctscope.streaming import jobs as streams


def split_by_received(spark, df, folder, parts):
    """Write the log as numbered files in received_at order, as a stream would see them."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "activity_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return [os.path.join(folder, f"part{i:03d}") for i in range(1, parts + 1)]


def stage(files, inbox, upto):
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f) + ".parquet")
        if not os.path.exists(target):
            (src,) = [x for x in os.listdir(f) if x.endswith(".parquet")]
            os.link(os.path.join(f, src), target)


def test_quality_monitor_counts_once(spark, small_location, scratch):
    acc = read_table(spark, small_location, "accounts")
    inbox = os.path.join(scratch, "accounts")
    halves = acc.randomSplit([0.5, 0.5], seed=7)
    out, ck = os.path.join(scratch, "qm"), os.path.join(scratch, "qm_ck")
    halves[0].write.parquet(os.path.join(scratch, "h0"))
    halves[1].write.parquet(os.path.join(scratch, "h1"))
    os.makedirs(inbox)
    for h in ("h0", "h1", "h1"):
        for f in os.listdir(os.path.join(scratch, h)):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{h}-{f}")):
                os.link(os.path.join(scratch, h, f), os.path.join(inbox, f"{h}-{f}"))
        streams.quality_monitor_stream(spark, inbox, out, ck).awaitTermination()
    score = quality.quality_summary(acc).first().quality_score
    future = set()
    # accounts read on an early date are seen as of the date asked for
    for as_of in ("1980-01-01", "2026-01-01", "2500-01-01"):
        row = streams.current_quality(spark, out, as_of).first().asDict()
        assert row.pop("quality_score") == score
        assert row == quality.quality_counters(acc, as_of).first().asDict()
        future.add(row["birth_future"])
    assert len(future) > 1
