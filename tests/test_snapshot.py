"""Versioned outputs and the quality snapshot."""

import os

from acctscope.plans import snapshot
from acctscope.sources.sinks import list_complete_versions, publish, read_latest
from acctscope.sources.tables import read_table


def test_snapshot_versions(spark, small_location, scratch):
    acc = read_table(spark, small_location, "accounts")
    root = os.path.join(scratch, "snap")
    first = snapshot.publish_quality_snapshot(acc, root, "2026-01-01")
    # a run that stopped after one part: no completion marker
    broken = os.path.join(root, "v=9999999999999-broken")
    acc.limit(1).write.parquet(os.path.join(broken, "summary"))
    second = snapshot.publish_quality_snapshot(acc.limit(10), root, "2026-01-02")
    versions = list_complete_versions(spark, root, ("summary", "report"))
    assert versions == [first, second]
    row = snapshot.latest_snapshot(spark, root).first()
    assert (str(row.as_of), row.total_records) == ("2026-01-02", 10)
    assert spark.read.parquet(os.path.join(first, "summary")).first().total_records == acc.count()
    assert snapshot.latest_snapshot(spark, root, "report").count() == 1


def test_publish_replaces_without_deleting(spark, scratch):
    root = os.path.join(scratch, "t")
    publish(spark.range(5), root)
    publish(spark.range(3), root)
    assert read_latest(spark, root).count() == 3
    assert len(list_complete_versions(spark, root)) == 2
