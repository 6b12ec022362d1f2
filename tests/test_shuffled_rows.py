"""Work that must not grow beyond the rows that can be part of a result."""

import pytest

from acctscope.operators import clusters
from acctscope.sources.tables import  ACCOUNTS
from acctscope.streaming import jobs as streams


@pytest.fixture
def people(spark):
    """Accounts made up for these tests: only the first two share email and phone."""
    rows = [(1, "Ani", "a@x.id", "0811"), (2, "Ani B", "A@x.id", "62811"), (3, "Cici", "a@x.id", "0812"), (4, "Dodi", "d@x.id", "0811"), (5, "Edo", None, None)]
    return spark.createDataFrame([(user, None, name, email, phone, 1, None, None, None) for user, name, email, phone in rows], ACCOUNTS)


def test_counters_are_kept_by_as_many_tasks_as_there_are_partitions(spark, people, scratch):
    people.coalesce(1).write.parquet(f"{scratch}/accounts")
    query = streams.quality_monitor_stream(spark, f"{scratch}/accounts", f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert streams.current_quality(spark, f"{scratch}/out").first()["total"] == 5
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def alike(spark, count, email, name):
    """Accounts made up for these tests, all with one phone."""
    rows = [(n, f"u{n}", name, email.format(n), "62811", 1, None, None, None) for n in range(1, count + 1)]
    return spark.createDataFrame(rows, ACCOUNTS)


def test_accounts_in_one_hub_need_no_closing(spark, monkeypatch):
    links, close = [], clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", lambda df, left, right: links.append(df.where(f"{left} != {right}").count()) or close(df, left, right))
    rows = clusters.duplicate_account_clusters(alike(spark, 20, "a@x.id", "Ani")).collect()
    assert sorted(map(tuple, rows)) == [(n, 1, 20) for n in range(1, 21)]
    assert links == [0]
