"""Plan shape: no Python UDFs, no Cartesian products, pruned scans."""

import pytest

from acctscope.plans import jobs

QUERIES = [
    "quality_summary", "key_duplicate_stats", "data_issues", "shared_ip_groups", "order_history_groups",
    "activity_pattern_groups", "user_profiles_all", "possible_duplicates_all", "name_contains_join",
    "search_requests_batch", "duplicate_requests_batch", "import_dump_rejects", "duplicate_pairs",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_udf_or_cartesian(spark, small_location, name):
    fn = getattr(jobs, f"{name}_job")
    df = fn(spark, small_location)
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_location):
    df = jobs.quality_summary_job(spark, small_location)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "hobbies" not in line and "full_name" not in line
