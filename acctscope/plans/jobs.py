"""Table-level jobs: each reads the tables at a location and returns one result.

Every function here takes ``(spark, location)``, where ``location`` is the
folder holding ``<table>.parquet`` for each table, and returns a DataFrame.
Parameters that a lookup needs (a search term, a target account) are taken
from the request log (``api_requests``), so each job answers a real logged
request; thresholds, limits and dates use the service's defaults.

Jobs that maintain a table write it as a new version under the shared work
folder (``spark.checkpoint.dir``) and return the table read back from that
version, which also cuts the lineage of the plan that built it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.operators import activity, cleansing, clusters, customers, duplicates, groups, names, payments, profiles, quality, refresh, search
from acctscope.operators.name_index import name_index
from acctscope.plans import batch, snapshot
from acctscope.session import shared_root
from acctscope.sources import dump, requests
from acctscope.sources.sinks import publish, publish_tables
from acctscope.sources.tables import load_tables, read_table, record_counts, table_path
from acctscope.streaming import jobs as streams


def today() -> dt.date:
    """The date the quality rules compare against (UTC)."""
    return dt.datetime.now(dt.timezone.utc).date()


def output_root(spark: SparkSession, name: str, location: str) -> str:
    """Where a job keeps its versions for the tables at ``location``."""
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/acctscope/{name}/{tag}"


def _accounts(spark, location) -> DataFrame:
    return read_table(spark, location, "accounts")


def _tables(spark, location) -> dict[str, DataFrame]:
    return load_tables(spark, location)


def _name_index(spark, location):
    """The name index stored for the accounts at ``location``."""
    return name_index(_accounts(spark, location), whole_table=True)


def _first_request(spark, location, endpoint: str, kind: str | None = None, must_exist: bool = False):
    """The earliest valid logged request of an endpoint (and search kind)."""
    req = requests.valid_requests(read_table(spark, location, "api_requests"), endpoint)
    if kind is not None:
        req = req.where(F.col("kind") == kind)
    if must_exist:
        req = req.join(_accounts(spark, location).select(F.col("user_id").alias("target_id")), "target_id", "left_semi")
    return req.orderBy("request_id").limit(1).collect()


# ---- sources -----------------------------------------------------------------


def record_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows of each core table, as the health check reports them."""
    return record_counts(_tables(spark, location))


def request_arguments_job(spark, location):
    """Validated and normalised parameters of every logged request."""
    return requests.request_arguments(read_table(spark, location, "api_requests"))


def _import(spark, location, table):
    lines = read_table(spark, location, "dump_lines")
    return publish(dump.import_table(lines, table), output_root(spark, f"import_{table}", location))


def import_dump_accounts_job(spark, location):
    """Typed accounts from the bulk export, written as a new version."""
    return _import(spark, location, "accounts")


def import_dump_orders_job(spark, location):
    """Typed orders from the bulk export, written as a new version."""
    return _import(spark, location, "account_orders")


def import_dump_payments_job(spark, location):
    """Typed payments from the bulk export, written as a new version."""
    return _import(spark, location, "payments")


def import_dump_activity_job(spark, location):
    """Typed access-log rows from the bulk export, written as a new version."""
    return _import(spark, location, "account_activity")


def import_dump_rejects_job(spark, location):
    """The export's unloadable data lines with reasons, written as a quarantine."""
    lines = read_table(spark, location, "dump_lines")
    return publish(dump.import_rejects(lines), output_root(spark, "import_rejects", location))


def refresh_from_export_job(spark, location):
    """Apply the bulk export to the stored tables and rebuild every profile.

    The refreshed tables and the lines that cannot be loaded are one version, which
    readers see whole or not at all. Profiles are built from that version.
    """
    lines = read_table(spark, location, "dump_lines")
    parts = refresh.refreshed_tables(_tables(spark, location), lines) | {"rejects": dump.import_rejects(lines)}
    tables = publish_tables(parts, output_root(spark, "refresh_from_export", location))
    return publish(profiles.user_profiles(tables), output_root(spark, "refreshed_profiles", location))


def payment_reconciliation_job(spark, location):
    """Every order against its payments; payments without an order are written beside them."""
    t = load_tables(spark, location, ("account_orders", "payments"))
    parts = {
        "orders": payments.payment_reconciliation(t["account_orders"], t["payments"]),
        "payments_without_order": payments.payments_without_order(t["account_orders"], t["payments"]),
    }
    return publish_tables(parts, output_root(spark, "payment_reconciliation", location))["orders"]


def orphan_references_job(spark, location):
    """Broken or missing references between the core tables."""
    return activity.orphan_references(_tables(spark, location))


def activity_log_dedup_job(spark, location):
    """The access log without delivery repeats, written as a new version."""
    out = activity.activity_log_dedup(read_table(spark, location, "account_activity"))
    return publish(out, output_root(spark, "activity_log_dedup", location))


def approx_ip_user_counts_job(spark, location):
    return activity.approx_ip_user_counts(read_table(spark, location, "account_activity"))


# ---- quality -------------------------------------------------------------------


def flag_records_job(spark, location):
    return quality.flag_records(_accounts(spark, location), today())


def key_duplicate_stats_job(spark, location):
    return quality.key_duplicate_stats(_accounts(spark, location))


def key_duplicate_stats_canonical_job(spark, location):
    return quality.key_duplicate_stats_canonical(_accounts(spark, location))


def email_quality_job(spark, location):
    return quality.email_quality(_accounts(spark, location))


def phone_quality_job(spark, location):
    return quality.phone_quality(_accounts(spark, location))


def birth_date_quality_job(spark, location):
    return quality.birth_date_quality(_accounts(spark, location), today())


def hobbies_quality_job(spark, location):
    return quality.hobbies_quality(_accounts(spark, location))


def status_distribution_job(spark, location):
    return quality.status_distribution(_accounts(spark, location))


def status_labels_job(spark, location):
    return quality.status_labels(_accounts(spark, location))


def status_share_job(spark, location):
    return quality.status_share(_accounts(spark, location))


def issue_examples_job(spark, location):
    return quality.issue_examples(_accounts(spark, location), today())


def data_issues_job(spark, location):
    return quality.data_issues(_accounts(spark, location), today())


def quality_summary_job(spark, location):
    return quality.quality_summary(_accounts(spark, location))


def field_completeness_job(spark, location):
    return quality.field_completeness(_accounts(spark, location))


def overview_kpis_job(spark, location):
    return quality.overview_kpis(_accounts(spark, location))


def bad_account_rows_job(spark, location):
    """Accounts with reported issues, written as a quarantine table."""
    out = quality.bad_account_rows(_accounts(spark, location), today())
    return publish(out, output_root(spark, "bad_account_rows", location))


def cleansed_accounts_job(spark, location):
    """Accounts with repaired contact data, published together with the log of changes."""
    accounts, as_of = _accounts(spark, location), today()
    parts = {"accounts": cleansing.cleansed_accounts(accounts, as_of), "changes": cleansing.cleansing_log(accounts, as_of)}
    return publish_tables(parts, output_root(spark, "cleansed_accounts", location))["accounts"]


def approx_key_cardinality_job(spark, location):
    return quality.approx_key_cardinality(_accounts(spark, location))


def quality_report_job(spark, location):
    """The full nested quality report, as one JSON document."""
    report = quality.quality_report(_accounts(spark, location), today())
    return report.select(F.to_json(F.struct(*report.columns)).alias("report"))


def quality_snapshot_job(spark, location):
    """Publish summary and report as a new version; serve the newest."""
    return snapshot.quality_snapshot(_accounts(spark, location), output_root(spark, "quality_snapshot", location), today())


def duplicate_pairs_job(spark, location):
    return quality.duplicate_pairs(_accounts(spark, location))


# ---- search --------------------------------------------------------------------


def normalize_phones_job(spark, location):
    from acctscope.functions.phones import phone_core, phone_intl, phone_local

    a = _accounts(spark, location)
    core = phone_core(F.col("msisdn"))
    return a.select(
        "user_id", "msisdn", core.alias("phone_core"), phone_intl(core).alias("phone_intl"), phone_local(core).alias("phone_local")
    )


def masked_accounts_job(spark, location):
    """Every account in the search result shape, written as the masked export."""
    out = search.masked_accounts(_accounts(spark, location))
    return publish(out, output_root(spark, "masked_accounts", location))


def _first_found_term(spark, location, kind: str):
    """The term of the earliest logged search of a kind that finds an account."""
    req = requests.valid_requests(read_table(spark, location, "api_requests"), "search").where(F.col("kind") == kind)
    acc = _accounts(spark, location)
    if kind == "email":
        keys = acc.select(F.lower("user_email").alias("k"))
        hit = req.join(keys, F.lower(req["term"]) == keys["k"], "left_semi")
    elif kind == "phone":
        from acctscope.functions.phones import phone_core, phone_intl, phone_local

        core = phone_core(F.col("term"))
        v = req.select("request_id", "term", F.explode(F.array(phone_intl(core), phone_local(core))).alias("k"))
        hit = v.join(acc.select(F.col("msisdn").alias("k")), "k", "left_semi")
    elif kind == "user_id":
        ids = req.withColumn("k", F.when(F.col("term").rlike(r"^[0-9]{1,19}\z"), F.col("term").try_cast("bigint")))
        hit = ids.join(acc.select(F.col("user_id").alias("k")), "k", "left_semi")
    else:
        hit = req
    first = hit.select("request_id", "term").orderBy("request_id").limit(1).collect()
    return first[0]["term"] if first else None


def _search(spark, location, kind, fn, **kw):
    return fn(_accounts(spark, location), _first_found_term(spark, location, kind), **kw)


def search_email_job(spark, location):
    """The earliest logged email search that finds an account, first page."""
    return _search(spark, location, "email", search.search_email)


def search_phone_job(spark, location):
    """The earliest logged phone search that finds an account, first page."""
    return _search(spark, location, "phone", search.search_phone)


def search_user_id_job(spark, location):
    """The earliest logged id search that finds an account."""
    return _search(spark, location, "user_id", search.search_user_id)


def search_name_job(spark, location):
    """The first logged name search, first page."""
    return _search(spark, location, "name", search.search_name)


def _name_terms(spark, location):
    req = requests.valid_requests(read_table(spark, location, "api_requests"), "search")
    return batch.search_name_terms(req)


def name_contains_join_job(spark, location):
    """Every logged name term against every account."""
    return names.name_contains_join(_name_terms(spark, location), _accounts(spark, location), 1000, _name_index(spark, location))


def name_match_scores_job(spark, location):
    terms = _name_terms(spark, location)
    accounts = _accounts(spark, location)
    pairs = names.name_contains_join(terms, accounts, 1000, _name_index(spark, location))
    return names.name_match_scores(pairs, terms, accounts)


def search_requests_batch_job(spark, location):
    """Every logged search answered, written per request kind."""
    out = batch.search_requests_batch(_accounts(spark, location), read_table(spark, location, "api_requests"), _name_index(spark, location))
    return publish(out, output_root(spark, "search_requests_batch", location), partition_by=["kind"]).select(
        *batch.SEARCH_BATCH_COLUMNS
    )


def sort_results_job(spark, location):
    """Each logged search's page re-sorted by name, ascending."""
    rows = batch.search_requests_batch(_accounts(spark, location), read_table(spark, location, "api_requests"), _name_index(spark, location))
    return search.sort_results(rows, "full_name", False)


# ---- profiles ------------------------------------------------------------------


def user_profile_job(spark, location):
    """The profile of the first logged profile request's account."""
    first = _first_request(spark, location, "profile", must_exist=True)
    uid = first[0]["target_id"] if first else None
    return profiles.user_profile(_tables(spark, location), uid)


def user_profiles_all_job(spark, location):
    """Profiles of every account, written as the profile table."""
    out = profiles.user_profiles(_tables(spark, location))
    return publish(out, output_root(spark, "user_profiles_all", location))


def merged_customer_profiles_job(spark, location):
    """One profile per likely person over all its accounts, written as the merged profile table."""
    out = customers.merged_customer_profiles(_tables(spark, location))
    return publish(out, output_root(spark, "merged_customer_profiles", location))


def profile_requests_batch_job(spark, location):
    return batch.profile_requests_batch(_tables(spark, location), read_table(spark, location, "api_requests"))


# ---- duplicates ----------------------------------------------------------------


def _dup_request(spark, location):
    first = _first_request(spark, location, "duplicates", must_exist=True)
    return first[0] if first else None


def _dup_target(spark, location):
    r = _dup_request(spark, location)
    return r["target_id"] if r else None


def duplicate_candidates_job(spark, location):
    """Candidates of the first logged duplicate lookup's account."""
    return duplicates.duplicate_candidates(_accounts(spark, location), _dup_target(spark, location))


def possible_duplicates_job(spark, location):
    """The earliest logged duplicate lookup, with its own threshold and limit."""
    r = _dup_request(spark, location)
    if r is None:
        return duplicates.possible_duplicates(_accounts(spark, location), None)
    return duplicates.possible_duplicates(_accounts(spark, location), r["target_id"], r["threshold"], r["limit_value"])


def possible_duplicates_all_job(spark, location):
    return duplicates.possible_duplicates_all(_accounts(spark, location))


def possible_duplicates_all_canonical_job(spark, location):
    return duplicates.possible_duplicates_all_canonical(_accounts(spark, location))


def profile_history_job(spark, location):
    t = _tables(spark, location)
    return profiles.profile_history(t["accounts"], t["account_orders"], t["payments"])


def request_outcomes_job(spark, location):
    return batch.request_outcomes(_tables(spark, location), read_table(spark, location, "api_requests"))


def duplicate_requests_batch_job(spark, location):
    return batch.duplicate_requests_batch(_accounts(spark, location), read_table(spark, location, "api_requests"))


def duplicate_account_clusters_job(spark, location):
    """Clusters at the default threshold, written as the cluster assignment."""
    out = clusters.duplicate_account_clusters(_accounts(spark, location))
    return publish(out, output_root(spark, "duplicate_account_clusters", location))


# ---- groups --------------------------------------------------------------------


def shared_ip_groups_job(spark, location):
    return groups.shared_ip_groups(read_table(spark, location, "account_activity"))


def order_history_groups_job(spark, location):
    return groups.order_history_groups(read_table(spark, location, "account_orders"))


def activity_pattern_groups_job(spark, location):
    return groups.activity_pattern_groups(read_table(spark, location, "account_activity"))


def duplicate_groups_job(spark, location):
    return groups.duplicate_groups(_tables(spark, location), "ip_address", 10)


def duplicate_group_summary_job(spark, location):
    found = groups.duplicate_groups(_tables(spark, location), "ip_address", 10)
    return groups.duplicate_group_summary(found, "ip_address")


def group_requests_batch_job(spark, location):
    return batch.group_requests_batch(_tables(spark, location), read_table(spark, location, "api_requests"))


# ---- streams -------------------------------------------------------------------


def _stream_dirs(spark, name, location):
    root = output_root(spark, name, location)
    return f"{root}/out", f"{root}/checkpoint"


def quality_monitor_stream_job(spark, location):
    """Run the counters stream over everything that has arrived; serve the row."""
    out, ck = _stream_dirs(spark, "quality_monitor_stream", location)
    streams.quality_monitor_stream(spark, table_path(location, "accounts"), out, ck).awaitTermination()
    return streams.current_quality(spark, out, today())


def activity_rollup_stream_job(spark, location):
    out, ck = _stream_dirs(spark, "activity_rollup_stream", location)
    streams.activity_rollup_stream(spark, table_path(location, "account_activity"), out, ck).awaitTermination()
    return streams.current_rollup(spark, out)


def shared_ip_groups_stream_job(spark, location):
    out, ck = _stream_dirs(spark, "shared_ip_groups_stream", location)
    streams.shared_ip_groups_stream(spark, table_path(location, "account_activity"), out, ck).awaitTermination()
    return streams.current_groups(spark, out, "ip_address", "high")


def activity_pattern_groups_stream_job(spark, location):
    out, ck = _stream_dirs(spark, "activity_pattern_groups_stream", location)
    streams.activity_pattern_groups_stream(spark, table_path(location, "account_activity"), out, ck).awaitTermination()
    return streams.current_groups(spark, out, "activity_pattern", "low")
