"""Data-quality profiling of the accounts table.

Every flag count and status bucket comes from one shared global aggregate
(:func:`quality_counters`): a single scan with map-side partial aggregation and
a one-row result. Duplicate-key statistics need one keyed aggregation; both
keys share it by tagging rows with their key name, so the table is scanned once
and shuffled once, and a hot key value (a placeholder phone held by a tenth of
all rows) is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctscope.functions.flags import (
    FLAG_NAMES,
    STATUS_BUCKETS,
    date_text,
    flag_columns,
    percent,
    severity,
    status_bucket,
)
from acctscope.functions.phones import phone_core
from acctscope.operators.common import side_by_side

STATUS_COLUMNS = {"-2": "s_n2", "-1": "s_n1", "0": "s_0", "1": "s_1", "2": "s_2", "3": "s_3", "null": "s_null", "other": "s_other"}


def flag_records(accounts: DataFrame, as_of=None) -> DataFrame:
    """Every account with its eleven quality flags, so bad rows can be listed."""
    flags = flag_columns(as_of)
    return accounts.select("user_id", *[flags[name].alias(name) for name in FLAG_NAMES])


def counter_columns(as_of=None) -> list:
    """Aggregate expressions for the shared counters (also used by the stream)."""
    flags = flag_columns(as_of)
    bucket = status_bucket(F.col("status"))
    cols = [F.count(F.lit(1)).alias("total")]
    cols += [F.count_if(flags[name]).alias(name) for name in FLAG_NAMES]
    cols += [F.count_if(bucket == F.lit(b)).alias(c) for b, c in STATUS_COLUMNS.items()]
    return cols


def quality_counters(accounts: DataFrame, as_of=None) -> DataFrame:
    """One row: total, the eleven flag counts and the eight status bucket counts."""
    return accounts.agg(*counter_columns(as_of))


def _key_values(accounts: DataFrame, canonical: bool = False) -> DataFrame:
    email = F.lower(F.col("user_email"))
    if canonical:
        keyed = accounts.select(F.lit("phone_core").alias("key_name"), phone_core(F.col("msisdn")).alias("key"))
        return keyed.where(F.col("key").isNotNull() & (F.col("key") != ""))
    tagged = accounts.select(
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("key_name"), email.alias("key")),
                F.struct(F.lit("phone").alias("key_name"), F.col("msisdn").alias("key")),
            )
        ).alias("k")
    ).select("k.key_name", "k.key")
    return tagged.where(F.col("key").isNotNull() & (F.col("key") != ""))


def _key_stats(value_counts: DataFrame, names: list[str]) -> DataFrame:
    """Fold per-value counts into one row per key name, present even when empty."""
    aggs = []
    for name in names:
        mine = F.col("key_name") == name
        aggs += [
            F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0)).alias(f"{name}__rows"),
            F.count_if(mine).alias(f"{name}__distinct"),
            F.count_if(mine & (F.col("n") > 1)).alias(f"{name}__dups"),
            F.coalesce(F.sum(F.when(mine, F.col("n") - 1)), F.lit(0)).alias(f"{name}__extra"),
        ]
    wide = value_counts.agg(*aggs)
    rows = ", ".join(
        f"'{n}', `{n}__rows`, `{n}__distinct`, `{n}__dups`, `{n}__extra`" for n in names
    )
    long = wide.selectExpr(f"stack({len(names)}, {rows}) as (key_name, rows_counted, distinct_count, dup_groups, extra_rows)")
    return long.select(
        "key_name",
        F.col("rows_counted").cast("bigint").alias("rows_counted"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        F.col("dup_groups").cast("bigint").alias("dup_groups"),
        F.col("extra_rows").cast("bigint").alias("extra_rows"),
        (F.col("distinct_count") - F.col("dup_groups")).cast("bigint").alias("unique_count"),
    )


def key_duplicate_stats(accounts: DataFrame) -> DataFrame:
    """Distinct, shared and surplus values of the email and raw phone keys.

    The email key is the lower-cased address, the phone key the stored text;
    NULL and empty keys are skipped.
    """
    counts = _key_values(accounts).groupBy("key_name", "key").agg(F.count(F.lit(1)).alias("n"))
    return _key_stats(counts, ["email", "phone"])


def key_duplicate_stats_canonical(accounts: DataFrame) -> DataFrame:
    """The same statistics on the national phone core, so ``0812…`` meets ``62812…``."""
    counts = _key_values(accounts, canonical=True).groupBy("key_name", "key").agg(F.count(F.lit(1)).alias("n"))
    return _key_stats(counts, ["phone_core"])


def _key_wide(stats: DataFrame) -> DataFrame:
    """The key statistics pivoted into one row (email_* and phone_* columns)."""
    cols = []
    for name in ("email", "phone"):
        mine = F.col("key_name") == name
        for c in ("rows_counted", "distinct_count", "dup_groups", "extra_rows", "unique_count"):
            cols.append(F.max(F.when(mine, F.col(c))).alias(f"{name}_{c}"))
    return stats.agg(*cols)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two single-row aggregates as one row."""
    return side_by_side(left, right)


def email_quality(accounts: DataFrame) -> DataFrame:
    c = quality_counters(accounts)
    k = _key_wide(key_duplicate_stats(accounts))
    j = _one_row_join(c, k)
    return j.select(
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") - F.col("email_missing")).cast("bigint").alias("present"),
        F.col("email_missing").cast("bigint").alias("missing_count"),
        percent(F.col("email_missing"), F.col("total")).alias("missing_percent"),
        F.col("email_unique_count").alias("unique"),
        F.col("email_extra_rows").alias("duplicate_count"),
        F.col("email_invalid").cast("bigint").alias("invalid_format"),
    )


def phone_quality(accounts: DataFrame) -> DataFrame:
    c = quality_counters(accounts)
    k = _key_wide(key_duplicate_stats(accounts))
    j = _one_row_join(c, k)
    return j.select(
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") - F.col("phone_missing")).cast("bigint").alias("present"),
        F.col("phone_missing").cast("bigint").alias("missing_count"),
        percent(F.col("phone_missing"), F.col("total")).alias("missing_percent"),
        F.col("phone_unique_count").alias("unique"),
        F.col("phone_extra_rows").alias("duplicate_count"),
        F.col("phone_malformed").cast("bigint").alias("malformed"),
    )


def birth_date_quality(accounts: DataFrame, as_of=None) -> DataFrame:
    c = quality_counters(accounts, as_of)
    return c.select(
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") - F.col("birth_missing")).cast("bigint").alias("present"),
        F.col("birth_missing").cast("bigint").alias("missing_count"),
        percent(F.col("birth_missing"), F.col("total")).alias("missing_percent"),
        (F.col("birth_impossible") + F.col("birth_future")).cast("bigint").alias("invalid_dates"),
        F.col("birth_impossible").cast("bigint").alias("impossible_dates"),
        F.col("birth_future").cast("bigint").alias("future_dates"),
    )


def hobbies_quality(accounts: DataFrame) -> DataFrame:
    c = quality_counters(accounts)
    return c.select(
        F.col("total").cast("bigint").alias("total"),
        F.col("hobbies_null").cast("bigint").alias("null_count"),
        percent(F.col("hobbies_null"), F.col("total")).alias("null_percent"),
        F.col("hobbies_special").cast("bigint").alias("with_special_chars"),
        F.col("hobbies_emoji").cast("bigint").alias("with_emoji"),
    )


def status_distribution(accounts: DataFrame) -> DataFrame:
    """Row counts in the fixed status buckets; empty buckets are left out."""
    c = quality_counters(accounts)
    rows = ", ".join(f"'{b}', `{col}`" for b, col in STATUS_COLUMNS.items())
    long = c.selectExpr(f"stack({len(STATUS_COLUMNS)}, {rows}) as (bucket, count)")
    return long.where(F.col("count") > 0).select("bucket", F.col("count").cast("bigint").alias("count"))


def status_map(accounts: DataFrame) -> DataFrame:
    """The status distribution as one map column, as the report nests it."""
    c = quality_counters(accounts)
    pairs = []
    for b, col in STATUS_COLUMNS.items():
        pairs += [F.lit(b), F.col(col)]
    return c.select(F.map_filter(F.create_map(*pairs), lambda k, v: v > 0).alias("status_distribution"))


# Display labels of the status codes.
STATUS_LABELS = {1: "Active", 0: "Pending", -1: "Suspended"}


def status_label(col) -> F.Column:
    label = F.concat(F.lit("Status "), F.coalesce(col.cast("string"), F.lit("null")))
    for code, text in STATUS_LABELS.items():
        label = F.when(col == code, F.lit(text)).otherwise(label)
    return label


def status_labels(accounts: DataFrame) -> DataFrame:
    """Count per status value, NULL included, with its display label."""
    counts = accounts.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("status", status_label(F.col("status")).alias("label"), F.col("count").cast("bigint"))


def status_share(accounts: DataFrame) -> DataFrame:
    """Share of Active, Pending and Suspended among those three statuses only."""
    c = accounts.agg(*[F.count_if(F.col("status") == code).alias(f"c{i}") for i, code in enumerate(STATUS_LABELS)])
    rows = ", ".join(f"'{text}', {code}, c{i}" for i, (code, text) in enumerate(STATUS_LABELS.items()))
    long = c.selectExpr(f"stack({len(STATUS_LABELS)}, {rows}) as (label, status, count)", "c0 + c1 + c2 as denom")
    return long.where(F.col("count") > 0).select(
        "label",
        F.col("status").cast("int"),
        F.col("count").cast("bigint"),
        (F.col("count").cast("double") / F.col("denom").cast("double") * 100.0).alias("percent"),
    )


def field_completeness(accounts: DataFrame) -> DataFrame:
    c = quality_counters(accounts)
    rows = "'email', email_missing, 'phone', phone_missing, 'birth_date', birth_missing, 'hobbies', hobbies_null"
    long = c.selectExpr("total", f"stack(4, {rows}) as (field, missing)")
    missing_pct = percent(F.col("missing"), F.col("total"))
    return long.select(
        "field",
        F.col("total").cast("bigint"),
        (F.col("total") - F.col("missing")).cast("bigint").alias("present"),
        F.col("missing").cast("bigint"),
        missing_pct.alias("missing_pct"),
        (F.lit(100.0) - missing_pct).alias("present_pct"),
    )


def quality_summary(accounts: DataFrame) -> DataFrame:
    """Duplicate key values (email plus phone surplus rows), rows missing a
    required field, and the share of rows without one as the quality score."""
    c = quality_counters(accounts)
    k = _key_wide(key_duplicate_stats(accounts))
    j = _one_row_join(c, k)
    score = F.when(
        F.col("total") == 0, F.lit(0.0)
    ).otherwise(
        F.floor((F.lit(1.0) - F.col("missing_any").cast("double") / F.col("total").cast("double")) * 10000.0 + 0.5)
        / 100.0
    )
    return j.select(
        (F.col("email_extra_rows") + F.col("phone_extra_rows")).cast("bigint").alias("duplicates"),
        F.col("missing_any").cast("bigint").alias("missing_fields"),
        score.cast("double").alias("quality_score"),
    )


def overview_kpis(accounts: DataFrame) -> DataFrame:
    c = quality_counters(accounts)
    k = _key_wide(key_duplicate_stats(accounts))
    j = _one_row_join(c, k)
    return j.select(
        F.col("total").cast("bigint").alias("total_records"),
        (F.lit(100.0) - percent(F.col("email_missing"), F.col("total"))).alias("email_present_pct"),
        F.col("email_missing").cast("bigint"),
        (F.lit(100.0) - percent(F.col("phone_missing"), F.col("total"))).alias("phone_present_pct"),
        F.col("phone_missing").cast("bigint"),
        F.col("email_extra_rows").alias("duplicate_emails"),
        F.col("phone_extra_rows").alias("duplicate_phones"),
    )


# Issues that carry example values: (issue, flag, value shown).
EXAMPLE_ISSUES = (
    ("email_invalid", "user_email"),
    ("phone_malformed", "msisdn"),
    ("birth_impossible", "birth_date"),
    ("birth_future", "birth_date"),
    ("hobbies_special", "hobbies"),
)


def issue_examples(accounts: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """Example values for each issue from the flagged rows with the lowest ids.

    One scan tags each row with its issues; the per-issue top-n is trimmed on
    the map side before the shuffle, so only n rows per task and issue move.
    """
    flags = flag_columns(as_of)
    shown = {
        "user_email": F.col("user_email"),
        "msisdn": F.col("msisdn"),
        "birth_date": date_text(F.col("birth_date")),
        "hobbies": F.substring(F.col("hobbies"), 1, 80),
    }
    tagged = accounts.select(
        "user_id",
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(flags[issue], F.struct(F.lit(issue).alias("issue"), shown[col].alias("example")))
                        for issue, col in EXAMPLE_ISSUES
                    ]
                )
            )
        ).alias("x"),
    ).select("x.issue", "user_id", "x.example")
    w = Window.partitionBy("issue").orderBy("user_id")
    ranked = tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("issue", F.col("rank").cast("int"), "user_id", "example")


# The report's issue list in its fixed order: (field, issue type, flag counted).
ISSUES = (
    ("email", "invalid_format", "email_invalid"),
    ("phone", "missing", "phone_missing"),
    ("phone", "malformed", "phone_malformed"),
    ("birth_date", "impossible_date", "birth_impossible"),
    ("birth_date", "future_date", "birth_future"),
    ("hobbies", "special_chars_or_emoji", "hobbies_special"),
)


def data_issues(accounts: DataFrame, as_of=None, limit: int | None = None) -> DataFrame:
    """Each non-zero issue with its count, severity and examples, in fixed order.

    ``limit=4`` gives the overview's preview of the first four issues.
    """
    c = quality_counters(accounts, as_of)
    rows = ", ".join(f"{i + 1}, '{f}', '{t}', '{flag}', `{flag}`" for i, (f, t, flag) in enumerate(ISSUES))
    long = c.selectExpr("total", f"stack({len(ISSUES)}, {rows}) as (issue_order, field, issue_type, flag, count)")
    examples = (
        issue_examples(accounts, as_of)
        .groupBy("issue")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "example"))).alias("ex"))
        .select(F.col("issue").alias("flag"), F.transform("ex", lambda e: e["example"]).alias("examples"))
    )
    out = (
        long.where(F.col("count") > 0)
        .join(examples, "flag", "left")
        .select(
            F.col("issue_order").cast("int"),
            "field",
            "issue_type",
            F.col("count").cast("bigint"),
            severity(F.col("count"), F.col("total")).alias("severity"),
            F.when(F.col("flag") == "phone_missing", F.array().cast("array<string>"))
            .otherwise(F.coalesce(F.col("examples"), F.array().cast("array<string>")))
            .alias("examples"),
        )
    )
    if limit is not None:
        out = out.orderBy("issue_order").limit(limit)
    return out


BAD_ROW_ISSUES = ("email_invalid", "phone_malformed", "birth_impossible", "birth_future", "hobbies_special")


def bad_account_rows(accounts: DataFrame, as_of=None) -> DataFrame:
    """Accounts with at least one reported issue, and which ones, values as stored."""
    flags = flag_columns(as_of)
    issues = F.array_compact(F.array(*[F.when(flags[f], F.lit(f)) for f in BAD_ROW_ISSUES]))
    return (
        accounts.select("user_id", issues.alias("issues"), "user_email", "msisdn", "birth_date", "hobbies")
        .where(F.size("issues") > 0)
    )


def approx_key_cardinality(accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct email and phone keys from one HyperLogLog pass.

    State per task is a fixed-size sketch, so the cost is one scan with no
    keyed shuffle, whatever the number of distinct keys.
    """
    email = F.lower(F.col("user_email"))
    phone = F.col("msisdn")
    e_ok = email.isNotNull() & (email != "")
    p_ok = phone.isNotNull() & (phone != "")
    wide = accounts.agg(
        F.count_if(e_ok).alias("e_rows"),
        F.approx_count_distinct(F.when(e_ok, email), rsd).alias("e_approx"),
        F.count_if(p_ok).alias("p_rows"),
        F.approx_count_distinct(F.when(p_ok, phone), rsd).alias("p_approx"),
    )
    return wide.selectExpr(
        "stack(2, 'email', e_rows, e_approx, 'phone', p_rows, p_approx) as (key_name, rows_counted, approx_distinct)"
    ).select("key_name", F.col("rows_counted").cast("bigint"), F.col("approx_distinct").cast("bigint"))


def quality_report(accounts: DataFrame, as_of=None, include_dups: bool = True) -> DataFrame:
    """The full report as one nested row: counts, metrics per field and issues.

    Without duplicates the keyed aggregation is skipped and the unique and
    duplicate counts are NULL, which is the fast form of the report.
    """
    c = quality_counters(accounts, as_of)
    if include_dups:
        k = _key_wide(key_duplicate_stats(accounts))
        c = _one_row_join(c, k)
    else:
        c = c.select("*", *[F.lit(None).cast("bigint").alias(f"{n}_{m}") for n in ("email", "phone") for m in ("unique_count", "extra_rows")])
    t = F.col("total")
    metrics = F.struct(
        F.struct(
            t.alias("total"),
            (t - F.col("email_missing")).alias("present"),
            F.col("email_missing").alias("missing_count"),
            percent(F.col("email_missing"), t).alias("missing_percent"),
            F.col("email_unique_count").alias("unique"),
            F.col("email_extra_rows").alias("duplicate_count"),
            F.col("email_invalid").alias("invalid_format"),
        ).alias("email"),
        F.struct(
            t.alias("total"),
            (t - F.col("phone_missing")).alias("present"),
            F.col("phone_missing").alias("missing_count"),
            percent(F.col("phone_missing"), t).alias("missing_percent"),
            F.col("phone_unique_count").alias("unique"),
            F.col("phone_extra_rows").alias("duplicate_count"),
            F.col("phone_malformed").alias("malformed"),
        ).alias("phone"),
        F.struct(
            t.alias("total"),
            (t - F.col("birth_missing")).alias("present"),
            F.col("birth_missing").alias("missing_count"),
            percent(F.col("birth_missing"), t).alias("missing_percent"),
            (F.col("birth_impossible") + F.col("birth_future")).alias("invalid_dates"),
            F.col("birth_impossible").alias("impossible_dates"),
            F.col("birth_future").alias("future_dates"),
        ).alias("birth_date"),
        F.struct(
            t.alias("total"),
            F.col("hobbies_null").alias("null_count"),
            percent(F.col("hobbies_null"), t).alias("null_percent"),
            F.col("hobbies_special").alias("with_special_chars"),
            F.col("hobbies_emoji").alias("with_emoji"),
        ).alias("hobbies"),
        F.map_filter(
            F.create_map(*[x for b, col in STATUS_COLUMNS.items() for x in (F.lit(b), F.col(col))]),
            lambda k_, v: v > 0,
        ).alias("status_distribution"),
    )
    issues = (
        data_issues(accounts, as_of)
        .agg(F.sort_array(F.collect_list(F.struct("issue_order", "field", "issue_type", "count", "severity", "examples"))).alias("issues"))
        .select(F.transform("issues", lambda i: i.dropFields("issue_order")).alias("data_issues"))
    )
    report = c.select(t.cast("bigint").alias("total_records"), F.current_timestamp().alias("analyzed_at"), metrics.alias("quality_metrics"))
    return _one_row_join(report, issues)


def duplicate_pairs(accounts: DataFrame, sample_size: int = 40) -> DataFrame:
    """A sample of duplicate pairs from the most shared email and phone values.

    For each key (email first), the ``sample_size`` values held by the most
    rows (ties by value) each give their two lowest account ids. Values are
    counted once (map-side combined), ranked with a per-key top-k, and only
    the sampled values go back to the rows for their ids: count groups first,
    fetch members afterwards. ``total_duplicates`` is the summary's duplicate
    count, the same on every row.
    """
    from acctscope.operators.common import attach_scalars, top_per_key

    email = F.lower(F.col("user_email"))
    keyed = accounts.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("key_name"), email.alias("key")),
                F.struct(F.lit("phone").alias("key_name"), F.col("msisdn").alias("key")),
            )
        ).alias("k"),
    ).select("user_id", "k.key_name", "k.key")
    keyed = keyed.where(F.col("key").isNotNull() & (F.col("key") != ""))
    counts = keyed.groupBy("key_name", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    top = top_per_key(counts, ["key_name"], [F.col("n").desc(), F.col("key").asc()], sample_size, "group_rank")
    members = keyed.join(top.select("key_name", "key"), ["key_name", "key"], "left_semi")
    two = top_per_key(members, ["key_name", "key"], [F.col("user_id")], 2, "pos").groupBy("key_name", "key").agg(
        F.min("user_id").alias("id1"), F.max("user_id").alias("id2")
    )
    rows = top.join(two, ["key_name", "key"]).select(
        "key_name", F.col("group_rank").cast("int"), "id1", "id2", F.lit(1.0).alias("similarity")
    )
    total = quality_summary(accounts).select(F.col("duplicates").alias("total_duplicates"))
    out = attach_scalars(rows, total)
    return out.select("key_name", "group_rank", "id1", "id2", "similarity", F.col("total_duplicates").cast("bigint"))
