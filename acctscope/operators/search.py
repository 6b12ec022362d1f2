"""Account search: exact email, phone and id lookups and fuzzy name search.

Every search returns the search result shape (user_id, full_name, user_email,
masked msisdn, status, created_at) with the 1-based ``rank`` of the row in the
full result and the ``total`` number of results. Pages are taken with
``orderBy().offset().limit()``, which Spark runs as a per-task top-k, and the
total is a separate count; the two meet through a union of at most
``limit + 1`` rows, never a join of the full match set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctscope.functions.args import clamp_limit, clamp_offset, parse_user_id
from acctscope.functions.names import like_pattern, name_similarity, searched_name
from acctscope.functions.phones import DEFAULT_COUNTRY, mask_phone

RESULT_COLUMNS = ["user_id", "full_name", "user_email", "msisdn", "status", "created_at"]


def result_shape(accounts: DataFrame) -> list[Column]:
    """The search result columns, with the phone masked."""
    return [
        F.col("user_id"),
        F.col("full_name"),
        F.col("user_email"),
        mask_phone(F.col("msisdn")).alias("msisdn"),
        F.col("status"),
        F.col("create_time").alias("created_at"),
    ]


def masked_accounts(accounts: DataFrame) -> DataFrame:
    """Every account in the search result shape with the phone masked."""
    return accounts.select(*result_shape(accounts))


def phone_variants(q: str | None, country: str = DEFAULT_COUNTRY) -> list[str]:
    """The two dialable forms of a queried number, or none if it has no core."""
    if q is None:
        return []
    digits = "".join(c for c in q if "0" <= c <= "9")
    if digits.startswith(country):
        core = digits[len(country):]
    elif digits.startswith("0"):
        core = digits[1:]
    else:
        core = digits
    return [country + core, "0" + core] if core else []


def _page(matches: DataFrame, order: list[Column], limit, offset, extra: list[str] = ()) -> DataFrame:
    """Rows ranked ``offset+1 .. offset+limit`` of ``matches`` plus the match count."""
    limit = clamp_limit(limit) if limit is not None else None
    offset = clamp_offset(offset)
    ordered = matches.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    page = ordered.limit(limit) if limit is not None else ordered
    page = page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))
    total = matches.agg(F.count(F.lit(1)).alias("_total"))
    # at most limit + 1 rows meet here: the page and the single count row
    both = page.withColumn("_total", F.lit(None).cast("bigint")).unionByName(total, allowMissingColumns=True)
    both = both.withColumn("total", F.max("_total").over(Window.partitionBy()))
    return both.where(F.col("user_id").isNotNull()).select(*RESULT_COLUMNS, "rank", F.col("total").cast("bigint"), *extra)


def search_email(accounts: DataFrame, q: str | None, limit=10, offset=0) -> DataFrame:
    """Accounts whose email equals ``q`` ignoring case, without trimming."""
    matches = accounts.where(F.lower(F.col("user_email")) == F.lower(F.lit(q or ""))).where(F.lit(bool(q)))
    return _page(matches.select(*result_shape(accounts)), [F.col("user_id")], limit, offset)


def search_phone(accounts: DataFrame, q: str | None, limit=10, offset=0) -> DataFrame:
    """Accounts whose stored phone equals either dialable form of ``q``.

    Only the query is normalised; the stored value is compared as it is, so the
    filter is an ``IN`` on the raw column and reaches the Parquet scan.
    """
    variants = phone_variants(q)
    matches = accounts.where(F.col("msisdn").isin(variants) if variants else F.lit(False))
    return _page(matches.select(*result_shape(accounts)), [F.col("user_id")], limit, offset)


def search_user_id(accounts: DataFrame, q: str | None, limit=10, offset=0) -> DataFrame:
    """The account with the id given as text (1-19 digits within 64 bits)."""
    uid = parse_user_id(q)
    matches = accounts.where(F.col("user_id") == F.lit(uid).cast("bigint")) if uid is not None else accounts.where(F.lit(False))
    return _page(matches.select(*result_shape(accounts)), [F.col("user_id")], limit, offset)


def search_name(accounts: DataFrame, q: str | None, limit=10, offset=0, cap: int | None = 1000) -> DataFrame:
    """Fuzzy name search: containment ignoring case, ranked by trigram similarity.

    ``%`` and ``_`` in ``q`` are wildcards and a backslash escapes. Candidates
    are the ``cap`` matches with the lowest ids (all when ``cap`` is None) and
    ``total`` is their number.
    """
    if not q:
        return _page(accounts.where(F.lit(False)).select(*result_shape(accounts), F.lit(0.0).alias("name_sim")), [F.col("user_id")], limit, offset, ["name_sim"])
    matches = accounts.where(searched_name().ilike(like_pattern(q)))
    if cap is not None:
        matches = matches.orderBy("user_id").limit(cap)
    scored = matches.select(*result_shape(accounts), name_similarity(searched_name(), F.lit(q)).alias("name_sim"))
    return _page(scored, [F.col("name_sim").desc(), F.col("user_id")], limit, offset, ["name_sim"])


# Sort keys of the results table and the value a NULL sorts as.
SORT_KEYS = {
    "user_id": lambda: (F.col("user_id"), None),
    "full_name": lambda: (F.lower(F.col("full_name")), F.lit("")),
    "status": lambda: (F.col("status"), F.lit(0)),
    "created_at": lambda: (F.col("created_at"), F.timestamp_seconds(F.lit(0))),
}


def sort_results(rows: DataFrame, key: str = "user_id", descending: bool = False) -> DataFrame:
    """Stable re-sort of each request's returned rows by one column.

    Rows with equal keys keep their rank order in both directions. Pages are at
    most 100 rows, so the window per request is small.
    """
    col, default = SORT_KEYS[key]()
    if default is not None:
        col = F.coalesce(col, default)
    k = col.desc() if descending else col.asc()
    w = Window.partitionBy("request_id").orderBy(k, F.col("rank").asc())
    return rows.select("request_id", F.row_number().over(w).cast("int").alias("position"), "user_id", "rank")
