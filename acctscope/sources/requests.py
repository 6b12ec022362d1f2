"""Validation of logged lookup requests, as the lookup service validates them.

Client retries log the same request twice, so requests are first reduced to
one row per ``request_id``. Each endpoint then reads its own parameters:

* ``search``: the type is ``email``, ``phone``, ``user_id`` or ``name`` exactly
  (anything else is ``invalid_type``); without a type it is detected on the
  trimmed query: any ``@`` means email, otherwise a query that is an optional
  ``+`` and digits once whitespace and hyphens are dropped is a phone from ten
  digits and an id below that, and anything else is a name. A detected
  query is searched trimmed, an explicitly typed one as sent. An empty term is
  ``empty_query``.
* ``groups``: the method is the query, ``ip_address`` when empty; other than
  the three methods it is ``invalid_method``.
* ``profile`` and ``duplicates``: the query must be a user id (``invalid_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.functions.args import limit_value, offset_value, threshold_value, user_id_value

SEARCH_TYPES = ("email", "phone", "user_id", "name")
GROUP_METHODS = ("ip_address", "order_history", "activity_pattern")

# Whitespace as a browser's String.trim and \s see it.
_WS = r"[\s\p{Z}\x{FEFF}]"


def _trim(col):
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def detect_search_type(term):
    """The search type a query box infers from a trimmed query."""
    stripped = F.regexp_replace(term, rf"(?:{_WS}|-)", "")
    digits = F.length(F.regexp_replace(stripped, r"^\+", ""))
    return (
        F.when(term.contains("@"), F.lit("email"))
        .when(stripped.rlike(r"^\+?[0-9]+\z"), F.when(digits >= 10, F.lit("phone")).otherwise(F.lit("user_id")))
        .otherwise(F.lit("name"))
    )


def request_arguments(api_requests: DataFrame) -> DataFrame:
    """One validated row per distinct request id."""
    r = api_requests.dropDuplicates(["request_id"])
    ep = F.col("endpoint")
    q = F.col("q")
    st = F.col("search_type")
    is_search = ep == "search"
    is_groups = ep == "groups"
    is_target = ep.isin("profile", "duplicates")

    trimmed = _trim(q)
    s_kind = F.when(st.isNull(), detect_search_type(trimmed)).otherwise(st)
    s_term = F.when(st.isNull(), trimmed).otherwise(q)
    s_error = (
        F.when(st.isNotNull() & ~st.isin(*SEARCH_TYPES), F.lit("invalid_type"))
        .when(s_term.isNull() | (s_term == ""), F.lit("empty_query"))
    )
    g_kind = F.when(q.isNull() | (q == ""), F.lit("ip_address")).otherwise(q)
    g_error = F.when(~g_kind.isin(*GROUP_METHODS), F.lit("invalid_method"))
    target = user_id_value(q)
    t_error = F.when(target.isNull(), F.lit("invalid_id"))

    error = F.when(is_search, s_error).when(is_groups, g_error).when(is_target, t_error)
    kind = F.when(error.isNull(), F.when(is_search, s_kind).when(is_groups, g_kind))
    term = F.when(error.isNull() & is_search, s_term)
    target_id = F.when(error.isNull() & is_target, target)
    uses_limit = is_search | is_groups | (ep == "duplicates")
    return r.select(
        "request_id",
        "endpoint",
        kind.alias("kind"),
        term.alias("term"),
        target_id.cast("bigint").alias("target_id"),
        F.when(uses_limit, limit_value(F.col("limit_param"))).cast("int").alias("limit_value"),
        F.when(is_search, offset_value(F.col("offset_param"))).cast("int").alias("offset_value"),
        F.when(ep == "duplicates", threshold_value(F.col("threshold_param"))).cast("double").alias("threshold"),
        error.alias("error"),
    )


def valid_requests(api_requests: DataFrame, endpoint: str) -> DataFrame:
    """Validated requests of one endpoint that carry no error."""
    args = request_arguments(api_requests)
    return args.where((F.col("endpoint") == endpoint) & F.col("error").isNull())
