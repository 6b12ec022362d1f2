"""The eleven data-quality flags of an account row.

Every flag is true or false, never NULL. Values are tested as stored: nothing
is trimmed or case-folded first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the quality rules define it: space, tab, newline, vertical tab,
# form feed, carriage return (Java regex escapes).
WS = r" \t\n\x0B\f\r"

# A whole value of the form X@X.X, each X one or more characters other than
# '@' and whitespace. \z anchors at the true end, so a trailing newline fails.
EMAIL_SHAPE = rf"^[^@{WS}]+@[^@{WS}]+\.[^@{WS}]+\z"

# A well-formed phone: 8 to 15 ASCII digits and nothing else.
PHONE_SHAPE = r"^[0-9]{8,15}\z"

# Anything but ASCII letters and digits, whitespace, comma, full stop, hyphen.
HOBBY_SPECIAL = rf"[^A-Za-z0-9{WS},.\-]"

# Emoji blocks: U+1F300-U+1FAFF and U+2600-U+27BF.
HOBBY_EMOJI = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]"

FLAG_NAMES = (
    "email_missing",
    "email_invalid",
    "phone_missing",
    "phone_malformed",
    "birth_missing",
    "birth_impossible",
    "birth_future",
    "hobbies_null",
    "hobbies_special",
    "hobbies_emoji",
    "missing_any",
)


def as_date(as_of) -> Column:
    """A date parameter as a literal column (``None`` means today, UTC)."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def _bool(expr: Column) -> Column:
    return F.coalesce(expr, F.lit(False))


def flag_columns(as_of=None) -> dict[str, Column]:
    """Expressions for the eleven flags over the ``accounts`` columns."""
    email = F.col("user_email")
    phone = F.col("msisdn")
    birth = F.col("birth_date")
    hobbies = F.col("hobbies")
    email_missing = email.isNull() | (email == "")
    phone_missing = phone.isNull() | (phone == "")
    birth_missing = birth.isNull()
    return {
        "email_missing": email_missing,
        "email_invalid": _bool(~email_missing & ~email.rlike(EMAIL_SHAPE)),
        "phone_missing": phone_missing,
        "phone_malformed": _bool(~phone_missing & ~phone.rlike(PHONE_SHAPE)),
        "birth_missing": birth_missing,
        "birth_impossible": _bool(F.year(birth) < 1900),
        "birth_future": _bool(birth > as_date(as_of)),
        "hobbies_null": hobbies.isNull(),
        "hobbies_special": _bool(hobbies.rlike(HOBBY_SPECIAL)),
        "hobbies_emoji": _bool(hobbies.rlike(HOBBY_EMOJI)),
        "missing_any": email_missing | phone_missing | birth_missing,
    }


STATUS_BUCKETS = ("-2", "-1", "0", "1", "2", "3")


def status_bucket(col: Column) -> Column:
    """The fixed status bucket: the code as text for -2..3, ``null`` or ``other``."""
    bucket = F.lit("other")
    for code in reversed(STATUS_BUCKETS):
        bucket = F.when(col == int(code), F.lit(code)).otherwise(bucket)
    return F.when(col.isNull(), F.lit("null")).otherwise(bucket)


def percent(count: Column, total: Column) -> Column:
    """``floor(count / total * 10000 + 0.5) / 100`` in doubles, 0 when total is 0.

    This order of operations is part of the result: 23 of 160 gives 14.38.
    """
    ratio = count.cast("double") / total.cast("double")
    return F.when(total == 0, F.lit(0.0)).otherwise(F.floor(ratio * 10000.0 + 0.5) / 100.0).cast("double")


def severity(count: Column, total: Column) -> Column:
    """Issue severity by its share of all rows: high from 0.25, medium from 0.05."""
    share = F.when(total > 0, count.cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    return F.when(share >= 0.25, "high").when(share >= 0.05, "medium").otherwise("low")


def date_text(col: Column) -> Column:
    """A date as ``YYYY-MM-DD``; years before 1 show their BC year number."""
    y = F.year(col)
    shown = F.when(y <= 0, 1 - y).otherwise(y)
    return F.concat(F.lpad(shown.cast("string"), 4, "0"), F.date_format(col, "-MM-dd"))
