"""Request arguments as the lookup service validates them.

Raw parameters arrive as text. Integers are the leading ASCII digits after
optional whitespace and a sign; a limit that is invalid or below 1 becomes 10
and is capped at 100; an offset that is invalid or negative becomes 0; a
threshold is the leading decimal number, 0.7 when invalid, clamped to [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
DEFAULT_THRESHOLD = 0.7
INT_MAX = 2147483647
BIGINT_MAX = "9223372036854775807"

_LEADING_INT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)"
_LEADING_DEC = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_int(text: Column) -> Column:
    """The leading integer of a text as a double (exact to 2^53), NULL if none."""
    digits = F.regexp_extract(F.coalesce(text, F.lit("")), _LEADING_INT, 1)
    return F.when(digits != "", digits.cast("double"))


def limit_value(text: Column) -> Column:
    n = leading_int(text)
    return (
        F.when(n.isNull() | (n < 1), F.lit(DEFAULT_LIMIT))
        .when(n > MAX_LIMIT, F.lit(MAX_LIMIT))
        .otherwise(n.cast("int"))
        .cast("int")
    )


def offset_value(text: Column) -> Column:
    n = leading_int(text)
    return (
        F.when(n.isNull() | (n < 0), F.lit(0)).when(n > INT_MAX, F.lit(INT_MAX)).otherwise(n.cast("int")).cast("int")
    )


def threshold_value(text: Column) -> Column:
    number = F.regexp_extract(F.coalesce(text, F.lit("")), _LEADING_DEC, 1)
    x = F.when(number != "", number.cast("double"))
    return F.when(x.isNull() | F.isnan(x), F.lit(DEFAULT_THRESHOLD)).otherwise(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def user_id_value(text: Column) -> Column:
    """A user id given as text: 1-19 ASCII digits within 64 bits, else NULL."""
    ok = text.rlike(r"^[0-9]{1,19}\z")
    return F.when(ok, text.try_cast("bigint"))


def clamp_limit(limit) -> int | None:
    """A Python limit argument under the same rule; ``None`` stays unbounded."""
    if limit is None:
        return None
    try:
        n = int(limit)
    except (TypeError, ValueError):
        return DEFAULT_LIMIT
    if n < 1:
        return DEFAULT_LIMIT
    return min(n, MAX_LIMIT)


def clamp_offset(offset) -> int:
    try:
        n = int(offset)
    except (TypeError, ValueError):
        return 0
    return max(n, 0)


def clamp_threshold(threshold) -> float:
    try:
        x = float(threshold)
    except (TypeError, ValueError):
        return DEFAULT_THRESHOLD
    if x != x:
        return DEFAULT_THRESHOLD
    return min(max(x, 0.0), 1.0)


def parse_user_id(q) -> int | None:
    """A Python id argument: 1-19 ASCII digits within 64 bits, else None."""
    if q is None:
        return None
    q = str(q)
    if not (1 <= len(q) <= 19) or not all("0" <= c <= "9" for c in q):
        return None
    n = int(q)
    return n if n <= int(BIGINT_MAX) else None
