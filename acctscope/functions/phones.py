"""Phone numbers: national core, dialable forms and display mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country calling code of the national numbering plan the phones follow.
DEFAULT_COUNTRY = "62"


def phone_core(col: Column, country: str = DEFAULT_COUNTRY) -> Column:
    """ASCII digits only, less one leading country code or else one leading ``0``.

    NULL when the input is NULL or nothing is left.
    """
    digits = F.regexp_replace(col, "[^0-9]", "")
    core = F.when(digits.startswith(country), F.substring(digits, len(country) + 1, 1 << 30)).when(
        digits.startswith("0"), F.substring(digits, 2, 1 << 30)
    ).otherwise(digits)
    return F.when(core != "", core)


def phone_intl(core: Column, country: str = DEFAULT_COUNTRY) -> Column:
    """The international dialable form of a core: country code plus core."""
    return F.concat(F.lit(country), core)


def phone_local(core: Column) -> Column:
    """The national dialable form of a core: ``0`` plus core."""
    return F.concat(F.lit("0"), core)


def mask_phone(col: Column) -> Column:
    """Mask a stored phone by its length in characters.

    NULL or empty gives NULL; 1-2 characters give that many stars; 3-8 keep the
    first two and star the rest; 9 or more keep the first four and last four
    around exactly four stars.
    """
    n = F.length(col)
    return (
        F.when(col.isNull() | (n == 0), F.lit(None).cast("string"))
        .when(n <= 2, F.repeat(F.lit("*"), n))
        .when(n <= 8, F.concat(F.substring(col, 1, 2), F.repeat(F.lit("*"), n - 2)))
        .otherwise(F.concat(F.substring(col, 1, 4), F.lit("****"), F.substring(col, -4, 4)))
    )
