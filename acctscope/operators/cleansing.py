"""Repair of accounts' contact data, with a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.functions.flags import EMAIL_SHAPE, PHONE_SHAPE, WS, as_date, date_text
from acctscope.functions.phones import phone_core, phone_intl
from acctscope.operators.common import computed_once

REPAIRED = ("user_email", "msisdn", "birth_date")


def _repairs(as_of) -> dict[str, Column]:
    email = F.lower(F.regexp_replace("user_email", rf"^[{WS}]+|[{WS}]+\z", ""))
    phone = phone_intl(phone_core(F.col("msisdn")))
    birth = F.col("birth_date")
    return {
        "user_email": F.when(email.rlike(EMAIL_SHAPE), email),
        "msisdn": F.when(phone.rlike(PHONE_SHAPE), phone),
        "birth_date": F.when((F.year(birth) >= 1900) & (birth <= as_date(as_of)), birth),
    }


def cleansed_accounts(accounts: DataFrame, as_of=None) -> DataFrame:
    """Every account with repaired contact data and the names of the columns that changed.

    Emails lose white space around them and upper case, phones take their international
    form, and what then still is no valid email, phone or birth date up to ``as_of``
    becomes NULL. All other columns stay as stored. Cleansing the result again changes
    nothing.
    """
    repairs = _repairs(as_of)
    both = computed_once(accounts, *accounts.columns, *[repair.alias(f"_new_{name}") for name, repair in repairs.items()])
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"_new_{name}")), F.lit(name)) for name in REPAIRED]))
    kept = [F.col(f"_new_{name}").alias(name) if name in REPAIRED else F.col(name) for name in accounts.columns if name != "changes"]
    return both.select(*kept, changed.alias("changes"))


def cleansing_log(accounts: DataFrame, as_of=None) -> DataFrame:
    """One row per changed value: ``user_id``, ``column_name``, ``original`` and ``cleansed`` text.

    Dates are written as ``YYYY-MM-DD``, with `` BC`` after those before year 1.
    """

    def shown(name: str, value: Column) -> Column:
        if name != "birth_date":
            return value
        return F.concat(date_text(value), F.when(F.year(value) <= 0, " BC").otherwise(""))

    repairs = _repairs(as_of)
    both = computed_once(accounts, "user_id", *REPAIRED, *[repair.alias(f"_new_{name}") for name, repair in repairs.items()])
    entries = [
        F.struct(F.lit(name).alias("column_name"), shown(name, F.col(name)).alias("original"), shown(name, F.col(f"_new_{name}")).alias("cleansed"))
        for name in REPAIRED
    ]
    log = both.select("user_id", F.inline(F.array(*entries)))
    return log.where(~F.col("original").eqNullSafe(F.col("cleansed")))
