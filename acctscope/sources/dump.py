"""Import of a database bulk export (COPY text) into typed tables.

The export arrives as numbered lines. A section starts at a header line
``COPY public.<table> (<columns>) FROM stdin;`` and runs to the next line that
is exactly ``\\.``; the lines between are data rows: tab-separated fields,
``\\N`` for NULL, and backslash escapes (``\\\\``, ``\\t``, ``\\n``, ``\\r``;
a backslash before any other character is that character).

Lines are matched to sections without ordering the whole file: section
bounds come from the few header and terminator lines, and every data line looks
its number up among them where it is read. It is then decoded and converted on
its own, so the work is two scans whatever the size of the export. A line that does
not convert is not dropped silently: it goes to the rejects with its reason
(``field_count``, then ``bad_escape``, then ``bad_value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctscope.operators.common import computed_once, materialize
from acctscope.sources.tables import ACCOUNT_ACTIVITY, ACCOUNT_ORDERS, ACCOUNTS, PAYMENTS

# Columns each imported table keeps, with their types; the export may list
# them in any order, and only these are kept.
IMPORT_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "account_orders": ACCOUNT_ORDERS,
    "payments": PAYMENTS,
    "account_activity": T.StructType([f for f in ACCOUNT_ACTIVITY.fields if f.name != "received_at"]),
}

HEADER = r"^COPY public\.([A-Za-z_][A-Za-z0-9_]*) \((.*)\) FROM stdin;\r?\z"
TERMINATOR = "\\."
BUCKET = 1 << 16
MOST_SECTIONS = 64

def _sections(lines: DataFrame) -> DataFrame:
    """(table_name, columns, start, end) of every section; ``end`` is exclusive.

    A section ends at its terminator, at the next header, or with the export.
    """
    headers = lines.where(F.col("line").rlike(HEADER)).select(
        "line_no",
        F.lit("H").alias("kind"),
        F.regexp_extract("line", HEADER, 1).alias("table_name"),
        F.split(F.regexp_extract("line", HEADER, 2), ", ").alias("columns"),
    )
    ends = lines.where(F.col("line") == TERMINATOR).select(
        "line_no", F.lit("T").alias("kind"), F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("array<string>").alias("columns")
    )
    markers = headers.unionByName(ends)
    # markers are two per section, so this window sees a handful of rows
    following = F.lead("line_no").over(Window.orderBy("line_no"))
    last = F.coalesce(following, F.lit(2**63 - 1))
    return markers.withColumn("end", last).where(F.col("kind") == "H").select("table_name", "columns", F.col("line_no").alias("start"), "end")


def section_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their section: line_no, line, table_name, columns.

    The sections' bounds don't overlap, so a line's section is found by place in their
    sorted list, which every task holds: data lines are never shuffled. An export of
    more than ``MOST_SECTIONS`` sections joins by buckets of line numbers instead.
    """
    sections = materialize(_sections(lines))
    if sections.count() <= MOST_SECTIONS:
        held = sections.agg(F.sort_array(F.collect_list(F.struct("start", "end", "table_name", "columns"))).alias("held"))
        # a single row, so this is no product of two tables
        found = lines.crossJoin(F.broadcast(held)).withColumn(
            "own", F.get(F.filter("held", lambda section: (section["start"] < F.col("line_no")) & (F.col("line_no") < section["end"])), F.lit(0))
        )
        return found.where(F.col("own").isNotNull()).select("line_no", "line", "own.table_name", "own.columns")
    newest = lines.agg(F.max("line_no")).first()[0]
    last = F.least(F.col("end") - 1, F.lit(newest))
    spread = sections.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("start") / BUCKET), F.floor(last / BUCKET))))
    found = lines.withColumn("bucket", F.floor(F.col("line_no") / BUCKET)).join(spread, "bucket")
    return found.where((F.col("line_no") > F.col("start")) & (F.col("line_no") < F.col("end"))).select("line_no", "line", "table_name", "columns")


# An escape preceded by an even run of backslashes (escaped backslashes).
_EVEN = r"(?<!\\)((?:\\\\)*)"


def decode_field(f: Column) -> Column:
    """A COPY text field as its value: ``\\N`` is NULL, escapes are resolved.

    Tab, newline and carriage-return escapes are replaced where an even run of
    backslashes precedes them, then one left-to-right pass turns every
    remaining backslash pair into its second character. All four passes are
    plain regular-expression replacements, so they run in generated code.
    """
    out = F.regexp_replace(f, _EVEN + r"\\t", "$1\t")
    out = F.regexp_replace(out, _EVEN + r"\\n", "$1\n")
    out = F.regexp_replace(out, _EVEN + r"\\r", "$1\r")
    out = F.regexp_replace(out, r"(?s)\\(.)", "$1")
    return F.when(f == "\\N", F.lit(None).cast("string")).otherwise(out)


_INT = r"^-?[0-9]+\z"
_DEC = r"^-?[0-9]+(?:\.[0-9]{0,2})?\z"
_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)\z"
_DATE = r"^([0-9]{4,})-([0-9]{2})-([0-9]{2})( BC)?\z"


def convert(v: Column, dtype: T.DataType) -> Column:
    """Text to a typed value; NULL when it does not convert."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(v.rlike(_INT), v.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(v.rlike(_DEC), v.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        def part(i):
            return F.regexp_extract(v, _TS, i)

        return F.when(
            v.rlike(_TS),
            F.try_make_timestamp(
                part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"), part(5).cast("int"),
                part(6).cast("decimal(8,6)"), F.lit("UTC"),
            ),
        )
    if isinstance(dtype, T.DateType):
        y0 = F.regexp_extract(v, _DATE, 1).try_cast("int")
        y = F.when(F.regexp_extract(v, _DATE, 4) != "", 1 - y0).otherwise(y0)
        m = F.regexp_extract(v, _DATE, 2).cast("int")
        d = F.regexp_extract(v, _DATE, 3).cast("int")
        month_ok = v.rlike(_DATE) & y.isNotNull() & (m >= 1) & (m <= 12)
        first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
        day_ok = month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
        return F.when(day_ok, F.date_add(first, d - 1))
    return v


def _split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the four tables' sections, split into fields."""
    s = section_lines(lines).where(F.col("table_name").isin(*IMPORT_SCHEMAS))
    content = F.regexp_replace(F.col("line"), r"\r\z", "")
    s = computed_once(s, "line_no", "line", "table_name", "columns", content.alias("content"))
    return computed_once(s, *s.columns, F.split(F.col("content"), "\t", -1).alias("fields"))


# A field that ends in a lone backslash: an odd run of backslashes before a
# tab or the end of the line.
_LONE_BACKSLASH = r"(?:^|[^\\])(?:\\\\)*\\(?:\t|\z)"


def _parse_table(split: DataFrame, table: str) -> DataFrame:
    """One table's data lines: typed columns and the verdict.

    Each table is converted on its own lines only, and each column decodes
    just its own field, found by the header's column position.
    """
    schema = IMPORT_SCHEMAS[table]
    s = split.where(F.col("table_name") == table)
    field_count = F.size("fields") != F.size("columns")
    bad_escape = F.col("content").rlike(_LONE_BACKSLASH)
    loadable = ~field_count & ~bad_escape
    raws = {}
    for f in schema.fields:
        pos = F.array_position(F.col("columns"), f.name)
        raws[f.name] = F.when(loadable & (pos > 0), decode_field(F.element_at(F.col("fields"), pos.cast("int"))))
    s = computed_once(s, "line_no", "line", "table_name", field_count.alias("_fc"), bad_escape.alias("_be"),
                      *[raws[f.name].alias(f"_raw_{f.name}") for f in schema.fields])
    s = computed_once(s, *s.columns, *[convert(F.col(f"_raw_{f.name}"), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])
    ok = F.lit(True)
    for f in schema.fields:
        ok = ok & (F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull())
    reason = F.when(F.col("_fc"), F.lit("field_count")).when(F.col("_be"), F.lit("bad_escape")).when(~ok, F.lit("bad_value"))
    return s.select("line_no", "line", "table_name", *[f.name for f in schema.fields], reason.alias("reason"))


def import_table(lines: DataFrame, table: str) -> DataFrame:
    """The typed rows of one table's sections, each with its line number."""
    schema = IMPORT_SCHEMAS[table]
    p = _parse_table(_split_lines(lines), table).where(F.col("reason").isNull())
    return p.select("line_no", *[f.name for f in schema.fields])


def import_rejects(lines: DataFrame) -> DataFrame:
    """Every data line no import loads, with its table and reason."""
    split = _split_lines(lines)
    out = None
    for table in IMPORT_SCHEMAS:
        bad = _parse_table(split, table).where(F.col("reason").isNotNull()).select("line_no", "table_name", "reason", "line")
        out = bad if out is None else out.unionByName(bad)
    return out
