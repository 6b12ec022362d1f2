"""Tables delivered by another source, brought to the declared columns and types.

A database reader, a CSV reader or another warehouse delivers the same rows in a
shape of its own. Conforming is a projection: nothing is shuffled, and a column
that already has its declared type passes through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctscope.sources.sinks import publish_tables
from acctscope.sources.tables import SCHEMAS

# Wide enough for every declared whole number and amount, with room for digits that would be lost.
EXACT = T.DecimalType(38, 18)


def _fitting(value: Column, fits: Column, result: Column, label: str) -> Column:
    """``result`` where it fits; NULL stays NULL, and anything else stops the job."""
    problem = F.concat(F.lit(f"{label} does not fit its declared type: "), value.cast("string"))
    return F.when(value.isNull(), F.lit(None)).when(F.coalesce(fits, F.lit(False)), result).otherwise(F.raise_error(problem))


def _converted(value: Column, source: T.DataType, target: T.DataType, label: str) -> Column:
    """The value in its declared type, never rounded, cut or turned into NULL."""
    if source == target:
        return value
    if isinstance(source, T.NullType):
        return value.cast(target)
    text = isinstance(source, T.StringType)
    if isinstance(target, (T.IntegralType, T.DecimalType)) and (text or isinstance(source, T.NumericType)):
        exact = value.try_cast(EXACT) if text else value
        result = exact.try_cast(target)
        return _fitting(value, result.cast(EXACT if text else source) == exact, result, label)
    if isinstance(target, T.DateType) and (text or isinstance(source, (T.TimestampType, T.TimestampNTZType))):
        result = value.try_cast(target)
        return _fitting(value, result.isNotNull() if text else result.cast(source) == value, result, label)
    if isinstance(target, T.TimestampType) and isinstance(source, T.TimestampNTZType):
        # a time without a zone is UTC, whatever the session's zone
        return F.concat(value.cast("string"), F.lit("Z")).cast(target)
    if isinstance(target, T.StringType) and isinstance(source, (T.CharType, T.VarcharType)):
        return value.cast(target)
    raise TypeError(f"{label}: {source.simpleString()} cannot become {target.simpleString()}")


def conform_table(frame: DataFrame, table: str) -> DataFrame:
    """One delivered table with exactly its declared columns, in their order and types.

    Columns are found by name in any case; undeclared ones are left out. A missing
    or ambiguous column, or a type that cannot hold the declared one, is refused at
    once. A value that does not fit its type stops the job when it is read. Times
    without a zone are taken as UTC. Texts stay as they are. An empty table stays
    empty, repeated rows stay repeated, and a conformed table passes unchanged.
    """
    delivered: dict[str, list[int]] = {}
    for place, field in enumerate(frame.schema.fields):
        delivered.setdefault(field.name.lower(), []).append(place)
    declared = SCHEMAS[table].fields
    missing = [field.name for field in declared if field.name not in delivered]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    ambiguous = [field.name for field in declared if len(delivered[field.name]) > 1]
    if ambiguous:
        raise ValueError(f"{table} has several columns named {', '.join(ambiguous)}")
    columns = []
    for field in declared:
        source = frame.schema.fields[delivered[field.name][0]]
        value = F.col(f"`{source.name.replace('`', '``')}`")
        columns.append(_converted(value, source.dataType, field.dataType, f"{table}.{field.name}").alias(field.name))
    return frame.select(*columns)


def conform_tables(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every delivered table conformed, keyed by table name as ``load_tables`` gives them."""
    return {table: conform_table(frame, table) for table, frame in frames.items()}


def import_delivered_tables(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Conform delivered tables and publish them as one version; all of them or none.

    Every value is read while the version is written, so one that does not fit leaves
    the previous version in force.
    """
    return publish_tables(conform_tables(frames), root)
