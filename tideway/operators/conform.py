"""Rows of one schema turned into rows of another that has changed since.

The plan is made from the two schemas alone, so that a field without a column
or a pair of types that does not fit fails before a row is read.  Values are
checked as they are converted: one that would be lost or cut fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMBER = (*WHOLE, T.FloatType, T.DoubleType, T.DecimalType)
TIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class TargetColumn:
    """A column of the table to fill; the table itself fills those that are generated."""

    name: str
    type: str
    generated: bool = False


def _checked(value: Column, converted: Column, kept: Column, what: str, target: T.DataType) -> Column:
    """The converted value; an error where a value was there and is not kept."""
    failed = F.raise_error(F.concat(F.lit(f"{what}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit(f" does not convert to {target.simpleString()}")))
    return F.when(value.isNull() | F.coalesce(kept, F.lit(False)), converted).otherwise(failed.cast(target))


def convert(value: Column, source: T.DataType, target: T.DataType, what: str) -> Column:
    """A value in the target's type, unchanged in meaning; ``what`` names it in errors.

    Text takes any plain value: whole numbers as plain digits, bytes as base64.
    Text converts to another type if all of it can be read as such.  Numbers
    change type only without loss.  Lists convert item by item, records field
    by field.
    """
    if source == target:
        return value
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return F.transform(value, lambda item: convert(item, source.elementType, target.elementType, what))
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        fields = plan(source, [TargetColumn(f.name, f.dataType.simpleString()) for f in target.fields], lambda name: value[name], f"{what}.")
        return F.when(value.isNotNull(), F.struct(*fields))
    nested = (T.ArrayType, T.StructType, T.MapType)
    if isinstance(target, T.StringType) and not isinstance(source, nested):
        return F.base64(value) if isinstance(source, T.BinaryType) else value.cast("string")
    if isinstance(source, T.StringType) and isinstance(target, T.BinaryType):
        read = F.try_to_binary(value, F.lit("base64"))
        return _checked(value, read, read.isNotNull(), what, target)
    if isinstance(source, T.StringType) and isinstance(target, (*NUMBER, *TIME, T.BooleanType)):
        read = value.try_cast(target)
        exact = read.isNotNull()
        if isinstance(target, T.DecimalType):  # digits that the column has no room for would be rounded away
            exact = exact & (read.cast("decimal(38,18)") == value.try_cast("decimal(38,18)"))
        return _checked(value, read, exact, what, target)
    if isinstance(source, NUMBER) and isinstance(target, NUMBER):
        read = value.try_cast(target)
        widened = isinstance(target, T.DoubleType) and isinstance(source, T.FloatType)
        back = F.lit(True) if widened else read.try_cast(source).eqNullSafe(value)
        return _checked(value, read, read.isNotNull() & back, what, target)
    if isinstance(source, TIME) and isinstance(target, TIME):
        read = value.try_cast(target)
        return _checked(value, read, read.try_cast(source) == value, what, target)
    raise ValueError(f"{what} can't convert from {source.simpleString()} to {target.simpleString()}")


def plan(source: T.StructType, target: list[TargetColumn], field=F.col, within: str = "") -> list[Column]:
    """A column for each target column that is written, in their order.

    Fields match columns by name, whatever their case.  A column without a
    field is null.  A field without a column, two fields for one column, and a
    field for a generated column are errors.
    """
    by_name: dict[str, T.StructField] = {}
    for f in source.fields:
        if f.name.lower() in by_name:
            raise ValueError(f"two fields are named {within}{f.name}")
        by_name[f.name.lower()] = f
    written = [c for c in target if not c.generated]
    unknown = sorted(f.name for name, f in by_name.items() if name not in {c.name.lower() for c in written})
    if unknown:
        raise ValueError(f"the target has no column to write for {', '.join(within + name for name in unknown)}")
    out = []
    for column in written:
        kind, f = T.DataType.fromDDL(column.type), by_name.get(column.name.lower())
        value = F.lit(None).cast(kind) if f is None else convert(field(f"`{f.name}`" if field is F.col else f.name), f.dataType, kind, within + column.name)
        out.append(value.alias(column.name))
    return out


def conform(rows: DataFrame, target: list[TargetColumn]) -> DataFrame:
    """All rows, as many as there are, with the columns and types of the target."""
    return rows.select(*plan(rows.schema, target))
