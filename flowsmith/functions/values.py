"""Missing, NaN and infinite value rules for numeric and other columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns; never null itself."""
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_infinite(c: Column, dtype: T.DataType) -> Column:
    if is_floating(dtype):
        return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))
    return F.lit(False)


def fold_missing(c: Column, dtype: T.DataType) -> Column:
    """NaN folded to null and -0.0 to 0.0, so equal values compare equal."""
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c


def zero_for(dtype: T.DataType) -> Column | None:
    """The zero that replaces a missing value of this type, if the type has one."""
    if is_numeric(dtype):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("0")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return None


def fill_missing(c: Column, dtype: T.DataType) -> Column:
    """Null and NaN replaced by the type's zero; other values unchanged."""
    zero = zero_for(dtype)
    if zero is None:
        return c
    return F.when(is_missing(c, dtype), zero).otherwise(c)


def zero_infinite(c: Column, dtype: T.DataType) -> Column:
    """+Infinity and -Infinity replaced by 0.0 in floating columns."""
    if is_floating(dtype):
        return F.when(is_infinite(c, dtype), F.lit(0.0).cast(dtype)).otherwise(c)
    return c


def cleaned_number(c: Column, dtype: T.DataType) -> Column:
    """A numeric value as double with null, NaN and +/-Infinity turned to 0."""
    return zero_infinite(fill_missing(c, dtype), dtype).cast("double")
