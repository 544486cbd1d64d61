"""What counts as a missing value, by column type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_integer_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGER_TYPES)


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, floating-point or decimal columns."""
    return isinstance(dtype, (*INTEGER_TYPES, *FLOAT_TYPES, T.DecimalType))


def is_continuous_type(dtype: T.DataType) -> bool:
    """Floating-point and decimal columns are continuous whatever their values."""
    return isinstance(dtype, (*FLOAT_TYPES, T.DecimalType))


def is_missing(name: str, dtype: T.DataType) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, dtype: T.DataType) -> Column:
    """The column with NaN read as NULL (floating-point) or unchanged."""
    c = F.col(f"`{name}`")
    if is_float_type(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c
