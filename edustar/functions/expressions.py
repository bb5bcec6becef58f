"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "Unknown"

# Largest magnitude a double may have and still fit a 64-bit integer after truncation.
_LONG_LIMIT = 9.223372036854775807e18


def is_missing(col: Column, data_type: T.DataType) -> Column:
    """True where a value counts as missing: NULL, or NaN for floating-point columns."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_as_null(col: Column, data_type: T.DataType) -> Column:
    """NaN becomes NULL so that every missing number is one value."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def truncate_to_long(col: Column, data_type: T.DataType, name: str) -> Column:
    """Cast a number to bigint by truncation toward zero; infinite or out-of-range fails the job.

    NaN also fails: callers drop missing keys first, so a NaN here is a bug upstream.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        bad = F.isnan(col) | (F.abs(col) >= F.lit(_LONG_LIMIT))
        return F.when(
            col.isNotNull() & bad,
            F.raise_error(F.concat(F.lit(f"{name} cannot be cast to bigint: "), col.cast("string"))),
        ).otherwise(col.cast("long")).cast("long")
    if isinstance(data_type, T.StringType):
        parsed = col.cast("double")
        return F.when(
            col.isNotNull() & (parsed.isNull() | F.isnan(parsed) | (F.abs(parsed) >= F.lit(_LONG_LIMIT))),
            F.raise_error(F.concat(F.lit(f"{name} cannot be cast to bigint: "), col)),
        ).otherwise(parsed.cast("long")).cast("long")
    return col.cast("long")


def has_fraction(col: Column) -> Column:
    """True where a number is not whole."""
    return (col % F.lit(1.0)) != F.lit(0.0)


def fold_spelling(col: Column) -> Column:
    """Case- and white-space-insensitive form of a text: trimmed, inner runs to one space, lower case."""
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))
