"""Null handling, the key filter and the integer casts.

All of these are narrow, per-row expressions: they run inside the join's stage
with generated code, and each builds a single projection or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustar.functions.expressions import UNKNOWN, is_missing, missing_as_null, truncate_to_long

# Columns filled with 0 when missing (NULL or NaN).
NUMERIC_FILL_COLUMNS = ["price_pkr", "session_duration_min"]

# Columns filled with 'Unknown' when missing.
CATEGORY_FILL_COLUMNS = [
    "revenue_model",
    "product_category",
    "payment_status",
    "age_group",
    "gender",
    "region",
    "educational_board",
    "primary_subject",
    "feature_usage",
]

# A row lacking any of these is dropped.
KEY_COLUMNS = ["transaction_id", "user_id", "date"]

# Ids cast to 64-bit integers by truncation.
ID_COLUMNS = ["transaction_id", "user_id"]

_NUMBER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def fill_numeric(df: DataFrame, columns: list[str] = NUMERIC_FILL_COLUMNS, value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN with ``value`` in the listed numeric columns that are present."""
    types = _types(df)
    present = [c for c in columns if c in types and isinstance(types[c], _NUMBER)]
    return df.withColumns(
        {c: F.when(is_missing(F.col(c), types[c]), F.lit(value).cast(types[c])).otherwise(F.col(c)) for c in present}
    )


def fill_category(df: DataFrame, columns: list[str] = CATEGORY_FILL_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Replace missing values with ``value`` in the listed columns that are present.

    Non-text columns become text first (NaN counting as missing). Empty strings,
    spaces and case variants are real values and stay.
    """
    types = _types(df)
    present = [c for c in columns if c in types]
    return df.withColumns(
        {
            c: F.coalesce(missing_as_null(F.col(c), types[c]).cast("string"), F.lit(value))
            for c in present
        }
    )


def missing_key_condition(df: DataFrame, columns: list[str] = KEY_COLUMNS):
    """A condition true where any of ``columns`` is missing (NULL, or NaN for floats)."""
    types = _types(df)
    absent = [c for c in columns if c not in types]
    if absent:
        raise ValueError(f"key column(s) missing: {', '.join(absent)}")
    cond = None
    for c in columns:
        part = is_missing(F.col(c), types[c])
        cond = part if cond is None else (cond | part)
    return cond


def require_keys(df: DataFrame, columns: list[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows where every one of ``columns`` is present; the only row filter of master."""
    return df.where(~missing_key_condition(df, columns))


def missing_key_flags(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add one boolean column per key telling whether it is missing; ``flags`` maps key to flag name."""
    types = _types(df)
    return df.withColumns({flag: is_missing(F.col(key), types[key]) for key, flag in flags.items()})


def cast_keys(df: DataFrame, columns: list[str] = ID_COLUMNS) -> DataFrame:
    """Cast ids to bigint by truncation toward zero; infinite, out-of-range or bad text fails the job."""
    types = _types(df)
    return df.withColumns({c: truncate_to_long(F.col(c), types[c], c) for c in columns if c in types})
