"""Declared layouts of the two decoded sheet tables.

A row table holds one row per data row of a workbook's first sheet, plus the
workbook it came from (``source_file``) and the 1-based row number within that
sheet (``sheet_row``); together they give sheet order, which decides "first".
Each data column stands for one sheet header; the headers below are the
spellings the business exports, and the analysis rules (suffixes, renames,
normalization) work on those spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Sheet headers of the revenue and pricing workbooks, in column order, keyed by
# the column name used in the decoded row table.
REVENUE_HEADERS = {
    "source_file": "source_file",
    "sheet_row": "sheet_row",
    "transaction_id": "Transaction_ID",
    "user_id": "User_ID",
    "sale_date": "Date",
    "price_pkr": "Price PKR",
    "product_category": "Product Category",
    "revenue_model": "Revenue Model",
    "payment_status": "Payment Status",
}

# Sheet headers of the learner profile workbooks, in column order.
PROFILE_HEADERS = {
    "source_file": "source_file",
    "sheet_row": "sheet_row",
    "user_id": "User ID",
    "age_group": "Age Group",
    "gender": "Gender",
    "region": "Region",
    "educational_board": "Educational Board",
    "primary_subject": "Primary Subject",
    "feature_usage": "Feature Usage",
    "session_duration_min": "Session Duration Min",
}

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
        T.StructField("transaction_id", T.DoubleType()),
        T.StructField("user_id", T.DoubleType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("price_pkr", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("revenue_model", T.StringType()),
        T.StructField("payment_status", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
        T.StructField("user_id", T.DoubleType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("educational_board", T.StringType()),
        T.StructField("primary_subject", T.StringType()),
        T.StructField("feature_usage", T.StringType()),
        T.StructField("session_duration_min", T.DoubleType()),
    ]
)

# Columns that sheets may lack; whatever uses them skips them then.
OPTIONAL_COLUMNS = frozenset(["payment_status", "feature_usage"])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table, checking it against the declared schema.

    A missing column stops the job before any task runs, naming the column,
    unless it is optional; a column whose type differs is cast to the declared type.
    Columns that aren't declared follow the others as they are.
    """
    df = spark.read.parquet(path)
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present and f.name not in OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name.lower() not in present:
            continue
        actual = present[field.name.lower()]
        col = df[actual.name]
        if actual.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    declared = {f.name.lower() for f in schema.fields}
    return df.select(*cols, *(df[name] for name in df.columns if name.lower() not in declared))


def read_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded revenue sheets of a folder, with their declared schema."""
    return _read_declared(spark, table_path(folder, "revenue_rows"), REVENUE_SCHEMA)


def read_profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded learner-profile sheets of a folder, with their declared schema."""
    return _read_declared(spark, table_path(folder, "profile_rows"), PROFILE_SCHEMA)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed workbook files as stored in a table (path, length, modification_time, content)."""
    return spark.read.parquet(table_path(folder, "workbook_files"))


def as_sheet(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename a row table's columns to the sheet headers they stand for.

    Renaming is by position, so headers that differ only in case (which Spark
    would otherwise treat as one name) stay distinct. Columns without a known
    header follow the others; their name is their header.
    """
    present = [c for c in headers if c in df.columns]
    others = [c for c in df.columns if c not in headers]
    return df.select(*(df[c] for c in present + others)).toDF(*(headers[c] for c in present), *others)


def _layout(headers: dict[str, str], schema: T.StructType) -> list[tuple[str, str, str]]:
    kinds = {T.DoubleType(): "double", T.StringType(): "string", T.TimestampNTZType(): "timestamp_ntz"}
    return [
        (headers[f.name], f.name, kinds[f.dataType])
        for f in schema.fields
        if f.name not in ("source_file", "sheet_row")
    ]


# How the decoded workbook columns map to the row tables: (sheet header, column, type).
REVENUE_LAYOUT = _layout(REVENUE_HEADERS, REVENUE_SCHEMA)
PROFILE_LAYOUT = _layout(PROFILE_HEADERS, PROFILE_SCHEMA)
