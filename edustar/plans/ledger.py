"""A ledger with one current row for each transaction: its latest export.

An update keeps the later of two exports by sheet order (source file, then
sheet row). That comparison gives the same ledger whatever the order in which
files arrive and however often they are repeated.

The ledger is divided by a hash of the transaction id. An update reads and
rewrites only the parts that its transactions fall into. New sales and the rows
of those parts are shuffled once, straight to the tasks that write the parts;
Spark moves new parts into place after all of them are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustar.operators.clean import cast_keys, fill_category, fill_numeric, require_keys
from edustar.operators.columns import normalize_headers, rename_exact
from edustar.plans.star import LEFT_KEY, RIGHT_KEY, revenue_sheet

POSITION = ["source_file", "sheet_row"]
VALUES = ["date", "user_id", "price_pkr", "product_category", "revenue_model", "payment_status"]
PART_ROWS = 5_000_000  # sales in a part when the ledger is created
SLICES = 32  # tasks, and files, that share a part


def latest_exports(rows: DataFrame, *derived: str) -> DataFrame:
    """The last row of each transaction in sheet order, kept whole, with columns ``derived`` from the transaction id."""
    last = rows.groupBy("transaction_id", *derived).agg(F.max(F.struct(*POSITION, *VALUES)).alias("last"))
    return last.select("transaction_id", *(f"last.{c}" for c in POSITION + VALUES), *derived)


def sales_exports(revenue_rows: DataFrame) -> DataFrame:
    """Sales with all keys, under master's names, with its fills and whole ids."""
    sheet = normalize_headers(rename_exact(revenue_sheet(revenue_rows), {LEFT_KEY: RIGHT_KEY}))
    return cast_keys(fill_category(fill_numeric(require_keys(sheet)))).select("transaction_id", *POSITION, *VALUES)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows, one for each transaction."""
    return spark.read.parquet(path).select("transaction_id", *POSITION, *VALUES)


def update_ledger(revenue_rows: DataFrame, path: str, parts: int | None = None) -> DataFrame:
    """Bring the ledger at ``path`` up to date with newly delivered sales rows; creates it if there is none.

    ``parts`` is the number of parts of a new ledger; by default it follows from
    the first delivery. It is stored with the ledger and stays the same.
    """
    spark = revenue_rows.sparkSession
    exports = sales_exports(revenue_rows)
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is not None:
        parts = existing.select("parts").first()["parts"]
    parts = parts or 1 + exports.count() // PART_ROWS
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(parts)).cast("int")
    if existing is not None:
        touched = [row["part"] for row in exports.select(part.alias("part")).distinct().collect()]  # at most ``parts`` numbers
        kept = existing.where(F.col("part").isin(touched))
        exports = exports.unionByName(kept.select(*exports.columns))
    placed = exports.withColumns({"part": part, "slice": F.pmod(F.hash("transaction_id"), F.lit(SLICES))})
    merged = latest_exports(placed.repartition(parts * SLICES, "part", "slice"), "part", "slice").drop("slice")
    writer = merged.withColumn("parts", F.lit(parts)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)
    return read_ledger(spark, path)
