"""The first rows of the fact table and of both dimensions, without building all of master.

Master is ordered first by the sale's position, and a sale's master rows
depend only on that sale and the profiles. So:

* the first n fact rows come from the first n kept sales (by position);
* the first n users (ordered by their winning row) are the n users whose
  earliest kept sale comes first; their winning rows come from those sales;
* likewise for the first n product categories.

Each preview therefore reads the sales once (a top-n, or a partial aggregate
per key and a top-n), and joins at most n sales to the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustar.operators import reports
from edustar.operators.clean import missing_key_condition
from edustar.functions.expressions import UNKNOWN
from edustar.plans import star

_SALE_KEYS = ["transaction_id", "user_id", "sale_date"]
_POSITION = ["source_file", "sheet_row"]


def _kept(revenue_rows: DataFrame) -> DataFrame:
    return revenue_rows.where(~missing_key_condition(revenue_rows, _SALE_KEYS))


def _first_sales_per(revenue_rows: DataFrame, key, n: int) -> DataFrame:
    """The kept sales at the earliest position of each of the first ``n`` keys (by that position)."""
    kept = _kept(revenue_rows).withColumn("_key", key)
    firsts = (
        kept.groupBy("_key")
        .agg(F.min(F.struct(*[F.col(c) for c in _POSITION])).alias("_p"))
        .orderBy("_p")
        .limit(n)
        .select(*[F.col(f"_p.{c}").alias(c) for c in _POSITION])
    )
    return kept.join(F.broadcast(firsts), _POSITION, "left_semi").drop("_key")


def fact_head(revenue_rows: DataFrame, profile_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in master order, numbered from 1."""
    first_sales = _kept(revenue_rows).orderBy(*_POSITION).limit(n)
    master = star.master_table(first_sales, profile_rows, hot_key_rows=None)
    return reports.head(star.fact_table(master, with_position=True), star.MASTER_ORDER, n).select(
        "position", *star.FACT_COLUMNS
    )


def user_dimension_head(revenue_rows: DataFrame, profile_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` user-dimension rows, ordered by the master position of the row that won each."""
    sales = _first_sales_per(revenue_rows, F.col("user_id").cast("long"), n)
    master = star.master_table(sales, profile_rows, hot_key_rows=None)
    users = star.user_dimension(master, with_position=True)
    return reports.head(users, star.MASTER_ORDER, n).select("position", "user_id", *star.USER_ATTRIBUTES)


def product_dimension_head(revenue_rows: DataFrame, profile_rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` product-dimension rows, ordered by the master position of the row that won each."""
    sales = _first_sales_per(revenue_rows, F.coalesce(F.col("product_category"), F.lit(UNKNOWN)), n)
    master = star.master_table(sales, profile_rows, hot_key_rows=None)
    products = star.product_dimension(master, with_position=True)
    return reports.head(products, star.MASTER_ORDER, n).select("position", "product_category", "revenue_model")
