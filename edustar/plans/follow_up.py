"""Reports for sales and marketing over the current export of each transaction.

They take rows of the sales ledger, so corrections, repeated deliveries and
repeated profiles change no figure. Payment states are compared without case,
everything else exactly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edustar.functions.expressions import UNKNOWN


def _status(*names: str) -> Column:
    return F.lower("payment_status").isin(*names)


def revenue_by_group(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Completed sales, buyers and revenue by region, age group and category, with every subtotal.

    A null column is summed over. A learner's sales of a category are added up
    before subtotals multiply the rows, so a very busy learner costs no more than others.
    """
    totals = sales.where(_status("completed")).groupBy("user_id", "product_category")
    bought = totals.agg(F.count("*").alias("sales"), F.sum("price_pkr").alias("revenue"))
    groups = bought.join(users.select("user_id", "region", "age_group"), "user_id")
    return groups.cube("region", "age_group", "product_category").agg(
        F.sum("sales").alias("sales"), F.count_distinct("user_id").alias("buyers"), F.sum("revenue").alias("revenue")
    )


def unpaid_sales(sales: DataFrame) -> DataFrame:
    """Failed and pending payments, each with the learner's next completed sale of the same category.

    The next sale is looked for on the same day first, and then among the first
    completed sales of later days. So the sales of one learner and category are
    divided by day, and only one row a day of them has to meet in one task.
    """
    keys = ["user_id", "product_category", "day"]
    clock = F.expr("cast((hour(date) * 3600 + minute(date) * 60 + extract(second from date)) * 1000000 as long)")
    completed = F.when(_status("completed"), F.struct("date", "transaction_id"))
    relevant = sales.where(_status("completed", "failed", "pending")).withColumns({"day": F.to_date("date"), "completed": completed})

    # Latest first: the frame then only grows, which Spark adds up in one pass.
    later_that_day = Window.partitionBy(*keys).orderBy(-clock).rangeBetween(Window.unboundedPreceding, -1)
    unpaid = relevant.withColumn("same_day", F.min("completed").over(later_that_day)).where(_status("failed", "pending"))

    later_days = Window.partitionBy("user_id", "product_category").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = relevant.groupBy(*keys).agg(F.min("completed").alias("first"))
    days = days.select(*keys, F.min("first").over(later_days).alias("later"))
    settled = F.coalesce("same_day", "later")
    return unpaid.join(days, keys).select(
        "transaction_id", "user_id", "product_category", "date", "price_pkr",
        settled["transaction_id"].alias("settled_by"), settled["date"].alias("settled_date"),
    )


def bundles(sales: DataFrame, one_in: int = 20) -> DataFrame:
    """Sets of two or more categories that at least one buyer in ``one_in`` has bought.

    ``lift`` says how much more often buyers have the whole set than if they
    chose its categories independently. Sales without a category don't count.
    """
    bought = sales.where(_status("completed") & (F.col("product_category") != UNKNOWN))
    baskets = bought.groupBy("user_id").agg(F.collect_set("product_category").alias("items"))
    total = baskets.count()
    # A little below the limit, since the product with the number of buyers is rounded; the exact limit follows.
    found = FPGrowth(minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets.where(F.col("freq") * one_in >= total)
    share = F.col("freq") / F.lit(total)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("single_share"))
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("categories"), F.col("freq").alias("buyers"), share.alias("share"))
    parts = sets.withColumn("item", F.explode("categories")).join(single, "item")
    expected = parts.groupBy("categories", "buyers", "share").agg(F.product("single_share").alias("expected"))
    return expected.select("categories", "buyers", "share", (F.col("share") / F.col("expected")).alias("lift"))
