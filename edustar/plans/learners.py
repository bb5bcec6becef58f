"""What learners do over time: versions of their profiles, and how many come back to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustar.operators.clean import cast_keys, require_keys
from edustar.plans.star import USER_ATTRIBUTES

POSITION = ["source_file", "sheet_row"]


def profile_history(profile_rows: DataFrame) -> DataFrame:
    """Every version of each learner's profile, in sheet order.

    A row starts a version if any attribute differs from the learner's row
    before it; two missing values are equal. Going back to old values is a new
    version. Rows delivered twice change nothing, and rows without a learner are left out.
    """
    rows = require_keys(profile_rows, ["user_id"]).select("user_id", *POSITION, *USER_ATTRIBUTES).dropDuplicates(POSITION)
    order = Window.partitionBy("user_id").orderBy(*POSITION)
    values = F.struct(*USER_ATTRIBUTES)
    before = F.lag(values).over(order)
    starts = rows.withColumn("starts", before.isNull() | ~values.eqNullSafe(before)).where("starts")
    return starts.select(
        "user_id",
        F.row_number().over(order).alias("version"),
        *POSITION,
        *USER_ATTRIBUTES,
        F.lead("sheet_row").over(order).isNull().alias("is_current"),
    )


def buyer_retention(revenue_rows: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then, how many learners bought.

    Profiles only repeat a learner's sales, so sales alone decide. A learner's
    months are a set that grows with time, not with sales, so one shuffle of at
    most one row for each learner, month and task is enough.
    """
    kept = cast_keys(require_keys(revenue_rows, ["transaction_id", "user_id", "sale_date"]))
    month = F.trunc("sale_date", "month")
    buyers = kept.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    buyers = buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    users = buyers.groupBy("cohort_month", later).agg(F.count("*").alias("users"))
    sizes = users.where("months_later = 0").select("cohort_month", F.col("users").alias("cohort_users"))
    return users.join(sizes, "cohort_month").select("cohort_month", "months_later", "users", "cohort_users")
