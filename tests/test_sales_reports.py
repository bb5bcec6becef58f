"""Delivery, correction and revenue reports on made-up sales with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from edustar import jobs
from edustar.sources.sheets import REVENUE_SCHEMA

JAN, FEB, MAR = "revenue/r_20240131_a.xlsx", "revenue/r_20240229_a.xlsx", "revenue/r_20240331_a.xlsx"


def day(month, number):
    return dt.datetime(2024, month, number, 9)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (JAN, 1, 1.0, 7.0, day(1, 5), 100.0, "Course", "Subscription", "Completed"),
        (JAN, 2, 2.0, 7.0, day(1, 6), None, None, None, "completed"),
        (FEB, 1, 1.0, 7.0, day(1, 5), 80.0, "Course", "One-time", "Completed"),  # corrects the first sale
        (FEB, 2, 3.0, 8.0, day(2, 1), 50.0, "Course", "One-time", "Failed"),
        (FEB, 2, 3.0, 8.0, day(2, 1), 50.0, "Course", "One-time", "Failed"),  # delivered twice
        (MAR, 1, 2.9, 7.0, day(1, 6), float("nan"), None, None, "completed"),  # the second sale again, unchanged
        (MAR, 2, 4.0, 8.0, day(3, 2), -5.0, "Course", None, "Completed"),
        (MAR, 3, None, 8.0, None, 1.0, "Notes", None, "Completed"),
        ("revenue/undated.xlsx", 1, 5.0, None, day(1, 1), 9.0, "Notes", None, "Completed"),
    ]
    return spark.createDataFrame(rows, REVENUE_SCHEMA)


def test_sheets_may_lack_optional_columns(spark, sf0001, tmp_path):
    for name in ("revenue_rows", "profile_rows"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet").drop("payment_status", "feature_usage")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.fact_table(spark, str(tmp_path)).count() == jobs.fact_table(spark, sf0001).count()
    assert jobs.required_column_check(spark, str(tmp_path)).count() > 0
    jobs.fill_category_unknown(spark, str(tmp_path)).count()
