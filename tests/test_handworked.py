"""A twelve-row case worked out by hand: joins, fills, drops, casts and first rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from edustar.operators.joins import enrich
from edustar.plans import star

D = dt.datetime

REVENUE = [
    ("r", 0, 1.0, 10.0, D(2024, 1, 1), 500.0, "Course", None),
    ("r", 1, 2.0, 20.0, D(2024, 1, 2), None, "Course", "Subscription"),
    ("r", 2, 3.0, 99.0, D(2024, 1, 3), 1000.0, None, "One-time"),
    ("r", 3, None, 30.0, D(2024, 1, 4), 300.0, "Notes", "One-time"),
    ("r", 4, 5.0, None, D(2024, 1, 5), 300.0, "Notes", "One-time"),
    ("r", 5, 6.0, 10.0, None, 300.0, "Notes", "One-time"),
    ("r", 6, 7.9, 10.5, D(2024, 1, 7), 250.0, "Quiz", "Freemium"),
]
REVENUE_COLS = ["source_file", "sheet_row", "Transaction_ID", "User_ID", "Date", "Price PKR", "Product Category", "Revenue Model"]
REVENUE_DDL = "source_file string, sheet_row bigint, t double, u double, d timestamp_ntz, p double, c string, m string"

PROFILES = [
    ("p", 0, 10.0, "13-15", "F", "North", "A", "Math", 30.0),
    ("p", 1, 20.0, None, "M", "South", "B", "Physics", 45.0),
    ("p", 2, 20.0, "16-18", "M", "South", "B", "Biology", 60.0),
    ("p", 3, 30.0, "19-22", "F", "East", "A", "Math", 15.0),
    ("p", 4, None, "19-22", "M", "West", "B", "Math", 20.0),
]
PROFILE_COLS = ["source_file", "sheet_row", "User ID", "Age Group", "Gender", "Region", "Educational Board", "Primary Subject", "Session Duration Min"]
PROFILE_DDL = "source_file string, sheet_row bigint, u double, a string, g string, r string, e string, s string, d double"


@pytest.fixture(scope="module")
def sheets(spark):
    revenue = spark.createDataFrame(REVENUE, REVENUE_DDL).toDF(*REVENUE_COLS)
    profiles = spark.createDataFrame(PROFILES, PROFILE_DDL).toDF(*PROFILE_COLS)
    return revenue, profiles


@pytest.fixture(scope="module")
def master(sheets):
    return star.master_from_sheets(*sheets, hot_key_rows=None).cache()


def test_enrichment_pairs_missing_keys(sheets):
    revenue, profiles = sheets
    from edustar.operators.columns import normalize_headers

    joined = enrich(revenue, normalize_headers(profiles), "User_ID", "user_id", match_missing=True, left_identity=["source_file", "sheet_row"])
    assert joined.count() == 8
    pair = joined.where(F.col("source_file_revenue").isNotNull() & (F.col("sheet_row_revenue") == 4)).collect()
    assert len(pair) == 1 and pair[0]["sheet_row_user"] == 4


def test_fact_rows(master):
    fact = star.fact_table(master).orderBy("transaction_id", "session_duration_min").collect()
    got = [(r.date, r.transaction_id, r.price_pkr, r.session_duration_min, r.user_id, r.product_category) for r in fact]
    assert got == [
        (D(2024, 1, 1), 1, 500.0, 30.0, 10, "Course"),
        (D(2024, 1, 2), 2, 0.0, 45.0, 20, "Course"),
        (D(2024, 1, 2), 2, 0.0, 60.0, 20, "Course"),
        (D(2024, 1, 3), 3, 1000.0, 0.0, 99, "Unknown"),
        (D(2024, 1, 7), 7, 250.0, 0.0, 10, "Quiz"),
    ]


def test_user_dimension_first_row_wins(master):
    users = {r.user_id: tuple(r)[1:] for r in star.user_dimension(master).collect()}
    assert users == {
        10: ("13-15", "F", "North", "A", "Math"),
        20: ("Unknown", "M", "South", "B", "Physics"),
        99: ("Unknown",) * 5,
    }


def test_product_dimension(master):
    products = sorted(tuple(r) for r in star.product_dimension(master).collect())
    assert products == [("Course", "Unknown"), ("Quiz", "Freemium"), ("Unknown", "One-time")]


def test_master_columns(master):
    assert master.columns == [
        "source_file_revenue", "sheet_row_revenue", "transaction_id", "user_id", "date", "price_pkr",
        "product_category", "revenue_model", "source_file_user", "sheet_row_user", "age_group", "gender",
        "region", "educational_board", "primary_subject", "session_duration_min",
    ]
