"""Fills, the key filter and the truncating casts on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edustar.operators.clean import cast_keys, fill_category, fill_numeric, require_keys


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([(3.9, -3.9), (10.5, 7.0)], "transaction_id double, user_id double")
    assert [tuple(r) for r in cast_keys(df).collect()] == [(3, -3), (10, 7)]


@pytest.mark.parametrize("bad", [float("inf"), 1e19])
def test_out_of_range_id_fails(spark, bad):
    df = spark.createDataFrame([(bad, 1.0)], "transaction_id double, user_id double")
    with pytest.raises(Exception, match="cannot be cast"):
        cast_keys(df).collect()


def test_text_id_that_is_not_a_number_fails(spark):
    df = spark.createDataFrame([("T1", "2")], "transaction_id string, user_id string")
    with pytest.raises(Exception, match="cannot be cast"):
        cast_keys(df).collect()


def test_fills_and_filter(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, None, float("nan"), None, "", 3.0), (float("nan"), 1.0, None, 2.0, "x", None, None)],
        "transaction_id double, user_id double, date timestamp, price_pkr double, gender string, region string, other double",
    )
    filled = fill_category(fill_numeric(df), ["gender", "region", "absent"])
    rows = filled.collect()
    assert rows[0].price_pkr == 0.0 and rows[0].gender == "Unknown" and rows[0].region == ""
    assert rows[1].region == "Unknown" and rows[1].other is None
    assert require_keys(filled).count() == 0
    ok = df.withColumn("date", F.current_timestamp())
    assert require_keys(ok).count() == 1


def test_numeric_category_becomes_text(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),)], "gender double")
    assert [r.gender for r in fill_category(df, ["gender"]).collect()] == ["1.5", "Unknown", "Unknown"]
