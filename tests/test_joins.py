"""The enrichment join: salted hot keys, missing-key pairing and key type checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edustar.operators.joins import enrich, salted_left_join
from helpers import same_multiset


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up rows: key 1 is hot on the left; key None and NaN are missing.
    left = spark.range(5000).select(
        F.lit("s").alias("file"),
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit(1.0))
        .when(F.col("id") % 101 == 0, F.lit(None).cast("double"))
        .when(F.col("id") % 103 == 0, F.lit(float("nan")))
        .otherwise((F.col("id") % 50).cast("double"))
        .alias("k"),
    )
    right = spark.createDataFrame(
        [("p", 0, 1.0, "a"), ("p", 1, 1.0, "b"), ("p", 2, 7.0, "c"), ("p", 3, None, "d"), ("p", 4, float("nan"), "e")],
        "pfile string, prow bigint, key double, v string",
    )
    return left, right


def test_salting_changes_nothing(sides):
    left, right = sides
    l2, r2 = left.where("k IS NOT NULL AND NOT isnan(k)"), right.where("key IS NOT NULL AND NOT isnan(key)")
    plain = salted_left_join(l2, r2, "k", "key", ["file", "row"], hot_key_rows=None)
    salted = salted_left_join(l2, r2, "k", "key", ["file", "row"], hot_key_rows=100)
    assert same_multiset([tuple(r) for r in plain.collect()], [tuple(r) for r in salted.collect()])
    assert salted.count() == l2.count() + l2.where("k = 1").count()


def test_missing_keys_pair_with_each_other(sides):
    left, right = sides
    joined = enrich(left, right, "k", "key", match_missing=True, left_identity=["file", "row"], hot_key_rows=50)
    missing_left = left.where("k IS NULL OR isnan(k)").count()
    hot = left.where("k = 1").count()
    seven = left.where("k = 7").count()
    assert joined.count() == left.count() + hot + missing_left
    assert joined.where("k = 7 AND v = 'c'").count() == seven
    assert joined.where("(k IS NULL OR isnan(k)) AND v IN ('d', 'e')").count() == 2 * missing_left


def test_unmatched_rows_keep_nulls(sides):
    left, right = sides
    joined = enrich(left, right, "k", "key", left_identity=["file", "row"])
    assert joined.where("k IS NULL").where(F.col("v").isNotNull()).count() == 0
    assert joined.count() == left.count() + left.where("k = 1").count()


def test_text_key_against_number_key_is_refused(spark, sides):
    left, _ = sides
    right = spark.createDataFrame([("1",)], "key string")
    with pytest.raises(TypeError):
        enrich(left, right, "k", "key")
