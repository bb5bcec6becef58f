"""The scatter sample: exact size, drawn from master, and an unbiased mean price."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from edustar import jobs


def test_sample_is_a_sub_multiset_with_an_unbiased_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    master = jobs.master_table(spark, folder)
    sample = jobs.price_duration_point_sample(spark, folder)
    points = Counter(tuple(r) for r in master.select("price_pkr", "session_duration_min").collect())
    drawn = Counter(tuple(r) for r in sample.collect())
    assert sum(drawn.values()) == 10_000
    assert all(points[p] >= c for p, c in drawn.items())
    mean, sd, n = master.agg(F.avg("price_pkr"), F.stddev_pop("price_pkr"), F.count("*")).first()
    se = sd / math.sqrt(10_000) * math.sqrt(1 - 10_000 / n)
    assert abs(sample.agg(F.avg("price_pkr")).first()[0] - mean) < 4 * se
    again = Counter(tuple(r) for r in jobs.price_duration_point_sample(spark, folder).collect())
    assert again == drawn
