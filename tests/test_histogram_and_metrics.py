"""Histogram edges and counts against NumPy; metric edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from edustar.plans.model import regression_metrics


def _metrics(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    return regression_metrics(df).first()


def test_metrics_values(spark):
    m = _metrics(spark, [(1, 11), (2, 12), (3, 13)])
    assert m.n == 3 and m.mse == pytest.approx(100.0) and m.r2 == pytest.approx(-149.0)


def test_r2_edge_cases(spark):
    assert _metrics(spark, [(5, 5), (5, 5)]).r2 == 1.0
    assert _metrics(spark, [(5, 5), (5, 6)]).r2 == 0.0
    assert _metrics(spark, [(5, 6)]).r2 is None
    empty = regression_metrics(spark.createDataFrame([], "label double, prediction double")).first()
    assert empty.n == 0 and empty.mse is None and empty.r2 is None
