"""Exact-size split and sample; the one-feature forest against brute force and planted signals."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edustar.operators.forest import fit_forest, grow_tree, poisson_weights
from edustar.operators.sampling import holdout_size, sample_exact, split_train_test
from edustar.plans.model import regression_metrics


def _rows(spark, n, parts):
    df = spark.range(n).select(
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file"),
        F.col("id").alias("row"),
        (F.col("id") % 97).cast("double").alias("x"),
    )
    return df.repartition(parts)


@pytest.mark.parametrize("n", [1, 5, 35, 1000, 4321])
def test_split_has_exact_size_and_ignores_partitioning(spark, n):
    a = split_train_test(_rows(spark, n, 1), ["file", "row"], prefix_bits=None)
    b = split_train_test(_rows(spark, n, 7), ["file", "row"], prefix_bits=3)
    test_a = {(r.file, r.row) for r in a.where("is_test").collect()}
    test_b = {(r.file, r.row) for r in b.where("is_test").collect()}
    assert len(test_a) == holdout_size(n) == math.ceil(0.2 * n)
    assert test_a == test_b
    assert a.count() == n


def test_split_with_copies_keeps_every_row(spark):
    base = _rows(spark, 200, 3)
    doubled = base.unionByName(base)
    flagged = split_train_test(doubled, ["file", "row"])
    assert flagged.count() == 400 and flagged.where("is_test").count() == 80


def test_sample_is_exact_and_a_subset(spark):
    rows = _rows(spark, 3000, 5)
    sample = sample_exact(rows, ["file", "row"], 250, seed=42)
    got = [(r.file, r.row) for r in sample.collect()]
    assert len(got) == len(set(got)) == 250
    assert sample_exact(rows, ["file", "row"], 5000).count() == 3000


def _brute_tree(x, w, wy, depth=0, max_depth=None):
    """Reference CART on sorted distinct values: try every split, recurse (slow, for checking)."""
    if len(x) < 2 or (max_depth is not None and depth >= max_depth):
        return [(math.inf, wy.sum() / w.sum())]
    best, best_k = -1.0, None
    for k in range(1, len(x)):
        score = wy[:k].sum() ** 2 / w[:k].sum() + wy[k:].sum() ** 2 / w[k:].sum()
        if score > best + 1e-12 * abs(best):
            best, best_k = score, k
    thr = x[best_k - 1] / 2 + x[best_k] / 2
    left = _brute_tree(x[:best_k], w[:best_k], wy[:best_k], depth + 1, max_depth)
    right = _brute_tree(x[best_k:], w[best_k:], wy[best_k:], depth + 1, max_depth)
    return [(thr if u == math.inf else u, v) for u, v in left[:-1]] + [(thr, left[-1][1])] + right


@pytest.mark.parametrize("max_depth", [None, 1, 3])
def test_tree_matches_brute_force(max_depth):
    rng = np.random.default_rng(7)
    x = np.sort(rng.choice(200, size=25, replace=False)).astype(float)
    w = rng.integers(1, 4, size=25).astype(float)
    wy = w * rng.normal(0, 10, size=25)
    uppers, means = grow_tree(x, w, wy, max_depth)
    expected = _brute_tree(x, w, wy, max_depth=max_depth)
    assert uppers.tolist() == [u for u, _ in expected]
    assert means == pytest.approx([v for _, v in expected])


def test_poisson_weights_have_mean_one():
    keys = np.arange(200_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    w = poisson_weights(keys, 3)
    assert abs(w.mean() - 1.0) < 0.01 and abs(w.var() - 1.0) < 0.02
    assert not np.array_equal(w, poisson_weights(keys, 4))


def test_forest_learns_planted_signals(spark):
    # Made-up data: a smooth target and a jagged step target of one feature.
    df = spark.range(6000).select(
        F.col("id"),
        ((F.col("id") * 7919) % 1000 / 10.0).alias("x"),
    ).withColumns(
        {
            "label": F.col("x") * 10 + (F.col("id") * 31 % 11) - 5,
            "jagged": (F.floor(F.col("x")) % 7) * 100,
        }
    )
    flagged = split_train_test(df, ["id"])
    train, test = flagged.where(~F.col("is_test")), flagged.where("is_test")
    for target, floor in (("label", 0.98), ("jagged", 0.85)):
        forest = fit_forest(train, "x", target, ["id"], num_trees=30, seed=42)
        scored = test.select(F.col(target).alias("label"), forest.predict_column(F.col("x")).alias("prediction"))
        assert regression_metrics(scored).first().r2 > floor
        lo, hi = train.agg(F.min(target), F.max(target)).first()
        preds = scored.select("prediction").collect()
        assert all(lo - 1e-9 <= p.prediction <= hi + 1e-9 for p in preds)
    same = forest.predict_array(np.array([12.3, 12.3, 50.0]))
    assert same[0] == same[1]
