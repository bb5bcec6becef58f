"""A regression forest on one numeric feature, fitted from per-value statistics.

With a single feature, a regression tree only ever compares the feature with
thresholds between distinct values, so everything a tree needs from the rows
is, per distinct feature value, the total bootstrap weight and the weighted
sum of the target. The fit therefore takes one pass over the rows:

1. **Bootstrap weights, combined in each task.** Each row gets, for every
   tree, a Poisson(1) weight drawn from a hash of (seed, row identity, tree),
   so the draw is the same on every partitioning and every task retry. Each
   task adds the weights and weighted targets up per (tree, value) with
   NumPy over Arrow batches and emits only those sums (at most trees x
   distinct values rows, however many rows it reads); Spark adds the partial
   sums up per (tree, value).
2. **Exact trees per group.** ``applyInPandas`` grouped by tree builds each
   tree from its value table (at most one row per distinct value): every
   midpoint between two neighbouring values present in a node is a candidate,
   the split with the largest squared-error reduction wins, and nodes split
   until they hold one value or reach ``max_depth``. (Splitting a node whose
   targets are all equal leaves its predictions unchanged.)
3. **Prediction.** A tree on one feature is a step function; the forest is
   kept as each tree's leaf upper bounds and leaf means (at most one leaf per
   distinct training value per tree) and scored with a vectorized pandas UDF.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship their code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POISSON_TERMS = 16
_MASK64 = (1 << 64) - 1


def _poisson_one_cdf() -> np.ndarray:
    """Cumulative probabilities of a Poisson(1) variable at 0, 1, ..., 15."""
    out, total = [], 0.0
    for k in range(_POISSON_TERMS):
        total += math.exp(-1.0) / math.factorial(k)
        out.append(total)
    return np.asarray(out)


def _mix64(z: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer on uint64 arrays (wrapping arithmetic)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _tree_offsets(trees: np.ndarray) -> np.ndarray:
    return ((trees.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)


def poisson_weights(keys: np.ndarray, trees) -> np.ndarray:
    """Poisson(1) bootstrap weights of rows (by 64-bit key): shape (rows,) for one tree, (rows, trees) for many."""
    tree_ids = np.atleast_1d(np.asarray(trees, dtype=np.int64))
    with np.errstate(over="ignore"):
        bits = _mix64(keys.astype(np.uint64)[:, None] + _tree_offsets(tree_ids)[None, :])
    u = (bits >> np.uint64(11)).astype(np.float64) * (1.0 / float(1 << 53))
    w = np.searchsorted(_poisson_one_cdf(), u, side="right").astype(np.float64)
    return w[:, 0] if np.ndim(trees) == 0 else w


STATS_SCHEMA = "tree int, x double, w double, wy double"


def _partition_stats(num_trees: int):
    arrow_schema = pa.schema([("tree", pa.int32()), ("x", pa.float64()), ("w", pa.float64()), ("wy", pa.float64())])

    def run(batches):
        index: dict[float, int] = {}
        w_sum = np.zeros((num_trees, 64))
        wy_sum = np.zeros((num_trees, 64))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").to_numpy(zero_copy_only=False).astype(float)
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            keys = batch.column("_key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            values, inverse = np.unique(x, return_inverse=True)
            cols = np.fromiter((index.setdefault(v, len(index)) for v in values.tolist()), dtype=np.int64, count=len(values))
            if len(index) > w_sum.shape[1]:
                grow = max(len(index), 2 * w_sum.shape[1]) - w_sum.shape[1]
                w_sum = np.pad(w_sum, ((0, 0), (0, grow)))
                wy_sum = np.pad(wy_sum, ((0, 0), (0, grow)))
            col_of_row = cols[inverse]
            width = w_sum.shape[1]
            for t in range(num_trees):
                w = poisson_weights(keys, t)
                w_sum[t] += np.bincount(col_of_row, weights=w, minlength=width)
                wy_sum[t] += np.bincount(col_of_row, weights=w * y, minlength=width)
        if not index:
            return
        xs = np.fromiter(index.keys(), dtype=float, count=len(index))
        n = len(xs)
        trees, cols = np.nonzero(w_sum[:, :n] > 0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(trees.astype(np.int32)),
                pa.array(xs[cols]),
                pa.array(w_sum[trees, cols]),
                pa.array(wy_sum[trees, cols]),
            ],
            schema=arrow_schema,
        )

    return run


def bootstrap_value_stats(
    rows: DataFrame,
    feature: str,
    label: str,
    identity: list[str],
    num_trees: int,
    seed: int,
) -> DataFrame:
    """Per (tree, feature value): total bootstrap weight and weighted label sum (weight > 0 only)."""
    keyed = rows.select(
        F.col(feature).cast("double").alias("x"),
        F.col(label).cast("double").alias("y"),
        F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]).alias("_key"),
    )
    partial = keyed.mapInArrow(_partition_stats(num_trees), STATS_SCHEMA)
    return partial.groupBy("tree", "x").agg(F.sum("w").alias("w"), F.sum("wy").alias("wy"))


def _midpoint(lo: float, hi: float) -> float:
    mid = lo / 2.0 + hi / 2.0
    return lo if (mid == hi or math.isinf(mid)) else mid


def grow_tree(x: np.ndarray, w: np.ndarray, wy: np.ndarray, max_depth: int | None):
    """Leaves of one exact regression tree over sorted distinct values, left to right.

    Returns (upper bounds, leaf means): a value v falls in the first leaf whose
    upper bound is >= v (the last bound is +inf), matching "go left when
    v <= threshold".
    """
    n = len(x)
    cw = np.concatenate([[0.0], np.cumsum(w)])
    cwy = np.concatenate([[0.0], np.cumsum(wy)])
    uppers: list[float] = []
    means: list[float] = []
    stack = [(0, n, 0)]
    while stack:
        a, b, depth = stack.pop()
        total_w = cw[b] - cw[a]
        total_wy = cwy[b] - cwy[a]
        if b - a < 2 or (max_depth is not None and depth >= max_depth):
            uppers.append(_midpoint(x[b - 1], x[b]) if b < n else math.inf)
            means.append(total_wy / total_w)
            continue
        k = np.arange(a + 1, b)
        wl = cw[k] - cw[a]
        wyl = cwy[k] - cwy[a]
        wr = total_w - wl
        wyr = total_wy - wyl
        score = wyl * wyl / wl + wyr * wyr / wr
        best = int(k[int(np.argmax(score))])
        stack.append((best, b, depth + 1))
        stack.append((a, best, depth + 1))
    return np.asarray(uppers), np.asarray(means)


LEAF_SCHEMA = "tree int, leaf int, upper double, value double"


def fit_trees(stats: DataFrame, max_depth: int | None, num_trees: int) -> DataFrame:
    """Grow every tree from its value table, in parallel across trees; one row per leaf.

    The value tables are hash-partitioned by tree into up to ``num_trees``
    partitions first, so trees grow in parallel (an explicit partition count
    is kept by adaptive execution, which would merge such small partitions).
    """

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x", kind="mergesort")
        uppers, means = grow_tree(
            pdf["x"].to_numpy(float),
            pdf["w"].to_numpy(float),
            pdf["wy"].to_numpy(float),
            max_depth,
        )
        tree = int(pdf["tree"].iloc[0])
        return pd.DataFrame(
            {"tree": tree, "leaf": np.arange(len(uppers), dtype="int32"), "upper": uppers, "value": means}
        )

    parallelism = stats.sparkSession.sparkContext.defaultParallelism
    spread = stats.repartition(max(1, min(num_trees, 4 * parallelism)), "tree")
    return spread.groupBy("tree").applyInPandas(grow, LEAF_SCHEMA)


@dataclass
class StepForest:
    """A fitted one-feature forest: per tree, leaf upper bounds and leaf means."""

    uppers: list[np.ndarray]
    values: list[np.ndarray]

    @property
    def num_trees(self) -> int:
        return len(self.uppers)

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x), dtype=float)
        for up, val in zip(self.uppers, self.values):
            total += val[np.searchsorted(up, x, side="left")]
        return total / len(self.uppers)

    def predict_column(self, feature: Column) -> Column:
        """A pandas UDF column scoring ``feature`` (Arrow batches, no per-row Python)."""
        forest = self

        @F.pandas_udf("double")
        def score(x: pd.Series) -> pd.Series:
            return pd.Series(forest.predict_array(x.to_numpy(float)))

        return score(feature.cast("double"))


def fit_forest(
    rows: DataFrame,
    feature: str,
    label: str,
    identity: list[str],
    num_trees: int = 100,
    seed: int = 42,
    max_depth: int | None = None,
) -> StepForest:
    """Fit a bootstrap regression forest of ``num_trees`` exact trees on one feature.

    The leaves come back to the Spark driver as the model (like any MLlib
    model): at most ``num_trees`` x distinct feature values rows, whatever the
    number of training rows.
    """
    stats = bootstrap_value_stats(rows, feature, label, identity, num_trees, seed)
    leaves = fit_trees(stats, max_depth, num_trees).toPandas()
    if leaves.empty:
        raise ValueError("cannot fit a forest on no rows")
    uppers, values = [], []
    for _, grp in leaves.sort_values(["tree", "leaf"]).groupby("tree", sort=True):
        uppers.append(grp["upper"].to_numpy(float))
        values.append(grp["value"].to_numpy(float))
    return StepForest(uppers, values)
