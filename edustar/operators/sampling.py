"""Exact-size, seeded selection of rows: the train/test split and the point sample.

Rows are ranked by a 64-bit hash of a seed and their identity columns, so the
choice depends only on the rows themselves, never on partitioning or retries.
Picking exactly the k lowest-ranked rows without a single-partition sort:

1. the top ``prefix_bits`` bits of each hash name a prefix bucket (about
   sqrt(n) buckets by default);
2. rows are counted per prefix (partial aggregation; at most 2**prefix_bits
   small rows), and running totals over that small table find the one
   boundary prefix where the k-th row falls, and how many of its rows to take;
3. rows in lower prefixes are chosen, rows in higher prefixes are not, and
   only the boundary prefix's rows (about n / 2**prefix_bits) are ranked.

Rows equal in every identity column are copies, so which copy takes a slot
at the boundary does not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PREFIX_BITS = 24


def prefix_bits_for(n: int) -> int:
    """About sqrt(n) prefixes of about sqrt(n) rows: both the prefix table and the boundary stay small."""
    return max(4, min(MAX_PREFIX_BITS, int(round(math.log2(max(n, 2)) / 2))))


def _boundary(scored: DataFrame, k_of_n: Callable[[Column], Column]) -> tuple[int, int, int]:
    """(k, boundary prefix, rows to take from it) for a table with a ``_p`` prefix column.

    One job: per-prefix counts, then running totals over that small table.
    """
    counts = scored.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = counts.select(
        "_p", "_c", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(everything).alias("_n")
    ).withColumn("_k", F.least(k_of_n(F.col("_n")).cast("long"), F.col("_n")))
    row = running.where(
        (F.col("_k") > 0) & (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    ).first()
    if row is None:
        return 0, -1, 0
    return int(row["_k"]), int(row["_p"]), int(row["_k"] - (row["_cum"] - row["_c"]))


def flag_lowest(
    df: DataFrame,
    identity: list[str],
    seed: int,
    k_of_n: Callable[[Column], Column],
    flag: str,
    prefix_bits: int | None = None,
) -> DataFrame:
    """Add boolean ``flag``: true on exactly ``k_of_n(n)`` rows, those with the lowest seeded hash.

    ``df`` is read a few times (to count, to find the boundary, to emit);
    pass a materialized table (written or checkpointed) when it is expensive
    to compute.
    """
    if prefix_bits is None:
        prefix_bits = prefix_bits_for(df.count())
    h: Column = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    # Shift the signed hash into unsigned order so prefixes sort like the hash does.
    scored = df.withColumn("_h", h).withColumn(
        "_p", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2**63))), 64 - prefix_bits)
    )
    k, p_star, take = _boundary(scored, k_of_n)
    cols = [F.col(c) for c in df.columns]
    if k == 0:
        return df.withColumn(flag, F.lit(False))
    clear = scored.where(F.col("_p") != p_star).select(*cols, (F.col("_p") < p_star).alias(flag))
    w = Window.partitionBy("_p").orderBy("_h", *identity)
    edge = scored.where(F.col("_p") == p_star).select(*cols, (F.row_number().over(w) <= take).alias(flag))
    return clear.unionByName(edge)


def holdout_size(n: int, fraction: float = 0.2) -> int:
    """Rows in the test set: ``ceil(fraction * n)``."""
    return int(math.ceil(fraction * n))


def holdout_size_expr(n: Column, fraction: float = 0.2) -> Column:
    """``holdout_size`` as a Spark expression (the same double arithmetic)."""
    return F.ceil(F.lit(float(fraction)) * n.cast("double"))


def split_train_test(
    df: DataFrame,
    identity: list[str],
    fraction: float = 0.2,
    seed: int = 42,
    flag: str = "is_test",
    prefix_bits: int | None = None,
) -> DataFrame:
    """Seeded, unstratified split with exactly ``ceil(fraction * n)`` rows flagged as test."""
    return flag_lowest(df, identity, seed, lambda n: holdout_size_expr(n, fraction), flag, prefix_bits)


def sample_exact(
    df: DataFrame,
    identity: list[str],
    k: int,
    seed: int = 42,
    prefix_bits: int | None = None,
) -> DataFrame:
    """A uniform sample without replacement of exactly ``min(k, n)`` rows, fixed by seed and rows."""
    flagged = flag_lowest(df, identity, seed, lambda n: F.least(F.lit(k).cast("long"), n), "_in_sample", prefix_bits)
    return flagged.where(F.col("_in_sample")).drop("_in_sample")
