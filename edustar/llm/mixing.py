"""Mixing sources to target weights by Poisson replication.

A source that should make up a larger share than it does is repeated, a source
with too large a share is thinned out. The expected number of copies of a
document is its source's target size over its actual size. How many copies a
document really gets is a Poisson draw with that mean: a hash of the seed and
the document gives a number between 0 and 1, and the inverse of the
distribution turns it into a count. A large mean is drawn as a sum of small
ones. No document needs to know of any other, so a source with a third of all
rows is no bottleneck, and a rerun gives the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustar.llm.storage import free_name, materialize

EVEN = 0.5  # default exponent: weights between the actual shares (1) and equal shares (0)
FEW_SOURCES = 10_000
SALTS = 64
LARGEST_MEAN = 64  # of a single draw; exp(-mean) of a much larger one would be 0
DEALT_COPIES = 64  # of a document, made by one task, if its source is repeated more often than LARGEST_MEAN


def poisson_count(uniform: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability reaches ``uniform``."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")  # what lies beyond has a probability under 1e-15
    start = F.struct(F.lit(0).alias("count"), F.exp(-mean).alias("p"), F.exp(-mean).alias("total"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(
            (state["count"] + F.when(uniform > state["total"], 1).otherwise(0)).alias("count"), p.alias("p"), (state["total"] + p).alias("total")
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])


def copy_count(key: Column, mean: Column) -> Column:
    """A Poisson draw from the number ``key``: the sum of independent draws with equal means of at most ``LARGEST_MEAN``."""
    draws = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    uniforms = F.transform(
        F.sequence(F.lit(1), draws), lambda n: (F.shiftrightunsigned(F.xxhash64(key, n), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    )
    return F.aggregate(uniforms, F.lit(0), lambda total, uniform: total + poisson_count(uniform, mean / draws))


def source_rates(documents: DataFrame, source_column: str, text_column: str, weights: Mapping[str, float] | None, exponent: float) -> DataFrame:
    """The mean number of copies of each source's documents, such that the total size stays what it is."""
    size = F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)) + 1
    source = F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("mix_source")
    sizes = documents.groupBy(source).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(given[F.col("mix_source")].cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0)
    return sizes.join(F.broadcast(total), F.lit(True)).select("mix_source", rate.alias("mix_rate"))


def _join_rates(rows: DataFrame, rates: DataFrame, source: str) -> DataFrame:
    """Add each row's rate. A table of few sources goes to every task; a larger one is joined with large sources spread out."""
    if rates.count() <= FEW_SOURCES:
        return rows.join(F.broadcast(rates), source)
    salt = free_name(rows, "mix_salt")
    spread = rates.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn(salt, F.floor(F.rand(1) * SALTS).cast("int")).join(spread, [source, salt]).drop(salt)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = EVEN,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    copy_column: str | None = None,
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares, in a global random order.

    ``weights`` gives target shares of the text bytes by source (any positive
    numbers; a source that isn't named gets none). Without it, a source's
    weight is its size to the power ``exponent``. All columns are returned,
    each copy as one row; ``copy_column`` names a column for the copy's number
    from 1. A null source counts as the empty string. Rows that agree in id
    and text share their draw. An empty table gives an empty result.
    """
    rates = source_rates(documents, source_column, text_column, weights, exponent)
    names = ("mix_rate", "mix_source", "mix_key", "mix_count", copy_column or "mix_copy", "mix_place")
    rate, source, key, count, copy, place = (free_name(documents, n) for n in names)
    rates = rates.select(F.col("mix_source").alias(source), F.col("mix_rate").alias(rate))
    rates = materialize(rates)
    rows = _join_rates(documents.withColumn(source, F.coalesce(F.col(source_column).cast("string"), F.lit(""))), rates, source)
    rows = rows.withColumn(key, F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)))
    rows = rows.withColumn(count, copy_count(F.col(key), F.col(rate)))
    often = F.col(rate) > LARGEST_MEAN
    if rates.where(often).isEmpty():
        rows = _copies(rows, F.lit(1), F.col(count), copy)
    else:
        # A small source may lie in one file, and its copies fill a large part of the result: many tasks make them.
        # Given their number, the partitions aren't merged for being small before the copies are made.
        tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.where(often).withColumn(copy, F.explode(_numbers(F.lit(1), F.col(count), DEALT_COPIES))).repartition(tasks, key, copy)
        dealt = _copies(dealt, F.col(copy), F.least(F.col(copy) + (DEALT_COPIES - 1), F.col(count)), copy)
        rows = _copies(rows.where(~often), F.lit(1), F.col(count), copy).unionByName(dealt)
    rows = rows.withColumn(place, F.xxhash64(F.lit(seed + 1), key, copy)).repartition(place).sortWithinPartitions(place)
    return rows.select(*(F.col(f"`{c}`") for c in documents.columns), *([F.col(copy).alias(copy_column)] if copy_column else []))


def _numbers(first: Column, last: Column, step: int = 1) -> Column:
    """Every ``step``-th number from ``first`` to ``last``; an empty array if there is none."""
    return F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _copies(rows: DataFrame, first: Column, last: Column, copy: str) -> DataFrame:
    """Each row once for every number from ``first`` to ``last``, with that number in the column ``copy``."""
    return rows.withColumn(copy, F.explode(_numbers(first, last)))
