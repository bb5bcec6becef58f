"""Sharding by sampled splitters.

Records are put in key order and cut into shards of nearly equal bytes. A
sample of keys, drawn with a probability in proportion to record size, gives
quantile boundaries for many small ranges. The exact size of every range is
then counted. A range that came out too large is sampled and divided again.
Running sums over the ranges, and inside each range, give every record's exact
place, so a shard boundary falls between two records, not between two ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustar.llm.storage import materialize

SAMPLE = 20_000  # expected number of sampled keys, whatever the size of the table
RANGES = 256
RANGE_ROWS = 4_000_000  # a range with more rows than this, or over OVERFULL times its share, is divided
OVERFULL = 4
PASSES = 8


def _splitters(rows: DataFrame, total: float, ranges: int, seed: int) -> list[tuple[int, int]]:
    """Quantiles of a size-weighted sample of the keys."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "tie"), 11) / F.lit(float(1 << 53))).alias("draw")
    wanted = SAMPLE / max(total, 1.0)
    sample = rows.where(draw < F.col("size") * wanted).select("key", "tie", F.greatest(F.lit(1.0), F.col("size") * wanted).alias("w"))
    keys = sorted((r["key"], r["tie"], r["w"]) for r in sample.collect())  # about SAMPLE rows
    if not keys:
        return []
    sums = np.cumsum([k[2] for k in keys])
    at = np.searchsorted(sums, sums[-1] * np.arange(1, ranges) / ranges)
    return sorted({keys[n][:2] for n in at})


def _assign(splitters: list[tuple[int, int]]):
    """Number the range of each row: how many splitters are at or below its key."""
    keys = np.array([k for k, _ in splitters], np.int64)
    ties = np.array([t for _, t in splitters], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, tie = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("key", "tie"))
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            for n in np.unique(low[low < high]):
                same = (low == n) & (high > n)
                low[same] += np.searchsorted(ties[n : high[same][0]], tie[same], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low.astype(np.int32))], names=[*batch.schema.names, "part"])

    return run


def ordered_ranges(rows: DataFrame, ranges: int = RANGES, range_rows: int = RANGE_ROWS) -> tuple[DataFrame, list[tuple]]:
    """Divide ``rows`` (``key``, ``tie``, ``size`` and more) into ranges in key order.

    Returns the rows with a ``range`` number and, for each range in order, its
    number, row count and size.
    """
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", part int"
    total = rows.agg(F.sum("size")).first()[0] or 0
    todo, done, counts = [((), rows, float(total))], [], {}
    for level in range(PASSES):
        following = []
        for path, part, size in todo:
            splitters = _splitters(part, size, ranges, level)
            split = part.mapInArrow(_assign(splitters), shape)
            found = {r["part"]: (r["n"], r["size"]) for r in split.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
            large = [p for p, (n, s) in found.items() if len(found) > 1 and n > 1 and level < PASSES - 1 and (n > range_rows or s > OVERFULL * total / ranges and n > 1000)]
            counts |= {(*path, p): v for p, v in found.items() if p not in large}
            done.append((path, split.where(~F.col("part").isin(large)) if large else split))
            following += [((*path, p), split.where(F.col("part") == p).drop("part"), float(found[p][1])) for p in large]
        todo = following
        if not todo:
            break
    order = sorted(counts)
    number = {path: n for n, path in enumerate(order)}
    out = None
    for path, part in done:
        own = {p[-1]: n for p, n in number.items() if p[:-1] == path}
        if own:
            names = F.create_map(*(F.lit(x) for pair in own.items() for x in pair))
            part = part.withColumn("range", names[F.col("part")]).drop("part")
            out = part if out is None else out.unionAll(part)
    return out if out is not None else rows.withColumn("range", F.lit(0)), [(n, *counts[path]) for n, path in enumerate(order)]


def shard_by_bytes(documents: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", ranges: int = RANGES) -> DataFrame:
    """Put documents into shards of nearly equal bytes, in the order of their ids.

    Returns one row for each document: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 1; null has none), ``text_crc32``, ``shard`` and ``slot`` (its
    place in the shard from 0, without gaps). Shard sizes differ by less than
    two of their largest documents. Rows that share an id are dealt in a random
    order that is fixed once drawn, so a repeated id may span shards. Null ids
    come first. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = materialize(
        documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("key"),
            F.octet_length(text).cast("long").alias("bytes"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            (F.rand(7) * F.lit(float(1 << 62))).cast("long").alias("tie"),
        ).withColumn("size", F.col("bytes") + 1)
    )
    ranged, sizes = ordered_ranges(rows, ranges)
    total = sum(s for _, _, s in sizes)
    before, row_no, byte_no = [], 0, 0
    for n, count, size in sizes:
        before.append((n, row_no, byte_no))
        row_no, byte_no = row_no + count, byte_no + size
    offsets = documents.sparkSession.createDataFrame(before, "range int, rows_before long, bytes_before long")
    order = Window.partitionBy("range").orderBy("key", "tie", "text_crc32")
    placed = ranged.select(
        "doc_id",
        "size",
        "text_crc32",
        "range",
        F.row_number().over(order).alias("row"),
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    ).join(F.broadcast(offsets), "range")  # one row for each range
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = materialize(
        placed.select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(float(max(total, 1))))).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row") - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
