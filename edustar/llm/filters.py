"""A membership filter of fixed size, to leave out rows before a join moves them.

The filter has one bit for each range of hashes. It never misses a member, and
lets some others pass; a join afterwards gives the exact answer. Its size is
the same for any number of members, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BITS = 27  # a filter takes 16 MB
PAGE_BYTES = 4096  # what Spark's bit map functions put into one row


def bit_map(bits: DataFrame, size: int = BITS) -> np.ndarray:
    """The numbers in the only column of ``bits``, all under ``2 ** size``, as a bit map."""
    bit = F.col(bits.columns[0]) + 1  # Spark numbers the bits of a map from 1
    pages = bits.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(max((1 << size) // 8, PAGE_BYTES), np.uint8)
    for row in pages.toLocalIterator():
        start = (row["page"] - 1) * PAGE_BYTES
        out[start : start + PAGE_BYTES] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def has_bit(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _bit(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - BITS)


def may_be_in(column: Column, members: DataFrame) -> Column:
    """Whether a value may be in the only column of ``members``; false is certain. Both must have the same type."""
    table = members.sparkSession.sparkContext.broadcast(bit_map(members.select(_bit(F.col(members.columns[0])).alias("bit"))))

    def run(bits: pa.Array) -> pa.Array:
        return pa.array(has_bit(table.value, bits.to_numpy()), pa.bool_())

    return arrow_udf(run, "boolean")(_bit(column))


def anti_join(rows: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't in the only column of ``members``; only rows that may be members are shuffled."""
    maybe = may_be_in(key, members)
    gone = members.select(F.col(members.columns[0]).alias("gone_key"))
    return rows.where(~maybe).unionAll(rows.where(maybe).join(gone, key.eqNullSafe(gone["gone_key"]), "left_anti"))
