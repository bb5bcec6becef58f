"""Keep the first row per key, where "first" is an explicit order.

Spark tables have no row order, so the order is given as columns (sheet
position). The first row is found with one aggregation: the minimum of a
struct of (order columns, values). Aggregation is partial, so every map task
sends at most one row per key to the shuffle; a key that holds a third of all
rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    values: list[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the ``values`` of the row lowest in ``order_by``.

    Values are taken whole from that row, never merged per column. The winning
    row's order columns are returned too, so callers can keep its position.
    Rows equal in every order column must be identical (copies), which makes
    the result deterministic. NULL keys form one group.
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order_by]
    carried = [c for c in order_by] + [c for c in values if c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried])


def first_values(order_by: list[str], values: list[str], alias: str = "_first"):
    """An aggregate expression: the struct of the first row's order and values."""
    carried = list(order_by) + [c for c in values if c not in order_by]
    return F.min(F.struct(*[F.col(c) for c in carried])).alias(alias)
