"""A prefix tree over conversations, built with ROLLUP.

Conversations that begin with the same turns share those turns' nodes. A
conversation is laid out as a row of columns, one for each turn, and one ROLLUP
over these columns aggregates the prefixes of every length together;
``grouping_id`` tells how long a prefix is. A conversation with more turns than
columns continues in further rows. Such a row is keyed by the node that the row
before it ended in, so that equal columns after different beginnings stay apart.

A node's name is made of the hashes of its turns and their places: 128 bits,
combined by exclusive or, so a window adds them up without holding a
conversation in memory. Texts are hashed before anything is shuffled.

Sums over a subtree need no walk through the tree. A node belongs to its
smallest member; a conversation carries what its own nodes are worth, from
each depth on, and a second ROLLUP adds that up for every prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edustar.llm.storage import materialize

TURN_COLUMNS = 8
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = -(1 << 63) + 1  # stands for a null id
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _combined(names: list[Column]) -> Column:
    """The name of a prefix from the names of its parts; missing parts change nothing."""
    parts = {side: [F.coalesce(n[side], F.lit(0)) for n in names] for side in "ab"}
    for side, (first, *others) in parts.items():
        for other in others:
            first = first.bitwiseXOR(other)
        parts[side] = first
    return F.struct(*(column.alias(side) for side, column in parts.items()))


def _blocks(turns: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """One row for each conversation and ``width`` of its turns: ``conv_id``, ``block``, ``before`` and ``t0``, ``t1``, ..."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = turns.withColumn("place", F.row_number().over(order) - 1)
    placed = placed.select("conv_id", "turn", "role", "a", "b", "place", "words", F.xxhash64("place", "a", "b").alias("x"), F.xxhash64("b", "place", "a").alias("y"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({"all_x": F.bit_xor("x").over(so_far), "all_y": F.bit_xor("y").over(so_far)})
    turn = F.struct(F.col("x").alias("a"), F.col("y").alias("b"), "words")
    before = F.struct(F.col("all_x").bitwiseXOR(F.col("x")).alias("a"), F.col("all_y").bitwiseXOR(F.col("y")).alias("b"))
    at = F.col("place") % width
    rows = placed.groupBy("conv_id", F.floor(F.col("place") / width).alias("block")).agg(
        F.max(F.when(at == 0, before)).alias("before"), *(F.max(F.when(at == n, turn)).alias(f"t{n}") for n in range(width))
    )
    silent = ids.select("conv_id").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("block"), F.expr(ROOT).alias("before")), allowMissingColumns=True)


def _rollup(blocks: DataFrame, width: int, aggregates: str) -> DataFrame:
    """Aggregate the rows of every prefix: ``path``, ``parent``, ``depth``, ``words`` of the last turn, and the aggregates.

    ``length`` is how many of a row's columns the prefix takes.
    """
    turns = ", ".join(f"t{n}" for n in range(width))
    prefixes = blocks.sparkSession.sql(
        f"SELECT block, before, {turns}, {width} - bit_count(grouping_id()) AS length, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP({turns})",
        blocks=blocks,
    )
    columns = [F.col(f"t{n}") for n in range(width)]
    last = F.coalesce(*reversed(columns))
    path = _combined([F.col("before"), *columns])
    # A shorter conversation has no turn in the last column; a further row begins at a node that is known already.
    real = F.when(F.col("length") == 0, F.col("block") == 0).otherwise(F.array(*columns)[F.col("length") - 1].isNotNull())
    kept = [c for c in prefixes.columns if c not in {"before", *(f"t{n}" for n in range(width))}]
    return prefixes.where(real).select(
        *kept,
        path.alias("path"),
        F.when(last.isNotNull(), _combined([path, last])).alias("parent"),
        (F.col("block") * width + F.col("length")).alias("depth"),
        F.coalesce(last["words"], F.lit(0)).cast("long").alias("words"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path; rows come sorted, and a path may span many batches."""
    path, digest, schema = None, None, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        found = []
        for a, b, name in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != path:
                if path:
                    found.append((*path, digest.hexdigest()))
                path, digest = (a, b), hashlib.sha256(name.encode())
            else:
                digest.update(f",{name}".encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    if path:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*path, digest.hexdigest()), schema)], schema=schema)


def _ends(blocks: DataFrame, width: int) -> DataFrame:
    """For each node where conversations end: ``path`` and a checksum of their ids.

    A checksum over a list is one stream, so the ids of one node pass through one task, but none are held in memory.
    """
    path = _combined([F.col("before"), *(F.col(f"t{n}") for n in range(width))])
    last = blocks.groupBy("conv_id").agg(F.max_by(path, "block").alias("path"))
    name = F.when(F.col("conv_id") == NO_ID, "null").otherwise(F.col("conv_id").cast("string"))
    ordered = last.select("path.a", "path.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    digests = ordered.select("a", "b", name.alias("name")).mapInArrow(_digests, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("path"), "ends_sha256")


def _subtree_sums(blocks: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``path``, ``n_leaves`` and ``saved_tokens`` of every node."""
    own = nodes.where("depth > 0").withColumn("slot", F.col("length") - 1)
    values = {"leaf": F.when(F.col("n_children") == 0, 1).otherwise(0), "saved": (F.col("n_convs") - 1) * F.col("words")}
    slots = own.groupBy("conv_id", "block").agg(
        *(F.sum(F.when(F.col("slot") == n, value)).alias(f"{name}{n}") for name, value in values.items() for n in range(width))
    )
    rows = blocks.join(slots, ["conv_id", "block"], "left")
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        each = [F.coalesce(f"{name}{n}", F.lit(0)) for n in range(width)]
        rows = rows.withColumn(f"{name}_later", F.coalesce(F.sum(sum(each, F.lit(0))).over(later), F.lit(0)))
        rows = rows.withColumns({f"{name}{n}": sum(each[n:], F.col(f"{name}_later")) for n in range(width)})
    sums = _rollup(rows, width, ", ".join(f"sum({name}{n}) AS {name}{n}" for name in values for n in range(width)))
    at = F.greatest(F.col("length") - 1, F.lit(0)).cast("int")
    leaves, saved = (F.array(*(F.col(f"{name}{n}") for n in range(width)))[at] for name in values)
    return sums.select("path", F.greatest(leaves, F.lit(1)).alias("n_leaves"), saved.alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turn_columns: int = TURN_COLUMNS) -> DataFrame:
    """The prefix tree of all conversations, one row for each node.

    ``turns`` has ``conv_id``, ``turn`` (its order; null comes first), ``role``
    and ``text``; other columns are not read. ``conversations`` may name ids in
    ``conv_id`` that have no turns; they end at the root.

    Returns, for each distinct sequence of first turns, ``depth`` (its number of
    turns; the root has 0), ``conv_id`` (its smallest member), ``parent_conv_id``
    (that of its parent; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens``
    (words that need not be processed again if the subtree's shared turns are
    processed once) and ``ends_sha256`` (of the ids of the conversations that end
    here, ascending and joined by commas).

    A null role or text counts as empty. Repeated rows are turns of their own;
    turns with the same number are ordered by role, then by a hash of the text.
    Rows with a null id are one conversation, smaller than any other and written
    as ``null`` in the checksum. Without conversations there are no nodes.
    """
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        conv_id, "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words")
    )
    ids = (turns if conversations is None else conversations).select(conv_id)
    blocks = materialize(_blocks(rows, ids, turn_columns))
    nodes = materialize(_rollup(blocks, turn_columns, "min(conv_id) AS conv_id, count(*) AS n_convs"))
    children = nodes.groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "path", "left").fillna(0, ["n_children"])
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.join(_subtree_sums(blocks, nodes, turn_columns), "path").join(_ends(blocks, turn_columns), "path", "left").join(parents, "parent", "left")
    )
    return found.select(
        F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"),
        "depth",
        F.nullif("parent_conv_id", F.lit(NO_ID)).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
