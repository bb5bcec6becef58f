"""Exact deduplication by naming blocks.

A text is cut into blocks of fixed size. Sorting the blocks gives equal blocks
the same integer name and different blocks different names. Adjacent names are
then joined in pairs and named again, which halves the length at each level,
until every document has a single name. Two documents have the same name if
and only if their texts are equal: contents are compared, so hashes can't
collide.

Equal blocks that lie close together in the input are merged before they are
sorted, so a text that fills a third of the table reaches the sort as one
block for each stretch of input, not once for each document.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.filters import anti_join
from edustar.llm.storage import free_name, materialize
from edustar.llm.workers import returns_memory

BLOCK_BYTES = 4096
PAIR_BYTES = 16  # two names of eight bytes
STRETCH_BYTES = 16 << 20

BLOCKS = pa.schema(
    [("stretch", pa.string()), ("block", pa.binary()), ("uses", pa.binary()), ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.string()))]
)
NAMED = pa.schema(
    [("stretch", pa.string()), ("name", pa.int64()), ("uses", pa.binary()), ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.string()))]
)
STATE = "id long, digest string, data binary"


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Distinct blocks of each stretch of documents, with the documents and places that use them."""

    def flush(blocks: dict, uses: list, ids: list, digests: list) -> pa.RecordBatch:
        stretch, carrier = uuid.uuid4().hex, len(ids) % len(blocks)
        rows = [
            (stretch, block, np.array(uses[n], np.int32).tobytes(), *((ids, digests) if n == carrier else (None, None)))
            for block, n in blocks.items()
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)

    blocks, uses, ids, digests, size = {}, [], [], [], 0
    for batch in batches:
        for key, digest, data in zip(*(batch.column(n).to_pylist() for n in range(3))):
            for place in range(0, max(len(data), 1), width):
                n = blocks.setdefault(data[place : place + width], len(blocks))
                if n == len(uses):
                    uses.append([])
                uses[n] += (len(ids), place // width)
            ids.append(key)
            digests.append(digest)
            size += len(data) + 100
            if size >= STRETCH_BYTES:
                yield flush(blocks, uses, ids, digests)
                blocks, uses, ids, digests, size = {}, [], [], [], 0
    if ids:
        yield flush(blocks, uses, ids, digests)


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of one sorted partition; partitions have separate ranges of names."""
    name, last = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        names = []
        for block in batch.column(1):
            value = block.as_py()
            name += value != last
            last = value
            names.append(name)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.int64()), *(batch.column(n) for n in (2, 3, 4))], schema=NAMED
        )


def _rebuild(table: pa.Table) -> pa.Table:
    """The documents of one stretch, each with the names of its blocks in order as data."""
    carrier = next(n for n, ids in enumerate(table.column("ids")) if ids.is_valid)
    ids, digests = (table.column(c)[carrier].as_py() for c in ("ids", "digests"))
    uses = [np.frombuffer(u.as_py(), np.int32).reshape(-1, 2) for u in table.column("uses")]
    names = np.repeat(table.column("name").to_numpy(), [len(u) for u in uses])
    places = np.concatenate(uses)
    order = np.lexsort((places[:, 1], places[:, 0]))
    data, ends = names[order].astype("<i8").tobytes(), np.cumsum(np.bincount(places[:, 0], minlength=len(ids))) * 8
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()),
            "digest": pa.array(digests, pa.string()),
            "data": pa.array([data[a:b] for a, b in zip([0, *ends[:-1]], ends)], pa.binary()),
        }
    )


def name_blocks(documents: DataFrame, width: int) -> DataFrame:
    """Replace the data of each document by the names of its blocks of ``width`` bytes.

    The stretches are written before they are shuffled. Cut again after the
    loss of an executor, they would have other names, and maybe other documents,
    than their rows that are already shuffled.
    """
    blocks = documents.mapInArrow(returns_memory(lambda batches: _stretches(batches, width)), "stretch string, block binary, uses binary, ids array<long>, digests array<string>")
    blocks = materialize(blocks)
    named = (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_name, "stretch string, name long, uses binary, ids array<long>, digests array<string>")
    )
    return named.groupBy("stretch").applyInArrow(_rebuild, STATE)


LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _folded_digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256((t or "").encode().translate(LOWER)).hexdigest() for t in texts.to_pylist()], pa.string())


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode().translate(LOWER) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(texts, pa.binary())],
            names=["id", "digest", "data"],
        )


def identities(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: ``id``, ``digest`` (SHA-256 of the text), ``level`` and ``name``.

    Rows have the same ``level`` and ``name`` exactly when their texts are
    equal after lower-casing A-Z. A null text counts as empty. Repeated and
    null ids are kept as separate rows.
    """
    data = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    data = data.mapInArrow(_fold, STATE)
    done, level, width = [], 0, block_bytes
    while True:
        named = materialize(name_blocks(data, width))
        done.append(
            named.where(F.length("data") == 8).select("id", "digest", F.lit(level).alias("level"), F.hex("data").alias("name"))
        )
        data = named.where(F.length("data") > 8)
        if data.isEmpty():
            break
        level, width = level + 1, PAIR_BYTES
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    return out


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Returns one row for each document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when identical after
    lower-casing A-Z only; a null text counts as empty. Of rows that share the
    largest id of their group, all are marked as kept. An empty table gives an
    empty result. Columns other than the two named ones are not read.
    """
    rows = identities(documents, id_column, text_column, block_bytes)
    groups = rows.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those whose text equals that of a larger id, with all their columns.

    Of rows that agree in id and text, one stays. Other rules are those of ``duplicate_groups``.
    """
    groups = materialize(duplicate_groups(documents, id_column, text_column))
    digest = free_name(documents, "text_sha256")
    rows = documents.withColumn(digest, arrow_udf(_folded_digest, "string")(F.col(text_column).cast("string")))

    def key(number: str, text: str) -> Column:
        return F.concat_ws(" ", F.coalesce(F.col(number).cast("long").cast("string"), F.lit("null")), F.col(text))

    gone = materialize(groups.where("not kept").select(key("doc_id", "text_sha256").alias("gone")))
    out = anti_join(rows, key(id_column, digest), gone)
    if not groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        out = out.dropDuplicates([id_column, digest])
    return out.drop(digest)
