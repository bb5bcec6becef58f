"""Token ids in bit-packed blocks.

Each id takes the fewest bits that hold the vocabulary, so 50,000 tokens take
16 bits. A file is a Parquet file whose rows are blocks of whole documents in
ascending id order; Spark's writer commits it, so a retried task leaves no
half-written or doubled file. In a block, id ``n`` starts at bit
``n * bits``, little end first. That allows NumPy to unpack any range of ids
without reading what lies before it. Columns of a block:

* ``shard``, ``block``: file order; ``first_id``: ids of the shard before the block
* ``bits``: width of an id; ``ids``: the packed ids
* ``doc_ids``, ``doc_starts``: the documents, and where each starts in the block; one more entry marks the end
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustar.llm.pretokens import PieceCache

BLOCK_IDS = 1 << 16
BLOCK = "shard int, block int, first_id long, bits int, ids binary, doc_ids array<long>, doc_starts array<long>"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a packed block; only their bytes are touched."""
    data = np.frombuffer(packed, np.uint8)
    if bits in (8, 16, 32):
        return data[start * bits // 8 : stop * bits // 8].view(f"<u{bits // 8}").astype(np.uint32)
    at = np.arange(start, stop, dtype=np.int64) * bits
    padded = np.concatenate([data[start * bits // 8 : (stop * bits + 7) // 8], np.zeros(8, np.uint8)])
    byte = at // 8 - start * bits // 8
    out = np.zeros(len(at), np.uint64)
    for n in range(5):
        out |= padded[byte + n].astype(np.uint64) << np.uint64(8 * n)
    return ((out >> (at % 8).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> tuple[PieceCache, int]:
    """Encodes texts, and the width of an id. Kept between the tasks of a Python worker, since they meet the same words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    pieces = PieceCache(lambda new: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
    return pieces, max(1, (tokenizer.get_vocab_size() - 1).bit_length())


def _write_blocks(vocabulary: bytes, end_id: int, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, bits = _encoder(vocabulary)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        docs, parts, starts = [], [], [0]

        def flush() -> pa.RecordBatch:
            row = {"shard": shard, "block": block, "first_id": first, "bits": bits, "ids": pack(np.frombuffer(b"".join(parts), "<u4"), bits)}
            return pa.RecordBatch.from_pylist([row | {"doc_ids": docs, "doc_starts": starts}], schema=BLOCK_SCHEMA)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(b"".join(pieces(text.as_py() or "")) + end)
                docs.append(key)
                starts.append(starts[-1] + len(parts[-1]) // 4)
                if starts[-1] >= block_ids:
                    yield flush()
                    block, first = block + 1, first + starts[-1]
                    docs, parts, starts = [], [], [0]
        if docs:
            yield flush()

    return run


BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("first_id", pa.int64()),
        ("bits", pa.int32()),
        ("ids", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)


def write_ids(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text", block_ids: int = BLOCK_IDS
) -> None:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and write the ids to a new folder in id order.

    A null text counts as empty. Rows with a null id come first; rows that
    share an id are ordered by their texts. An empty table gives a folder without blocks.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    ordered.mapInArrow(_write_blocks(vocabulary, end_id, block_ids), BLOCK).write.option("compression", "none").parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = row["doc_starts"]
            ids = unpack(row["ids"], row["bits"], 0, starts[-1]).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]] * len(row["doc_ids"]), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["first_id"] + s for s in starts[:-1]], pa.int64()),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64()),
                ],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read packed files back: ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    rows = blocks.mapInArrow(_read_documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    last = F.element_at("doc_starts", -1)
    sizes = blocks.groupBy("shard").agg(F.sum(last).alias("n")).orderBy("shard").collect()  # one row for each file
    before, total = [], 0
    for row in sizes:
        before.append((row["shard"], total))
        total += row["n"]
    offsets = spark.createDataFrame(before, "shard int, before long")
    return rows.join(offsets, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The token ids of every document: ``doc_id`` and ``ids`` (with the end id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = row["doc_starts"]
                ids = pa.array(unpack(row["ids"], row["bits"], 0, starts[-1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids)], names=["doc_id", "ids"]
                )

    return spark.read.schema(BLOCK).parquet(path).mapInArrow(run, "doc_id long, ids array<int>")
