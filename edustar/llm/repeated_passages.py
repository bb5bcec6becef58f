"""Removing passages that occur earlier in the corpus, wherever they lie in a document.

A byte is removed when it is covered by a run of 100 bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

Comparing every run of every text would take many times the size of the corpus.
Neighbouring runs are therefore compared together. Of the 51 half-length runs
inside a full run, the one with the smallest hash is its anchor. Neighbouring
runs mostly share an anchor and form a stretch; equal runs always have equal
anchors. Texts are held in blocks in id order, and questions of all blocks meet
by hash range:

1. Each block asks for its stretches. One that an earlier block holds whole is
   removed whole. One whose anchor occurs with no other content is kept.
2. What is left lies at the edges of repeated passages. Only there, single
   runs are asked for, and the first block to hold a run keeps it.

A run's first occurrence always lies in the first occurrence of its stretch,
so leaving out the stretches that were removed whole loses no run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustar.llm.storage import materialize
from edustar.llm.words import MULTIPLIER, hash_ranges, mix, pack_sorted, unpack_sorted

RUN = 100
BLOCK_BYTES = 3 << 20  # the arrays of a task take some 60 bytes for each of these
NO_ID = -(1 << 63)  # stands for a null id
BLOCK = "block long, ids binary, bounds binary, data binary"
ASKED = "part int, block long, hashes binary, contents binary"
ANSWERED = "kind string, part int, block long, earlier binary, contested binary, n long"
REPORT = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _blocks(block_bytes: int):
    """Texts of one partition in blocks; block numbers follow the order of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def flush() -> pa.RecordBatch:
            bounds = np.cumsum([0, *map(len, texts)], dtype=np.int64)
            row = {"block": number, "ids": np.array(ids, np.int64).tobytes(), "bounds": bounds.tobytes(), "data": pa.compress(b"".join(texts), "zstd", asbytes=True)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield flush()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield flush()

    return run


class Runs:
    """Hashes of the runs of bytes in a block's texts."""

    def __init__(self, row: dict, length: int):
        self.length = length
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.data = np.frombuffer(pa.decompress(row["data"], int(self.bounds[-1]), "zstd", asbytes=True), np.uint8)
        size = len(self.data)
        powers = np.full(size + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        powers[1:] = pow(MULTIPLIER, -1, 1 << 64)
        np.cumprod(powers, out=powers)
        self.inverses = powers

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        if isinstance(starts, slice):
            ends = slice(starts.start + length, starts.stop + length)
        else:
            ends = starts + length
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def starts(self) -> np.ndarray:
        """Where a full run fits into its text."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        long = np.diff(self.bounds) >= self.length
        inside[self.bounds[:-1][long]] = 1
        inside[self.bounds[1:][long] - self.length + 1] -= 1
        return np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int, filler: np.uint64) -> np.ndarray:
    """Least or greatest of the ``width`` values from each place on: the better of the end of one row and the start of the next."""
    rows = np.full((-(-len(values) // width) + 1, width), filler)
    rows.reshape(-1)[: len(values)] = values
    tail = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    head = pick.accumulate(rows, axis=1).reshape(-1)
    return pick(tail[: len(values)], head[width - 1 : width - 1 + len(values)])


class Stretches:
    """Neighbouring runs of a block that share an anchor, and the distinct ones in the order in which they are asked for."""

    def __init__(self, runs: Runs):
        self.runs, self.starts, half = runs, runs.starts(), runs.length // 2
        width = runs.length - half + 1
        halves = runs.hashes(slice(0, max(len(runs.data) - half + 1, 0)), half)
        anchors = _sliding(np.minimum, halves, width, ~np.uint64(0))[self.starts]
        fresh = np.ones(len(self.starts), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(self.starts) > 1)
        begins = np.flatnonzero(fresh)
        self.sizes = np.diff(begins, append=len(self.starts))
        self.first, self.last = self.starts[begins], self.starts[begins + self.sizes - 1]
        contents = mix((runs.sums[self.last + runs.length] - runs.sums[self.first]) * runs.inverses[self.first])
        self.looped = self._looped(halves, anchors, width)
        order = np.lexsort((contents, anchors[begins]))
        anchors, contents = anchors[begins][order], contents[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])
        self.anchors, self.contents = anchors[fresh], contents[fresh]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(fresh) - 1
        self.again = np.ones(len(order), bool)  # held further up in this block
        self.again[order[fresh]] = False

    def _looped(self, halves: np.ndarray, anchors: np.ndarray, width: int) -> np.ndarray:
        """Which stretches may hold one run twice, as "abababab..." does: their anchor lies in two places."""
        least = np.zeros(len(halves) + width - 1, np.uint64)
        least[self.starts + width - 1] = anchors  # shifted, so that a window holds the runs around a place
        places = np.flatnonzero(_sliding(np.maximum, least, width, np.uint64(0))[: len(halves)] == halves)
        twice = np.flatnonzero(halves[places[1:]] == halves[places[:-1]])
        left, right = places[twice], np.append(places[twice + 1], len(self.runs.data) + width)
        return right[np.searchsorted(left, self.first)] < self.last + width

    def settle(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches are removed whole, and the starts of the runs that must be looked at one by one."""
        removed = self.again | _flags(answers, "earlier")[self.place]
        single = ~removed & (self.looped | _flags(answers, "contested")[self.place])
        return removed, self.starts[np.repeat(single, self.sizes)]


def _flags(answers: list[dict], name: str) -> np.ndarray:
    """The answers to one block's questions, in the order in which it asked."""
    rows = sorted((r["part"], r[name], r["n"]) for r in answers)
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(f, np.uint8), count=n).astype(bool) for _, f, n in rows)])


def _questions(block: int, hashes: np.ndarray, contents: np.ndarray | None, parts: int) -> pa.Table:
    rows = [(n, block, pack_sorted(hashes[a:b]), None if contents is None else contents[a:b].tobytes()) for n, a, b in hash_ranges(hashes, parts)]
    columns = list(zip(*rows)) or [()] * 4
    types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "block", "hashes", "contents"])


def _ask_stretches(length: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = Stretches(Runs(row, length))
                yield from _questions(row["block"], found.anchors, found.contents, parts).to_batches()

    return run


def _ask_runs(length: int, parts: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        runs = Runs(row, length)
        _, starts = Stretches(runs).settle(answers.to_pylist())
        return _questions(row["block"], np.unique(runs.hashes(starts, length)), None, parts)

    return run


def _answer(kind: str):
    """For each block, which of the things it asked for an earlier block holds too, and which anchors have several contents."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        hashes = [unpack_sorted(h.as_py()) for h in table.column("hashes")]
        sizes = [len(h) for h in hashes]
        hashes = np.concatenate(hashes)
        if kind == "stretch":
            contents = np.concatenate([np.frombuffer(c.as_py(), np.uint64) for c in table.column("contents")])
            order = np.lexsort((contents, hashes))
        else:
            contents = np.zeros(len(hashes), np.uint64)
            order = np.argsort(hashes, kind="stable")
        changed = np.ones(len(order), bool)
        changed[1:] = hashes[order[1:]] != hashes[order[:-1]]
        fresh = changed.copy()
        fresh[1:] |= contents[order[1:]] != contents[order[:-1]]
        earlier, contested = np.empty(len(order), bool), np.empty(len(order), bool)
        earlier[order] = ~fresh
        contested[order] = (np.add.reduceat(fresh, np.flatnonzero(changed), dtype=np.int64) > 1)[np.cumsum(changed) - 1]
        ends = np.cumsum(sizes)[:-1]
        columns = [pa.array([np.packbits(f).tobytes() for f in np.split(flags, ends)], pa.binary()) for flags in (earlier, contested)]
        return pa.table(
            [pa.array([kind] * len(sizes)), table.column("part"), table.column("block"), *columns, pa.array(sizes, pa.int64())],
            names=["kind", "part", "block", "earlier", "contested", "n"],
        )

    return run


def _remove(length: int, keep_text: bool):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row, answered = blocks.to_pylist()[0], answers.to_pylist()
        runs = Runs(row, length)
        stretches = Stretches(runs)
        whole, starts = stretches.settle([r for r in answered if r["kind"] == "stretch"])
        _, first, place = np.unique(runs.hashes(starts, length), return_index=True, return_inverse=True)
        again = _flags([r for r in answered if r["kind"] == "run"], "earlier")[place]
        again |= first[place] != np.arange(len(place))
        edges = np.zeros(len(runs.data) + 1, np.int32)
        for begins, ends in ((stretches.first[whole], stretches.last[whole]), (starts[again], starts[again])):
            edges[begins] += 1
            edges[ends + length] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        out = []
        for key, a, b in zip(np.frombuffer(row["ids"], np.int64).tolist(), runs.bounds, runs.bounds[1:]):
            gone = removed[a:b]
            kept = runs.data[a:b][~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((key, int(b - a), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeated(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = RUN,
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the bytes of every text that lie in a run of ``length`` bytes starting earlier.

    Returns one row for each document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken stretches removed), ``kept_sha256`` and, with
    ``keep_text``, the ``kept`` bytes. Runs are judged on the input, overlap,
    and never cross documents. ``block_bytes`` sets how much text is handled at a
    time and changes no result. A null text counts as empty. Of rows that share
    an id, the one whose text sorts first by hash counts as earlier; a null id
    counts as smallest. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    blocks = materialize(ordered.mapInArrow(_blocks(block_bytes), BLOCK))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = blocks.mapInArrow(_ask_stretches(length, parts), ASKED)
    stretches = materialize(asked.groupBy("part").applyInArrow(_answer("stretch"), ANSWERED))
    asked = blocks.groupBy("block").cogroup(stretches.groupBy("block")).applyInArrow(_ask_runs(length, parts), ASKED)
    runs = asked.groupBy("part").applyInArrow(_answer("run"), ANSWERED)
    answers = stretches.unionAll(runs)
    out = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(length, keep_text), REPORT)
    return out.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if keep_text else []))


def removal_report(documents: DataFrame) -> DataFrame:
    """``remove_repeated`` without the texts."""
    return remove_repeated(documents, keep_text=False)
