"""Scoring texts with a word n-gram model, as a weighted automaton with failure arcs.

The model has a state for each word that the training texts hold, and a root
state. A state has an arc for each word that followed it. For any other word
the automaton takes the state's failure arc to the root, which has an arc for
every word. With C(u) occurrences of u, k(u, w) of the pair, and a constant K,

    P(w)     = (C(w) + 1) / (N + V + 1)                      root
    P(w | u) = (k(u, w) + K * P(w)) / (C(u) + K)             arc of u
    P(w | u) = K / (C(u) + K) * P(w)                         failure arc, then root

so each state's probabilities add up to 1. A text is read once from left to
right; the state is the word just read, and the end of a text leads back to
its start.

The model of a large corpus doesn't fit into one machine's memory. Texts are
therefore held in blocks with a dictionary of their own, and each block asks
for the statistics of the words and pairs that it contains. Requests are
merged by hash range, so a frequent pair is one entry for each block, and every
block gets back just the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustar.llm.storage import materialize
from edustar.llm.words import MULTIPLIER, WordHasher, hash_ranges, mix, pack_sorted, unpack_sorted

BLOCK_BYTES = 16 << 20
NO_ID = -(1 << 63)  # stands for a null id
SMOOTHING = 200.0  # K
END = 0x5E7D0FD0C5A1B2C3  # hash of the end of a text, which is also the context of its first word

BLOCKS = pa.schema([(n, pa.string() if n == "block" else pa.binary()) for n in ("block", "ids", "held", "first", "tokens", "words")])
ASKED = "kind string, part int, block string, hashes binary, counts binary"
ANSWERED = "kind string, part int, block string, counts binary, known long, total long"
SCORED = "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers, each with its sorted dictionary of word hashes."""
    hasher = WordHasher()

    def flush() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        values = (uuid.uuid4().hex, np.array(ids, np.int64), np.array(held, bool), np.cumsum([0, *counts]), tokens.astype(np.int32), words)
        return pa.RecordBatch.from_arrays([pa.array([v if isinstance(v, str) else v.tobytes()]) for v in values], schema=BLOCKS)

    ids, held, counts, hashes, size = [], [], [], [], 0
    for batch in batches:
        for n in range(batch.num_rows):
            text = batch.column(2).slice(n, 1)
            hashes.append(np.append(hasher(text).hashes, np.uint64(END)))
            counts.append(len(hashes[-1]))
            ids.append(batch.column(0)[n].as_py())
            held.append(batch.column(1)[n].as_py())
            size += text.nbytes
            if size >= BLOCK_BYTES:
                yield flush()
                ids, held, counts, hashes, size = [], [], [], [], 0
    if ids:
        yield flush()


class Block:
    """One block of texts with its distinct words and word pairs, in the order in which counts are asked for."""

    def __init__(self, row: dict):
        self.ids, self.held = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["held"], bool)
        self.first, self.tokens = np.frombuffer(row["first"], np.int64), np.frombuffer(row["tokens"], np.int32)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.state = np.empty_like(self.tokens)  # the word before each token
        self.state[1:] = self.tokens[:-1]
        self.state[self.first[:-1]] = np.searchsorted(self.words, np.uint64(END))
        codes, pair = np.unique(self.state.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
        before, after = np.divmod(codes, len(self.words))
        hashes = mix(self.words[before] * np.uint64(MULTIPLIER) + self.words[after])
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.pairs, self.pair = hashes[order], place[pair]

    def requests(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Sorted hashes of the words and of the pairs, and how often the training texts of this block hold them."""
        trained = np.repeat(~self.held, np.diff(self.first))
        for kind, hashes, uses in (("word", self.words, self.tokens), ("pair", self.pairs, self.pair)):
            yield kind, hashes, np.bincount(uses[trained], minlength=len(hashes)).astype(np.uint32)


def _ask(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, hashes, counts in Block(row).requests():
                    rows = [(kind, n, row["block"], pack_sorted(hashes[a:b]), counts[a:b].tobytes()) for n, a, b in hash_ranges(hashes, parts)]
                    types = (pa.string(), pa.int32(), pa.string(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["kind", "part", "block", "hashes", "counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one hash range over all blocks and send each block the totals of what it asked for."""
    hashes = [unpack_sorted(h.as_py()) for h in table.column("hashes")]
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table.column("counts")])
    distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(places, counts, len(distinct))
    replies = np.split(totals[places].astype(np.uint64), np.cumsum([len(h) for h in hashes])[:-1])
    once = [True] + [False] * (len(hashes) - 1)
    return table.select(["kind", "part", "block"]).append_column("counts", pa.array([r.tobytes() for r in replies], pa.binary())).append_column(
        "known", pa.array([int((totals > 0).sum()) * o for o in once], pa.int64())
    ).append_column("total", pa.array([int(totals.sum()) * o for o in once], pa.int64()))


def _traverse(tokens: int, words: int, smoothing: float):
    """Score the texts of one block with the part of the automaton that they reach."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0])
        counts = {}
        for kind in ("word", "pair"):
            rows = sorted((r["part"], r["counts"]) for r in answers.to_pylist() if r["kind"] == kind)
            counts[kind] = np.frombuffer(b"".join(c for _, c in rows), np.uint64).astype(np.float64)
        root = (counts["word"] + 1) / (tokens + words + 1)
        arrived, came = root[block.tokens], counts["word"][block.state]
        steps = np.log10((counts["pair"][block.pair] + smoothing * arrived) / (came + smoothing))
        starts = block.first[:-1]

        def add(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        known = add((counts["word"][block.tokens] > 0).astype(np.int64))
        columns = [block.ids, block.held, np.diff(block.first), known, add(np.log10(arrived)), add(steps)]
        return pa.table(columns, names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(
    documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", smoothing: float = SMOOTHING
) -> DataFrame:
    """Log10 probability of every text under a model learned from the texts where ``held_out`` is false.

    Tokens are words after lower-casing A-Z, and one end for each text. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (with root probabilities only)
    and ``score``. A null text counts as empty and has just its end. A null
    ``held_out`` counts as false. Repeated and null ids are separate rows. An
    empty table gives an empty result; without training texts every token has
    the same probability.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    rows = documents.select(key.alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text_column).cast("string").alias("text"))
    shape = ", ".join(f"{f.name} {'string' if f.name == 'block' else 'binary'}" for f in BLOCKS)
    blocks = materialize(rows.mapInArrow(_encode, shape))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = blocks.mapInArrow(_ask(parts), ASKED)
    answers = materialize(asked.groupBy("kind", "part").applyInArrow(_answer, ANSWERED))
    size = answers.where("kind = 'word'").agg(F.sum("total"), F.sum("known")).first()
    tokens, words = (int(n or 0) for n in size)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_traverse(tokens, words, smoothing), SCORED)
    return scored.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
