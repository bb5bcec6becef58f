"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits. Two texts are linked if their fingerprints differ in
few bits. Comparing all pairs is out of the question, so the fingerprint is
seen as a ring of four segments. If two fingerprints differ in at most ``n``
bits in total, then there is a segment from which every chain of consecutive
segments stays within its proportional budget: one segment differs in at most
``n / 4`` bits, two in at most ``2 n / 4``, and so on. With ``n = 3`` that means
an equal first segment, at most one differing bit in the next, at most two in
the next two, and three in all.

Equal fingerprints are one node. Each node is dealt to one task for each of
the four segments that a chain may start from. A segment value shared by many
nodes is divided by the value of the next segment; nodes then also visit the
values one bit away. A task returns the links that connect its nodes, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.components import components
from edustar.llm.storage import materialize
from edustar.llm.workers import returns_memory

SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 16
HASHES_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 21
PART_ROWS = 250_000  # rows that one task compares
HOT_ROWS = 2_000  # a segment value with fewer rows is never divided


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)


def text_fingerprint(text: bytes, width: int) -> int:
    """Majority of the bits of all shingle hashes; zero for a text without words."""
    import xxhash

    words = text.lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    ends, digest, ones = ends[width - 1 :], xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        a, b = starts[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist()
        ones += _bit_sums(np.array([digest(joined[x:y], SEED) for x, y in zip(a, b)], np.uint64))
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text column as a long (null: zero)."""

    @returns_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [text_fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return arrow_udf(run, "long")(text)


def _runs(starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, the places ``starts`` to ``stops``, as pairs (row, place), in blocks of bounded size."""
    rows = np.flatnonzero(stops > starts)
    counts = (stops - starts)[rows]
    total = np.concatenate(([0], np.cumsum(counts)))
    for at in range(0, int(total[-1]), PAIRS_AT_ONCE):
        pair = np.arange(at, min(at + PAIRS_AT_ONCE, int(total[-1])))
        row = np.searchsorted(total, pair, "right") - 1
        yield rows[row], starts[rows[row]] + pair - total[row]


def _within_budgets(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Whether every chain from the first segment on stays within its share of ``most`` differing bits."""
    apart, good = a ^ b, np.ones(len(a), bool)
    for length in range(1, SEGMENTS + 1):
        shift = np.uint64(64 - length * SEGMENT_BITS)
        good[good] = SEGMENTS * np.bitwise_count(apart[good] >> shift).astype(np.int64) <= length * most
    return good


class Forest:
    """Keeps the smallest connected place of every place."""

    def __init__(self, size: int):
        self.least = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.least[a], self.least[b]
            open_ = a != b
            if not open_.any():
                return
            a, b = a[open_], b[open_]
            np.minimum.at(self.least, np.maximum(a, b), np.minimum(a, b))
            while (self.least != (up := self.least[self.least])).any():
                self.least = up


def _connect(most: int):
    """The links that connect the nodes of one part.

    A node that is at home is compared with the others at home; one that visits,
    because its second segment is one bit away, is compared with those at home.
    """

    def run(table: pa.Table) -> pa.Table:
        start, node, flips, divided = (table.column(c).to_numpy() for c in ("start", "node", "flip", "divided"))
        turn, bits = (start * SEGMENT_BITS).astype(np.uint64), node.view(np.uint64)
        turned = (bits << turn) | ((bits >> (np.uint64(63) - turn)) >> np.uint64(1))  # the first segment comes first
        names, place = np.unique(node, return_inverse=True)
        forest = Forest(len(names))
        second = np.uint64(64 - 2 * SEGMENT_BITS)
        for which in range(SEGMENTS):
            home = np.flatnonzero((start == which) & (flips < 0))
            home = home[np.argsort(turned[home])]
            keys = turned[home] >> second

            def link(those: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
                for row, other in _runs(first, last):
                    a, b = those[row], home[other]
                    good = _within_budgets(turned[a], turned[b], most)
                    forest.link(place[a[good]], place[b[good]])

            link(home, np.arange(1, len(home) + 1), np.searchsorted(keys, keys, "right"))  # each pair once
            for bit in range(SEGMENT_BITS):
                flip = np.uint64(1 << bit)
                guests = np.flatnonzero((start == which) & (flips == bit))
                for those in (home[~divided[home] & (keys & flip == 0)], guests):
                    wanted = (turned[those] >> second) ^ flip
                    link(those, np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right"))
        joined = np.flatnonzero(forest.least != np.arange(len(names)))
        return pa.table({"a": names[joined], "b": names[forest.least[joined]]})

    return run


def fingerprint_links(nodes: DataFrame, most: int = 3, part_rows: int = PART_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``most`` bits (3 at the most).

    ``nodes`` has one column, ``node``, of distinct fingerprints.
    """
    if not 0 <= most < SEGMENTS:
        raise ValueError("the first segment of a chain must be equal, so fewer bits may differ than there are segments")
    spark = nodes.sparkSession
    total = SEGMENTS * nodes.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // part_rows)

    # Segment 0 is the highest; a chain wraps around at the end.
    shifted = [F.shiftrightunsigned("node", 48 - SEGMENT_BITS * n).bitwiseAND(F.lit(0xFFFF)) for n in range(SEGMENTS)]
    starts = [F.struct(F.lit(n).alias("start"), shifted[n].alias("first"), shifted[(n + 1) % SEGMENTS].alias("second")) for n in range(SEGMENTS)]
    rows = nodes.select("node", F.explode(F.array(*starts)).alias("s")).select("node", "s.*")
    hot = rows.groupBy("start", "first").count().where(F.col("count") > max(hot_rows, total // (4 * parts)))
    # At most SEGMENTS * 2 ** SEGMENT_BITS rows, whatever the size of the input.
    rows = rows.join(F.broadcast(hot.select("start", "first", F.lit(True).alias("divided"))), ["start", "first"], "left")
    visits = F.when(F.col("divided"), F.sequence(F.lit(-1), F.lit(SEGMENT_BITS - 1))).otherwise(F.array(F.lit(-1)))
    rows = rows.select("node", "start", "first", "second", F.coalesce("divided", F.lit(False)).alias("divided"), F.explode(visits).alias("flip"))
    there = F.when(F.col("flip") < 0, F.col("second")).otherwise(F.col("second").bitwiseXOR(F.expr("shiftleft(1L, flip)")))
    part = F.pmod(F.xxhash64("start", "first", F.when(F.col("divided"), there)), F.lit(parts)).cast("int")
    return rows.select(part.alias("part"), "start", "node", "flip", "divided").groupBy("part").applyInArrow(_connect(most), "a long, b long")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, most_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits.

    Returns one row for each row of ``documents``: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest id reachable over
    links. A-Z is lower-cased first, and shingles count as often as they occur.
    A text with fewer words than a shingle is one shingle. Texts without words,
    and null texts, have fingerprint zero and are linked like any other. Rows
    that share an id are compared separately. Null ids are passed over when the
    smallest is sought, so ``component_id`` is null only if all ids of the group
    are. An empty table gives an empty result. Other columns are not read.
    """
    prints = materialize(
        documents.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(F.col(text_column).cast("string"), shingle_words).alias("node"))
    )
    nodes = materialize(prints.groupBy("node").agg(F.min("doc_id").alias("least")))
    known = components(fingerprint_links(nodes.select("node"), most_bits))
    nodes = nodes.join(known, nodes["node"] == known["u"], "left").select("node", "least", F.coalesce("v", "node").alias("top"))
    groups = nodes.groupBy("top").agg(F.min("least").alias("component_id"))
    named = nodes.join(groups, "top").select("node", "component_id")
    return prints.join(named, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")

