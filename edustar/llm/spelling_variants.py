"""Grouping spelling variants with k-d trees over letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit adds at most one letter and takes away at most one, so
the words' letter counts differ by at most two in all. A k-d tree divides the
words of one length by how often they hold a letter; a search for words near a
given one leaves out every box that isn't within one letter more and one
letter less. The order of letters is compared only for the words left.

The upper part of each tree is built from a sample of the words and deals them
to tasks. A task builds the lower part for its own words. Words of each length
are searched for neighbours of the same length and of one letter more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustar.llm.storage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLOTS = 32  # letters are counted by their code modulo this; letters that share a slot only make a search wider
SAMPLE_WORDS = 200_000  # words that the upper trees are built from
BOX_WORDS = 16_384  # words that one task should compare
SAMPLES_IN_BOX = 16
LEAF_WORDS = 24
CELLS_AT_ONCE = 1 << 22


def letter_codes(words: pa.Array, length: int) -> np.ndarray:
    """One row of code points for each word; all words have ``length`` of them."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each slot a word has."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    return np.bincount(rows * SLOTS + (codes % SLOTS).ravel(), minlength=len(codes) * SLOTS).reshape(-1, SLOTS)


class LetterTree:
    """Divides words into boxes, by one slot's letter count at a time."""

    def __init__(self, counts: np.ndarray, box: int):
        self.splits: list[tuple[int, int, int, int] | None] = []  # slot, least count of the upper side, both sides; None: a box
        self.members: list[np.ndarray] = []  # of each box
        self._grow(counts, np.arange(len(counts)), box)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, box: int) -> int:
        at = len(self.splits)
        self.splits.append(None)
        self.members.append(rows)
        if len(rows) > box:
            mine = counts[rows]
            shares = np.array([(mine >= least).mean(0) for least in (1, 2, 3)])
            least, slot = np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape)
            upper = mine[:, slot] > least
            if 0 < upper.sum() < len(rows):
                self.members[at] = rows[:0]
                low, high = self._grow(counts, rows[~upper], box), self._grow(counts, rows[upper], box)
                self.splits[at] = (int(slot), int(least) + 1, low, high)
        return at

    def visits(self, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """The boxes that may hold a word with up to ``more`` letters more and ``less`` less, and the rows that look there."""
        n = len(counts)
        stack = [(0, np.arange(n), np.full(n, more, np.int8), np.full(n, less, np.int8))]
        while stack:
            at, rows, up, down = stack.pop()
            if not len(rows):
                continue
            if self.splits[at] is None:
                yield at, rows
                continue
            slot, least, low, high = self.splits[at]
            mine = counts[rows, slot]
            for side, cost, left in ((low, mine - least + 1, down), (high, least - mine, up)):
                cost = np.maximum(cost, 0)
                go = cost <= left
                spent = [x[go] - (cost[go] if x is left else 0) for x in (up, down)]
                stack.append((side, rows[go], *spent))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of one length differ in exactly one place; all of ``a`` against all of ``b``."""
    return (a[:, None] != b[None]).sum(2, dtype=np.int32) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a word of ``b`` without one of its letters is a word of ``a``."""
    length = a.shape[1]
    ahead, behind = a[:, None] != b[None, :, :-1], a[:, None] != b[None, :, 1:]
    first = np.where(ahead.any(2), ahead.argmax(2), length)
    last = np.where(behind.any(2), length - 1 - behind[:, :, ::-1].argmax(2), -1)
    return last < first


def near_pairs(here: np.ndarray, there: np.ndarray, same_length: bool) -> tuple[np.ndarray, np.ndarray]:
    """The places of all near words: of ``here``, and of ``there`` (as long, or one letter longer)."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(here) and len(there):
        counts = letter_counts(here)
        tree, test = LetterTree(letter_counts(there), LEAF_WORDS), one_replaced if same_length else one_inserted
        for box, rows in tree.visits(counts, 1, int(same_length)):
            members = tree.members[box]
            step = max(1, CELLS_AT_ONCE // (there.shape[1] * LEAF_WORDS))
            for m in range(0, len(members), LEAF_WORDS):
                for r in range(0, len(rows), step):
                    a, b = np.nonzero(test(here[rows[r : r + step]], there[members[m : m + LEAF_WORDS]]))
                    found.append((rows[r + a], members[m + b]))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _ordered(table: pa.Table) -> pa.Table:
    """Most frequent words first, then in the order of their code points."""
    return table.take(pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]))


def _summary(words: pa.Array, places: np.ndarray, others: pa.Table, their: np.ndarray) -> pa.Table:
    """Each word with how many near words it has here, and the first of them."""
    order = np.lexsort((their, places))
    names, begins, counts = np.unique(places[order], return_index=True, return_counts=True)
    best = others.take(pa.array(their[order][begins]))
    return pa.table({"word": words.take(pa.array(names)), "n_near": pa.array(counts), "form": best["word"], "form_n": best["n"]})


def _search(key: tuple, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Near words among the residents of one box, for those who visit it; longer residents also learn of shorter visitors."""
    length, out = key[0].as_py(), []
    if len(residents) and len(visitors):
        residents = _ordered(residents.combine_chunks())
        there = letter_codes(residents["word"], length)
        for own in (length, length - 1):
            those = _ordered(visitors.filter(pc.equal(visitors["length"], own)))
            if len(those):
                a, b = near_pairs(letter_codes(those["word"], own), there, own == length)
                out.append(_summary(those["word"], a, residents, b))
                if own < length:
                    out.append(_summary(residents["word"], b, those, a))
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    return pa.concat_tables([t.cast(schema) for t in out]) if out else schema.empty_table()


def _upper_trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each length, from the words with the smallest hashes: a sample that a repeated task draws again."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).toArrow()["word"]
    box = max(SAMPLES_IN_BOX, BOX_WORDS * len(sample) // max(total, 1))
    lengths = pc.utf8_length(sample)
    trees = {}
    for length in pc.unique(lengths).to_pylist():
        counts = letter_counts(letter_codes(sample.filter(pc.equal(lengths, length)), length))
        trees[length] = LetterTree(counts, box)
        trees[length].members = []
    return trees


def _dealt(words: DataFrame) -> DataFrame:
    """Where each word lives and which boxes it visits: ``length`` and ``box`` of the words there, and whether it is ``home``."""
    trees = words.sparkSession.sparkContext.broadcast(_upper_trees(words))
    names = ["word", "n", "length", "there", "box", "home"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = LetterTree(np.zeros((0, SLOTS), np.int64), 1)
        for batch in batches:
            lengths = pc.utf8_length(batch["word"])
            for length in pc.unique(lengths).to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                counts = letter_counts(letter_codes(rows["word"], length))
                for there, more, less, home in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 1, 0, False)):
                    for box, those in trees.value.get(there, whole).visits(counts, more, less):
                        part = rows.take(pa.array(those))
                        more_columns = [np.full(len(those), length), np.full(len(those), there), np.full(len(those), box), np.full(len(those), home)]
                        yield pa.RecordBatch.from_arrays([part["word"], part["n"], *map(pa.array, more_columns)], names=names)

    return words.select("word", "n").mapInArrow(run, "word string, n long, length long, there long, box long, home boolean")


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each run of Latin letters occurs in all texts: ``word`` (A-Z lower-cased) and ``n``."""
    text = F.translate(F.col(text_column).cast("string"), CAPITALS, CAPITALS.lower())
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following forms ends. Each step at least multiplies ``n``, so ways are short."""
    ways = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(
    documents: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Find words that look like misspellings of more frequent ones.

    Words are runs of Latin letters in all texts, A-Z lower-cased, with at least
    ``least_letters`` letters and ``least_count`` occurrences. Returns one row for
    each: ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one
    inserted, deleted or replaced letter), ``form`` (the most frequent of these,
    the first in code-point order if several are, provided that it occurs at least
    ``times`` times as often; else null), ``form_n`` (its occurrences) and
    ``root`` (where following forms ends; the word itself if it has none).

    Null and empty texts have no words; repeated rows count again. An empty table
    gives an empty result. Other columns are not read.
    """
    letters = F.char_length("word")
    words = materialize(word_counts(documents, text_column).where((letters >= least_letters) & (F.col("n") >= least_count)))
    dealt = materialize(_dealt(words))
    place = ["there", "box"]
    found = dealt.where("not home").groupBy(*place).cogroup(dealt.where("home").groupBy(*place)).applyInArrow(
        _search, "word string, n_near long, form string, form_n long"
    )
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))
    often = F.col("best.form_n") >= times * F.col("n")

    def if_often(name: str) -> Column:
        return F.when(often, F.col(f"best.{name}")).alias(name)

    forms = materialize(
        words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), if_often("form"), if_often("form_n"))
    )
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
