"""Filtering by rules whose cutoffs carry a guarantee.

Every rule compares one property of a text with a cutoff. A tight cutoff
catches more bad texts, but also rejects good ones. Labelled texts decide how
tight it may be: a cutoff is certified when an exact binomial test shows that
it rejects at most a given share of good texts. Tests are made for each
stratum of text length, from the loosest cutoff to the tightest, and stop at
the first failure. The error level is divided by the number of strata and
rules, so all certified cutoffs hold together with the stated confidence. A
rule with too few labels to certify anything rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.storage import free_name
from edustar.llm.workers import returns_memory
from edustar.llm.words import WordHasher, mix, row_slices, text_bytes, windows

MAX_REJECTED = 0.05  # most good texts that all rules together may reject in a stratum
ERROR = 0.05  # probability that this is exceeded anywhere
STRATA = (100, 400)  # a stratum ends below each of these numbers of words; the last is open
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"

# Property of a text, and its cutoffs from loose to tight. A text is rejected above the cutoff.
RULES = {
    "symbols_per_word": (1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    "marks_per_word": (2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "capital_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2),
    "duplicate_lines_per_word": (0.2, 0.1, 0.05, 0.03, 0.02, 0.01),
    "repeated_share": (0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.06, 0.05),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")


def _measure(texts: pa.Array, hasher: WordHasher, tables: dict[str, np.ndarray]) -> pa.StructArray:
    data, bounds = text_bytes(texts)
    words = hasher(texts)

    def per_text(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        return np.diff(sums[bounds])

    n_words = np.diff(words.first)
    hashes, begins = windows(words, WINDOW)
    owner = np.repeat(np.arange(len(texts)), n_words)
    hashes = mix(hashes ^ mix(owner[begins].astype(np.uint64)))  # windows repeat only within their text
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner), bool)
    for n in range(WINDOW):
        repeated[begins[count[place] > 1] + n] = True
    lines = []
    for a, b in zip(bounds, bounds[1:]):
        found = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
        lines.append(len(found) - len(set(found)))
    values = {
        "n_words": n_words,
        "word_chars": per_text(tables["chars"]),
        "n_symbols": per_text(tables["symbols"]),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(texts)),
        "n_marks": per_text(tables["marks"]),
        "n_capitals": per_text(tables["capitals"]),
    }
    return pa.StructArray.from_arrays([pa.array(values[c], pa.int64()) for c in COUNTS], names=list(COUNTS))


def text_counts(text: Column) -> Column:
    """Counts of words, characters, symbols and repetitions of a text (null: zeros), as a struct."""

    @returns_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(lower=False)
        codes = np.arange(256)
        tables = {
            "chars": ~hasher.space & (codes & 0xC0 != 0x80),  # the first byte of each character in a word
            "symbols": np.isin(codes, list(SYMBOLS)),
            "marks": np.isin(codes, list(MARKS)),
            "capitals": (codes >= 65) & (codes <= 90),
        }
        for texts in batches:
            parts = [_measure(texts.slice(a, b - a), hasher, tables) for a, b in row_slices(texts)]
            yield pa.concat_arrays(parts) if parts else _measure(texts, hasher, tables)

    return arrow_udf(run, ", ".join(f"{c} long" for c in COUNTS))(text)


def properties(counts: Column) -> dict[str, Column]:
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "capital_share": counts["n_capitals"] / chars,
        "duplicate_lines_per_word": counts["n_dup_lines"] / words,
        "repeated_share": counts["n_repeat_words"] / words,
    }


def stratum(counts: Column) -> Column:
    out = F.lit(len(STRATA))
    for n, words in reversed(list(enumerate(STRATA))):
        out = F.when(counts["n_words"] < words, n).otherwise(out)
    return out


def at_most(rejected: int, total: int, share: float) -> float:
    """Probability of so few rejections, or fewer, if the true share were ``share``: the exact binomial tail."""
    logs = [
        math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) + k * math.log(share) + (total - k) * math.log1p(-share)
        for k in range(rejected + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def certified_cutoffs(
    counts: DataFrame, good: Column, max_rejected: float = MAX_REJECTED, error: float = ERROR
) -> dict[tuple[int, str], float]:
    """The cutoff of each stratum and rule, learned from labelled texts.

    ``counts`` holds a column ``counts`` as ``text_counts`` gives it; ``good``
    is true for texts that should be kept and null for texts without a label.
    Of the certified cutoffs, the one that separates best is taken: the share of bad
    texts that it rejects less ten times the share of good ones.
    """
    value = F.col("counts")
    levels = [
        F.struct(F.lit(rule).alias("rule"), sum((F.when(column > F.lit(c), 1).otherwise(0) for c in RULES[rule]), F.lit(0)).alias("level"))
        for rule, column in properties(value).items()
    ]
    table = counts.select(stratum(value).alias("stratum"), good.alias("good"), F.explode(F.array(*levels)).alias("x")).where("good is not null")
    found: dict[tuple, int] = {}
    for row in table.groupBy("stratum", "good", "x.rule", "x.level").count().collect():  # a few hundred rows at most
        found[row["stratum"], row["rule"], row["good"], row["level"]] = row["count"]
    out = {}
    tests = (len(STRATA) + 1) * len(RULES)
    for part in range(len(STRATA) + 1):
        for rule, cutoffs in RULES.items():

            def above(good: bool, level: int) -> int:
                return sum(found.get((part, rule, good, n), 0) for n in range(level, len(cutoffs) + 1))

            n_good, n_bad, best = above(True, 0), above(False, 0), 0.0
            for place, cutoff in enumerate(cutoffs):
                level = len(cutoffs) - place  # a text above this cutoff is above all tighter ones too
                rejected = above(True, level)
                if not n_good or not n_bad or at_most(rejected, n_good, max_rejected / len(RULES)) > error / tests:
                    break
                gain = above(False, level) / n_bad - 10 * rejected / n_good
                if gain > best:
                    best, out[part, rule] = gain, cutoff
    return out


def base_failed(counts: Column) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def passes(counts: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a text passes the fixed limits and every certified cutoff of its stratum."""
    part, rejected = stratum(counts), base_failed(counts)
    values = properties(counts)
    for (number, rule), cutoff in cutoffs.items():
        rejected = rejected | ((part == number) & (values[rule] > cutoff))
    return ~rejected


def with_counts(documents: DataFrame, column: str, text_column: str = "text") -> DataFrame:
    return documents.withColumn(column, text_counts(F.col(text_column).cast("string")))


def labelled_counts(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and ``good`` of the labelled documents. ``labels`` has ``doc_id`` and ``quality`` (1: good)."""
    counts = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_counts(F.col(text_column).cast("string")).alias("counts"))
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return counts.join(known, "doc_id").select("good", "counts")


def filter_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that pass, with all their columns.

    A null text has no words and is rejected, as is an empty one. Repeated rows
    are judged alike. An empty table gives an empty result; without labels only
    the fixed limits apply.
    """
    cutoffs = certified_cutoffs(labelled_counts(documents, labels, id_column, text_column), F.col("good"))
    column = free_name(documents, "counts")
    return with_counts(documents, column, text_column).where(passes(F.col(column), cutoffs)).drop(column)
