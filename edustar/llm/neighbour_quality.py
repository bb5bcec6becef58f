"""Quality scores by nearest-neighbour voting in a latent semantic space.

A bounded sample of labelled texts is described by word, word-shape and
repetition frequencies. A singular value decomposition of these descriptions
gives a space of few dimensions. Every document is placed in that space, its
cosine with all labelled vectors is computed exactly, in blocks, and the
nearest ones vote for their labels with their similarity as weight.

Only the text enters a description. The sample is bounded by a parameter, so
the vectors sent to the tasks have a fixed size however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.words import WordHasher, mix, row_slices, text_bytes

SAMPLE_PER_LABEL = 1500
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8  # power of the cosine in a vote
WORD_TERMS = 2048
SHAPES = 24  # kinds of byte
WORD_WEIGHT, SHAPE_WEIGHT, REPEAT_WEIGHT = 0.3, 1.0, 1.0
TERMS = WORD_TERMS + 2 * SHAPES * SHAPES + 4


def _byte_kinds() -> np.ndarray:
    """A number for each byte: letters by case, digits, bytes outside ASCII, white space, and frequent marks apart."""
    kinds = np.full(256, 5)
    kinds[list(b"\t\n\v\f\r ")] = 0
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 3, 4
    for n, mark in enumerate(b".,!?#$%&*|<>/:-'\"("):
        kinds[mark] = 6 + n
    return kinds


def describe(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of term frequencies for each text; each group of terms has its own length."""
    data, bounds = text_bytes(texts)
    words = hasher(texts)
    n, kinds = len(texts), _byte_kinds()
    owner = np.repeat(np.arange(n), np.diff(words.first))
    last = kinds[data[words.ends - 1]]
    before_last = np.where(words.ends - words.starts > 1, kinds[data[words.ends - 2]], 0)
    first = kinds[data[words.starts]]
    second = np.where(words.ends - words.starts > 1, kinds[data[np.minimum(words.starts + 1, len(data) - 1)]], 0) if len(data) else first
    same_text = owner[1:] == owner[:-1]
    again = np.zeros(len(owner), np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & same_text
    pairs = mix(words.hashes[1:] + mix(words.hashes[:-1]) ^ mix(owner[1:].astype(np.uint64)))
    _, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner), np.int64)
    repeated[1:] = count[place] > 2 if len(pairs) else 0
    groups = (
        ((words.hashes % np.uint64(WORD_TERMS)).astype(np.int64), WORD_TERMS, WORD_WEIGHT),
        (before_last * SHAPES + last, SHAPES * SHAPES, SHAPE_WEIGHT),
        (first * SHAPES + second, SHAPES * SHAPES, SHAPE_WEIGHT),
        (2 * again + repeated, 4, REPEAT_WEIGHT),
    )
    total = np.maximum(np.diff(words.first), 1)[:, None]
    return np.hstack(
        [weight * np.sqrt(np.bincount(owner * size + term, minlength=n * size).reshape(n, size) / total) for term, size, weight in groups]
    ).astype(np.float32)


@dataclass
class LabelledSpace:
    """Labelled vectors of length 1, and how to place a description among them."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def place(self, descriptions: np.ndarray) -> np.ndarray:
        vectors = (descriptions - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, descriptions: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of votes for a good text, from 0 to 1."""
        if len(set(self.good.tolist())) < 2:
            return np.full(len(descriptions), float(self.good[0]) if len(self.good) else 0.5)
        cosines = self.place(descriptions) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(neighbours, cosines.shape[1]) - 1, axis=1)[:, :neighbours]
        votes = np.clip(np.take_along_axis(cosines, nearest, 1), 1e-3, None) ** SHARPNESS
        return (votes * self.good[nearest]).sum(1) / votes.sum(1)


def fit(descriptions: np.ndarray, good: np.ndarray, dimensions: int = DIMENSIONS) -> LabelledSpace:
    """Find the main axes of the labelled descriptions by subspace iteration, and place them there."""
    mean = descriptions.mean(0) if len(descriptions) else np.zeros(TERMS, np.float32)
    centred = descriptions - mean
    axes = np.random.default_rng(0).standard_normal((TERMS, dimensions)).astype(np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(centred.T @ (centred @ axes))
    space = LabelledSpace(mean, axes, np.zeros((0, dimensions), np.float32), good.astype(np.float32))
    space.vectors = space.place(descriptions)
    return space


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int, id_column: str, text_column: str) -> DataFrame:
    """Texts and labels of up to ``per_label`` documents of each label, chosen by a hash of the id."""
    ids = documents.select(F.col(id_column).cast("long").alias("doc_id"))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).join(ids.distinct(), "doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])  # 2 * per_label rows at most


def train(
    documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_column: str = "doc_id", text_column: str = "text"
) -> LabelledSpace:
    """Fit the space. ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); other values are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for a, b in row_slices(batch.column(0)):
                rows = describe(batch.column(0).slice(a, b - a), hasher).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1).slice(a, b - a)], names=["terms", "quality"])

    sample = labelled_sample(documents, labels, per_label, id_column, text_column).select("text", F.col("quality").cast("int").alias("quality"))
    rows = sample.mapInArrow(run, "terms binary, quality int").collect()
    terms = np.frombuffer(b"".join(bytes(r["terms"]) for r in rows), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    return fit(terms, np.array([r["quality"] for r in rows], np.float32))


def quality_score(text: Column, space: LabelledSpace) -> Column:
    """Score of a text from 0 (bad) to 1 (good). A null or empty text is compared like any other."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            parts = [space.score(describe(texts.slice(a, b - a), hasher)) for a, b in row_slices(texts, 1 << 20)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return arrow_udf(run, "double")(text)


def score_documents(documents: DataFrame, space: LabelledSpace, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document, repeated ids and rows included."""
    scored = documents.select(F.col(id_column).cast("long").alias("doc_id"), quality_score(F.col(text_column).cast("string"), space).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
