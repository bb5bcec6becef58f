"""One runnable job for each operator: ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents.parquet`` (``doc_id``, ``text``, ``source``, ...)
and, for the jobs that learn from labels, ``labels.parquet`` (``doc_id``,
``quality``). Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustar.llm import (
    byte_bpe,
    exact_duplicates,
    language_model,
    mixing,
    near_duplicates,
    neighbour_quality,
    packed_ids,
    quality_rules,
    repeated_passages,
    sharding,
    simhash_duplicates,
)
from edustar.llm.storage import documents
from edustar.session import output_dir

SHARDS = 8
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
BPE_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """A fixed pseudo-random group of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates.duplicate_groups(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document. A fifth of the ids is never learned from, to measure accuracy on."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = documents(spark, folder)
    space = neighbour_quality.train(rows, labels.where(_remainder(5) != 0))
    scored = neighbour_quality.score_documents(rows, space)
    return scored.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, and return where each one lies."""
    path = output_dir(spark, "token-ids")
    packed_ids.write_ids(documents(spark, folder), path, tokenizer_path(BPE_FILE))
    return packed_ids.read_index(spark, path)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that occur earlier."""
    return repeated_passages.removal_report(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 hundredths of their three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, folder), shingle_words=3, percent=85)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_duplicates.near_duplicates(documents(spark, folder), shingle_words=3, most_bits=3)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document. A seventh of the ids is never learned from."""
    return language_model.score_texts(documents(spark, folder), _remainder(7) == 2)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    coded = byte_bpe.coded(F.col("text").cast("string"), tokenizer_path(BPE_RANKS))
    return documents(spark, folder).select("doc_id", coded.alias("c")).select("doc_id", "c.n_tokens", "c.ids_sha256", "c.decoded_sha256")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that quality rules look at, and their verdict on every document."""
    rows, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    cutoffs = quality_rules.certified_cutoffs(quality_rules.labelled_counts(rows, labels), F.col("good"))
    counts = F.col("counts")
    return rows.select("doc_id", quality_rules.text_counts(F.col("text").cast("string")).alias("counts")).select(
        "doc_id",
        *(f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality_rules.base_failed(counts).alias("base_failed"),
        quality_rules.passes(counts, cutoffs).alias("kept"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and each document's place in its shard."""
    placed = sharding.shard_by_bytes(documents(spark, folder), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned out, in random order."""
    return mixing.mix_sources(documents(spark, folder), copy_column="copy")
