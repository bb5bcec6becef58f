"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one returns their token ids. Between
stages the documents are written as Parquet and read again, so a lost executor
never sends the work back to the start.

Null and empty texts have no words and go in the first stage. Repeated rows are
equal texts. Rows with a null id or source are treated like any others. An empty
table passes through all stages; columns that no stage knows stay until the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustar.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, quality_rules
from edustar.llm.jobs import BPE_RANKS, tokenizer_path
from edustar.llm.storage import documents, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed limits and the cutoffs certified on labelled documents."""
    return quality_rules.filter_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts (five-word shingles, similarity 0.8), keep the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin out large ones."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text under byte-level BPE, and a checksum of the text that they decode to."""
    coded = byte_bpe.coded(F.col("text").cast("string"), tokenizer_path(BPE_RANKS), keep_ids=True)
    return docs.select("doc_id", "source", coded.alias("c")).select("doc_id", "source", "c.n_tokens", "c.ids", "c.decoded_sha256")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
