"""All stages of the corpus pipeline in a row, on small made-up documents."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, counts string"


def made_up_documents() -> list[tuple]:
    """Documents invented for this test: good prose, copies, near copies, repetition, empty and null values."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(12)]
    near = texts[0].split(" ")
    near[60] = "changed"
    rows = [(n, text, "en", f"s{n % 2}", len(text), "x") for n, text in enumerate(texts)]
    rows += [(20, texts[1], "en", "s0", 0, "x"), (21, " ".join(near), None, None, None, None), (None, texts[2].upper(), "en", "s1", 0, "x")]
    return rows + [(30, None, "en", "s0", 0, "x"), (31, "", "en", "s0", 0, "x"), (32, "same words again " * 50, "en", "s0", 0, "x"), rows[3]]


def test_all_stages(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = corpus_pipeline.documents(spark, str(tmp_path)), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    good = [*range(12), 20, 21, None, 3]
    assert kept[0] == sorted(good, key=str)
    assert len(kept[1]) == 13 and 20 in kept[1] and 1 not in kept[1] and 2 in kept[1]
    assert kept[2] == sorted([0, *range(2, 12), 20], key=str)

    texts = {hashlib.sha256(row[1].encode()).hexdigest() for row in rows if row[0] in kept[2]}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert row.decoded_sha256 in texts and len(row.ids) == row.n_tokens > 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
