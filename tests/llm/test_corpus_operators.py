"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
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
)
from edustar.llm.components import components
from edustar.llm.pretokens import PieceCache

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, label string, mix_rate string, counts long, text_sha256 string"


def fold(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def made_up_texts():
    """Texts invented for these tests: copies, near copies, odd white space, long and empty ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)] + ["Été", "ß!", "日本", "#x"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = prose(200), prose(40)
    texts = [None, "", " \n\t ", "one", "One", "ONE two", "a b c", "a b c", "É", "é", "aaaa" * 100, "ab" * 300, "x\x1cy  z \n\n w ", "<|endoftext|>"]
    texts += [prose(rng.randint(5, 120)) for _ in range(25)]
    for edits in (0, 0, 1, 2, 4, 8, 30):
        copy = base.split(" ")
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = prose(1)
        texts.append(" ".join(copy))
    texts += [f"{prose(10)}\n{passage}\n{prose(12)}" for _ in range(4)] + [base.upper(), prose(6000)]
    return texts


@pytest.fixture(scope="module")
def rows():
    out = [(n * 7 % 97, text) for n, text in enumerate(made_up_texts())]
    return out + [out[4], (None, "a text without an id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(key, text, f"s{n % 3}" if n % 5 else None, 0, "x", "y", n, "z") for n, (key, text) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, rows, empty):
    groups = defaultdict(list)
    for key, text in rows:
        groups[fold(text)].append(key)
    expected = Counter()
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        expected.update((k, keep, len(keys), k == keep, hashlib.sha256(text).hexdigest()) for k in keys)
    for block_bytes in (4096, 16):  # small blocks need many levels of naming
        assert Counter(map(tuple, exact_duplicates.duplicate_groups(docs, block_bytes=block_bytes).collect())) == expected
    assert exact_duplicates.duplicate_groups(empty).count() == 0


def test_exact_drop_keeps_one_row_of_each_text(docs, rows, empty):
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(fold(r["text"]) for r in kept.collect()) == Counter({fold(t) for _, t in rows})
    assert exact_duplicates.drop_duplicates(empty).count() == 0


def test_block_names_survive_lost_shuffle_files(spark):
    data = spark.range(300).selectExpr("id", "'' AS digest", "encode(repeat(id % 100, 40), 'UTF-8') AS data").repartition(3, "id")
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a part of each shuffle can be lost
    try:
        named = exact_duplicates.name_blocks(data, 16).rdd
        first = Counter((r["id"], bytes(r["data"])) for r in named.collect())
        known = env.mapOutputTracker().shuffleStatuses().keysIterator()
        while known.hasNext():
            env.mapOutputTracker().unregisterMapOutput(known.next(), 0, env.blockManager().shuffleServerId())
        again = Counter((r["id"], bytes(r["data"])) for r in named.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(first) == 300 and again == first


def shingles(text, width):
    words = WORD.findall(fold(text))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_groups_match_all_pairs(docs, rows, width, percent):
    found = [(near_duplicates.NO_ID if k is None else k, shingles(t, width)) for k, t in rows]
    parent = {k: k for k, _ in found}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for (a, x), (b, y) in itertools.combinations(found, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    expected = Counter((k, len(s), root(k)) for k, s in found)
    result = near_duplicates.near_duplicates(docs, shingle_words=width, percent=percent).collect()
    filler = near_duplicates.NO_ID
    assert Counter(tuple(filler if v is None else v for v in (r["doc_id"], r["n_shingles"], r["component_id"])) for r in result) == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in result)


def test_near_drop(docs, empty):
    groups = near_duplicates.near_duplicates(docs)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in groups.where("kept").select("doc_id").collect()}
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{n}" for n in range(200)]
    texts = [(n, " ".join(base[:n] + ["edit"] + base[n + 1 :])) for n in range(120)]
    result = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in result.collect()} == {0}


def test_links_that_no_pivot_carries_are_found(spark):
    """A bucket holds one large group and pairs that are only similar to each other."""
    rng = random.Random(3)
    base = [f"w{n}" for n in range(200)]

    def edited(words, n):
        return [f"e{rng.random()}" if k in set(rng.sample(range(len(words)), n)) else w for k, w in enumerate(words)]

    far = [base[:150] + [f"f{group}x{k}" for k in range(50)] for group in range(20)]
    data = [edited(base, 1) for _ in range(60)] + [edited(words, 1) for words in far for _ in range(2)]
    texts = [(n, " ".join(words)) for n, words in enumerate(data)]
    parent = list(range(len(texts)))
    sets = [shingles(t, 3) for _, t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    result = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in result.collect()} == dict(enumerate(parent))


def test_candidates_that_join_a_block_grow_with_its_members():
    rng = np.random.default_rng(2)
    for n in (50, 400):
        maps = [row.tobytes() for row in np.repeat(rng.integers(0, 1 << 64, (2, near_duplicates.PARITY_WORDS), np.uint64), n // 2, axis=0)]
        block = pa.table({"id": range(n), "component": range(n), "n_shingles": [200] * n, "parity": maps})
        pairs = near_duplicates._joining(80)(block).to_pylist()
        parent = list(range(n))
        for pair in pairs:
            low, high = sorted((parent[pair["a"]], parent[pair["b"]]))
            parent = [low if p == high else p for p in parent]
        assert len(pairs) == n - 2
        assert parent == [0] * (n // 2) + [n // 2] * (n // 2)


def test_parity_maps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 1 << 64, 9000, np.uint64))
    for size in (1, 50, 3000):
        a, b = (np.sort(rng.choice(pool[: 2 * size], size, replace=False)) for _ in range(2))
        x, y = near_duplicates._parity(np.concatenate([a, b]), np.array([size, size]))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    labels = {r["u"]: r["v"] for r in components(edges).collect()}
    assert labels == {n: 0 for n in range(1, 41)} | {101: 100}


def test_repeated_passages_match_brute_force(spark, docs, rows, empty):
    unique = {k: t for k, t in rows if k is not None}
    rng = random.Random(3)
    for key in range(200, 320):  # made-up texts of short loops and shared parts, so that runs repeat in every way
        parts = [rng.choice(["ab", "abc", "x", "hello "]) * rng.randint(20, 90), *(t[:150] for t in rng.sample([t for t in unique.values() if t], 2))]
        unique[key] = "".join(rng.sample(parts, rng.randint(1, 3)))
    seen, expected = set(), {}
    for key in sorted(unique):
        data = (unique[key] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            run = data[at : at + 100]
            if run in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(run)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), kept)
    data = spark.createDataFrame(list(unique.items()), "doc_id long, text string").repartition(4)
    result = repeated_passages.remove_repeated(data, block_bytes=1000).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in result} == expected
    assert any(n for _, n, _, _ in expected.values())
    assert repeated_passages.remove_repeated(docs).count() == len(rows)  # repeated and null ids
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_language_model_matches_direct_formula(docs, rows, empty):
    held = [k is not None and k % 4 == 1 for k, _ in rows]
    tokens = [[*WORD.findall(fold(t)), None] for _, t in rows]
    words = Counter(w for h, ws in zip(held, tokens) if not h for w in ws)
    pairs = Counter(p for h, ws in zip(held, tokens) if not h for p in zip([None, *ws], ws))
    total, k = sum(words.values()), language_model.SMOOTHING

    def root(w):
        return (words[w] + 1) / (total + len(words) + 1)

    expected = []
    for (key, _), h, ws in zip(rows, held, tokens):
        score = sum(math.log10((pairs[u, w] + k * root(w)) / (words[u] + k)) for u, w in zip([None, *ws], ws))
        expected.append((-1 if key is None else key, h, len(ws), sum(words[w] > 0 for w in ws), sum(math.log10(root(w)) for w in ws), score))
    result = language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()
    assert {r["train_tokens"] for r in result} == {total}
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in result)
    assert np.allclose(np.array(got, float), np.array(sorted(expected), float))
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_packed_ids_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex)
    packed_ids.write_ids(docs, path, file, block_ids=500)
    expected = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for k, t in rows)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in packed_ids.read_ids(spark, path).collect()) == expected
    index = sorted(packed_ids.read_index(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in index] == [0, *itertools.accumulate(r["n_tokens"] for r in index)][:-1]
    assert [r["doc_id"] for r in index] == sorted((r["doc_id"] for r in index), key=lambda k: -1 if k is None else k)
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in index) == Counter((k, zlib.crc32(np.array(i, "<u4"))) for (k, i) in expected.elements())
    packed_ids.write_ids(empty, path + "-empty", file)
    assert packed_ids.read_index(spark, path + "-empty").count() == 0


def test_pieces_are_encoded_like_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "  it's, so;that e\u0301, \u00e9\u03b1. a.b!? 3,5 x\u00b2,\n\n  end.  "  # made up: marks and letters in every order
    pieces = PieceCache(lambda new: [tokenizer.encode(p, add_special_tokens=False).ids for p in new])(text)
    assert sum(pieces, []) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31])
def test_any_range_of_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 501)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == (501 * bits + 7) // 8
    for a, b in ((0, 501), (3, 4), (77, 400), (500, 501), (9, 9)):
        assert packed_ids.unpack(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_byte_bpe_equals_tiktoken(docs, rows):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    result = docs.select("doc_id", byte_bpe.coded("text", file, keep_decoded=True).alias("c")).select("doc_id", "c.*").collect()
    expected = Counter()
    for key, text in rows:
        ids = tokenizer.encode_ordinary(text or "")
        expected[key, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), (text or "").encode()] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_sha256"], bytes(r["decoded"])) for r in result) == expected


def test_text_counts(docs, rows):
    result = docs.select("counts", quality_rules.text_counts(F.col("text")).alias("c")).select("counts", "c.*").collect()
    for r in result:
        text = rows[r["counts"]][1] or ""
        words = [w.decode() for w in WORD.findall(text.encode())]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + n for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line.encode())]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in quality_rules.COUNTS[:5]) == expected


def test_cutoffs_catch_bad_texts_and_respect_the_bound(spark):
    good = [(n, f"plain words number {n} " * 1 + " ".join(f"w{n}x{k}" for k in range(20)), 1) for n in range(1500)]
    bad = [(5000 + n, " ".join(f"v{n}#{k}" for k in range(25)), 0) for n in range(50)]
    data = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = quality_rules.filter_documents(data.drop("quality"), data.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text"]
    assert {r["doc_id"] for r in kept.collect()} == {n for n, _, _ in good}
    assert quality_rules.at_most(0, 100, 0.03) == pytest.approx(0.97**100)
    assert quality_rules.at_most(2, 10, 0.5) == pytest.approx(56 / 1024)


def test_too_few_labels_reject_nothing_beyond_the_fixed_limits(docs, empty, spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    kept = {r["counts"] for r in quality_rules.filter_documents(docs, labels).collect()}
    counts = docs.select("counts", quality_rules.text_counts(F.col("text")).alias("c"))
    assert kept == {r["counts"] for r in counts.where(~quality_rules.base_failed(F.col("c"))).collect()}
    assert quality_rules.filter_documents(empty, labels).count() == 0


def test_neighbour_votes_on_held_out_texts(spark, docs, rows):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(200)]
    data = []
    for n in range(300):
        text = [rng.choice(words) for _ in range(60)]
        data.append((n, " ".join(text) if n % 3 else " ".join(w.upper() + "!!" for w in text), int(n % 3 > 0)))
    frame = spark.createDataFrame(data, "doc_id long, text string, quality int")
    space = neighbour_quality.train(frame, frame.where("doc_id < 200"), per_label=50)
    assert len(space.vectors) == 100
    scored = {r["doc_id"]: r for r in neighbour_quality.score_documents(frame, space).collect()}
    assert all(scored[n]["predicted"] == label for n, _, label in data if n >= 200)
    odd = neighbour_quality.score_documents(docs, space).collect()
    assert len(odd) == len(rows) and all(0 <= r["score"] <= 1 for r in odd)
    unlabelled = neighbour_quality.train(frame, frame.where("false"))
    assert {r["score"] for r in neighbour_quality.score_documents(frame, unlabelled).collect()} == {0.5}


@pytest.mark.parametrize("ranges", [8, 64])
def test_shards_have_equal_bytes_and_no_gaps(docs, rows, empty, ranges):
    result = sharding.shard_by_bytes(docs, 4, ranges=ranges).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in result) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows
    )
    slots, sizes = defaultdict(list), Counter()
    for r in result:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in result)
    assert all(abs(s - sum(sizes.values()) / 4) <= largest for s in sizes.values())
    assert sharding.shard_by_bytes(empty).count() == 0


def test_one_id_on_most_rows_is_divided(spark):
    data = spark.createDataFrame([(5 if n % 3 else n, "text") for n in range(3000)], "doc_id long, text string")
    sizes = Counter(r["shard"] for r in sharding.shard_by_bytes(data, 8, ranges=16).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 2


def test_poisson_counts(spark):
    n = 50_000
    for mean in (0.0, 0.3, 4.0, 60.0):
        counts = spark.range(n).select(mixing.poisson_count((F.col("id") + 0.5) / n, F.lit(mean)).alias("k"))
        row = counts.agg(F.avg("k"), F.var_pop("k")).first()
        assert row[0] == pytest.approx(mean, abs=0.01) and row[1] == pytest.approx(mean, rel=0.01, abs=0.01)


def test_large_means_are_drawn_in_parts(spark):
    for mean in (5.0, 300.0, 2000.0):
        row = spark.range(5000).select(mixing.copy_count(F.xxhash64("id"), F.lit(mean)).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
        assert row[0] == pytest.approx(mean, rel=0.03) and row[1] == pytest.approx(mean, rel=0.1)


def test_rare_source_reaches_its_target_share(spark):
    data = spark.createDataFrame([(n, f"{n:06d}", "big" if n % 1000 else "rare") for n in range(20000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(data, {"big": 7, "rare": 3}, copy_column="copy").collect()
    counts = Counter(r["source"] for r in mixed)
    assert counts["rare"] == pytest.approx(6000, rel=0.05) and counts["big"] == pytest.approx(14000, rel=0.05)
    copies = defaultdict(list)
    for r in mixed:
        copies[r["doc_id"]].append(r["copy"])
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())


def test_mixture_reaches_target_shares(spark, docs, empty, monkeypatch):
    data = spark.createDataFrame([(n, f"{n:06d}", "big" if n % 10 else "small") for n in range(20000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(data, {"big": 1, "small": 3}, copy_column="copy")
    assert mixed.columns == [*data.columns, "copy"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(15000, rel=0.05) and counts["big"] == pytest.approx(5000, rel=0.05)
    again = mixing.mix_sources(data.repartition(7), {"big": 1, "small": 3}, copy_column="copy")
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, again.collect()))
    monkeypatch.setattr(mixing, "FEW_SOURCES", 1)  # the way taken for many sources gives the same copies
    salted = mixing.mix_sources(data, {"big": 1, "small": 3}, copy_column="copy")
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, salted.collect()))
    order = [r["doc_id"] for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert mixing.mix_sources(docs).columns == docs.columns and mixing.mix_sources(docs).count() > 0
    assert mixing.mix_sources(docs, {}).count() == 0 and mixing.mix_sources(empty).count() == 0
