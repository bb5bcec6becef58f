"""SimHash groups against an all-pairs comparison, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from edustar.llm import simhash_duplicates

SCHEMA = "doc_id long, text string, node string, component_id string, lang string"


def expected_fingerprint(text: str | None, width: int) -> int:
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", lowered)
    shingles = [b" ".join(words[n : n + width]) for n in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints: list[int], most: int) -> list[int]:
    """The number of each print's group, by comparing every pair."""
    group = list(range(len(prints)))
    for n, one in enumerate(prints):
        for m in range(n):
            if (one ^ prints[m]).bit_count() <= most and group[n] != group[m]:
                old, new = group[n], group[m]
                group = [new if g == old else g for g in group]
    return group


def made_up_texts() -> list[str | None]:
    """Texts invented for this test: long ones with few edits, odd white space, empty and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["ÉTÉ", "日本", "x\x1cy"]
    base = [rng.choice(words) for _ in range(900)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one\x0btwo", " ".join(base).upper(), " ".join(base) * 30]
    for edits in [1, 1, 2, 2, 3, 4, 6, 9, 15, 40] * 3:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append("\n".join(copy))
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(40)]


def test_groups_equal_an_all_pairs_comparison(spark):
    rows = [(n * 11 % 101, text) for n, text in enumerate(made_up_texts())]
    rows += [rows[12], (None, rows[9][1]), (None, "only null ids have this text")]
    prints = [expected_fingerprint(text, 3) for _, text in rows]
    groups = expected_groups(prints, 3)
    least = {g: min((key for (key, _), h in zip(rows, groups) if h == g and key is not None), default=None) for g in groups}
    expected = sorted(((key, f"{p:016x}", least[g]) for (key, _), p, g in zip(rows, prints, groups)), key=str)
    docs = spark.createDataFrame([(key, text, "a", "b", "c") for key, text in rows], SCHEMA)
    found = simhash_duplicates.near_duplicates(docs, shingle_words=3)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert len(set(groups)) < len(set(prints)), "some different fingerprints must be linked"


@pytest.mark.parametrize("hot_rows", [2_000, 3])
def test_links_connect_all_close_fingerprints(spark, hot_rows):
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(40):
            prints.add(one)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                one ^= 1 << bit
    prints |= {(7 << 48) | rng.getrandbits(14) for _ in range(300)}  # many share three segments
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "node long"), hot_rows=hot_rows).collect()
    group = {p: p for p in signed}
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() >= 1
        old, new = group[a], group[b]
        group = {k: new if v == old else v for k, v in group.items()}
    expected = expected_groups(prints, 3)
    pairs = set(zip(expected, (group[p] for p in signed)))
    assert len(pairs) == len(set(expected)) == len(set(group.values()))


def test_empty_table(spark):
    assert simhash_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_bits_than_segments_allow_are_refused(spark):
    with pytest.raises(ValueError):
        simhash_duplicates.fingerprint_links(spark.createDataFrame([(1,)], "node long"), most=4)
