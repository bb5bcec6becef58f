"""Spelling variants against a comparison of all pairs of words, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edustar.llm import spelling_variants as variants

SCHEMA = "doc_id long, text string, word string, n string, form string"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    same = len(os.path.commonprefix([a, b]))
    return a[same:] == b[same + 1 :]


def expected_rows(texts: list[str | None]) -> list[tuple]:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found, forms = {}, {}
    for word, n in words.items():
        others = [o for o in words if near(word, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        found[word] = len(others)
    out = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, found[word], words.get(forms[word])))
    return sorted(out)


def made_up_texts() -> list[str | None]:
    """Texts invented for this test: frequent words, misspelt forms of them, misspelt forms of those, and anagrams."""
    rng = random.Random(6)
    letters = "abcdeé"
    texts: list[str | None] = [None, "", "12 34 --", "Short WORD", "ab" * 30_000 + " " + "ab" * 30_000 + "c"]
    words = []
    for _ in range(40):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 9)))
        for n in (150, 30, 6, 5):
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
    words += ["".join(rng.sample("abcdef", 6)) for _ in range(2000)]
    rng.shuffle(words)
    texts += [" ".join(words[n : n + 100]).upper() if n % 3 == 0 else ", ".join(words[n : n + 100]) for n in range(0, len(words), 100)]
    return texts + [texts[4]] * 4


@pytest.mark.parametrize("box_words", [variants.BOX_WORDS, 20])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, box_words):
    monkeypatch.setattr(variants, "BOX_WORDS", box_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, text, "a", "b", "c") for n, text in enumerate(texts)], SCHEMA)
    found = variants.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got, expected = sorted(map(tuple, found.collect())), expected_rows(texts)
    assert got == expected
    assert any(row[1] != row[2] for row in expected if row[1]), "some forms must have forms themselves"


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_boxes_lose_no_near_word():
    rng = np.random.default_rng(5)
    words = {6: set(), 7: set()}
    for length, own in words.items():
        while len(own) < 700:
            own.add("".join(rng.choice(list("abcdá"), length)))
    codes = {length: variants.letter_codes(pa.array(sorted(own)), length) for length, own in words.items()}
    for there in (6, 7):
        a, b = variants.near_pairs(codes[6], codes[there], there == 6)
        pairs = [(sorted(words[6])[x], sorted(words[there])[y]) for x, y in zip(a, b)]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {(x, y) for x in words[6] for y in words[there] if near(x, y)}
