"""The conversation prefix tree against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from edustar.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, block string, path string"


def made_up_turns() -> list[tuple]:
    """Turns invented for this test: shared beginnings, copies, long conversations, nulls and equal texts."""
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        length = 30 + conv if conv % 17 == 0 else rng.randint(1, 12)
        for turn in range(length):
            common = turn < conv % 7 or conv % 17 == 0 and turn < 25
            text = f"shared  question\n{turn % 3}" if common else rng.choice(["yes", "no", "a longer answer", "", None])
            rows.append((conv, turn, "user" if turn % 2 == 0 else rng.choice(["assistant", None]), text))
    rows += [(100, t, "user", "the same conversation") for t in (1, 2)] + [(101, t, "user", "the same conversation") for t in (5, 9)]
    return rows + [(102, None, "user", "first"), (102, 0, "user", "second"), (None, 0, "user", "no id"), (103, 0, "user", "long " * 50_000)]


def expected_nodes(rows: list[tuple], silent: list[int]) -> set[tuple]:
    conversations = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        path = tuple(t[1:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv)
    order = lambda c: (c is not None, c)

    def sums(node: tuple) -> tuple[int, int]:
        below = [sums(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return max(1, sum(b[0] for b in below)), saved + sum(b[1] for b in below)

    out = set()
    for node, convs in members.items():
        parent = min(members[node[:-1]], key=order) if node else None
        text = ",".join("null" if c is None else str(c) for c in sorted(ends[node], key=order))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out.add((min(convs, key=order), len(node), parent, len(convs), len(children[node]), *sums(node), digest))
    return out


@pytest.mark.parametrize("turn_columns", [8, 3])
def test_nodes_equal_a_tree_built_turn_by_turn(spark, turn_columns):
    rows, silent = made_up_turns(), [7, 500, 501]
    turns = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    ids = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    found = [tuple(row) for row in prefix_trie(turns, ids, turn_columns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(rows, silent)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_conversations_without_turns(spark):
    found = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,), (12,)], "conv_id long")).collect()
    assert [tuple(row) for row in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
