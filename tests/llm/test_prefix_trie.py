"""The trie of conversation openings against a plain one.  All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from affordability.llm.prefix_trie import build_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, a string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return found


def test_nodes_equal_those_of_a_plain_trie(spark):
    rng = random.Random(3)
    conversations = {n - 20: [(rng.choice("ua"), "é" * rng.choice([0, 1, 1, 1, 2])) for _ in range(rng.choice([0, 1, 3, 4, 5, 9, 12]))] for n in range(300)}
    conversations |= {n: [("u", "same")] * 9 for n in range(5000, 5040)}
    conversations[9000] = [("u", "same")] * 200
    rows = [(c, t, *turn, 1, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in build_trie(spark.createDataFrame(rows, TURNS), ids).collect()} == plain_trie(conversations)


def test_odd_turns(spark):
    long = "x" * 1_000_000
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 0, "u", "first"), (2, 1, "", ""), (3, 5, "u", "firs"), (3, 6, "t", long), (4, 1, "u", "twice"), (4, 1, "u", "twice"), (None, 1, "u", "x")]
    wanted = {1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", "")], 3: [("u", "firs"), ("t", long)], 4: [("u", "twice")] * 2}
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    assert {tuple(r) for r in build_trie(turns).collect()} == plain_trie(wanted)
    assert build_trie(turns.limit(0)).count() == 0
