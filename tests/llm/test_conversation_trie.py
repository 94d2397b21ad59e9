"""The tree of shared beginnings against one built in memory from made-up turns, and list positions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tripmart.llm import list_ranking
from tripmart.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, words int, depth int"


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((n - 1) * len(node[-1][1].encode().split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, n, len(children[node]), leaves[node], saved[node], digest))
    return rows


def test_tree(spark):
    # Made-up chat turns: few different ones, so that beginnings are shared; one long conversation.
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a b", "a  b", "c", "é d e"]))
    talks = {c: [turn() for _ in range(rng.randint(0, 5))] for c in range(-3, 60)}
    talks |= {60: [turn() for _ in range(300)], 61: talks[5], 62: talks[5]}
    rows = [(c, None if i == 0 else i, r or None, t or None, 7, 8) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 7, 8)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(talks)


def test_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size, held", [(0, 10), (1, 10), (3000, 10), (3000, 100_000)])
def test_positions(spark, size, held):
    order = random.Random(size).sample(range(10 * size), size)
    links = spark.createDataFrame(list(zip(order, [None, *order])), "arc long, before long")
    assert {tuple(r) for r in list_ranking.positions(links, held).collect()} == {(arc, i + 1) for i, arc in enumerate(order)}
