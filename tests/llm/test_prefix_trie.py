"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import random

import pytest

from kpiforge.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, a string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, set]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        nodes.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
        ))
    return nodes, {(conv_id, min(members[tuple(turns)]), len(turns)) for conv_id, turns in conversations.items()}


@pytest.mark.parametrize("block", [1, 3, 4])
def test_nodes_and_ends_equal_a_trie_built_turn_by_turn(spark, block):
    rng = random.Random(block)
    conversations: dict[int, list] = {7: [], 90: []}
    for conv_id in rng.sample(range(1000), 120):  # made-up turns
        start = rng.choice(list(conversations.values()))
        more = [(rng.choice(["user", "", "assistant"]), rng.choice(["", "a", "bb", "é😀"])) for _ in range(rng.randint(0, 5))]
        conversations[conv_id] = start[: rng.randint(0, len(start))] + more
    conversations[5000] = conversations[5001] = [("user", str(i)) for i in range(60)]
    rows = [(c, i - 1 if i else None, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to no conversation", 1, "x"))
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), block)
    nodes, ends = _plain(conversations)
    found = trie.nodes.collect()
    assert len(found) == len(nodes)
    assert {tuple(row) for row in found} == nodes
    assert {tuple(row) for row in trie.ends.collect()} == ends


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    trie = prefix_trie(none)
    assert trie.nodes.count() == trie.ends.count() == 0
    trie = prefix_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id long"))
    assert [tuple(row) for row in trie.nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_repeated_turns_each_count(spark):
    turns = spark.createDataFrame([(1, 1, "user", "x"), (1, 1, "user", "x"), (2, 5, "user", "x")], "conv_id long, turn long, role string, text string")
    assert {tuple(row) for row in prefix_trie(turns).nodes.collect()} == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}
