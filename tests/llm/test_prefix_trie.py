"""The prefix trie against one built in plain Python. All conversations are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from vitrine.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    nodes, names = defaultdict(list), {}  # a node is named by its parent's number and its turn
    ends, chars, above = defaultdict(list), {0: 0}, {0: None}
    for conv_id, turns in conversations.items():
        node = 0
        nodes[node].append(conv_id)
        for turn in turns:
            node, parent = names.setdefault((node, turn), len(names) + 1), node
            above[node], chars[node] = parent, len(turn[1])
            nodes[node].append(conv_id)
        ends[node].append(conv_id)
    children = Counter(above.values())
    depth = {0: 0}
    for node in sorted(nodes)[1:]:
        depth[node] = depth[above[node]] + 1
    leaves, saved = Counter(), Counter()
    for node in sorted(nodes, reverse=True):  # children have larger numbers than their parents
        leaves[node] += not children[node]
        saved[node] += (len(nodes[node]) - 1) * chars[node]
        leaves[above[node]] += leaves[node]
        saved[above[node]] += saved[node]
    return Counter(
        (
            min(members), depth[node], None if above[node] is None else min(nodes[above[node]]), len(members), children[node],
            leaves[node], saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    )


def _compare(spark, conversations, extra=None):
    rows = [(c, i, *turn, "x", None) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows + (extra or []), SCHEMA).repartition(5)
    assert Counter(map(tuple, prefix_trie(turns, members).collect())) == _trie(conversations)


def test_shared_openings(spark):
    chance = np.random.default_rng(3)
    turn = lambda: ("user" if chance.random() < 0.5 else "assistant", "é" * int(chance.integers(0, 3)))
    conversations = {int(c): [turn() for _ in range(chance.integers(0, 7))] for c in chance.integers(-9_000, 9_000, 300)}
    conversations |= {10_000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(9_000)}
    _compare(spark, conversations, [(None, 0, "user", "without a conversation", "", 0)])


def test_conversations_longer_than_a_run(spark):
    turns = [("user", f"line {i}") for i in range(9_000)]
    other = [*turns[:5_000], *(("user", f"other {i}") for i in range(4_000))]
    _compare(spark, {1: turns, 2: turns[:8_192], 3: other, 4: other, 5: turns[:4_095], 6: turns[:4_096], 7: []})


def test_order_and_nulls(spark):
    rows = [(1, 2, "b", "2", "", 0), (1, None, None, "0", "", 0), (1, 1, "a", None, "", 0), (2, 5, "", "0", "", 0), (2, 6, "a", "", "", 0)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == _trie({1: [("", "0"), ("a", ""), ("b", "2")], 2: [("", "0"), ("a", "")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_verified():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, (5_000, 2)).astype(np.uint64), axis=0)
    table = SlotTable(np.repeat(keys, 2, axis=0))
    assert sorted(table(keys)) == list(range(len(keys)))
    assert (table(keys + np.uint64(1)) == -1).all()
    assert len(SlotTable(keys[:0]).keys) == 0 and (SlotTable(keys[:0])(keys) == -1).all()
