"""The prefix trie against one built turn by turn, on made-up conversations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from creditflow.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key int"


def brute_force(conversations: dict) -> dict:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        inner = {x[:-1] for x in members if x}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(x[:-1] == node for x in members if x), sum(x not in inner for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("band", [2, 3, 16])
def test_every_node(spark, band, monkeypatch):
    """Copies, empty conversations, NULL roles and texts, and one conversation that is much longer than a band."""
    monkeypatch.setattr(conversation_trie, "LIST_IDS", 7)
    random = np.random.default_rng(3)
    conversations = {}
    for c in range(120):
        n = 0 if c % 40 == 5 else 30 if c in (7, 8) else int(random.integers(1, 7))
        conversations[c * 3 - 30] = [(("user", "assistant")[d % 2], ["yes", "no", "", "ünï"][random.integers(4)] if c % 3 else "same") for d in range(n)]
    rows = [
        (c, None if d == 0 else d * 2, role if role != "user" or d % 4 else role, text or None, "clash", 1)
        for c, turns in conversations.items() for d, (role, text) in enumerate(turns)
    ]
    table = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "clash", 1)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = conversation_trie.prefix_trie(table, ids, band).collect()
    want = brute_force(conversations)
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in got} == want


def test_repeated_turns_count_each(spark):
    rows = [(1, 0, None, "a", "", 0), (1, 0, None, "a", "", 0), (2, 0, "", "a", "", 0)]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
