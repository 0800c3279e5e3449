"""The tree of conversation beginnings against a plain nested dictionary."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from rigwatch.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, `a.b` int"


def _expected(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in below if o)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        joined = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        row = (min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, sha256(joined.encode()).hexdigest())
        out[node] = row
    return out


@pytest.mark.parametrize("chunk", [tree.CHUNK, 700])
def test_tree_equals_a_nested_dictionary(spark, monkeypatch, chunk):
    monkeypatch.setattr(tree, "CHUNK", chunk)
    monkeypatch.setattr(tree, "RUN", 50)
    draw = random.Random(4)
    conversations = {}
    for conv in range(400):
        said = [("user" if i % 2 else "assistant", "word " * draw.choice([0, 1, 1, 1, 3]) + "é") for i in range(draw.randrange(7))]
        conversations[conv] = said if conv % 3 else [("system", "be kind"), ("user", "")]
    # A first turn that many share, and one with so many answers that all node layouts occur.
    conversations |= {1000 + i: [("system", "be kind"), ("user", f"question {i}"), ("", "ok")] for i in range(300)}
    conversations[5000] = [("user", "again")] * 40
    rows = [(c, i, *turn, "clash", 0) for c, said in conversations.items() for i, turn in enumerate(said)]
    rows = [(c, None if i == 0 else i, role or None, text or None, *rest) for c, i, role, text, *rest in rows]
    rows.append((None, 0, "user", "belongs nowhere", "clash", 0))
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3]], "conv_id long")
    got = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(conversations).values(), key=str)


def test_tree_without_conversations_or_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tree.prefix_tree(empty).collect() == []
    (root,) = tree.prefix_tree(empty, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert tuple(root) == (7, 0, None, 2, 0, 1, 0, sha256(b"7,9").hexdigest())
