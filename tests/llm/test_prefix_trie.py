"""The conversation trie against one built turn by turn in plain Python, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def spark_trie(turns, ids, **options) -> list[tuple]:
    nodes, ends = prefix_trie.build_trie(turns, ids, **options)
    digests = {r.node: r.ends_sha256 for r in prefix_trie.id_digests(ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted(((*(r[c] for c in COLUMNS[:-1]), digests.get(r.node, nothing)) for r in nodes.collect()), key=str)


@pytest.mark.parametrize("task_turns", [3, 40, 1 << 16])
def test_trie_equals_one_built_turn_by_turn(spark, task_turns):
    draw = random.Random(5)
    conversations = {i: [("user", draw.choice("aé")) for _ in range(draw.choice([0, 1, 2, 5, 9]))] for i in range(60)}
    conversations |= {100 + n: [("user", "long")] * n for n in range(0, 60, 7)}  # snapshots of a growing conversation
    rows = [(c, n * 3, role, text, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert spark_trie(turns, ids, task_turns=task_turns) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "x"), (2, 5, "user", ""), (2, 6, "", "x"), (3, 0, "user", "x" * 3_000_000),
            (3, 0, "user", "x" * 3_000_000), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    big = ("user", "x" * 3_000_000)
    assert spark_trie(turns, None) == plain_trie({1: [("user", ""), ("", "x")], 2: [("user", ""), ("", "x")], 3: [big, big]})
    assert spark_trie(turns.limit(0), None) == []
    assert spark_trie(turns.limit(0), turns.select("conv_id").where("conv_id = 3")) == plain_trie({3: []})
