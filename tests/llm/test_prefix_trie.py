"""Tries against a dictionary of all first turns.  All conversations are made up for the test."""

import random
from collections import defaultdict

import pytest

from tillflow.llm.prefix_trie import prefix_trie
from tillflow.llm.queries import trie_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string, low int"
LAST = 1 << 62


def brute_force(chats):
    """From {id: [(role, text), ...]}: a row for each sequence of first turns."""
    members = defaultdict(list)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
    smallest = {node: min(ids, key=lambda i: LAST if i is None else i) for node, ids in members.items()}
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaf = lambda top: not any(len(other) == len(top) + 1 and other[:-1] == top for other in members)
        rows.append(
            (
                len(node), smallest[node], smallest[node[:-1]] if node else None, len(ids), sum(len(o) == len(node) + 1 for o in below), sum(map(leaf, below)),
                sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), sorted((i for i in ids if len(chats[i]) == len(node)), key=str),
            )
        )
    return sorted(rows, key=str)


def result(spark, rows, silent=(), block=4):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(i,) for i in silent], "conv_id long"), block=block)
    ending = defaultdict(list)
    for row in ends.collect():
        ending[bytes(row.node)].append(row.conv_id)
    return sorted(((*tuple(r)[1:], sorted(ending[bytes(r.node)], key=str)) for r in nodes.collect()), key=str)


@pytest.mark.parametrize("block", [1, 2, 4])
def test_random_conversations(spark, block):
    rng = random.Random(block)
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "ab é"])) for _ in range(rng.randrange(7))] for i in range(60)}
    for i in range(60, 120):  # many go on from another one
        chats[i] = chats[rng.randrange(i)][: rng.randrange(8)] + [("user", str(rng.randrange(3)))] * rng.randrange(6)
    rows = [(i, at, *turn) for i, turns in chats.items() for at, turn in enumerate(turns)]
    assert result(spark, rows, chats, block) == brute_force(chats)


def test_odd_rows(spark):
    long = "word " * 100_000
    rows = [(5, None, "user", None), (5, 0, None, "b"), (5, 0, None, "b"), (5, 0, None, "a"), (None, 3, "user", ""), (7, 1, "user", long), (2, 9, "user", long), (2, 10, "", "")]
    chats = {5: [("user", ""), ("", "b"), ("", "b"), ("", "a")], None: [("user", "")], 7: [("user", long)], 2: [("user", long), ("", "")], 9: []}
    found = result(spark, rows, [9, 9, 7])
    chats[5][1:] = sorted(chats[5][1:], key=lambda t: t[1])
    assert [r[:-1] for r in found if r[0] < 2] == [r[:-1] for r in brute_force(chats) if r[0] < 2]
    assert len(found) == len(brute_force(chats)) and sum(len(r[-1]) for r in found) == 5


def test_one_long_conversation_and_many_copies(spark):
    chats = {0: [("user", str(i)) for i in range(2000)]} | {i: [("user", "0"), ("user", "same")] for i in range(1, 1500)}
    found = result(spark, [(i, at, *turn) for i, turns in chats.items() for at, turn in enumerate(turns)])
    assert len(found) == 2002
    assert (2, 1, 0, 1499, 0, 1, 1498 * 4, sorted(range(1, 1500), key=str)) in found
    assert (0, 0, None, 1500, 1, 2, 1498 * 4 + 1499, []) in found


def test_no_conversations(spark):
    assert result(spark, []) == []
    assert result(spark, [], [3, 4]) == [(0, 3, None, 2, 0, 1, 0, [3, 4])]


def test_digest_of_ends(spark):
    import hashlib

    rows = [(i, 0, "user", "same") for i in (10, 9, 100)] + [(1, 0, "user", "same"), (1, 1, "user", "more")]
    found = trie_digests(*prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.depth: r.ends_sha256 for r in found.collect()} == {0: digest(""), 1: digest("9,10,100"), 2: digest("1")}
