"""The trie of conversations against a plain dictionary of all beginnings; all turns are made up for the test."""

import random
from collections import defaultdict

import pytest

from tidemark.llm.conversation_trie import conversation_trie


def expected(conversations):
    """``conversations``: the list of (role, text) of each conv_id."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        below = [totals[c] for c in children[path]]
        totals[path] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *totals[p], min(ends[p], default=-1))
        for p, m in members.items()
    )


def branching(seed, n):
    """Conversations that share beginnings of up to 12 turns, many of them equal, some without turns."""
    rng = random.Random(seed)
    made = {}
    for c in range(n):
        base = made[rng.randrange(c)] if c and rng.random() < 0.7 else []
        turns = base[: rng.randint(0, 12)]
        if rng.random() < 0.7:
            turns = turns + [(rng.choice(["user", "bot", ""]), " ".join(rng.choice("abc") for _ in range(rng.randint(0, 3)))) for _ in range(rng.randint(0, 3))]
        made[c] = turns
    return {c + 7: t for c, t in made.items()}


@pytest.mark.parametrize("capacity", [1, 3, 40, 4096])
def test_equals_all_beginnings(spark, capacity):
    made = branching(capacity, 400)
    rows = [(c, None if i == 0 else i, role or None, text or None, 5, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, path string").repartition(5)
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"), capacity)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect()) == expected(made)
    groups = defaultdict(list)
    for r in ends.collect():
        groups[r["first_end"]].append(r["conv_id"])
    assert sum(map(len, groups.values())) == len(made)
    assert all(min(g) == first and len({tuple(made[c]) for c in g}) == 1 for first, g in groups.items())


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(None, 1, "user", "left out"), (1, 1, "user", "a b"), (1, 1, "user", "a b"), (2, 1, "user", "a b"), (2, None, None, None)]
    nodes, _ = conversation_trie(spark.createDataFrame(rows, schema))
    made = {1: [("user", "a b")] * 2, 2: [("", ""), ("user", "a b")]}
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect()) == expected(made)
