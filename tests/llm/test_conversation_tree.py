from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerlens.llm.conversation_tree import conversation_tree, conversation_tree_report

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [sums[k] for k in kids[node]]
        sums[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(kids[n]), *sums[n],
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in members}


def turn_rows(talks: dict) -> list[tuple]:
    return [(c, i if i else None, r, t, "clash") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]


def test_tree_equals_plain_one(spark):
    # The chat turns are made up for the test.
    rng = random.Random(8)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["a", "a b", "", "c d e"])) for _ in range(rng.randrange(1, 7))]
             for c in rng.sample(range(5000), 200)}
    long_one = [("user", "so on")] * 5000
    talks |= {9001: long_one, 9002: long_one[:4000], 9003: long_one[:4000] + [("user", "else")], 9004: [("user", "a:b")], 9005: []}
    turns = spark.createDataFrame(turn_rows(talks), TURNS)
    turns = turns.repartition(7)
    found = conversation_tree_report(turns, spark.createDataFrame([(9005,), (9001,)], "conv_id long")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_tree(talks)


def test_odd_turns(spark):
    # The chat turns are made up for the test.
    rows = [(1, 2, None, "b", ""), (1, None, "user", None, ""), (1, 2, None, "b", ""), (None, 1, "user", "x", "")]
    nodes, ends = conversation_tree(spark.createDataFrame(rows, TURNS))
    assert sorted(r.depth for r in nodes.collect()) == [0, 1, 2, 3] and [tuple(r) for r in ends.collect()] == [(1, 1, 3)]
    nothing = conversation_tree_report(spark.createDataFrame([], TURNS))
    assert nothing.count() == 0
