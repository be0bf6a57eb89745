"""The tree of shared conversation beginnings against a tree built in memory."""

import random
from collections import defaultdict
from hashlib import sha256

from vitalstats.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def tree_in_memory(turns, others=()):
    sequences = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            sequences[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple((r, t) for _, _, r, t in sorted(s)) for c, s in sequences.items()} | {c: () for c in others if c not in sequences}
    members = defaultdict(list)
    for conv, sequence in sequences.items():
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, totals = {}, {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(n for n, _ in below) or 1, saved + sum(s for _, s in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(sequences[c]) == len(node))
        rows[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                                               *totals[node], sha256(ends.encode()).hexdigest())
    return rows


def found(spark, turns, others=None):
    named = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    rows = prefix_tree(spark.createDataFrame(turns, SCHEMA), named).collect()
    assert len({(r["conv_id"], r["depth"]) for r in rows}) == len(rows)
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}


def test_random_conversations(spark):
    rng = random.Random(4)
    turns = []
    for conv in range(150):
        turns += [(conv, i, "user" if i % 2 else "assistant", rng.choice("ab") * 3 + "é") for i in range(rng.randrange(7))]
    # One long conversation, one that leaves it half-way, and many copies of a third.
    turns += [(200, i, "user", f"line {i}") for i in range(70)]
    turns += [(201, i, "user", f"line {i}" if i < 40 else "other") for i in range(60)]
    turns += [(c, i, "user", "again") for c in range(300, 360) for i in range(5)]
    turns += [(5000, i, "user", "far") for i in (None, 3, 1 << 40, -7)]
    rng.shuffle(turns)
    assert found(spark, turns, [*range(160), 999]) == tree_in_memory(turns, [*range(160), 999])


def test_odd_turns(spark):
    turns = [(1, None, None, None), (1, None, None, None), (1, 2, "user", ""), (2, 1, "", ""), (2, 2, "", None), (2, 2, "", None), (None, 1, "user", "x"),
             (3, 1, "ab", "c"), (4, 1, "a", "bc")]
    assert found(spark, turns) == tree_in_memory(turns)
    assert found(spark, []) == {}
    assert found(spark, [], [8, 9]) == tree_in_memory([], [8, 9])
