"""Prefix tries of conversations against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from drawstats.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, depth string, node string"


def expected_nodes(rows, ids):
    """Every beginning of the conversations, by going through all of them."""
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(by_conversation[c])) for c in ids}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(ids):
        ends[whole[c]].append(str(c))
        for depth in range(len(whole[c]) + 1):
            members[whole[c][:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], sha256(",".join(ends[n]).encode()).hexdigest())
        for n, m in members.items()
    )


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    # Made-up turns: short conversations that share beginnings, and two long ones that part late.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bé", None])) for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "x" if t < 290 else str(c)) for c in (-5, 100, 20_000) for t in range(300)]
    rows += [(7, None, "system", "first"), (8, 2, "user", "same number"), (8, 2, "user", "same number"), (9, 10**12, "user", "late")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)
    ids = {r[0] for r in rows} | {500, 501}
    found = conversations.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert Counter(tuple(r) for r in found) == expected_nodes(rows, ids)
    assert conversations.prefix_trie(turns.limit(0)).count() == 0
