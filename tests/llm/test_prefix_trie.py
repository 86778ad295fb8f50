"""The trie of shared first turns against one built in memory. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from meterline.llm.prefix_trie import gathered_turns, prefix_trie


def _expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return sorted((
        min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, of in members.items())


def test_nodes_equal_a_trie_in_memory_however_many_shards(spark, tmp_dir):
    rng = random.Random(5)
    conversations = {k: tuple(("user", f"word {rng.randrange(3)}") for _ in range(rng.randrange(6))) for k in range(300)}
    # One conversation repeated often, a very long one, and one that continues it.
    conversations |= {k: (("user", "hello"), ("assistant", "hello you")) for k in range(1000, 1200)}
    conversations |= {2000: (("user", "on and on"),) * 300, 2001: (("user", "on and on"),) * 301}
    rows = [(k, [{"role": role, "text": text} for role, text in turns]) for k, turns in conversations.items()]
    table = spark.createDataFrame([*rows, (None, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    for shards in (1, 40):
        found = prefix_trie(table, tmp_dir, least_shards=shards)
        assert sorted(map(tuple, found.collect())) == _expected(conversations)


def test_odd_turns_are_gathered_in_order(spark, tmp_dir):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, None, "", "")]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, path string")
    gathered = gathered_turns(turns)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()} == {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("", "")]}
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(gathered, tmp_dir).collect()} == {
        (1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1), (1, 4, 1)}
    assert prefix_trie(gathered.limit(0), tmp_dir).count() == 0
