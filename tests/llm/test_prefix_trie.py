"""Shared openings against a plain version.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from tallyho.llm import prefix_trie


def plain(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for path, convs in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        out.add((
            min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            most = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert prefix_trie.two_fattest(low, high) == most


def test_paths_are_found_whatever_the_order():
    rng = random.Random(4)
    paths = {b"".join(bytes([rng.randrange(2)]) * 16 for _ in range(rng.randrange(40))) for _ in range(300)}
    paths |= {p[: rng.randrange(len(p) // 16 + 1) * 16] for p in paths}
    trie, order = prefix_trie.ZFastTrie(), sorted(paths, key=lambda _: rng.random())
    nodes = {path: trie.insert(path) for path in order}
    assert all(nodes[p].path == p and trie.exit_node(p) is nodes[p] and trie.insert(p) is nodes[p] for p in order)


@pytest.mark.parametrize("partitions", [1, 7])
def test_openings_equal_a_plain_version(spark, partitions):
    """With a shared first turn, many equal conversations, long ones and some without turns."""
    rng = random.Random(partitions)
    said = [(role, text) for role in ("user", "") for text in ("", "hello there", "a  b\tc")]
    conversations = {i: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(150)}
    conversations |= {i: [said[1], *rng.choices(said[:3], k=rng.randrange(5))] for i in range(150, 300)}
    conversations |= {i: [said[1]] * 3 for i in range(1000, 1600)}
    conversations |= {2000: [said[2]] * 500, 2001: [said[2]] * 400 + [said[0]]}
    rows = [(c, None if n == 0 else n, role or None, text or None, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = [tuple(row) for row in prefix_trie.prefix_tree(turns, ids).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found)) and set(found) == plain(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_tree(turns).count() == 0
