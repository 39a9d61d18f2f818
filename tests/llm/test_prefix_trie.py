"""The conversation trie against one built in plain Python, over made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from tripmart.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _rows():
    """Made-up turns from a small choice of texts, so that openings agree; one conversation is long."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "größer", None]), "clash") for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(100 + c, t, "user", f"step {t}" if t < 45 else f"end {c}", None) for c in range(3) for t in range(50 + c)]
    rows += [(7, None, "user", "before all others", None), rows[0], rows[0], (5, 2, "user", "same turn", None), (None, 1, "user", "lost", None)]
    rng.shuffle(rows)
    return rows


def _expected(rows, ids):
    members, ends = {}, {}
    talks = {c: [] for c in {r[0] for r in rows} | ids if c is not None}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    for c, turns in talks.items():
        way = tuple(t[2:] for t in sorted(turns))
        for d in range(len(way) + 1):
            members.setdefault(way[:d], []).append(c)
        ends.setdefault(way, []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest() if node in ends else None
        found.append((min(convs), len(node), parent, len(convs), children, leaves, saved, digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("band", [2, 3, 16, 64])
def test_trie_equals_plain_version(spark, band):
    rows = _rows()
    ids = spark.createDataFrame([(3,), (500,), (None,)], "conv_id long")
    paths = trie.prefix_paths(trie.ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3)), ids)
    nodes = trie.prefix_trie(paths, band).join(trie.end_digests(paths), trie.NODE, "left").drop(*trie.NODE)
    assert sorted(map(tuple, nodes.collect()), key=str) == _expected(rows, {3, 500})


def test_no_conversations(spark):
    paths = trie.prefix_paths(trie.ordered_turns(spark.createDataFrame([], SCHEMA)))
    assert trie.prefix_trie(paths).collect() == [] and trie.end_digests(paths).collect() == []
