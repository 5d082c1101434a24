"""The conversation trie against a plain one of Python dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from campusflow.llm import conversation_trie


def plain(conversations):
    """(depth, members) of each node, with all that the trie says about it."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    result = set()
    for node, convs in members.items():
        below = [q for q in members if q[:len(node)] == node]
        leaves = [q for q in below if not any(r[:-1] == q and r for r in members)]
        result.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(bool(q) and q[:-1] == node for q in members), len(leaves),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return result


def check(spark, conversations):
    rows = [(c, k if k else None, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as node", "2 as depth")
    trie = conversation_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    digests = {r.node: r.ends_sha256 for r in conversation_trie.end_digests(trie.ends).collect()}
    found = [(*r[1:], digests.get(r.node, hashlib.sha256().hexdigest())) for r in trie.nodes.collect()]
    expected = plain({c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()})
    assert len(found) == len(expected)
    assert set(found) == expected


def test_trie_is_that_of_plain_dictionaries(spark):
    rng = random.Random(4)
    # Made-up chat turns.
    turns = [("user", "hi"), ("bot", "hello é"), ("user", None), (None, "hi"), ("user", "x" * 5000), ("", "")]
    conversations = {k: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 3, 6]))) for k in range(-3, 60)}
    conversations |= {k: (turns[0], turns[1]) for k in range(10000, 10100)}
    conversations[7] = tuple(rng.choices(turns, k=200))
    check(spark, conversations)


def test_many_ends_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE", 3)
    check(spark, {k: (("user", "hi"),) for k in range(50)} | {k: () for k in range(50, 60)})


def test_no_conversations(spark):
    check(spark, {})
