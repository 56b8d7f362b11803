"""The trie of conversations against a brute-force one.  All turns are made up for the tests."""

import hashlib
from collections import defaultdict

from pricepulse.llm import prefix_trie

TURNS = [
    (1, 1, "user", "hello there"), (1, 2, "assistant", "hi"), (1, 3, "user", "bye now friend"),
    (2, 2, "assistant", "hi"), (2, 1, "user", "hello there"),
    (3, 1, "user", "hello there"), (3, 2, "assistant", "hi"), (3, 3, "user", "bye now friend"),
    (4, 1, "user", "hello there"), (4, 2, "assistant", "other words here"),
    (5, None, "system", None), (5, 1, "user", "hello there"), (6, 1, None, ""), (7, 1, "user", ""),
    (8, 1, "a", "bc"), (9, 1, "ab", "c"), (10, 1, "user", "long " * 5000), (-3, 1, "user", "long " * 5000),
    (11, 1, "user", "twice"), (11, 1, "user", "twice"), (None, 1, "user", "no conversation"),
    *((i, 1, "user", "copied  text") for i in range(1000, 4000)),
]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, code string"


def brute_force(conversations: dict) -> set:
    """``conversations`` has each one's turns (role, text) in order."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        ends[tuple(turns)].add(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        parts = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             *below(node), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, convs in members.items()}


def test_nodes_match_brute_force(spark):
    conversations = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0)):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    table = spark.createDataFrame([(*t, "d", "c") for t in TURNS], SCHEMA).repartition(3)
    got = prefix_trie.prefix_trie(table).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_conversations_without_turns_belong_to_the_root(spark):
    coded = prefix_trie.coded_turns(spark.createDataFrame(TURNS[:5], "conv_id long, turn long, role string, text string"))
    members = spark.createDataFrame([(1,), (2,), (0,), (None,)], "conv_id long")
    root = [r for r in prefix_trie.trie_nodes(coded, members).collect() if r["depth"] == 0]
    assert [(r["conv_id"], r["n_convs"], r["ends_sha256"]) for r in root] == [(0, 3, hashlib.sha256(b"0").hexdigest())]


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
