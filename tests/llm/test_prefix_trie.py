"""The trie of conversation prefixes against sets of tuples."""

import random
from collections import defaultdict
from hashlib import blake2b, sha256

import pytest

from ringtally.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth long"


def brute_force(conversations):
    """{(conv_id, depth): the other columns} from every prefix of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    below = defaultdict(lambda: [0, 0])
    for p, m in members.items():
        for d in range(len(p) + 1):
            below[p[:d]][0] += not children[p]
            below[p[:d]][1] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    ids = lambda p: ",".join(str(c) for c in sorted(c for c in members[p] if len(conversations[c]) == len(p)))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], *below[p], sha256(ids(p).encode()).hexdigest())
                  for p, m in members.items())


def rows(conversations):
    return [(c, i, role, text, "x", 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("held", [200_000, 40])
def test_nodes_against_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", held)
    rng = random.Random(held)
    made = lambda n, kinds: [(rng.choice(["user", "assistant"][:kinds]), rng.choice(["", "a", "é", "bb b"][:kinds + 1])) for _ in range(n)]
    conversations = {i - 20: made(rng.randint(0, 6), rng.choice([1, 2])) for i in range(150)}
    conversations |= {i: conversations[rng.randint(-20, 100)] for i in range(200, 260)}
    conversations |= {i: conversations[rng.randint(-20, 100)] + made(40, 2) for i in range(300, 310)}
    conversations |= {400: conversations[300][:33], 401: conversations[300] + made(70, 2)}
    turns = spark.createDataFrame(rows(conversations), SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_nodes(spark, turns, ids)
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[1])) == brute_force(conversations)


def test_odd_turns(spark):
    """Null numbers come first, null texts are empty, repeated rows are turns, and ties have one order."""
    given = [(1, 1, "u", "b"), (1, None, "u", None), (2, 0, "u", ""), (2, 1, "u", "b"), (None, 0, "u", "z"),
             (3, 0, "u", "c"), (3, 0, "u", "c"), (4, 0, "u", "d"), (4, 0, "u", "e"), (5, 0, "u", "e"), (5, 0, "u", "d")]
    got = prefix_trie.prefix_nodes(spark, spark.createDataFrame([(*g, "x", 1) for g in given], SCHEMA)).collect()
    ends = {r.conv_id: (r.depth, r.n_convs) for r in sorted(got, key=lambda r: r.depth)}
    assert ends == {1: (2, 2), 3: (2, 1), 4: (2, 2)}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_nodes(spark, none).count() == 0
    alone = prefix_trie.prefix_nodes(spark, none, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]


def test_lookups_grow_with_the_logarithm_of_the_length():
    chain = [prefix_trie.ROOT]
    for i in range(10_000):
        chain.append(blake2b(chain[-1] + bytes([i % 7]), digest_size=16).digest())
    trie, looked = prefix_trie.ZFastTrie(), []
    for end in (10_000, 7_000, 3, 9_999, 5_000):
        trie.insert(end, chain[:end + 1], list(range(end + 1)), 1, 0)
    trie.handles = type("Counted", (dict,), {"get": lambda self, key: looked.append(1) or dict.get(self, key)})(trie.handles)
    for end in range(0, 10_001, 97):
        node, depth = trie.exit_node(chain[:end + 1])
        assert depth == end and node.top < end <= node.end or end == 0
    assert len(looked) <= 104 * 15
