"""Ring ranges, owners and replicas: small hand-made rings and brute force on real tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringtally.functions.murmur import key_token
from ringtally.operators import ring as R
from ringtally.plans import ring_reports as G
from tests import brute

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

TINY = [(-100, "10.0.0.1"), (-50, "10.0.0.2"), (0, "10.0.0.2"), (50, "10.0.0.3"), (100, "10.0.0.4")]


def ring_df(spark, rows):
    return spark.createDataFrame(rows, "ring_token bigint, host string")


def owners(spark, rows, tokens, coverage="full"):
    probe = spark.createDataFrame([(t,) for t in tokens], "token bigint")
    got = R.token_owner_join(probe, ring_df(spark, rows), coverage=coverage).collect()
    return {r.token: r.host for r in got}


def test_tiny_ring_ranges(spark):
    got = {r.range_id: (r.range_start, r.range_end, r.wraps, r.host)
           for r in R.ring_ranges(ring_df(spark, TINY)).collect()}
    assert got == {
        0: (100, -100, True, "10.0.0.1"), 1: (-100, -50, False, "10.0.0.2"),
        2: (-50, 0, False, "10.0.0.2"), 3: (0, 50, False, "10.0.0.3"), 4: (50, 100, False, "10.0.0.4")}


def test_tiny_ring_owners_full_and_interior(spark):
    tokens = [-200, -100, -75, -50, -1, 25, 50, 75, 100, 200, LONG_MIN, LONG_MAX]
    full = owners(spark, TINY, tokens)
    assert full == {-200: "10.0.0.1", -100: "10.0.0.1", -75: "10.0.0.2", -50: "10.0.0.2", -1: "10.0.0.2",
                    25: "10.0.0.3", 50: "10.0.0.3", 75: "10.0.0.4", 100: "10.0.0.4", 200: "10.0.0.1",
                    LONG_MIN: "10.0.0.1", LONG_MAX: "10.0.0.1"}
    interior = owners(spark, TINY, tokens[:10], coverage="interior")
    assert interior == {-200: None, -100: None, -75: "10.0.0.2", -50: None, -1: "10.0.0.2",
                        25: "10.0.0.3", 50: None, 75: None, 100: None, 200: None}


def test_null_token_has_no_owner(spark):
    probe = spark.createDataFrame([(None,), (5,)], "token bigint")
    got = {r.token: r.host for r in R.token_owner_join(probe, ring_df(spark, TINY)).collect()}
    assert got == {None: None, 5: "10.0.0.3"}


def test_one_token_ring_owns_everything(spark):
    assert set(owners(spark, [(7, "10.0.0.9")], [LONG_MIN, 0, 7, 8, LONG_MAX]).values()) == {"10.0.0.9"}


def test_ring_at_the_extremes(spark):
    rows = [(LONG_MIN, "a"), (0, "b"), (LONG_MAX, "c")]
    got = owners(spark, rows, [LONG_MIN, LONG_MIN + 1, -1, 0, 1, LONG_MAX])
    assert got == {LONG_MIN: "a", LONG_MIN + 1: "b", -1: "b", 0: "b", 1: "c", LONG_MAX: "c"}


@pytest.mark.parametrize("rf,expected", [
    (3, {0: ["10.0.0.1", "10.0.0.2", "10.0.0.3"], 1: ["10.0.0.2", "10.0.0.3", "10.0.0.4"],
         2: ["10.0.0.2", "10.0.0.3", "10.0.0.4"], 3: ["10.0.0.3", "10.0.0.4", "10.0.0.1"],
         4: ["10.0.0.4", "10.0.0.1", "10.0.0.2"]}),
    (5, {0: ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4"], 1: ["10.0.0.2", "10.0.0.3", "10.0.0.4", "10.0.0.1"],
         2: ["10.0.0.2", "10.0.0.3", "10.0.0.4", "10.0.0.1"], 3: ["10.0.0.3", "10.0.0.4", "10.0.0.1", "10.0.0.2"],
         4: ["10.0.0.4", "10.0.0.1", "10.0.0.2", "10.0.0.3"]}),
])
def test_tiny_ring_replicas(spark, rf, expected):
    got = {}
    for r in R.range_replicas(ring_df(spark, TINY), rf).orderBy("range_id", "replica_rank").collect():
        got.setdefault(r.range_id, []).append(r.replica)
    assert got == expected


def test_replica_walk_long_runs_of_one_host(spark):
    # One host holds a long run of tokens, so the first look-ahead window is too short.
    rows = [(i, "h1") for i in range(40)] + [(100, "h2"), (200, "h3")]
    got = {}
    for r in R.range_replicas(ring_df(spark, rows), 3).orderBy("range_id", "replica_rank").collect():
        got.setdefault(r.range_id, []).append(r.replica)
    ring = sorted(rows)
    assert got == {i: brute.replicas(ring, i, 3) for i in range(len(ring))}


def test_bad_rings_are_rejected(spark):
    with pytest.raises(ValueError):
        R.ring_shape(ring_df(spark, []))
    with pytest.raises(ValueError):
        R.ring_shape(ring_df(spark, [(1, "a"), (1, "b")]))


def test_host_topic_collision_fails(spark):
    rows = [(1, "10.1.11.1"), (2, "10.11.1.1")]
    with pytest.raises(Exception, match="collision"):
        R.host_topics(ring_df(spark, rows)).collect()


def test_owner_join_broadcasts_the_ring_and_avoids_nested_loops(spark):
    probe = spark.range(100).select(F.col("id").alias("token"))
    plan = R.token_owner_join(probe, ring_df(spark, TINY))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_token_owner_join_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    got = {r.key: (r.token, r.range_id, r.host) for r in G.token_owner_join(spark, small).collect()}
    keys = {r["key"].decode("utf-8") for r in brute.load(small, "topic_records") if r["key"] is not None}
    assert set(got) == keys
    for key in keys:
        tok = brute.token(key)
        rid = brute.owner_index(ring, tok)
        assert got[key] == (tok, rid, ring[rid][1])


def test_token_replica_join_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    got = {}
    for r in G.token_replica_join(spark, small).collect():
        got.setdefault(r.key, {})[r.replica_rank] = r.replica
    for key, ranks in got.items():
        want = brute.replicas(ring, brute.owner_index(ring, brute.token(key)), 3)
        assert [ranks[i] for i in sorted(ranks)] == want


def test_host_and_replica_load_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    msgs = brute.messages(small, {"keyed_in"})
    owned, replicated = Counter(), Counter()
    for m in msgs:
        rid = brute.owner_index(ring, brute.token(m["key"].decode()))
        owned[ring[rid][1]] += 1
        for h in brute.replicas(ring, rid, 3):
            replicated[h] += 1
    load = {r.host: r.messages for r in G.host_load(spark, small).collect()}
    assert load == {h: owned.get(h, 0) for _, h in ring}
    rep = {r.host: r.messages for r in G.replica_load(spark, small).collect()}
    assert rep == {h: replicated.get(h, 0) for _, h in ring}
    assert sum(rep.values()) == 3 * len(msgs)


def test_range_skew_and_shares(spark, small):
    rows = G.range_skew(spark, small).collect()
    assert len(rows) == len(brute.ring_of(small))
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    shares = G.ring_ownership_share(spark, small).collect()
    assert abs(sum(r.owned_share for r in shares) - 1.0) < 1e-9
    assert abs(sum(r.replica_share for r in shares) - 3.0) < 1e-9


def test_split_routable_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    tokens = [t for t, _ in ring]
    got = {(r.topic, r.partition, r.offset): r.host for r in G.split_routable(spark, small).collect()}
    msgs = brute.messages(small, {"keyed_in"})
    assert len(got) == len(msgs)
    for m in msgs:
        t = brute.token(m["key"].decode())
        want = None
        for i in range(len(tokens) - 2):
            if tokens[i] < t < tokens[i + 1]:
                want = ring[i + 1][1]
        assert got[(m["topic"], m["partition"], m["offset"])] == want


def test_routing_audit_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    topics = {brute.host_topic(h) for _, h in ring} | {"None"}
    per = {}
    for m in brute.messages(small, topics):
        owner_topic = brute.host_topic(ring[brute.owner_index(ring, brute.token(m["key"].decode()))][1])
        c = per.setdefault(m["topic"], [0, 0, 0])
        c[0] += 1
        if m["topic"] != owner_topic:
            c[1] += 1
            c[2] += m["topic"] == "None"
    got = {r.topic: [r.messages, r.misplaced, r.unowned_here] for r in G.routing_audit(spark, small).collect()}
    assert got == per


def test_host_key_footprint_against_brute_force(spark, small):
    ring = brute.ring_of(small)
    keys = {r["counter_key"] for r in brute.load(small, "counter_store")}
    keys |= {m["key"].decode() for m in brute.messages(small, {"keyed_in"})}
    owned, rep = Counter(), Counter()
    for k in keys:
        rid = brute.owner_index(ring, brute.token(k))
        owned[ring[rid][1]] += 1
        for h in brute.replicas(ring, rid, 3):
            rep[h] += 1
    got = {r.host: (r.owned_keys, r.replica_keys) for r in G.host_key_footprint(spark, small).collect()}
    assert got == {h: (owned.get(h, 0), rep.get(h, 0)) for _, h in ring}


def test_key_token_column_keeps_nulls_and_long_keys(spark):
    rows = [("0",), (None,), ("x" * 205,), ("",)]
    df = spark.createDataFrame(rows, "key string").select("key", key_token("key").alias("token"))
    got = {r.key: r.token for r in df.collect()}
    assert got[None] is None
    assert got["0"] == 3083240331115144064
    assert got["x" * 205] == brute.token("x" * 205)
    assert got[""] == brute.token("")


def test_large_ring_path_without_broadcast(spark, monkeypatch):
    # A bound of one token forces the shuffled join used for very large rings.
    probe_tokens = [-200, -100, -75, -50, -1, 25, 50, 75, 100, 200, LONG_MIN, LONG_MAX]
    expected = owners(spark, TINY, probe_tokens)
    reps = {(r.range_id, r.replica_rank): r.replica for r in R.range_replicas(ring_df(spark, TINY), 3).collect()}
    monkeypatch.setattr(R, "BROADCAST_RING_LIMIT", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        probe = spark.createDataFrame([(t,) for t in probe_tokens], "token bigint")
        joined = R.token_owner_join(probe, ring_df(spark, TINY))
        assert "BroadcastHashJoin" not in plan_text(joined)
        assert {r.token: r.host for r in joined.collect()} == expected
        got = {(r.range_id, r.replica_rank): r.replica for r in R.range_replicas(ring_df(spark, TINY), 3).collect()}
        assert got == reps
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
