"""Property tests: random rings and random chunkings against plain-Python answers."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ringtally.operators import ring as R
from ringtally.sources import feeds
from tests import brute

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

rings = st.lists(st.tuples(st.integers(LONG_MIN, LONG_MAX), st.sampled_from(["a", "b", "c", "d", "e"])),
                 min_size=1, max_size=30, unique_by=lambda t: t[0])
probes = st.lists(st.one_of(st.integers(LONG_MIN, LONG_MAX), st.sampled_from([LONG_MIN, LONG_MAX, 0, -1, 1])),
                  min_size=1, max_size=40)


@SETTINGS
@given(ring=rings, tokens=probes, rf=st.integers(1, 4))
def test_owner_and_replicas_match_brute_force(spark, ring, tokens, rf):
    rdf = spark.createDataFrame(ring, "ring_token bigint, host string")
    ordered = sorted(ring)
    for t, _ in ordered:
        tokens = tokens + [t, t - 1 if t > LONG_MIN else t, t + 1 if t < LONG_MAX else t]
    probe = spark.createDataFrame([(t,) for t in set(tokens)], "token bigint")
    owned = {r.token: (r.range_id, r.host) for r in R.token_owner_join(probe, rdf).collect()}
    for t in set(tokens):
        rid = brute.owner_index(ordered, t)
        assert owned[t] == (rid, ordered[rid][1])
    reps = {}
    for r in R.range_replicas(rdf, rf).collect():
        reps.setdefault(r.range_id, {})[r.replica_rank] = r.replica
    for rid in range(len(ordered)):
        assert [reps[rid][k] for k in sorted(reps[rid])] == brute.replicas(ordered, rid, rf)


pieces = st.lists(st.one_of(st.sampled_from(["\n", "\r", "\r\n", "", "k\tv", "é", "日本", "# hb 1"]),
                            st.text(alphabet="ab \t", max_size=5)), max_size=25)


def _expected(data: bytes):
    parts = re.split("\r\n|\r|\n", data.decode("utf-8", "replace"))
    if parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(texts=st.lists(st.tuples(pieces, st.lists(st.integers(0, 200), max_size=6),
                                st.booleans()), min_size=1, max_size=6),
       block_size=st.sampled_from([1, 2, 3, 4096]))
def test_lines_match_whole_stream_decode(spark, texts, block_size):
    rows, want, next_id = [], {}, 0
    for conn, (parts, cuts, bad_byte) in enumerate(texts):
        data = "".join(parts).encode("utf-8")
        if bad_byte:
            data = data + b"\xff" + data[:3]
        if not data:
            data = b"x"
        points = sorted({c % (len(data) + 1) for c in cuts} - {0, len(data)})
        chunks = [data[a:b] for a, b in zip([0] + points, points + [len(data)])]
        for seq, chunk in enumerate(chunks):
            rows.append((next_id, "f", conn, seq, None, bytearray(chunk)))
            next_id += 1
        want[conn] = _expected(data)
    df = spark.createDataFrame(rows, "chunk_id bigint, feed string, connection int, seq int, "
                                     "received_at timestamp, payload binary")
    got = {}
    for r in feeds.feed_lines(df, block_size).orderBy("connection", "line_no").collect():
        got.setdefault(r.connection, []).append(r.line)
    assert {c: v for c, v in got.items()} == {c: v for c, v in want.items() if v}


batches = st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "", "01", "1", "bad"]), st.integers(1, 5)),
                            max_size=6), min_size=1, max_size=4)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(plan=batches, replays=st.lists(st.integers(1, 3), min_size=4, max_size=4))
def test_snapshot_store_is_exact_under_replays(spark, plan, replays):
    from collections import Counter

    from ringtally.session import new_run_dir
    from ringtally.streaming.store import SnapshotStore

    store = SnapshotStore(spark, new_run_dir(spark, "replays"))
    store.seed(spark.createDataFrame([("a", "10", None), ("bad", "x", None)],
                                     "counter_key string, counter_total string, written_at timestamp"))
    want = Counter({"a": 10})
    for batch_id, rows in enumerate(plan):
        deltas = Counter()
        for key, n in rows:
            deltas[key] += n
        df = spark.createDataFrame(list(deltas.items()) or [], "key string, delta bigint")
        for _ in range(replays[batch_id]):
            store.apply_batch(df, batch_id)
        for key, n in deltas.items():
            if key != "bad":
                want[key] += n
    assert {r.key: r.total for r in store.snapshot().collect()} == dict(want)
