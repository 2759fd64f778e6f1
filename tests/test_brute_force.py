"""Jobs without a SQL statement, checked against plain-Python versions on the small tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from ringtally.plans import common
from ringtally.plans import feed_reports as FR
from ringtally.plans import ring_reports as G
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.plans import topic_reports as T
from ringtally.sources.tables import TOPIC_RECORDS
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.001", "odd"])
def small(request, data_root):
    return os.path.join(data_root, request.param)


def test_counter_store_quality(spark, small):
    want = defaultdict(list)
    for r in brute.load(small, "counter_store"):
        t = r["counter_total"]
        if t is None:
            reason = "null"
        elif t == "":
            reason = "empty"
        elif t != t.strip() and re.fullmatch(r"-?[0-9]{1,19}", t.strip()) and \
                -(2 ** 63) <= int(t.strip()) < 2 ** 63:
            reason = "spaces"
        elif not re.fullmatch(r"-?[0-9]+", t):
            reason = "not_integer"
        elif not (re.fullmatch(r"-?[0-9]{1,19}", t) and -(2 ** 63) <= int(t) < 2 ** 63):
            reason = "overflow"
        else:
            reason = "valid"
        want[reason].append(r["counter_key"])
    got = {r.reason: (r.rows, r.sample_key) for r in S.counter_store_quality(spark, small).collect()}
    assert got == {k: (len(v), min(v, key=lambda s: s.encode())) for k, v in want.items()}


def test_key_token_job(spark, small):
    keys = {r["key"].decode() for r in brute.load(small, "topic_records") if r["key"] is not None}
    got = {r.key: r.token for r in G.key_token(spark, small).collect()}
    assert got == {k: brute.token(k) for k in keys}


def test_ring_ownership_share(spark, small):
    ring = brute.ring_of(small)
    n = len(ring)
    owned, rep, tokens = Counter(), Counter(), Counter()
    for i, (tok, host) in enumerate(ring):
        prev = ring[i - 1][0]
        width = tok - prev if i > 0 else 2 ** 64 - (ring[-1][0] - ring[0][0])
        if n == 1:
            width = 2 ** 64
        owned[host] += width
        tokens[host] += 1
        for h in brute.replicas(ring, i, 3):
            rep[h] += width
    got = {r.host: r for r in G.ring_ownership_share(spark, small).collect()}
    assert set(got) == set(tokens)
    for h, r in got.items():
        assert r.tokens == tokens[h]
        assert abs(r.owned_share - owned[h] / 2 ** 64) < 1e-12
        assert abs(r.replica_share - rep[h] / 2 ** 64) < 1e-12


def test_range_skew(spark, small):
    ring = brute.ring_of(small)
    per = Counter()
    msgs = brute.messages(small, {"keyed_in"})
    for m in msgs:
        per[brute.owner_index(ring, brute.token(m["key"].decode()))] += 1
    got = {r.range_id: r for r in G.range_skew(spark, small).collect()}
    assert set(got) == set(range(len(ring)))
    for rid, r in got.items():
        assert (r.host, r.messages) == (ring[rid][1], per[rid])
        assert abs(r.ratio - per[rid] / (len(msgs) / len(ring))) < 1e-9


def _brute_lines(small):
    chunks = {r["chunk_id"]: r for r in brute.load(small, "feed_chunks")}
    conns = defaultdict(list)
    for r in chunks.values():
        conns[(r["feed"], r["connection"])].append(r)
    out = []
    for (feed, conn), rows in conns.items():
        data = b"".join(r["payload"] for r in sorted(rows, key=lambda r: r["seq"]))
        parts = re.split("\r\n|\r|\n", data.decode("utf-8", "replace"))
        ended = parts[-1] == ""
        if ended:
            parts.pop()
        for i, line in enumerate(parts):
            out.append((feed, conn, line, i == len(parts) - 1 and not ended))
    return out, conns


def test_feed_line_stats(spark, small):
    lines, conns = _brute_lines(small)
    want = {}
    for feed in {f for f, _ in conns}:
        mine = [x for x in lines if x[0] == feed]
        want[feed] = (sum(1 for f, _ in conns if f == feed), len(mine),
                      sum(1 for x in mine if x[2] == ""), sum(1 for x in mine if x[2].startswith("# hb ")),
                      sum(1 for x in mine if "�" in x[2]), sum(1 for x in mine if x[3]),
                      max((len(x[2]) for x in mine), default=0))
    got = {r.feed: (r.connections, r.lines, r.empty_lines, r.heartbeats, r.damaged, r.unterminated,
                    r.max_line_chars) for r in FR.feed_line_stats(spark, small).collect()}
    assert got == want


def test_feed_key_counts(spark, small):
    lines, _ = _brute_lines(small)
    per_key, feeds_of = Counter(), defaultdict(set)
    for feed, _conn, line, _open in lines:
        if "\t" in line:
            key = line.split("\t", 1)[0]
            per_key[key] += 1
            feeds_of[key].add(feed)
    got = {r.key: (r.lines, r.feeds) for r in FR.feed_key_counts(spark, small).collect()}
    assert got == {k: (n, len(feeds_of[k])) for k, n in per_key.items()}


def _brute_watermark(small, delay=dt.timedelta(minutes=10)):
    firsts = {}
    for r in brute.load(small, "topic_records"):
        if r["topic"] != "keyed_in" or r["key"] is None or r["timestamp"] is None:
            continue
        ident = (r["partition"], r["offset"])
        row = (r["landed_at"], r["key"].decode(), r["timestamp"])
        firsts[ident] = min(firsts.get(ident, row), row)
    batches = defaultdict(list)
    for ident, (landed, key, ts) in firsts.items():
        micros = int(landed.timestamp() * 1_000_000)
        batches[micros - micros % 30_000_000].append((ident, key, ts))
    kept, late, newest = Counter(), set(), None
    for b in sorted(batches):
        mark = newest - delay if newest is not None else None
        for ident, key, ts in batches[b]:
            if mark is not None and ts < mark:
                late.add(ident)
            else:
                micros = int(ts.timestamp() * 1_000_000)
                kept[(micros - micros % 60_000_000, key)] += 1
        top = max(ts for _, _, ts in batches[b])
        newest = top if newest is None else max(newest, top)
    return kept, late


def test_watermark_views(spark, small):
    kept, late = _brute_watermark(small)
    got = {}
    for r in J.watermarked_window_counts(spark, small).collect():
        micros = int(r.window_start.replace(tzinfo=UTC).timestamp() * 1_000_000)
        got[(micros, r.key)] = r.messages
    assert got == dict(kept)
    side = {(r.partition, r.offset) for r in J.late_record_side_output(spark, small).collect()}
    assert side == late


def test_sliding_windows_over_more_tasks(spark, tmp_path, monkeypatch, capsys):
    """Keys that come back within a window count once in it; tasks grow in number with the rows."""
    made = [("a", 0), ("a", 2), ("a", 2), ("a", 7), ("b", 2), ("b", 6), ("b", 30), (None, 2), (None, 3), ("c", 4), ("c", 5), ("c", 9)]
    at = lambda minute: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)
    rows = [("t", 0, i, at(m), at(m), k and bytearray(k.encode()), None, None) for i, (k, m) in enumerate(made)]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{tmp_path}/topic_records.parquet")
    monkeypatch.setattr(common, "ROWS_PER_TASK", 1)
    windows = T.sliding_window_topic_counts(spark, str(tmp_path))
    want = {}
    for start in range(-4, 31):
        held = [k for k, m in made if start <= m < start + 5]
        if held:
            want[at(start)] = (len(held), len(set(held) - {None}))
    assert {r.window_start: (r.messages, r.distinct_keys) for r in windows.collect()} == want
    windows.explain()
    assert f", {len(made)}), REPARTITION_BY_NUM" in capsys.readouterr().out
