"""Approximate reports checked against exact counts for their stated bounds."""

import datetime as dt
import math
from collections import Counter

import pytest

from ringtally.plans import approx_reports as A
from ringtally.sources.tables import TOPIC_RECORDS, stream_folder
from ringtally.streaming.span_summaries import SUMMARY_SCHEMA, save_summaries, span_report
from tests import brute


def test_distinct_keys_within_bounds(spark, small):
    exact = {}
    for m in brute.messages(small, None, keyed=False):
        keys = exact.setdefault((m["topic"], None), set())
        if m["key"] is not None:
            keys.add(m["key"])
    firsts = {}
    for r in brute.load(small, "topic_records"):
        if r["topic"] == "keyed_in" and r["key"] is not None:
            ident = (r["partition"], r["offset"])
            firsts[ident] = min(firsts.get(ident, (r["landed_at"], r["key"])), (r["landed_at"], r["key"]))
    for landed, key in firsts.values():
        micros = int(landed.timestamp() * 1_000_000)
        start = micros - micros % 30_000_000
        exact.setdefault(("keyed_in", start), set()).add(key)
    got = {}
    for r in A.approx_distinct_keys(spark, small).collect():
        b = None if r.batch_start is None else int(r.batch_start.replace(
            tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000)
        got[(r.topic, b)] = r.approx_keys
    assert set(got) == set(exact)
    for group, est in got.items():
        true = len(exact[group])
        assert (est == true) if true < 100 else abs(est - true) <= 0.05 * true


def test_heavy_hitters_bounds(spark, small):
    ring = brute.ring_of(small)
    topics = {"keyed_in"} | {brute.host_topic(h) for _, h in ring}
    counts = Counter(m["key"].decode() for m in brute.messages(small, topics))
    n = sum(counts.values())
    got = {r.key: r.approx_messages for r in A.approx_heavy_hitters(spark, small).collect()}
    for key, c in counts.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.004 * n
        assert abs(est - counts[key]) <= 0.001 * n


def _rank_ok(values, q, answer, slack):
    values = sorted(values)
    positions = [i + 1 for i, v in enumerate(values) if v == answer]
    return positions and any(abs(p - q * len(values)) <= slack * len(values) + 1 for p in positions)


def test_key_count_quantiles(spark, small):
    counts = list(Counter(m["key"] for m in brute.messages(small, {"keyed_in"})).values())
    for r in A.approx_key_count_quantiles(spark, small).collect():
        assert _rank_ok(counts, r.q, r.approx_count, 0.01)


def test_latency_quantiles(spark, small):
    delays = {}
    for m in brute.messages(small, None, keyed=False):
        if m["timestamp"] is not None:
            d = (m["landed_at"] - m["timestamp"])
            delays.setdefault(m["topic"], []).append(math.floor(d.total_seconds() * 1000 + 1e-9)
                                                      if d.microseconds % 1000 == 0 else
                                                      (d.days * 86400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000)
    for r in A.approx_latency_quantiles(spark, small).collect():
        assert _rank_ok(delays[r.topic], r.q, r.approx_ms, 0.01)


def _spans(messages):
    """Per topic and day: (keys, delays) of the day, and of all days up to it."""
    days = {}
    for m in messages:
        keys, delays = days.setdefault((m["topic"], m["landed_at"].date()), (set(), []))
        if m["key"] is not None:
            keys.add(bytes(m["key"]))
        if m["timestamp"] is not None:
            delays.append((m["landed_at"] - m["timestamp"]) // dt.timedelta(milliseconds=1))
    return {(topic, day): (days[topic, day], (
        set().union(*(k for (t, d), (k, _) in days.items() if t == topic and d <= day)),
        [x for (t, d), (_, v) in days.items() if t == topic and d <= day for x in v])) for topic, day in days}


def _check_spans(rows, messages):
    expected = _spans(messages)
    assert sorted((r[0], r[1]) for r in rows) == sorted(expected)
    for topic, day, keys_day, keys_to_date, p95_day, p95_to_date in rows:
        for (keys, delays), n, p95 in zip(expected[topic, day], (keys_day, keys_to_date), (p95_day, p95_to_date), strict=True):
            assert n == len(keys) if len(keys) < 100 else abs(n - len(keys)) <= 0.05 * len(keys)
            assert _rank_ok(delays, 0.95, p95, 0.01) if delays else p95 is None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_spans_from_saved_summaries(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    _check_spans(A.span_report_from_summaries(spark, tables).collect(), brute.messages(tables, None, keyed=False))


def test_summaries_of_several_batches_and_a_restart(spark, tmp_path):
    """Copies that land in a later batch count once; an empty key is a key; a topic may lack keys or times."""
    at = dt.datetime(2026, 3, 2, 23, 59)
    rows = []
    for i in range(3000):
        landed = at + dt.timedelta(seconds=i % 4 * 43_200)
        rows.append((("a", "b", "untimed", "keyless")[i % 8 // 2], 0, i, None if i % 8 // 2 == 2 else landed - dt.timedelta(milliseconds=i * i % 7919),
                     landed, None if i % 8 // 2 == 3 else (b"", b"k%d" % (i // 9))[i % 9 > 0], None, None))
    names = ["topic", "partition", "offset", "timestamp", "landed_at", "key", "value", "headers"]
    for part in (rows[:1000], rows[500:2000], rows[1900:]):
        frame = spark.createDataFrame(part, "topic string, partition int, offset long, timestamp timestamp, landed_at timestamp, "
                                            "key binary, value binary, headers array<struct<key string, value binary>>")
        frame.select(*TOPIC_RECORDS.names).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        saved = save_summaries(stream_folder(spark, f"{tmp_path}/in", TOPIC_RECORDS, 1), f"{tmp_path}/out")
    report = span_report(spark.read.schema(SUMMARY_SCHEMA).parquet(saved))
    _check_spans(report.collect(), [dict(zip(names, r, strict=True)) for r in rows])
