"""Reports for running the jobs against brute force, and inputs with nothing to count."""

import datetime as dt
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ringtally.operators import ring as R
from ringtally.plans import consumer_reports as C
from ringtally.plans import feed_reports as FR
from ringtally.plans import operations_reports as O
from ringtally.plans import ring_reports as G
from ringtally.plans import stream_jobs as J
from ringtally.sources.tables import read_table
from tests import brute


def sent_keys(small, topics):
    return Counter(m["key"].decode() for m in brute.messages(small, topics))


def test_ring_change_impact_against_brute_force(spark, small):
    sent = sent_keys(small, {"keyed_in"})
    rings = [sorted((r["ring_token"], r["host"]) for r in brute.load(small, name)) for name in ("ring_tokens", "ring_tokens_after")]
    expected = {}
    for key in {*sent, *(r["counter_key"] for r in brute.load(small, "counter_store"))}:
        places = [brute.owner_index(ring, brute.token(key)) for ring in rings]
        old, new = (ring[i][1] for ring, i in zip(rings, places, strict=True))
        before, after = (set(brute.replicas(ring, i, 3)) for ring, i in zip(rings, places, strict=True))
        if old != new or before != after:
            expected[key] = (sent[key], old, new, sorted(after - before), sorted(before - after))
    assert {r.key: tuple(r)[1:] for r in O.ring_change_impact(spark, small).collect()} == expected


def test_quarantine_report_against_brute_force(spark, small):
    hosts = {brute.host_topic(r["host"]) for r in brute.load(small, "ring_tokens")}
    plain, routed = sent_keys(small, {"keyed_in"}), sent_keys(small, hosts)
    lines = {r.key: r[1] for r in FR.feed_key_counts(spark, small).collect()}
    valid = lambda t: t is not None and re.fullmatch("-?[0-9]{1,19}", t) and -2**63 <= int(t) < 2**63
    expected = {r["counter_key"]: (r["counter_total"], plain[r["counter_key"]], routed[r["counter_key"]], lines.get(r["counter_key"], 0))
                for r in brute.load(small, "counter_store") if not valid(r["counter_total"])}
    assert expected and {r.key: tuple(r)[1:] for r in O.quarantine_report(spark, small).collect()} == expected


def test_consumer_throughput_against_brute_force(spark, small):
    hosts = {brute.host_topic(r["host"]) for r in brute.load(small, "ring_tokens")}
    landed = {"plain": brute.messages(small, {"keyed_in"}), "routed": brute.messages(small, hosts)}
    tasks = defaultdict(dict)
    for r in {r["log_id"]: r for r in brute.load(small, "consumer_log")}.values():
        if r["batch_time"] is not None:
            own = tasks[(r["run_id"], r["consumer"], r["batch_time"])]
            m = re.fullmatch("merge records ([0-9]+)", r["line"].strip())
            if m and r["task"] is not None:
                own[r["task"]] = max(own.get(r["task"], 0), int(m[1]))
    got = O.consumer_throughput_vs_topic(spark, small).withColumn("at", F.unix_micros("batch_time")).collect()
    assert len(got) == len(tasks)
    micros = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6 + t.microsecond
    by_batch = {(run, consumer, micros(at)): own for (run, consumer, at), own in tasks.items()}
    for r in got:
        own = by_batch[(r.run_id, r.consumer, r.at)]
        keys = [m["key"] for m in landed[r.consumer] if r.at <= micros(m["landed_at"]) < r.at + 30 * 10**6]
        assert (r.processed, r.landed_messages, r.landed_keys) == (sum(own.values()) if own else None, len(keys), len(set(keys)))


def test_stage_times_cover_every_handled_message(spark, small):
    rows = J.running_job_stage_times(spark, small).collect()
    held = sum(r.plain_messages for r in O.quarantine_report(spark, small).collect())
    for stage in ("merge", "write"):
        assert sum(r.messages for r in rows if r.stage == stage) == len(brute.messages(small, {"keyed_in"})) - held
    assert all(r.records > 0 and r.elapsed_ms >= 0 for r in rows)


def test_nothing_to_share_out(spark, small, tmp_path):
    read_table(spark, small, "topic_records").where("topic <> 'keyed_in'").write.parquet(f"{tmp_path}/topic_records.parquet")
    read_table(spark, small, "ring_tokens").write.parquet(f"{tmp_path}/ring_tokens.parquet")
    assert {r.share for r in G.host_load(spark, str(tmp_path)).collect()} == {0.0}
    assert {(r.share, r.ratio) for r in G.range_skew(spark, str(tmp_path)).collect()} == {(0.0, 0.0)}
    log = read_table(spark, small, "consumer_log")
    at = dt.datetime(2026, 3, 2)
    idle = spark.createDataFrame([(-1, "idle", "routed", "h", at, 0, at, "merge records 0")], log.schema)
    log.union(idle).write.parquet(f"{tmp_path}/consumer_log.parquet")
    shares = {r.run_id: r.share for r in C.consumer_task_skew(spark, str(tmp_path)).collect()}
    assert shares["idle"] is None and len(shares) > 1


def test_owner_search_on_a_ring_across_all_tokens(spark):
    ring = spark.createDataFrame([(-2**63, "a"), (-2**63 + 1, "b"), (2**63 - 2, "c"), (2**63 - 1, "d")], "ring_token long, host string")
    tokens = spark.createDataFrame([(0,), (2**63 - 1,), (-2**63,)], "token long")
    got = {r.token: r.host for r in R.token_owner_join(tokens, ring, coverage="interior").collect()}
    assert got == {0: "c", 2**63 - 1: None, -2**63: None}


def test_lines_behind_a_missing_chunk_are_kept(spark, small, tmp_path):
    chunks = read_table(spark, small, "feed_chunks")
    feed, connection = chunks.groupBy("feed", "connection").agg(F.max("seq").alias("n")).orderBy(F.desc("n"), "feed").first()[:2]
    lost = (F.col("feed") == feed) & (F.col("connection") == connection) & (F.col("seq") == 1)
    chunks.where(~lost).write.parquet(f"{tmp_path}/feed_chunks.parquet")
    read_table(spark, small, "counter_store").write.parquet(f"{tmp_path}/counter_store.parquet")
    lines = J.feed_line_ingest(spark, str(tmp_path))
    keyed = Counter(r.line.split("\t")[0] for r in lines.collect() if "\t" in r.line)
    assert keyed == {r.key: r[1] for r in FR.feed_key_counts(spark, str(tmp_path)).collect()}
    before = {r["counter_key"]: r["counter_total"] for r in brute.load(small, "counter_store")}
    for r in J.feed_running_counts(spark, str(tmp_path)).collect():
        assert r.total == int(before.get(r.key) or 0) + keyed[r.key]
