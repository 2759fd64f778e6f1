"""Replicas by rack, outages, latest values and the audit of streaming state against plain searches."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ringtally.functions.murmur import token_of_bytes
from ringtally.operators.messages import PLAIN_TOPIC
from ringtally.operators.ring import rack_replicas
from ringtally.plans import operations_reports as O
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.session import new_run_dir
from ringtally.sources.tables import TOPIC_RECORDS, read_table, stream_folder
from ringtally.streaming.latest_values import LatestValues, run_latest_values


def walk(ring, per_dc=3):
    """{(range, dc): [(host, rack)]} by looking at every token of the ring from every range."""
    tokens, out = sorted(ring), {}
    for i in range(len(tokens)):
        met = defaultdict(list)
        for _, host, dc, rack in tokens[i:] + tokens[:i]:
            if (host, rack) not in met[dc]:
                met[dc].append((host, rack))
        for dc, hosts in met.items():
            first = [h for n, h in enumerate(hosts) if h[1] not in [r for _, r in hosts[:n]]]
            out[i, dc] = (first + [h for h in hosts if h not in first])[:per_dc]
    return out


def test_replicas_by_rack(spark, small):
    rng = random.Random(3)
    places = {f"h{i}": (f"dc{i % 2}", f"r{i % (2 + i % 5)}") for i in range(11)}
    made = [(rng.randrange(-2 ** 63, 2 ** 63), h, *places[h]) for h in rng.choices(sorted(places), k=60)] + [(5, "only", "dc2", "r0")]
    given = [tuple(r) for r in read_table(spark, small, "ring_tokens").collect()]
    for ring in (made, given, made[:1]):
        got = defaultdict(dict)
        for r in rack_replicas(spark.createDataFrame(ring, "ring_token long, host string, dc string, rack string")).collect():
            got[r.range_id, r.dc][r.replica_rank] = (r.host, r.rack)
        assert {k: [v[i + 1] for i in range(len(v))] for k, v in got.items()} == walk(ring)


def test_outages(spark, small):
    ring = sorted(tuple(r) for r in read_table(spark, small, "ring_tokens").collect())
    messages = {r.key: r.delta for r in S.count_by_key_job(spark, small).collect()}
    keys = messages.keys() | {r.counter_key for r in read_table(spark, small, "counter_store").collect()}
    want = defaultdict(lambda: [0, 0])
    for key in keys:
        token = token_of_bytes(key.encode())
        at = next((i for i, r in enumerate(ring) if r[0] >= token), 0)
        hosts = list(dict.fromkeys(r[1:] for r in ring[at:] + ring[:at]))[:3]
        lost = defaultdict(int)
        for host, dc, rack in hosts:
            for failure in (("host", dc, rack, host), ("rack", dc, rack, None), ("dc", dc, None, None)):
                lost[failure] += 1
        for failure, n in lost.items():
            want[(*failure, 3 - n)][0] += 1
            want[(*failure, 3 - n)][1] += messages.get(key, 0)
    assert {tuple(r)[:5]: list(r)[5:] for r in O.outage_impact(spark, small).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_a_new_host_takes_its_share(spark, data_root, scale):
    small = os.path.join(data_root, scale)
    ring = {r.ring_token: r.host for r in read_table(spark, small, "ring_tokens").collect()}
    plan = {r.new_token: r for r in O.new_host_token_plan(spark, small).collect()}
    assert len(plan) == 16 and not plan.keys() & ring.keys()
    before, after, moved = defaultdict(int), defaultdict(int), defaultdict(lambda: [0, 0])
    tokens, whole = sorted(ring), sorted(ring.keys() | plan.keys())
    for r in S.count_by_key_job(spark, small).collect():
        token = token_of_bytes(r.key.encode())
        before[ring[next((t for t in tokens if t >= token), tokens[0])]] += r.delta
        owner = next((t for t in whole if t >= token), whole[0])
        after[ring.get(owner, "new")] += r.delta
        if owner in plan:
            moved[owner][0] += r.delta
            moved[owner][1] += 1
    assert {t: [r.moved_messages, r.moved_keys] for t, r in plan.items()} == {t: moved[t] for t in plan}
    assert all(r.from_host == ring[next((t for t in tokens if t >= n), tokens[0])] for n, r in plan.items())
    mean = sum(before.values()) / (len(before) + 1)
    assert 0.9 * mean <= after["new"] <= 1.1 * mean and max(after.values()) < max(before.values())
    assert all(after[r.from_host] >= 0.9 * mean for r in plan.values())


def test_bulk_loads(spark, small):
    ring = sorted(tuple(r) for r in read_table(spark, small, "ring_tokens").select("ring_token", "host").collect())
    loads = defaultdict(list)
    for key, total in S.final_totals(spark, small).collect():
        token = token_of_bytes(key.encode())
        at = next((i for i, r in enumerate(ring) if r[0] >= token), 0)
        for host in list(dict.fromkeys(h for _, h in ring[at:] + ring[:at]))[:3]:
            loads[host].append((token, key.encode(), str(total)))
    got = O.store_bulk_load(spark, small, 100).collect()
    assert {(r.host, r.position, r.token, r.counter_key.encode(), r.counter_total) for r in got} == {
        (host, i + 1, *row) for host, rows in loads.items() for i, row in enumerate(sorted(rows))}
    assert len(got) == sum(map(len, loads.values()))


def test_latest_values(spark, small):
    """Any order of files, repeated batches and a new table every second batch give the same values."""
    landed = read_table(spark, small, "topic_records").where(F.col("topic") == PLAIN_TOPIC)
    # Made-up removals: every seventh message loses its value.
    landed = landed.withColumn("value", F.when(F.col("offset") % 7 > 0, F.col("value")))
    latest = {}
    for r in landed.where("key is not null").select("*", F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v")).collect():
        latest[r.k] = max(latest.get(r.k, ()), (r.landed_at, r.partition, r.offset, r.v or "", r.v is not None))
    want = {(k, v, p, o, at) for k, (at, p, o, v, there) in latest.items() if there}
    root = new_run_dir(spark, "latest-test")
    landed.repartition(3).write.parquet(f"{root}/input")
    table = LatestValues(spark, f"{root}/table", compact_every=2)
    for _ in range(2):
        run_latest_values(stream_folder(spark, f"{root}/input", TOPIC_RECORDS, 1), table, f"{root}/checkpoint")
        rows = [tuple(r) for r in table.table().collect()]
        assert len(rows) == len(want) and set(rows) == want
        J.rewind(spark, f"{root}/checkpoint", 2)
    assert J.latest_value_table(spark, small).count() > 0


def test_state_agrees_with_the_table(spark, small):
    got = J.streaming_state_audit(spark, small).collect()
    counts = {r.key: r.delta for r in S.count_by_key_job(spark, small).collect()}
    final = {r.key for r in S.final_totals(spark, small).collect()}
    assert {r.key: r.state_count for r in got} == {k: n for k, n in counts.items() if k in final} and all(r.same for r in got)
