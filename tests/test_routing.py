"""Routing a live topic, repairing what routed jobs lost, and a ring that changes under a running job."""

from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from ringtally.functions.murmur import token_of_bytes
from ringtally.operators.messages import PLAIN_TOPIC
from ringtally.plans import routing_jobs as RJ
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.session import new_run_dir
from ringtally.sources.tables import TOPIC_RECORDS, read_table, stream_folder, stream_table
from ringtally.streaming import joined_counts as JC
from ringtally.streaming import router as RO
from ringtally.streaming import running_counts as RC


def owners(ring):
    """A plain search for the owner of a key."""
    tokens = sorted((r.ring_token, r.host) for r in ring.collect())

    @cache
    def owner(key):
        token = token_of_bytes(key.encode())
        return next((h for t, h in tokens if t >= token), tokens[0][1])

    return owner


def keyed(spark, folder):
    rows = read_table(spark, folder, "topic_records").where((F.col("topic") == PLAIN_TOPIC) & F.col("key").isNotNull())
    return {(r.partition, r.offset): r for r in rows.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "landed_at").collect()}


def totals(df):
    return {r.key: r.total for r in df.collect()}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_messages_go_to_their_owners(spark, request, tables):
    folder = request.getfixturevalue(tables)
    owner = owners(read_table(spark, folder, "ring_tokens"))
    want = {(p, o, r.key, r.value, owner(r.key), owner(r.key).replace(".", "")) for (p, o), r in keyed(spark, folder).items()}
    got = [tuple(r) for r in RJ.topic_router(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_router_repeats_nothing_over_batches_restarts_and_replays(spark, small):
    root = new_run_dir(spark, "router-test")
    landed = read_table(spark, small, "topic_records").where(F.col("topic") == PLAIN_TOPIC)
    landed.repartition(2).write.parquet(f"{root}/landed")
    place = RO.by_owner(read_table(spark, small, "ring_tokens").select("ring_token", "host"))
    run = lambda: RO.run_topic_router(stream_folder(spark, f"{root}/landed", TOPIC_RECORDS, 1), place, f"{root}/out")
    ids = lambda df: sorted(map(tuple, df.select("partition", "offset").collect()))
    run()
    # Copies of everything land again, and the batch before is run once more.
    landed.coalesce(1).write.mode("append").parquet(f"{root}/landed")
    J.rewind(spark, f"{root}/out/checkpoint", 1)
    run()
    assert ids(RO.published_messages(spark, f"{root}/out")) == sorted(keyed(spark, small))
    keyless = spark.read.parquet(f"{root}/out/keyless")
    assert ids(keyless) == ids(landed.where("key is null").select("partition", "offset").distinct())


def test_hosts_with_one_topic_name_fail(spark):
    ring = spark.createDataFrame([(1, "10.1.11.1"), (2, "10.11.1.1")], "ring_token long, host string")
    with pytest.raises(Exception, match="topic name collision"):
        RO.by_owner(ring)


def test_routed_and_plain_runs_agree_and_a_lost_message_shows(spark, small):
    plain, routed = RJ.routed_plain_run_comparison(spark, small).orderBy("consumer").collect()
    assert plain[1:5] == routed[1:5] and plain.differing_keys == 0 and plain.messages > 0 and plain.write_ms > 0
    root = new_run_dir(spark, "lost-message")
    stores = [JC.SnapshotStore(spark, f"{root}/{n}") for n in ("plain", "routed")]
    for store, n in zip(stores, (3, 2)):
        store.seed_empty()
        store.apply_batch(spark.createDataFrame([("a", n), ("b", 1)], "key string, delta bigint"), 0)
    assert [(r.keys, int(r.total_sum), r.differing_keys) for r in RJ.compare_stores(*stores).collect()] == [(2, 4, 1), (2, 3, 1)]


def test_a_second_recovery_adds_nothing(spark, small):
    root = new_run_dir(spark, "recover-twice")
    routed = RC.routed_running_counts_job(spark, small, root).store
    recover = lambda: JC.recover_topic(stream_table(spark, small, "topic_records"), "None", routed, root)
    before, once = totals(routed.snapshot()), totals(JC.joined_totals([routed, recover()]))
    assert totals(JC.joined_totals([routed, recover()])) == once and totals(routed.snapshot()) == before
    lost = totals(recover().snapshot())
    assert lost and once == {k: before.get(k, 0) + lost.get(k, 0) for k in before.keys() | lost.keys()}


def test_totals_survive_a_change_of_the_ring(spark, small):
    got = RJ.ring_switch_running_counts(spark, small).collect()
    assert {r.key: r.total for r in got} == totals(S.final_totals(spark, small)) and len({r.key for r in got}) == len(got)
    old, new = (owners(read_table(spark, small, name)) for name in ("ring_tokens", "ring_tokens_after"))
    topics = defaultdict(set)
    for r in keyed(spark, small).values():
        topics[r.key].add((new if r.landed_at >= RJ.SWITCH_AT.replace(tzinfo=None) else old)(r.key).replace(".", ""))
    assert {r.key: r.topics for r in got} == {r.key: sorted(topics[r.key]) for r in got}
    assert any(len(r.topics) > 1 for r in got)
