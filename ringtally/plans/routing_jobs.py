"""Jobs that route a live topic to its keys' owners and keep the routed counts complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.operators.messages import PLAIN_TOPIC, UNOWNED_TOPIC
from ringtally.plans.common import ring
from ringtally.plans.state_reports import FINAL_TOTALS_SQL, VALID_TOTAL_SQL_EXPR
from ringtally.session import new_run_dir
from ringtally.sources.tables import TOPIC_RECORDS, read_table, stream_folder, stream_table
from ringtally.streaming import joined_counts as JC
from ringtally.streaming import router as RO
from ringtally.streaming import running_counts as RC
from ringtally.streaming.store import SnapshotStore


def _plain_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_records").where(F.col("topic") == PLAIN_TOPIC)


def topic_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed message of the plain topic, published once to the topic of its key's owner."""
    root = new_run_dir(spark, "topic-router")
    RO.run_topic_router(_plain_stream(spark, tables_dir), RO.by_owner(ring(spark, tables_dir)), root)
    return RO.published_messages(spark, root).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", "host", "topic")


def compare_stores(plain: SnapshotStore, routed: SnapshotStore) -> DataFrame:
    """One row per job: messages counted, keys, sum of totals, keys whose total the other job does not share, and stage times."""
    both = plain.snapshot().withColumnRenamed("total", "plain").join(routed.snapshot().withColumnRenamed("total", "routed"), "key", "full")
    rows = None
    for name, store in (("plain", plain), ("routed", routed)):
        measured = {r.stage: r for r in store.metrics().groupBy("stage").agg(
            F.sum("messages").alias("messages"), F.sum("elapsed_ms").alias("ms")).collect()}
        of = lambda stage, column: F.lit(measured[stage][column] if stage in measured else 0).cast("bigint")
        held = F.col(name).isNotNull()
        row = both.agg(F.count_if(held).alias("keys"), F.coalesce(F.sum(F.col(name).cast("decimal(38,0)")), F.lit(0)).alias("total_sum"),
                       F.count_if(held & ~F.col("plain").eqNullSafe(F.col("routed"))).alias("differing_keys")).select(
            F.lit(name).alias("consumer"), of("merge", "messages").alias("messages"), "keys", F.col("total_sum").cast("decimal(38,0)").alias("total_sum"),
            "differing_keys", of("merge", "ms").alias("merge_ms"), of("write", "ms").alias("write_ms"))
        rows = row if rows is None else rows.union(row)
    return rows


def routed_plain_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain job on the plain topic beside the routed job on the topics that the router publishes from it."""
    root = new_run_dir(spark, "routed-plain")
    RO.run_topic_router(_plain_stream(spark, tables_dir), RO.by_owner(ring(spark, tables_dir)), f"{root}/router")
    plain = RC.plain_running_counts_job(spark, tables_dir, f"{root}/plain")
    routed = JC.RingCounts(spark, f"{root}/routed", read_table(spark, tables_dir, "counter_store"))
    routed.run(lambda: RO.published_stream(spark, f"{root}/router"), ring(spark, tables_dir))
    return compare_stores(plain.store, routed.store(0))


def routed_loss_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with messages in the unowned topic: their routed totals before and after these are added.

    The repaired counter table, with all other keys as they were, is written beside the routed job's.
    """
    root = new_run_dir(spark, "loss-recovery")
    routed = RC.routed_running_counts_job(spark, tables_dir, root).store
    lost = JC.recover_topic(stream_table(spark, tables_dir, "topic_records"), UNOWNED_TOPIC, routed, root)
    JC.joined_totals([routed, lost]).write.parquet(f"{root}/repaired")
    repaired = spark.read.schema("key string, total bigint").parquet(f"{root}/repaired")
    return lost.snapshot().withColumnRenamed("total", "lost").join(repaired, "key").select(
        "key", "lost", (F.col("total") - F.col("lost")).alias("total_before"), F.col("total").alias("total_after"))


ROUTED_LOSS_RECOVERY_SQL = f"""
WITH lost AS (SELECT decode(key) AS key, count(*) AS lost FROM (
       SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE topic = 'None' AND key IS NOT NULL) GROUP BY key),
before AS ({FINAL_TOTALS_SQL.replace("topic = 'keyed_in'", "topic IN (SELECT replace(host, '.', '') FROM ring_tokens)")})
SELECT key, lost, coalesce(total, 0) AS total_before, coalesce(total, 0) + lost AS total_after
FROM lost LEFT JOIN before USING (key)
WHERE key NOT IN (SELECT counter_key FROM counter_store WHERE counter_total IS NULL OR ({VALID_TOTAL_SQL_EXPR}) IS NULL)
"""

SWITCH_AT = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
#: How long the running job goes on with the old ring once the messages are routed by the new one.
RESTART_AFTER = dt.timedelta(hours=6)


def ring_switch_running_counts(spark: SparkSession, tables_dir: str, switch_at: dt.datetime = SWITCH_AT) -> DataFrame:
    """Totals of a routed job over a change of the ring, with the host topics that carried each key's messages.

    Messages that land from ``switch_at`` on go to their owners by the planned ring. The running job is restarted with that
    ring six hours later, when the topics of added hosts hold messages already.
    """
    root = new_run_dir(spark, "ring-switch")
    old = ring(spark, tables_dir)
    new = read_table(spark, tables_dir, "ring_tokens_after").select("ring_token", "host")
    by_old, by_new = RO.by_owner(old), RO.by_owner(new)
    since = F.col("landed_at") >= F.lit(switch_at)
    place = lambda messages: by_old(messages.where(~since)).unionByName(by_new(messages.where(since)))
    landed = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == PLAIN_TOPIC)
    counts = JC.RingCounts(spark, f"{root}/counts", read_table(spark, tables_dir, "counter_store"))
    restarted = F.col("landed_at") >= F.lit(switch_at + RESTART_AFTER)
    for arrived, known in ((landed.where(~restarted), old), (landed.where(restarted), new)):
        arrived.write.mode("append").parquet(f"{root}/landed")
        RO.run_topic_router(stream_folder(spark, f"{root}/landed", TOPIC_RECORDS), place, f"{root}/router")
        counts.run(lambda: RO.published_stream(spark, f"{root}/router"), known)
    carried = RO.published_messages(spark, f"{root}/router").groupBy("key").agg(F.array_sort(F.collect_set("topic")).alias("topics"))
    return counts.totals().join(carried, "key", "left").select("key", "total", F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))
