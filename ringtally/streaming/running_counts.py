"""Running per-key totals from keyed topics, merged into the counter table each micro-batch.

The stream reads landed records with a declared schema and keeps only the chosen
topics (the filter reaches the file scan). Each micro-batch drops messages that an
earlier one had, counts the rest per key and merges the counts into a
:class:`SnapshotStore`. The stream checkpoint records which input each batch id
covered, and seen ids and snapshots are written per batch id, so
restarts, replays and the order of files never change a total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringtally.operators.messages import MESSAGE_ID, PLAIN_TOPIC
from ringtally.operators.ring import host_topic_list
from ringtally.sources.tables import FILES_PER_TRIGGER, read_table, stream_table
from ringtally.streaming.seen import SeenMessages
from ringtally.streaming.store import SnapshotStore

def keyed_message_stream(records: DataFrame, topics: list[str]) -> DataFrame:
    """Landed records of ``topics`` with their ids and the key as text; copies are still in it."""
    return records.where(F.col("topic").isin(list(topics))).select(
        *MESSAGE_ID, "landed_at", F.col("key").cast("string").alias("key"))


def key_deltas(messages: DataFrame) -> DataFrame:
    """(key, delta): keyed messages per key."""
    return messages.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("delta"))


@dataclass
class RunningCounts:
    """Handle on a running-count job: its store and stream checkpoint."""

    spark: SparkSession
    store: SnapshotStore
    checkpoint: str

    def totals(self) -> DataFrame:
        return self.store.snapshot()


def start_running_counts(messages: DataFrame, store: SnapshotStore, checkpoint: str,
                         trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the per-batch count-and-merge of a keyed message stream into ``store``."""

    seen = SeenMessages(messages.sparkSession, f"{store.root}/seen")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        seen.handle_new(batch, batch_id, lambda fresh: store.apply_batch(key_deltas(fresh), batch_id))

    writer = messages.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def start_micro_batch_counts(messages: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-key counts of each micro-batch on its own, written as ``out/batch=<id>``.

    Each non-overlapping processing-time batch (30 seconds by default) is
    counted separately; a replayed batch overwrites its own folder.
    """

    seen = SeenMessages(messages.sparkSession, f"{checkpoint}-seen")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        seen.handle_new(batch, batch_id, lambda fresh: key_deltas(fresh).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"))

    return (messages.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def plain_running_counts_job(spark: SparkSession, tables_dir: str, root: str,
                             trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER,
                             source_dir: str | None = None) -> RunningCounts:
    """Run the plain-topic job over everything available, seeded with the counter table."""
    store = SnapshotStore(spark, f"{root}/store")
    if not store.seeded():
        store.seed(read_table(spark, tables_dir, "counter_store"))
    records = stream_table(spark, source_dir or tables_dir, "topic_records", max_files_per_trigger)
    query = start_running_counts(keyed_message_stream(records, [PLAIN_TOPIC]), store,
                                 f"{root}/checkpoint", trigger or {"availableNow": True})
    run_to_end(query)
    return RunningCounts(spark, store, f"{root}/checkpoint")


def routed_running_counts_job(spark: SparkSession, tables_dir: str, root: str,
                              trigger: dict | None = None) -> RunningCounts:
    """The same totals, read from exactly the host topics of the ring."""
    topics = host_topic_list(read_table(spark, tables_dir, "ring_tokens"))
    store = SnapshotStore(spark, f"{root}/store")
    if not store.seeded():
        store.seed(read_table(spark, tables_dir, "counter_store"))
    records = stream_table(spark, tables_dir, "topic_records")
    query = start_running_counts(keyed_message_stream(records, topics), store,
                                 f"{root}/checkpoint", trigger or {"availableNow": True})
    run_to_end(query)
    return RunningCounts(spark, store, f"{root}/checkpoint")
