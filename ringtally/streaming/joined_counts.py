"""Running counts that several streams add up to: topics that join a running job later, and repairs.

A stream cannot go back: once it has passed a file, it never reads the topics in it that it did not follow then.
Topics that are added later therefore get a stream of their own, which starts at their earliest message and counts into a
store of its own. The counter table is the sum of the stores, and no message is in two of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.operators.ring import host_topic_list
from ringtally.streaming.running_counts import keyed_message_stream, run_to_end, start_running_counts
from ringtally.streaming.store import SnapshotStore, list_batches


def joined_totals(stores: list[SnapshotStore]) -> DataFrame:
    """(key, total): the sum of all stores."""
    return reduce(DataFrame.union, [s.snapshot() for s in stores]).groupBy("key").agg(F.sum("total").alias("total"))


class RingCounts:
    """Running counts from the host topics of a ring that may be another one at each start.

    Topics of hosts that have left the ring are still read to their end.
    """

    def __init__(self, spark: SparkSession, root: str, counter_store: DataFrame):
        self.spark, self.root, self.counter_store = spark, root.rstrip("/"), counter_store

    def subscriptions(self) -> dict[int, list[str]]:
        """The topics that each stream follows, by the number of the stream."""
        folder = f"{self.root}/subscriptions"
        return {n: [r.topic for r in self.spark.read.schema("topic string").parquet(f"{folder}/batch={n}").collect()]
                for n in list_batches(self.spark, folder)}

    def store(self, number: int) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/counts-{number}")

    def run(self, records: Callable[[], DataFrame], ring: DataFrame, trigger: dict | None = None) -> None:
        """Start, or restart from the checkpoints, and wait: each stream counts its topics' messages."""
        followed = self.subscriptions()
        added = sorted(set(host_topic_list(ring)) - {t for topics in followed.values() for t in topics})
        if added:
            followed[len(followed)] = added
            self.spark.createDataFrame([(t,) for t in added], "topic string").write.mode("overwrite").parquet(
                f"{self.root}/subscriptions/batch={len(followed) - 1}")
        queries = []
        for number, topics in followed.items():
            store = self.store(number)
            if not store.seeded():
                store.seed(self.counter_store) if number == 0 else store.seed_beside(self.store(0))
            queries.append(start_running_counts(keyed_message_stream(records(), topics), store, f"{self.root}/checkpoint-{number}",
                                                trigger or {"availableNow": True}))
        for query in queries:
            run_to_end(query)

    def totals(self) -> DataFrame:
        return joined_totals([self.store(n) for n in self.subscriptions()])


def recover_topic(records: DataFrame, topic: str, store: SnapshotStore, root: str) -> SnapshotStore:
    """Count a topic that ``store``'s job does not read into a store beside it, below ``root``; returns that store.

    Its checkpoint and message ids tell which messages were recovered: another run adds only what has landed since.
    """
    beside = SnapshotStore(records.sparkSession, f"{root}/recovered")
    if not beside.seeded():
        beside.seed_beside(store)
    run_to_end(start_running_counts(keyed_message_stream(records, [topic]), beside, f"{root}/recovered-checkpoint", {"availableNow": True}))
    return beside
