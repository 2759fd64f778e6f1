"""A table of each key's latest value, kept up to date by a stream.

A batch writes the latest message of each of its keys, removals included. The greatest landing time, partition
and offset decide whatever the order in which messages arrive, so copies, replays and late files change nothing.
Every ``compact_every`` batches the whole table is written anew, and only later batches are read beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.functions.text import utf8_text
from ringtally.streaming.running_counts import run_to_end
from ringtally.streaming.store import COMPACT_EVERY, BatchLog, list_batches

VALUES = "key string, landed_at timestamp, partition int, offset long, value string"


def latest_messages(messages: DataFrame) -> DataFrame:
    """Each key's latest message, also if its value is null."""
    return messages.groupBy("key").agg(F.max(F.struct("landed_at", "partition", "offset", "value")).alias("m")).select("key", "m.*")


class LatestValues:
    """``changes/after=<t>/batch=<b>``: what batch b changes after the whole table ``tables/batch=<t>``; -1 is the empty one."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.spark, self.root, self.compact_every = spark, root.rstrip("/"), compact_every
        self._log = BatchLog(spark, f"{self.root}/tables")

    def _read(self, base: int, last: float) -> tuple[DataFrame, int]:
        changes = f"{self.root}/changes/after={base}"
        later = [b for b in list_batches(self.spark, changes) if b <= last]
        folders = [f"{changes}/batch={b}" for b in later] + ([] if base < 0 else [f"{self.root}/tables/batch={base}"])
        rows = self.spark.read.schema(VALUES).parquet(*folders) if folders else self.spark.createDataFrame([], VALUES)
        return latest_messages(rows), len(later)

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        newest = self._log.newest(before=batch_id)
        base = -1 if newest is None else newest
        latest_messages(messages).write.mode("overwrite").parquet(f"{self.root}/changes/after={base}/batch={batch_id}")
        whole, gathered = self._read(base, batch_id)
        if gathered >= self.compact_every:
            whole.write.mode("overwrite").parquet(f"{self.root}/tables/batch={batch_id}")
            self._log.wrote(batch_id)

    def table(self) -> DataFrame:
        """key, value, partition, offset, landed_at of every key whose latest value is not null."""
        newest = BatchLog(self.spark, f"{self.root}/tables").newest()
        rows, _ = self._read(-1 if newest is None else newest, float("inf"))
        return rows.where("value is not null").select("key", "value", "partition", "offset", "landed_at")


def run_latest_values(records: DataFrame, table: LatestValues, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep ``table`` at the latest values of a record stream's keys, and wait for its end; null keys are dropped."""
    messages = records.where(F.col("key").isNotNull()).select(
        utf8_text("key").alias("key"), "landed_at", "partition", "offset", utf8_text("value").alias("value"))
    run_to_end(messages.writeStream.foreachBatch(table.apply_batch).option("checkpointLocation", checkpoint)
               .trigger(**(trigger or {"availableNow": True})).start())
