"""Topic reads as streams: scans, the deduplicated archive, and per-topic running counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringtally.functions.text import utf8_text
from ringtally.operators.messages import MESSAGE_ID
from ringtally.sources.tables import HEADER
from ringtally.streaming.accumulate import AccumulatingTable
from ringtally.streaming.running_counts import run_to_end
from ringtally.streaming.seen import SeenMessages

SCAN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", T.ArrayType(HEADER)),
    T.StructField("topic", T.StringType()),
])


def topic_messages(records: DataFrame) -> DataFrame:
    """Text messages: topic, partition, offset, key, value."""
    return records.select(*MESSAGE_ID, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def archived_messages(records: DataFrame) -> DataFrame:
    """Messages with key and value decoded, times and headers kept."""
    return records.select(*MESSAGE_ID, "timestamp", "landed_at",
                          utf8_text("key").alias("key"), utf8_text("value").alias("value"), "headers")


def write_messages(records: DataFrame, shape: Callable[[DataFrame], DataFrame], root: str,
                   partition_by: tuple[str, ...] = (), trigger: dict | None = None) -> str:
    """Write every message of a record stream once, as ``shape`` returns it, and wait; returns the folder.

    Each micro-batch overwrites the folder of its own batch id, so a replay writes nothing twice.
    """
    seen = SeenMessages(records.sparkSession, f"{root}/seen")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen.handle_new(batch, batch_id, lambda fresh: shape(fresh).write.mode("overwrite").partitionBy(
            *partition_by).parquet(f"{root}/out/batch={batch_id}"))

    run_to_end(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
               .trigger(**(trigger or {"availableNow": True})).start())
    return f"{root}/out"


COUNTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("messages", T.LongType()),
    T.StructField("keyed", T.LongType()),
])
KEYS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("distinct_keys", T.LongType()),
])


def run_dedup_counts(spark: SparkSession, records_stream_factory, root: str,
                     trigger: dict | None = None) -> DataFrame:
    """Running per-topic messages, keyed messages and distinct keys, copies ignored.

    Two queries share the source: one keeps message ids seen and
    adds per-topic message counts; the other keeps (topic, key) pairs seen and
    adds the newly seen keys. Both add into per-batch snapshots, so a replayed
    batch rewrites the same snapshot.
    """
    counts = AccumulatingTable(spark, f"{root}/messages", COUNTS_SCHEMA, ["topic"])
    seen = SeenMessages(spark, f"{root}/seen")
    keys = AccumulatingTable(spark, f"{root}/keys", KEYS_SCHEMA, ["topic"])

    def add_messages(batch: DataFrame, batch_id: int) -> None:
        seen.handle_new(batch, batch_id, lambda fresh: counts.add(fresh.groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"), F.count("key").alias("keyed")), batch_id))

    def add_keys(batch: DataFrame, batch_id: int) -> None:
        keys.add(batch.groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_keys")), batch_id)

    trig = trigger or {"availableNow": True}
    msgs = records_stream_factory().select(*MESSAGE_ID, "landed_at", "key")
    q1 = (msgs.writeStream.foreachBatch(add_messages)
          .option("checkpointLocation", f"{root}/checkpoint-messages").trigger(**trig).start())
    pairs = (records_stream_factory().where(F.col("key").isNotNull())
             .select("topic", F.col("key").cast("string").alias("key"))
             .dropDuplicates(["topic", "key"]))
    q2 = (pairs.writeStream.foreachBatch(add_keys)
          .option("checkpointLocation", f"{root}/checkpoint-keys").trigger(**trig).start())
    run_to_end(q1)
    run_to_end(q2)
    return counts.current().join(keys.current(), "topic", "left").select(
        "topic", "messages", "keyed", F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))
