"""Publish a plain topic's messages to the topics of the hosts that own their keys, each message once.

Published topics are folders of Parquet files that other streams read like landed records. A message keeps
the partition and offset that it had in the plain topic, so consumers can tell repeated ones too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.functions.murmur import key_token
from ringtally.functions.text import utf8_text
from ringtally.operators import ring as R
from ringtally.sources.tables import FILES_PER_TRIGGER
from ringtally.streaming.running_counts import run_to_end
from ringtally.streaming.seen import SeenMessages

MESSAGE = "partition int, offset long, landed_at timestamp, key string, value string"
PUBLISHED_SCHEMA = f"{MESSAGE}, host string, batch int, topic string"


def by_owner(ring: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds to keyed messages the owning host and its topic.

    Two hosts whose addresses give the same topic fail here, before anything is published.
    """
    shape = R.ring_shape(ring)
    R.host_topic_list(ring)
    # The token is hashed per message and the ring met by broadcast: no key is shuffled, however many messages it has.
    return lambda messages: R.token_owner_join(messages.withColumn("token", key_token("key")), ring, shape=shape).withColumn(
        "topic", R.host_topic_name(F.col("host")))


def run_topic_router(records: DataFrame, place: Callable[[DataFrame], DataFrame], root: str, trigger: dict | None = None) -> None:
    """Publish the messages of a record stream below ``root`` and wait for the stream's end.

    ``place`` adds host and topic. Messages without a key have no owner and go to ``<root>/keyless``. A batch that
    is run again after a failure or restart writes the same folders again, and copies of a message are dropped.
    """
    seen = SeenMessages(records.sparkSession, f"{root}/seen")

    def publish(batch: DataFrame, batch_id: int) -> None:
        def write(fresh: DataFrame) -> None:
            texts = fresh.select("partition", "offset", "landed_at", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
            texts.where("key is null").write.mode("overwrite").parquet(f"{root}/keyless/batch={batch_id}")
            placed = place(texts.where("key is not null")).select("partition", "offset", "landed_at", "key", "value", "host", "topic")
            placed.hint("rebalance", F.col("topic")).write.mode("overwrite").partitionBy("topic").parquet(f"{root}/topics/batch={batch_id}")
        seen.handle_new(batch, batch_id, write)

    run_to_end(records.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
               .trigger(**(trigger or {"availableNow": True})).start())


def published_messages(spark: SparkSession, root: str) -> DataFrame:
    """Everything that the router has published below ``root``."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/topics")


def published_stream(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The published topics as a stream of records."""
    return spark.readStream.schema(PUBLISHED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(f"{root}/topics")
